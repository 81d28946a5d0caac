"""The files that the seasonal rules job leaves behind."""

from cadence.plans import rules


def _per_season(df):
    return {r["season"]: r["count"] for r in df.groupBy("season").count().collect()}


def test_one_rules_file_per_season(spark, small_dir, tmp_path):
    found = _per_season(rules.seasonal_rules_job(spark, small_dir, str(tmp_path)))
    files = [f.parent.name for f in tmp_path.glob("rules/season=*/*.csv")]
    assert sorted(files) == sorted(f"season={season}" for season in found)
    assert found and _per_season(spark.read.option("header", "true").csv(f"{tmp_path}/rules")) == found
