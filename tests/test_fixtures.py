"""Small hand-built inputs with known answers, for edges the samples lack."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.operators import baskets as bk
from cadence.operators import features as fe
from cadence.operators import segmentation as seg
from cadence.operators.ordering import exact_quantiles, global_rank, with_position

FACT_SCHEMA = ("sales_order_number string, sales_order_line_number int, customer_key long, "
               "product_key long, currency_key int, order_date timestamp_ntz, "
               "sales_amount decimal(19,4)")
CUSTOMER_SCHEMA = ("customer_key long, first_name string, last_name string, birth_date date, "
                   "gender string, email_address string, yearly_income decimal(19,4), "
                   "total_children int, number_children_at_home int, english_education string, "
                   "english_occupation string, house_owner_flag string, number_cars_owned int, "
                   "date_first_purchase date, commute_distance string")


def _ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def boundary_tables(spark):
    # Invented lines around a cutoff; customer 5 never buys.
    rows = [("1", 1, "2019-08-30", 100), ("2", 1, "2019-08-31", 200),
            ("3", 1, "2020-02-29", 300), ("3", 1, "2020-02-29", 300),
            ("4", 1, "2020-08-31", 50), ("5", 2, "2020-02-28", 80),
            ("6", 2, "2021-02-27", 20), ("7", 3, "2019-01-01", 10),
            ("7", 3, "2019-01-01", 30), ("8", 4, "2020-12-01", 500)]
    fact = spark.createDataFrame(
        [(o, i + 1, c, 1, 6, _ts(d), Decimal(a)) for i, (o, c, d, a) in enumerate(rows)],
        FACT_SCHEMA)
    customers = spark.createDataFrame(
        [(k, f"n{k}", "x", dt.date(1980, 1, 1), "M", None, Decimal(50000), 1, 0, "Bachelors",
          "Clerical", "1", 1, dt.date(2019, 1, 1), "0-1 Miles") for k in range(1, 6)],
        CUSTOMER_SCHEMA)
    return fact, customers


def test_cutoff_and_features_at_boundaries(boundary_tables):
    fact, customers = boundary_tables
    cutoff = fe.resolve_cutoff(fact)
    assert cutoff == dt.date(2020, 8, 31)
    beh = {r["customer_key"]: r for r in fe.behaviour_features(fact, cutoff).collect()}
    assert sorted(beh) == [1, 2, 3]
    assert [beh[k]["total_orders"] for k in (1, 2, 3)] == [4, 1, 2]
    assert [beh[k]["total_amount"] for k in (1, 2, 3)] == [900, 80, 40]
    assert [beh[k]["last_order_days"] for k in (1, 2, 3)] == [184, 185, 608]
    assert [round(beh[k]["order_frequency"], 6) for k in (1, 2, 3)] == \
        [7.934783, 1.972973, 1.200658]
    assert [round(beh[k]["amount_std"], 6) for k in (1, 2, 3)] == [95.742711, 0, 14.142136]
    assert [beh[k]["recent_6m_orders"] for k in (1, 2, 3)] == [2, 0, 0]
    assert [beh[k]["recent_12m_orders"] for k in (1, 2, 3)] == [3, 1, 0]
    assert [beh[k]["trend_6m_vs_12m_amount"] for k in (1, 2, 3)] == [1.5, 0, 0]
    scores = {r["customer_key"]: r["rfm_score"]
              for r in fe.rfm_tertile_scores(fe.behaviour_features(fact, cutoff)).collect()}
    assert scores == {1: 9, 2: 5, 3: 4}
    labels = {r["customer_key"]: r["churn"]
              for r in fe.churn_labels(customers, fact, cutoff).collect()}
    assert labels == {1: 0, 2: 1, 3: 1, 4: 0, 5: 1}


def test_short_span_cutoff_uses_the_eighty_percent_line(boundary_tables):
    fact, _ = boundary_tables
    one = fact.where("customer_key = 1")
    assert fe.resolve_cutoff(one) == dt.date(2020, 8, 31)


def test_features_ignore_lines_on_or_after_the_cutoff(boundary_tables):
    fact, _ = boundary_tables
    cutoff = fe.resolve_cutoff(fact)
    changed = fact.withColumn(
        "sales_amount", F.when(F.col("order_date") >= F.lit(_ts("2020-08-31")),
                               F.lit(Decimal(99999))).otherwise(F.col("sales_amount")))
    a = sorted(fe.behaviour_features(fact, cutoff).collect())
    b = sorted(fe.behaviour_features(changed, cutoff).collect())
    assert a == b


def test_rfm_values_over_all_lines(boundary_tables):
    fact, _ = boundary_tables
    lines = fact.select("customer_key", F.to_date("order_date").alias("order_day"),
                        F.col("sales_amount").cast("double").alias("amount"))
    got = {r["customer_key"]: (r["recency"], r["frequency"], r["monetary"])
           for r in seg.rfm_values(lines).collect()}
    assert got == {1: (181, 5, 950.0), 2: (1, 2, 100.0), 3: (789, 2, 40.0), 4: (89, 1, 500.0)}


def test_association_rules_include_multi_item_consequents(spark):
    baskets = spark.createDataFrame(
        [("Summer", str(i), items) for i, items in
         enumerate([["A", "B", "C"], ["A", "B", "C"], ["A", "B"], ["A", "C"], ["D"]])],
        "season string, order_id string, items array<string>")
    sets = bk.frequent_itemsets(baskets, 0.4)
    assert sets.count() == 7
    rules = bk.association_rules(sets, 0.3)
    assert rules.count() == 12
    r = rules.where(F.col("antecedents") == F.array(F.lit("A"))).where(
        F.size("consequents") == 2).first()
    assert r["consequents"] == ["B", "C"]
    assert r["support"] == pytest.approx(0.4)
    assert r["confidence"] == pytest.approx(0.5)
    assert r["lift"] == pytest.approx(1.25)


def test_support_exactly_on_the_threshold_is_kept(spark):
    rows = [("Winter", str(i), ["X"] if i < 7 else ["Y"]) for i in range(100)]
    baskets = spark.createDataFrame(rows, "season string, order_id string, items array<string>")
    found = {tuple(r["items"]) for r in bk.frequent_itemsets(baskets, 0.07).collect()}
    assert ("X",) in found


def test_cancelled_basket_counts_and_names_merge(spark):
    lines = spark.createDataFrame(
        [("o1", dt.date(2023, 7, 1), 1, "Tube"), ("o1", dt.date(2023, 7, 1), -1, "Tube"),
         ("o2", dt.date(2023, 7, 2), 1, "Tyre"), ("o2", dt.date(2023, 7, 2), 2, "Tyre"),
         ("o3", None, 1, "Tube")],
        "order_id string, order_day date, quantity int, product_name string")
    baskets = {r["order_id"]: r["items"] for r in bk.seasonal_baskets(lines).collect()}
    assert baskets == {"o1": [], "o2": ["Tyre"]}
    stats = {r["season"]: r for r in bk.basket_stats(lines).collect()}
    assert stats["Summer"]["baskets"] == 2 and stats["Summer"]["items"] == 2


def test_quintile_edges_and_repeated_edges(spark):
    rfm = spark.createDataFrame([(i, 10, f, 1.0) for i, f in
                                 enumerate([1, 2, 2, 3, 4, 5, 6, 7, 8, 9])],
                                "customer_key long, recency int, frequency long, monetary double")
    got = [r["f_score"] for r in seg.rfm_quintile_scores(rfm).orderBy("customer_key").collect()]
    assert got == [1, 1, 1, 2, 3, 3, 4, 4, 5, 5]
    repeated = spark.createDataFrame([(i, 10, f, 1.0) for i, f in enumerate([1, 1, 1, 1, 2, 3])],
                                     "customer_key long, recency int, frequency long, monetary double")
    assert seg.rfm_quintile_scores(repeated).count() == 6


def test_exact_quantiles_match_numpy_with_hot_values(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(size=3000), np.full(2000, 0.25)])
    groups = rng.integers(0, 3, size=values.size)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, values)],
                               "g int, v double")
    got = {r["g"]: (r["q1"], r["q2"], r["q3"]) for r in
           exact_quantiles(df, "v", [0.1, 0.5, 0.9], ["q1", "q2", "q3"], ["g"]).collect()}
    for g in range(3):
        exp = np.quantile(values[groups == g], [0.1, 0.5, 0.9])
        assert np.allclose(got[g], exp, rtol=0, atol=1e-12)


def test_quantiles_of_large_groups_come_from_narrow_ranges(spark, monkeypatch):
    """A third of the values are equal; groups of every size are narrowed here."""
    monkeypatch.setattr("cadence.operators.ordering.WHOLE_GROUP", 1000)
    rng = np.random.default_rng(9)
    values = np.concatenate([rng.exponential(size=40_000), np.full(20_000, 0.7)])
    groups = np.where(np.arange(values.size) % 100 == 0, "small", "large")
    df = spark.createDataFrame(list(zip(groups.tolist(), values.tolist())), "g string, v double").repartition(6)
    probs = [0.0, 0.005, 0.25, 0.5, 0.9999, 1.0]
    names = [f"q{i}" for i in range(len(probs))]
    for r in exact_quantiles(df, "v", probs, names, ["g"]).collect():
        assert r.n == (groups == r.g).sum()
        assert np.allclose([r[n] for n in names], np.quantile(values[groups == r.g], probs), rtol=0, atol=1e-12)
    one = exact_quantiles(df, "v", [0.5], ["median"]).collect()
    assert len(one) == 1 and np.isclose(one[0]["median"], np.median(values), rtol=0, atol=1e-12)
    assert exact_quantiles(df.where("false"), "v", [0.5], ["median"], ["g"]).count() == 0


def test_positions_and_global_rank(spark):
    keys = list(range(0, 3000, 3))
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "k long")
    pos = {r["k"]: r["position"] for r in with_position(df, "k").collect()}
    assert [pos[k] for k in keys] == list(range(len(keys)))
    scores = spark.createDataFrame([(i, float(i % 4)) for i in range(200)],
                                   "customer_key long, p double")
    ranked = global_rank(scores, [F.col("p").desc(), F.col("customer_key").asc()]).collect()
    expected = sorted(((-p, k) for k, p in ((r["customer_key"], r["p"]) for r in ranked)))
    by_rank = sorted((r["rank"], (-r["p"], r["customer_key"])) for r in ranked)
    assert [x for _, x in by_rank] == expected
    assert [r for r, _ in by_rank] == list(range(1, 201))
