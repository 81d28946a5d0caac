"""Classifiers and clustering learn planted signals (seeded synthetic rows)."""

import numpy as np
import pytest
from cadence.operators import segmentation as seg


def test_kmeans_recovers_separated_groups(spark):
    rng = np.random.default_rng(11)
    centres = [(10, 2, 100.0), (300, 2, 100.0), (10, 40, 5000.0), (300, 40, 5000.0)]
    rows = []
    for g, (r, f, m) in enumerate(centres):
        for i in range(50):
            rows.append((g * 1000 + i, int(r + rng.integers(-3, 4)), int(f + rng.integers(0, 2)),
                         float(m + rng.normal(scale=5))))
    df = spark.createDataFrame(rows, "customer_key long, recency int, frequency long, "
                                     "monetary double")
    out = seg.kmeans_segments(df).select("customer_key", "segment").collect()
    groups = {}
    for r in out:
        groups.setdefault(r["customer_key"] // 1000, set()).add(r["segment"])
    assert all(len(s) == 1 for s in groups.values())
    assert len({next(iter(s)) for s in groups.values()}) == 4


def test_kmeans_segment_profile_covers_every_customer(spark, medium_dir):
    from cadence.plans import rfm
    profile = rfm.kmeans_segment_profile(spark, medium_dir).collect()
    values = rfm.rfm_values(spark, medium_dir)
    assert sorted(r["segment"] for r in profile) == [0, 1, 2, 3]
    assert sum(r["customers"] for r in profile) == values.count()
    for r in profile:
        for m in ("recency", "frequency", "monetary"):
            assert r[f"{m}_min"] <= r[f"{m}_mean"] <= r[f"{m}_max"]
        assert r["segment_name"] in ("high_value", "high_potential", "at_risk", "general")
    # Segments are numbered by centre, recency first.
    means = [r["recency_mean"] for r in sorted(profile, key=lambda r: r["segment"])]
    assert means == sorted(means)
