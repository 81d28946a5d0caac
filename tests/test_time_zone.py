"""Cutoff days mean the same instant whatever time zone the submitting machine is in."""

import datetime as dt
import time

import pytest

from cadence.operators import features


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Tokyo"])
def local_zone(request, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setenv("TZ", request.param)
        time.tzset()
        yield request.param
    time.tzset()


def test_cutoff_splits_at_midnight(spark, local_zone):
    hours = ["2023-05-31 23:59:59", "2023-06-01 00:00:00", "2023-06-01 04:00:00"]
    lines = spark.createDataFrame([(h,) for h in hours], "h string").selectExpr("cast(h as timestamp_ntz) as order_date")
    day = dt.date(2023, 6, 1)
    assert lines.where(features._before(day)).count() == 1
    assert lines.where(features._on_or_after(day)).count() == 2
