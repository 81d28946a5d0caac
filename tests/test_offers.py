"""Offers and rule backtests against plain loops over baskets and owners."""

import datetime as dt
from collections import defaultdict
from fractions import Fraction

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.functions.columns import exact_ratio
from cadence.operators import containment
from cadence.plans import offers, rules


def season(day):
    return ["Winter", "Spring", "Summer", "Autumn"][day.month % 12 // 3]


@pytest.fixture(scope="module")
def lines(small_dir):
    return duckdb.sql(f"""select customer_key, sales_order_number, order_date::date, order_quantity, english_product_name
        from '{small_dir}/fact_internet_sales.parquet' join '{small_dir}/dim_product.parquet' using (product_key)""").fetchall()


def held(quantities):
    return {item for item, q in quantities.items() if q > 0}


def baskets(lines, wanted=lambda day: True):
    found = defaultdict(lambda: defaultdict(int))
    for _, order, day, quantity, item in lines:
        if day and wanted(day):
            found[season(day), order][item] += quantity
    by_season = defaultdict(list)
    for (s, _), quantities in found.items():
        by_season[s].append(held(quantities))
    return by_season


def test_recommendations_equal_all_rules_tried_on_all_customers(spark, small_dir, lines, tmp_path):
    newest = max(day for _, _, day, _, _ in lines if day)
    coming = season(newest + dt.timedelta(days=1))
    those = baskets(lines)[coming]
    count = lambda *items: sum(set(items) <= b for b in those)
    known = []
    for r in rules.seasonal_rules(spark, small_dir).where(F.size("consequents") == 1).where(F.col("season") == coming).collect():
        both, product = count(*r.antecedents, *r.consequents), r.consequents[0]
        known.append((-Fraction(both, count(*r.antecedents) * count(product)), -Fraction(both, count(*r.antecedents)),
                      ", ".join(r.antecedents), r.antecedents, product))
    owned = defaultdict(lambda: defaultdict(int))
    for customer, _, _, quantity, item in lines:
        owned[customer][item] += quantity
    expected = set()
    for customer, quantities in owned.items():
        items, best = held(quantities), {}
        for lift, confidence, _, because, product in sorted(known):
            if product not in items and set(because) <= items:
                best.setdefault(product, (lift, confidence, product, tuple(because)))
        expected |= {(customer, i, b[2], b[3]) for i, b in enumerate(sorted(best.values())[:3], 1)}
    found = offers.customer_recommendations_job(spark, small_dir, str(tmp_path)).collect()
    assert {(r.customer_key, r.rank, r["product"], tuple(r.because)) for r in found} == expected and len(found) == len(expected) > 0


def test_backtest_counts_rules_in_later_baskets(spark, small_dir, lines, tmp_path):
    newest = max(day for _, _, day, _, _ in lines if day)
    later = baskets(lines, lambda day: day > newest - dt.timedelta(days=365))
    found = offers.rule_backtest_job(spark, small_dir, str(tmp_path)).collect()
    assert found
    for r in found:
        those = later[r.season]
        a, c, both = (sum(set(s) <= b for b in those) for s in (r.antecedents, r.consequents, r.antecedents + r.consequents))
        assert r.later_support == pytest.approx(both / len(those))
        assert r.later_confidence == (pytest.approx(both / a) if a else None)
        assert r.later_lift == (pytest.approx(both * len(those) / (a * c)) if a * c else None)
        assert r.holds == (both / len(those) >= 0.02 and a > 0 and both / a >= 0.3)


def test_contained_sets_equal_all_pairs(spark):
    """Invented holders and sets; some sets hold items that nobody has."""
    rng = np.random.default_rng(2)
    draw = lambda n, most: [sorted(set(map(str, rng.integers(0, n, rng.integers(1, most))))) for _ in range(60)]
    holders, sets = draw(9, 9), draw(11, 4)
    seasons = ["Winter", "Summer"]
    a = spark.createDataFrame([(i, seasons[i % 2], h) for i, h in enumerate(holders)], "id int, season string, items array<string>")
    b = spark.createDataFrame([(i, seasons[i // 30], s) for i, s in enumerate(sets)], "set_id int, season string, given array<string>")
    found = containment.contained_sets(a, b, ("season",)).select("id", "set_id").collect()
    assert sorted(map(tuple, found)) == [(i, j) for i, h in enumerate(holders) for j, s in enumerate(sets)
                                         if seasons[i % 2] == seasons[j // 30] and set(s) <= set(h)]
    counts = {(r.season, tuple(r.given)): r["count"] for r in containment.contained_counts(a, b).collect()}
    assert counts == {(seasons[j // 30], tuple(s)): sum(set(s) <= set(h) for h in holders[j // 30::2]) for j, s in enumerate(sets)}


def test_exact_ratio_orders_as_fractions(spark):
    big = 10 ** 8
    pairs = [(1, 3), (2, 6), (big, 3 * big + 1), (big + 1, 3 * big + 4), (7, 2), (0, 5), (big - 1, big), (big - 2, big - 1)]
    table = spark.createDataFrame(pairs, "p long, q long").withColumn("r", exact_ratio(F.col("p"), F.col("q")))
    keys = {(r.p, r.q): tuple(r.r) for r in table.collect()}
    for x in pairs:
        for y in pairs:
            assert (keys[x] < keys[y]) == (Fraction(*x) < Fraction(*y)) and (keys[x] == keys[y]) == (Fraction(*x) == Fraction(*y))
