"""Cohort retention and purchase gaps against brute force over invented lines."""

import datetime as dt
import math

from cadence.operators.cohorts import cohort_retention, purchase_gaps

# Invented order lines: (customer, order day or None). Customer 1 buys twice on
# one day and again later; 2 buys once; 3 has an undated line; 4 skips years.
LINES = [(1, "2023-01-05"), (1, "2023-01-05"), (1, "2023-01-20"), (1, "2023-03-02"),
         (2, "2023-01-31"), (3, None), (3, "2023-02-10"), (3, "2023-02-11"),
         (4, "2022-12-31"), (4, "2025-06-30")]


def _frame(spark):
    rows = [(c, None if d is None else dt.datetime.fromisoformat(d)) for c, d in LINES]
    return spark.createDataFrame(rows, "customer_key long, order_date timestamp_ntz")


def _days():
    out = {}
    for c, d in LINES:
        if d is not None:
            out.setdefault(c, set()).add(dt.date.fromisoformat(d))
    return out


def test_cohort_retention_matches_brute_force(spark):
    months = {c: {(d.year, d.month) for d in ds} for c, ds in _days().items()}
    cohort = {c: min(m) for c, m in months.items()}
    size = {}
    for c in cohort.values():
        size[c] = size.get(c, 0) + 1
    cells = {}
    for c, ms in months.items():
        y0, m0 = cohort[c]
        for y, m in ms:
            key = (dt.date(y0, m0, 1), (y * 12 + m) - (y0 * 12 + m0))
            cells[key] = cells.get(key, 0) + 1
    exp = sorted((k[0], k[1], size[(k[0].year, k[0].month)], n,
                  n / size[(k[0].year, k[0].month)]) for k, n in cells.items())
    got = sorted(tuple(r) for r in cohort_retention(_frame(spark)).collect())
    assert got == exp


def test_purchase_gaps_matches_brute_force(spark):
    counts = {}
    for ds in _days().values():
        ordered = sorted(ds)
        for a, b in zip(ordered, ordered[1:]):
            counts[(b - a).days] = counts.get((b - a).days, 0) + 1
    total, running, exp = sum(counts.values()), 0, []
    for gap in sorted(counts):
        running += counts[gap]
        exp.append((gap, counts[gap], counts[gap] / total, running / total))
    got = sorted(tuple(r) for r in purchase_gaps(_frame(spark)).collect())
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert g[:2] == e[:2] and all(math.isclose(x, y) for x, y in zip(g[2:], e[2:]))
