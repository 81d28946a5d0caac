"""Versions of order lines do not depend on the order or the batches in which rows arrive."""

from pyspark.sql import functions as F

from cadence.operators import order_lines as ol
from cadence.sources.warehouse import Warehouse


def rows(df):
    return sorted(map(str, df.collect()))


def test_row_order_changes_nothing(spark, odd_dir):
    fact = Warehouse(spark, odd_dir).sales
    expected = rows(ol.current_lines(fact))
    assert rows(ol.current_lines(fact.orderBy(F.desc("customer_key"), "freight").repartition(7))) == expected
    counted = ol.counted_lines(fact.repartition(3))
    assert rows(counted.select(ol.LINE_COLUMNS)) == expected
    assert counted.agg(F.sum(F.col("versions") + F.col("repeats"))).first()[0] == fact.count()


def test_lines_are_counted_in_one_shuffle(spark, capsys):
    ol.counted_lines(spark.range(5).select(*[F.col("id").alias(c) for c in ol.LINE_COLUMNS])).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
