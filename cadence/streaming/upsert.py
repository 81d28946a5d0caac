"""A current table of order lines merged from load batches.

One row per (order number, line number), chosen by the total order of
:mod:`cadence.operators.order_lines`. A batch is reduced to its own winners, written, and
merged with what is known. The winner is a maximum, so applying the batches one by one, or one
of them twice after a restart, equals processing all rows at once, and the stream needs no
state of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cadence.operators.order_lines import LINE_COLUMNS, current_lines
from cadence.streaming.common import MERGE_EVERY, known_rows, run_updates


def start(lines: DataFrame, out_dir: str, checkpoint: str,
          available_now: bool = True, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    return run_updates(lines.select(LINE_COLUMNS), out_dir, checkpoint, current_lines, available_now,
                       mode="append", merge_every=merge_every)


def current(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """The merged table as of the last committed micro-batch."""
    chosen = T.StructType([schema[c] for c in LINE_COLUMNS])
    return current_lines(known_rows(spark, out_dir, chosen))
