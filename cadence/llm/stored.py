"""Intermediate tables that several later steps read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cadence.session import checkpoint_dir

#: Paths of the tables written within the innermost :func:`dropped_afterwards`.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table below the shared checkpoint folder and return that table.

    Later steps read only the columns they need, small tables come back in few
    partitions with a known size, and a lost executor costs no recomputation.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    written = _written.get()
    if written is not None:
        written.append(path)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def dropped_afterwards(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`stored` writes inside the block when it ends.

    Results that read them must be written out within the block.
    """
    written: list[str] = []
    outer = _written.set(written)
    try:
        yield
    finally:
        _written.reset(outer)
        for name in written:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
