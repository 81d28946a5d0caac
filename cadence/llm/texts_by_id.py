"""Bring the texts of document pairs together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.sources.warehouse import bounded_broadcast

#: Ids sent to every executor to pick texts; more than this are joined by a shuffle.
MAX_SENT_IDS = 2_000_000


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (a, b, ...) with ``text_a`` and ``text_b`` from ``texts`` (id, text).

    Only the texts of documents that occur in a pair are shuffled. Rows come
    out grouped by ``a``, so that a consumer can keep what it derived from a text
    that many pairs share.
    """
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    texts = texts.join(bounded_broadcast(ids, MAX_SENT_IDS), "id", "left_semi")
    return (pairs.join(texts.toDF("b", "text_b"), "b")
            .join(texts.toDF("a", "text_a"), "a")
            .select(*pairs.columns, "text_a", "text_b"))
