"""Quality rules with thresholds that follow each language and source.

Fixed cutoffs reject whole languages and sources whose habits differ. Here every metric's upper
limit comes from its own distribution within a language and source: the fence
``q75 + reach * (q75 - q25)``, never below a floor under which no text is odd.
The quartiles are read from sketches of logarithmic bins with 2 % relative error. Such
sketches are plain counts: they merge by addition, in any order, across tasks,
days and corpora, and always give the same result. The limits are then joined to the
documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.text import NOT_BLANK, byte_class, pieces, shingles
from cadence.session import cut_lineage
from cadence.sources.warehouse import bounded_broadcast

SYMBOLS = byte_class(b"#*$%&|<>")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
#: Metrics per word that mark odd texts when high, with the floor of their limit.
METRICS = {"word_length": 12.0, "symbol_rate": 0.1, "dup_line_rate": 0.05, "repeat_rate": 0.35}
#: Fences lie so many interquartile ranges above the third quartile.
REACH = 3.0
ACCURACY = 0.02
_LOG_GAMMA = math.log((1 + ACCURACY) / (1 - ACCURACY))
#: Groups with fewer texts take the limits of all texts.
MIN_GROUP = 30
#: Limits sent to every executor; more are joined by a shuffle.
MAX_SENT_LIMITS = 100_000


def repeated_words(words: np.ndarray, size: int = 3) -> int:
    """Words that lie in a window of ``size`` words found twice or more in the text."""
    if len(words) <= size:
        return 0
    windows = shingles(words, size)
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for k in range(size):
        covered[k:k + len(windows)] |= again
    return int(covered.sum())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch.schema.names.index("_text")
        out = np.zeros((5, batch.num_rows), np.int64)
        for first, last, piece in pieces(batch.column(text)):
            inside = NOT_BLANK[piece.data]
            starts, stops = piece.runs(inside)
            at, own = piece.per_text(starts), out[:, first:last]
            own[0] = np.diff(at)
            own[1] = piece.summed(inside & ((piece.data & 0xC0) != 0x80))
            own[2] = piece.summed(SYMBOLS[piece.data])
            from_line, to_line = piece.runs(piece.data != 10)
            with_word = np.searchsorted(starts, to_line) > np.searchsorted(starts, from_line)
            from_line, to_line = from_line[with_word], to_line[with_word]
            lines, line_at = piece.hashes(from_line, to_line), piece.per_text(from_line)
            words = piece.hashes(starts, stops)
            for i in range(piece.n):
                n = line_at[i + 1] - line_at[i]
                own[3, i] = n - len(np.unique(lines[line_at[i]:line_at[i + 1]])) if n > 1 else 0
                own[4, i] = repeated_words(words[at[i]:at[i + 1]])
        columns = [c for i, c in enumerate(batch.columns) if i != text]
        names = [c for i, c in enumerate(batch.schema.names) if i != text]
        yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, out)], [*names, *COUNTS])


def text_counts(docs: DataFrame, keep: dict[str, str], text_col: str = "text") -> DataFrame:
    """Word, symbol, line and repetition counts of whole texts, beside the columns ``keep``.

    ``keep`` maps result names to columns of ``docs``.
    """
    rows = docs.select(*(F.col(c).alias(name) for name, c in keep.items()),
                       F.col(text_col).alias("_text"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema
                        if f.name != "_text"] + [f"{c} long" for c in COUNTS])
    return rows.mapInArrow(_count, schema)


def _rates() -> dict:
    words = F.greatest("n_words", F.lit(1))
    return {"word_length": F.col("word_chars") / words, "symbol_rate": F.col("n_symbols") / words,
            "dup_line_rate": F.col("n_dup_lines") / words, "repeat_rate": F.col("n_repeat_words") / words}


def sketches(counted: DataFrame) -> DataFrame:
    """Mergeable quantile sketches: texts by ``lang, source, metric`` and logarithmic ``bin``.

    Sketches of several corpora merge by adding ``n``. Zero has a null bin.
    """
    metrics = F.array(*(F.struct(F.lit(name).alias("metric"), rate.cast("double").alias("value"))
                        for name, rate in _rates().items()))
    return (counted.select("lang", "source", F.inline(metrics))
            .withColumn("bin", F.when(F.col("value") > 0, F.ceil(F.log("value") / _LOG_GAMMA)))
            .groupBy("lang", "source", "metric", "bin").agg(F.count(F.lit(1)).alias("n")))


def limits(sketch: DataFrame) -> DataFrame:
    """``lang, source, n`` and a map ``limit`` from metric to its highest ordinary value."""
    group = ["lang", "source", "metric"]
    up_to = Window.partitionBy(*group).orderBy(F.asc_nulls_first("bin"))
    value = F.coalesce(2 * F.exp(F.col("bin") * _LOG_GAMMA) / (1 + math.exp(_LOG_GAMMA)), F.lit(0.0))
    ranked = (sketch.withColumn("below", F.sum("n").over(up_to))
              .withColumn("all", F.sum("n").over(Window.partitionBy(*group)))
              .withColumn("value", value))
    floors = F.create_map(*(F.lit(x) for pair in METRICS.items() for x in pair))
    quartiles = ranked.groupBy(*group).agg(
        F.first("all").alias("n"),
        F.min(F.when(4 * F.col("below") >= F.col("all"), F.col("value"))).alias("q25"),
        F.min(F.when(4 * F.col("below") >= 3 * F.col("all"), F.col("value"))).alias("q75"))
    fence = F.greatest(F.col("q75") + REACH * (F.col("q75") - F.col("q25")), floors[F.col("metric")])
    return quartiles.groupBy("lang", "source").agg(
        F.max("n").alias("n"),
        F.map_from_entries(F.collect_list(F.struct("metric", fence))).alias("limit"))


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Counts and verdict for every row: ``id_col``, counts, ``base_failed``, ``kept``, ``failed``.

    A text fails the base rules with fewer than 50 words or when more than half of them
    lie in repeated three-word windows. Others are kept unless a metric lies above the limit of
    their language and source; ``failed`` names these metrics. Null languages and sources are
    groups of their own, groups of fewer than 30 texts use the limits of the whole corpus,
    and a null text counts as empty. Only texts that pass the base rules shape the limits.
    """
    counted = cut_lineage(text_counts(docs, {"id": id_col, "lang": lang_col, "source": source_col},
                                      text_col))
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    sketch = cut_lineage(sketches(counted.where(~base_failed)))
    overall = (limits(sketch.groupBy(F.lit(None).cast("string").alias("lang"),
                                     F.lit(None).cast("string").alias("source"), "metric", "bin")
                      .agg(F.sum("n").alias("n")))
               .select(F.col("limit").alias("overall")))
    own = cut_lineage(limits(sketch).where(F.col("n") >= MIN_GROUP)
                      .select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "limit"))
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    joined = (counted.join(bounded_broadcast(own, MAX_SENT_LIMITS), same, "left")
              .join(F.broadcast(overall), F.lit(True), "left"))
    limit = F.coalesce("limit", "overall")
    failed = F.filter(F.array(*(F.when(rate > limit[name], F.lit(name))
                                for name, rate in _rates().items())), lambda x: x.isNotNull())
    return (joined.withColumn("failed", failed).withColumn("base_failed", base_failed)
            .select(F.col("id").alias(id_col), *COUNTS, "base_failed",
                    (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"), "failed"))
