"""Graded text quality by ordinal regression over hashed text.

Ratings are ordered grades. One weight per hashed feature gives a text a score ``s``, and
ordered thresholds cut the scores into grades: ``P(grade >= k) = sigmoid(s - t_k)``.
All grades share the weights, so rare grades learn from the others. Every feature has a weight;
the less its frequency differs between grades, the more the penalty shrinks it. Selection uses
the expected grade or the probability of reaching a grade.

Features are the distinct words and word stems of the whole text, its runs of signs, and its shares of
repeated words and of capitals in steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.quality_rules import repeated_words
from cadence.llm.text import NOT_BLANK, byte_class, pieces

BITS = 18
#: Words also count by their first bytes, which inflected and compound forms share.
STEM_BYTES = 4
#: Labelled texts that a fit uses at most, chosen by the hash of their ids.
MAX_TRAINING_TEXTS = 12_000
#: The penalty counts as this share of one text, so it fades as labelled texts are added.
STEPS, RATE, PENALTY = 300, 0.1, 0.1
CAPITALS = byte_class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTER = CAPITALS | byte_class(b"abcdefghijklmnopqrstuvwxyz0123456789" + bytes(range(128, 256)))


def features(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct hashed features of each text, sorted; an empty text has only its steps."""
    for _, _, piece in pieces(column):
        letter, inside = LETTER[piece.data], NOT_BLANK[piece.data]
        starts, stops = piece.runs(letter)
        words, at = piece.hashes(starts, stops, fold_case=True), piece.per_text(starts)
        stems = piece.hashes(starts, np.minimum(starts + STEM_BYTES, stops), fold_case=True)
        begin, end = piece.runs(inside & ~letter)
        signs, signs_at = piece.hashes(begin, end), piece.per_text(begin)
        capitals, size = piece.summed(CAPITALS[piece.data]), piece.summed(letter)
        for i in range(piece.n):
            own = words[at[i]:at[i + 1]]
            repeated = 10 * repeated_words(own) // max(1, len(own))
            steps = np.array([repeated, 16 + 10 * capitals[i] // max(1, size[i]),
                              32 + min(15, len(own).bit_length())], np.uint64)
            hashed = np.concatenate([own, stems[at[i]:at[i + 1]],
                                     signs[signs_at[i]:signs_at[i + 1]]])
            yield np.unique(np.concatenate(
                [steps, hashed % np.uint64((1 << BITS) - 64) + np.uint64(64)])).astype(np.int32)


@dataclass(frozen=True)
class OrdinalModel:
    """``weights`` by feature and ascending ``thresholds``, one for each grade above the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum())


def fit_ordinal(texts: list[np.ndarray], grades: np.ndarray) -> OrdinalModel:
    """Fit weights and thresholds by full-batch gradient steps; the same input gives the same model.

    Every text has at least one feature.
    """
    n, levels = len(texts), int(grades.max()) if len(grades) else 0
    weights = np.zeros(1 << BITS)
    if levels == 0:
        return OrdinalModel(weights.astype(np.float32), np.zeros(0))
    flat, ends = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    usable, columns = np.unique(flat, return_inverse=True)
    row = np.repeat(np.arange(n), np.diff(ends))
    scale = _scales(columns, grades[row], grades)
    row = row[np.argsort(columns, kind="stable")]
    begins = np.cumsum(np.bincount(columns)) - np.bincount(columns)
    share = np.array([(grades >= k).mean() for k in range(1, levels + 1)]).clip(1e-6, 1 - 1e-6)
    params = np.concatenate([np.zeros(len(usable)), -np.log(share / (1 - share))])
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, STEPS + 1):
        score = np.add.reduceat((scale * params[:len(usable)])[columns], ends[:-1])
        edges = np.concatenate([[-np.inf], np.sort(params[len(usable):]), [np.inf]])
        above = 1 / (1 + np.exp(-np.clip(score[:, None] - edges, -40, 40)))
        low = np.take_along_axis(above, grades[:, None], 1)[:, 0]
        high = np.take_along_axis(above, grades[:, None] + 1, 1)[:, 0]
        likely = np.maximum(low - high, 1e-12)
        by_low, by_high = low * (1 - low) / likely, high * (1 - high) / likely
        slope = np.zeros_like(params)
        slope[:len(usable)] = (scale * np.add.reduceat((by_high - by_low)[row], begins)
                               + PENALTY * params[:len(usable)]) / n
        for k in range(1, levels + 1):
            slope[len(usable) + k - 1] = (by_low[grades == k].sum() - by_high[grades == k - 1].sum()) / n
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        rate = RATE * (1 - step / (STEPS + 1))
        params -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    weights[usable] = scale * params[:len(usable)]
    return OrdinalModel(weights.astype(np.float32), np.sort(params[len(usable):]))


def _scales(columns: np.ndarray, grade: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """Step width of each feature's weight, from how far its texts' grades are from chance.

    Each grade is told from all better ones. The distance counts in standard errors and relative to the
    most telling feature of that grade, so that rare words of a rare grade count in small tables too.
    """
    strength = np.zeros(int(columns.max()) + 1)
    for k in range(1, int(grades.max()) + 1):
        share = (grades >= k).sum() / max(1, (grades >= k - 1).sum())
        seen = np.bincount(columns[grade >= k - 1], minlength=len(strength))
        reached = np.bincount(columns[grade >= k], minlength=len(strength))
        distance = np.abs(reached - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
        strength = np.maximum(strength, distance / max(distance.max(), 1e-12))
    return 2 * strength ** 2


def train(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          grade_col: str = "grade", max_texts: int = MAX_TRAINING_TEXTS) -> OrdinalModel:
    """Fit on up to ``max_texts`` rated documents, chosen by the hash of their ids.

    ``ratings`` holds ids and integer grades from 0 up; null grades and ids without a
    document take no part. Without ratings every text gets grade 0.
    """
    chosen = (ratings.select(F.col(id_col).alias("id"), F.col(grade_col).cast("int").alias("grade"))
              .where("id is not null and grade >= 0").groupBy("id").agg(F.min("grade").alias("grade"))
              .orderBy(F.xxhash64("id"), "id").limit(max_texts))
    rated = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "id").select("id", "grade", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([f.tobytes() for f in features(batch.column(2))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(1), found], ["grade", "found"])
    rows = rated.mapInArrow(run, "grade int, found binary").toArrow().to_pydict()
    order = sorted(zip(rows["found"], rows["grade"]))
    return fit_ordinal([np.frombuffer(f, np.int32) for f, _ in order],
                       np.array([g for _, g in order], np.int64))


def classify(docs: DataFrame, model: OrdinalModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``_tails``: the probability of reaching each grade from 1 up.

    All rows and columns stay. Null and empty texts are judged by their lack of words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for batch in batches:
            scores = np.array([own.score(f) for f in features(batch.column(names.index(text_col)))])
            tails = 1 / (1 + np.exp(-np.clip(scores.reshape(-1, 1) - own.thresholds, -40, 40)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(tails), pa.list_(pa.float64()))], [*names, "_tails"])
    schema = docs.withColumn("_tails", F.array(F.lit(0.0))).schema
    return docs.mapInArrow(run, schema)


def expected_grade(tails: str = "_tails") -> Column:
    """Mean grade under the model: the sum of the tail probabilities."""
    return F.aggregate(tails, F.lit(0.0), lambda total, p: total + p)


def text_grades(labels: DataFrame) -> DataFrame:
    """Ratings from quality and toxicity labels: 0 poor text, 1 well written but toxic, 2 good."""
    return labels.where("quality is not null").select("doc_id", F.when(F.col("quality") == 0, 0)
                                                      .when(F.col("toxic") == 1, 1).otherwise(2).alias("grade"))
