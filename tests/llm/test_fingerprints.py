"""Winnowed fingerprints against windows read one by one."""

import numpy as np
from pyspark.sql import functions as F

from cadence.llm import fingerprints


def kept_by_hand(text, gram, window):
    gram = min(gram, len(text))
    hashes = [fingerprints.winnow(text[i:i + gram], gram, 1)[0][0] for i in range(len(text) - gram + 1)]
    window = min(window, len(hashes))
    places = sorted({max(range(i, i + window), key=lambda j: (-hashes[j], j)) for i in range(len(hashes) - window + 1)})
    return [(int(hashes[i]), i) for i in places]


def test_keeps_the_rightmost_minimum_of_every_window(monkeypatch):
    monkeypatch.setattr(fingerprints, "SLICE", 50)  # long texts are read in overlapping slices
    rng = np.random.default_rng(0)
    for letters in ("ab", "abcdefghijklmnoprstuäß€😀"):
        for n in (1, 5, 12, 13, 28, 77, 300):
            text = "".join(rng.choice(list(letters), n))
            for gram, window in ((12, 16), (5, 4), (7, 1)):
                hashes, places = fingerprints.winnow(text, gram, window)
                assert list(zip(hashes.tolist(), places.tolist())) == kept_by_hand(text, gram, window)


def test_shared_passage_of_guaranteed_length_is_found():
    rng = np.random.default_rng(1)
    letters = list("abcdefghijklmnopqrstuvwxyz ")
    for _ in range(50):
        shared = "".join(rng.choice(letters, 27))  # gram + window - 1
        one, two = ("".join(rng.choice(letters, rng.integers(0, 90))) + shared + "".join(rng.choice(letters, 40))
                    for _ in range(2))
        assert set(fingerprints.winnow(one, 12, 16)[0]) & set(fingerprints.winnow(two, 12, 16)[0])


def test_column_handles_odd_texts_and_names(spark):
    """Invented texts: null, empty, short, repeated and very long ones, beside columns of clashing names."""
    long = "one two three four " * 60_000
    rows = [(1, None, "a"), (2, "", "a"), (3, "ab", "a"), (4, "ab", None), (5, long, "a"), (6, long + "and then another end altogether", "a")]
    texts = spark.createDataFrame(rows, "id int, text string, hash string")
    found = texts.withColumn("place", fingerprints.fingerprinter()("text"))
    assert found.columns == ["id", "text", "hash", "place"]
    by_id = {r.id: r.place for r in found.collect()}
    assert by_id[1] == by_id[2] == [] and by_id[3] == by_id[4] and len(by_id[3]) == 1
    assert by_id[5][-1].place > len(long) - 40
    pairs = found.alias("a").join(found.alias("b"), F.expr("a.id < b.id")).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b"), fingerprints.likeness(F.col("a.place"), F.col("b.place")).alias("s"))
    alike = {(r.a, r.b): r.s for r in pairs.collect()}
    assert alike[1, 2] == alike[3, 4] == 1 and alike[1, 3] == alike[3, 5] == 0 and 0 < alike[5, 6] < 1
    assert found.where("false").count() == 0
