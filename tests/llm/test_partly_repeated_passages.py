"""Passages that their first document holds only in part."""

import numpy as np

from cadence.llm import repeated_passages


def invented(rng, n):
    return ["".join(rng.choice(list("aeiorst"), 6)) for _ in range(n)]


def test_every_common_run_is_found(spark):
    """Invented texts: part of a passage comes first, by itself or before the whole; compared with all pairs of runs."""
    rng, texts = np.random.default_rng(8), []
    for _ in range(12):
        passage = invented(rng, int(rng.integers(50, 90)))
        at = int(rng.integers(0, len(passage) - 40))
        part = passage[at:at + 40]
        texts.append([*invented(rng, 30), *part, *invented(rng, 30), *(passage if rng.random() < 0.3 else [])])
        texts += [[*invented(rng, int(rng.integers(0, 60))), *passage, *invented(rng, 20)] for _ in range(3)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    covered = {i: set() for i in range(len(texts))}
    for s in repeated_passages.repeated_passages(docs).collect():
        assert s.other_id < s.doc_id
        covered[s.doc_id].update(range(s.first_word, s.end_word))
    seen, expected = set(), {i: set() for i in range(len(texts))}
    for i, words in enumerate(texts):
        runs = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        for k, run in enumerate(runs):
            if run in seen:
                expected[i].update(range(k, k + 50))
        seen.update(runs)
    assert sum(map(len, expected.values())) > 1000
    for i, words in expected.items():
        assert words <= covered[i] and len(covered[i] - words) <= 5


def test_equal_texts_repeat_as_a_whole(spark):
    """Invented text in three copies, one in capitals; a fourth row has the id of the first."""
    text = " ".join(invented(np.random.default_rng(9), 70))
    docs = spark.createDataFrame([(5, text), (2, text.upper()), (7, text), (2, "other words")], "doc_id long, text string")
    found = repeated_passages.repeated_passages(docs).collect()
    assert sorted(map(tuple, found)) == [(5, 0, 70, 2, 0), (7, 0, 70, 2, 0)]
