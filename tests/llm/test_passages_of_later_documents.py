"""Near-equal passages that the first document with a common run holds only in part."""

import numpy as np
import pytest

from cadence.llm import repeated_passages


def invented(rng, n):
    return ["".join(rng.choice(list("aeiorst"), 6)) for _ in range(n)]


@pytest.mark.parametrize("block", [500, 3])
def test_changed_passage_meets_its_own_document(spark, monkeypatch, block):
    """Invented texts: several hold 40 words of a passage each, and the last two all of it, with one word changed."""
    monkeypatch.setattr(repeated_passages, "BLOCK", block)
    rng, texts, wanted = np.random.default_rng(11), [], []
    for _ in range(10):
        passage = invented(rng, 60)
        changed = [*passage[:30], "changed", *passage[31:]]
        for at in (0, 20, 5, 15, 10):
            texts.append([*invented(rng, 30), *passage[at:at + 40], *invented(rng, 30)])
        texts += [[*invented(rng, 40), *passage, *invented(rng, 20)], [*invented(rng, 10), *changed, *invented(rng, 50)]]
        wanted.append((len(texts) - 1, 10, 70, len(texts) - 2, 40))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert sorted({tuple(r) for r in repeated_passages.repeated_passages(docs).collect()}) == wanted


def test_least_run_of_similar_passages():
    """50 words with one changed in the middle have 20 or more shingles in a row in common, and no case has fewer."""
    assert repeated_passages.least_run(50, 80) == 20
