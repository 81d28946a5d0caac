"""Spelling variants against a comparison of all pairs of invented words."""

import numpy as np

from cadence.llm import spellings


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def by_hand(counts, ratio):
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= ratio * counts[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def found(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_forms_equal_all_pairs(spark):
    """Few letters and syllables give words with many neighbours, repeated letters and ties."""
    rng = np.random.default_rng(3)
    words = {"".join(rng.choice(list("aab"), rng.integers(1, 7))) for _ in range(150)}
    words |= {"".join(rng.choice(["an", "the", "re", "é", "on"], rng.integers(2, 6))) for _ in range(250)}
    counts = {w: int(5 ** rng.integers(0, 7)) for w in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    assert found(spellings.spelling_forms(table)) == by_hand(counts, 5)
    assert found(spellings.spelling_forms(table.where("false"))) == {}


def test_words_of_whole_texts(spark, monkeypatch):
    """Invented texts: null, empty, longer than a part, with capitals that must and must not change."""
    monkeypatch.setattr(spellings, "PART_CHARS", 10)
    rows = [(1, "Éclair éclair ECLAIR x2y", "a"), (2, None, "b"), (3, "", None), (4, "wordword " * 50 + "last", "c"), (5, "éclair", "d")]
    texts = spark.createDataFrame(rows, "doc_id int, text string, n string")
    words = spellings.document_words(texts)
    assert {(r.doc_id, r.word): r.n for r in words.collect()} == {
        (1, "Éclair"): 1, (1, "éclair"): 1, (1, "eclair"): 1, (1, "x"): 1, (1, "y"): 1,
        (4, "wordword"): 50, (4, "last"): 1, (5, "éclair"): 1}
    counted = spellings.word_counts(words, min_chars=6, min_count=2).collect()
    assert {r.word: r.n for r in counted} == {"wordword": 50, "éclair": 2}
