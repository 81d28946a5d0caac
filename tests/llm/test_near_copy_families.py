"""Large families of texts that are almost, but not quite, similar enough to be linked."""

import numpy as np
import pyarrow as pa

from cadence.llm import near_duplicates


def invented(rng, n):
    return ["".join(rng.choice(list("aeiorst"), 6)) for _ in range(n)]


def test_family_below_the_limit_is_not_compared_pair_by_pair(spark, monkeypatch):
    """Invented variants of one text: 90 just below the limit, and one near copy of each of the first five."""
    rng, linked, tried = np.random.default_rng(3), near_duplicates._linked, []
    base = invented(rng, 150)
    texts = [[*base[:at], *invented(rng, 12), *base[at + 12:]] for at in rng.integers(0, 138, 90)]
    texts += [[*words[:70], "changed", *words[71:]] for words in texts[:5]]

    def counted(pairs, *others):
        tried.append(pairs.count())
        return linked(pairs, *others)
    monkeypatch.setattr(near_duplicates, "_linked", counted)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, words=4).collect()}
    sets = [{tuple(t[i:i + 4]) for i in range(len(t) - 3)} for t in texts]
    group = list(range(len(texts)))
    for j in group[:]:
        for i in range(j):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                both = group[i], group[j]
                group = [min(both) if g in both else g for g in group]
    assert found == dict(enumerate(group)) and all(group[90 + i] == group[i] for i in range(5))
    assert sum(tried) < 10 * len(texts)


def test_halved_sets_keep_every_similar_pair(monkeypatch):
    """Sets beyond the size that is compared whole: none of the similar ones is lost, far ones are left out."""
    monkeypatch.setattr(near_duplicates, "SAMPLE", 512)
    rng = np.random.default_rng(5)
    words = invented(rng, 2600)
    near = [*words[:1200], *invented(rng, 200), *words[1400:]]
    far = [*words[:1000], *invented(rng, 1600)]
    texts = pa.array([" ".join(t) for t in (words, near, far, words[:2100])])
    batch = pa.RecordBatch.from_arrays([pa.array(range(4)), texts], ["id", "text"])
    n, samples = next(near_duplicates._samples(4)(iter([batch]))).columns[1:]
    assert max(map(len, samples.to_pylist())) < 8 * 600
    rows = [np.zeros(8), np.repeat([True, False], 4), *(np.tile(x, 2) for x in (
        np.arange(4), np.arange(4), n.to_numpy(), near_duplicates._sample_rows(samples)))]
    pairs = {tuple(sorted(map(int, p))) for p in near_duplicates._joining(rows, 80)}
    assert {(0, 1), (0, 3)} <= pairs and not any(2 in p for p in pairs)
