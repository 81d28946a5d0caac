"""Text operators against brute force on small tables made up here, odd rows included."""

import json
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadence.llm import (bpe, licenses, main_text, near_duplicates, nearest_vectors, quality_classifier,
                         quality_rules, repeated_passages, source_mixing)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, part int"


def invented(seed, n):
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("aeiorst"), 5)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Invented documents: copies, near copies, a shared passage, repeated lines, odd texts."""
    base, passage = invented(1, 200), invented(2, 60)
    near = [*base[:100], "changed", *base[101:]]
    texts = [" ".join(base), " ".join(base).upper(), " ".join(near), " ".join(invented(3, 80) + passage + invented(4, 40)),
             " ".join(passage + invented(5, 90)), "same line here\n" * 30, "", None, "two words", "Two  WORDS", "  \n",
             "Released under the MIT License. See CC BY-NC 4.0", "é " * 60, " ".join(invented(6, 3000))]
    rows = [(i, t, None if i == 4 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def rows_by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def assert_equal_to_all_pairs(docs):
    sets, found = {}, rows_by_id(near_duplicates.near_duplicates(docs, words=4))
    for r in docs.collect():
        words = [w for w in re.split("[ \t\n\v\f\r]+", (r.text or "").lower()) if w]
        sets[r.doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                both = (group[i], group[j])
                group = {k: min(both) if g in both else g for k, g in group.items()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_equal_brute_force(docs):
    assert_equal_to_all_pairs(docs)


def test_near_duplicates_in_branching_nodes(spark, monkeypatch):
    """Invented variants of one text, many just below the limit, with nodes that branch and come in blocks."""
    for name, value in {"MANY_OUTSIDE": 4, "BLOCK": 3, "LEVELS": 1}.items():
        monkeypatch.setattr(near_duplicates, name, value)
    rng, base, texts = np.random.default_rng(8), invented(9, 150), []
    for i in range(60):
        n = int(rng.integers(4, 22))
        at = int(rng.integers(0, 150 - n))
        texts.append(" ".join([*base[:at], *invented(100 + i, n), *base[at + n:]]))
    assert_equal_to_all_pairs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_compared_entries_come_in_whole_cells():
    """Rows of one cell stay together, however the batches cut them."""
    cell = np.repeat([3, 5, 9], [4, 7, 2])
    column = [pa.array(cell), *(pa.array(np.arange(13)) for _ in range(4)), near_duplicates._bytes(np.zeros((13, 64)))]
    whole = pa.RecordBatch.from_arrays(column, list("abcdef"))
    found = [(rows[0][a:b].tolist(), rows[2][a:b].tolist())
             for rows, cuts in near_duplicates._whole_cells(whole.slice(k, 3) for k in range(0, 13, 3))
             for a, b in zip(cuts[:-1], cuts[1:])]
    assert found == [([3] * 4, [*range(4)]), ([5] * 7, [*range(4, 11)]), ([9] * 2, [11, 12])]


def test_repeated_passage_is_found_and_cut(docs):
    spans = repeated_passages.repeated_passages(docs).where("doc_id = 4").collect()
    assert [(s.first_word, s.end_word, s.other_id, s.other_first_word) for s in spans] == [(0, 60, 3, 80)]
    cut = rows_by_id(repeated_passages.without_repeated_passages(docs))
    assert cut[4].text.split() == invented(5, 90) and len(cut) == docs.count()
    assert cut[3].text == rows_by_id(docs)[3].text and cut[7].text is None


def test_repeated_passage_with_added_words(spark):
    """Invented passages: one word added in the middle, one left out, and one added every 45 words."""
    passage, long = invented(20, 90), invented(21, 225)
    spaced = [w for i in range(0, 225, 45) for w in [*long[i:i + 45], f"more{i}"]][:-1]
    pairs = [(passage, [*passage[:45], "more", *passage[45:]]), (passage, passage[:45] + passage[46:]), (long, spaced)]
    for k, (first, second) in enumerate(pairs):
        texts = [(1, " ".join(invented(30 + k, 70) + first)), (2, " ".join(second + invented(40 + k, 70)))]
        spans = repeated_passages.repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")).collect()
        assert [tuple(s) for s in spans] == [(2, 0, len(second), 1, 70)]


def test_compact_windows_cover_every_passage():
    values = np.array([5, 3, 3, 9, 1, 7, 7, 2], np.uint64)
    windows = main = repeated_passages.compact_windows(values, 2)
    for i in range(len(values)):
        for j in range(i + 2, len(values) + 1):
            assert any(left <= i <= c < j <= right and values[c] == values[i:j].min() for left, c, right in main)
    assert len(windows) <= len(values)


def test_quality_counts_and_base_rules(docs):
    found = rows_by_id(quality_rules.apply_quality_rules(docs))
    for r in docs.collect():
        words = re.findall("[^\x20\x09-\x0D]+", r.text or "")
        lines = [x for x in (r.text or "").split("\n") if x.strip(" \t")]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        own = found[r.doc_id]
        assert (own.n_words, own.word_chars, own.n_dup_lines, own.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert own.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_license_phrases_and_suppression(docs):
    own = rows_by_id(licenses.scan_licenses(docs))[11]
    assert [(p.label, p.first_word) for p in own.phrases] == [("mit", 1), ("cc-by-nc", 6)]
    found = licenses.detections("licensed under the gnu lesser general public license version 3 by all")
    assert [f.label for f in found] == ["lgpl-3"]


def test_mix_reaches_targets_and_repeats(docs):
    mix = source_mixing.mix_sources(docs)
    rows = mix.collect()
    assert sorted(rows) == sorted(mix.collect()) and all(r.taken <= 3 * r["size"] for r in rows)
    texts = source_mixing.mixed_texts(docs).agg(F.sum(F.regexp_count("text", F.lit(source_mixing.WORD)))).first()[0]
    assert texts == sum(r.taken for r in rows)


def test_apportion_gives_highest_quotients(spark):
    weights = [53, 24, 23, 1, 0]
    parties = spark.createDataFrame([(i, float(w), 11) for i, w in enumerate(weights)], "party long, w double, seats int")
    quotients = sorted(((w / (2 * k + 1), -i) for i, w in enumerate(weights) for k in range(11)), reverse=True)[:11]
    won = Counter(-i for _, i in quotients)
    assert {r.party: r.quota for r in source_mixing.apportion(parties, "w", "seats").collect()} == {
        i: won[i] for i in range(5)}


def test_bpe_equals_library_and_round_trips(spark, docs, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), bpe.ByteBpe(json.load(open(path, encoding="utf-8")))
    for text in ("a" * 3000, "eaotin" * 400, "x<|endoftext|> y", " \n　 é's'", "一二三" * 300, "", "\x85 \xa0a"):
        ids = np.frombuffer(own.encode(text), "<u4")
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids and own.decode(ids) == text
    monkeypatch.setattr(bpe, "PART_CHARS", 100)
    back = bpe.decode(bpe.encode(docs.union(docs), path), path).collect()
    assert sorted((r.doc_id, r.text) for r in back) == sorted((r.doc_id, r.text or "") for r in docs.collect() * 2)


def test_ordinal_fit_orders_grades():
    rng = np.random.default_rng(0)
    grades = rng.integers(0, 3, 600)
    texts = [np.unique([100 + g, *rng.integers(1000, 3000, 20)]).astype(np.int32) for g in grades]
    model = quality_classifier.fit_ordinal(texts[:500], grades[:500])
    graded = [(np.array(model.score(t)) > model.thresholds).sum() for t in texts[500:]]
    assert np.mean(graded == grades[500:]) > 0.95


def test_ordinal_fit_rejects_rare_grade_by_rare_features():
    """A few hundred invented texts; a tenth has the middle grade and three of twelve rare features."""
    rng = np.random.default_rng(4)
    grades = rng.choice([0, 1, 2], 600, p=[0.15, 0.1, 0.75])
    own = {0: lambda: [100], 1: lambda: rng.choice(np.arange(200, 212), 3, replace=False), 2: lambda: []}
    texts = [np.unique([*own[g](), *rng.integers(1000, 3000, 60)]).astype(np.int32) for g in grades]
    model = quality_classifier.fit_ordinal(texts[:400], grades[:400])
    good = np.array([model.score(t) > model.thresholds[-1] for t in texts[400:]])
    assert good[grades[400:] == 1].mean() < 0.3 and good[grades[400:] == 2].mean() > 0.95


def test_main_text_of_made_up_page():
    page = ('<body><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>Title &amp; more</h1><p>First  line<p>Second'
            '</article><div class="comments"><p>Nice one, thank you</p></div><script>"</p>"</script><footer>c</footer>')
    assert main_text.default_model().main_text(page) == "Title & more\nFirst line\nSecond"


@pytest.mark.parametrize("body", ["<body>", ""])
def test_main_text_of_page_without_end_of_head(body):
    page = ('<html><head><meta charset=utf-8><title>Name</title><noscript><img src=x>Off</noscript><style>p {}</style>'
            f'{body}<article><h1>Title</h1><p>First line<p>Second</article><footer>c</footer>')
    assert main_text.default_model().main_text(page) == "Title\nFirst line\nSecond"


def test_nearest_vectors_rank_ties_and_skip_odd_rows(spark):
    rows = [(i, [float(i % 7), 1.0 + i % 3, -float(i)]) for i in range(40)]
    odd = [(100, None), (120, [0.0, 0.0, 0.0]), (140, [float("nan"), 1.0, 1.0]), (160, [1.0, None, 1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=50).collect()
    for q in (0, 20):
        expected = sorted((-float(np.dot(v, rows[q][1])), i) for i, v in rows if i != q)
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == expected
    assert {r.query_id for r in found} == {0, 20}


@pytest.mark.parametrize("operator", [
    near_duplicates.near_duplicates, repeated_passages.repeated_passages, quality_rules.apply_quality_rules,
    licenses.scan_licenses, source_mixing.mix_sources])
def test_empty_table(docs, operator):
    assert operator(docs.limit(0)).count() == 0
