"""Passages that repeat across documents, found through common runs of words.

A text is a sequence of word shingles. Two passages that are similar enough always have a run
of equal words in common, about half as long as the shortest passage (:func:`least_run`). All
runs of a text with the same smallest shingle lie in one *compact window*: the smallest shingle
at ``c``, runs starting in ``[left, c]`` and ending in ``[c, right)``. The windows are the nodes
of the Cartesian tree over the hashed shingles, and only those long enough for such a run
matter. A common run has the same smallest shingle in both texts and reaches far to its left or
to its right, so the words on either side of ``c`` are the *seeds* by which places are grouped.

Places with the same seed are first compared with that of the first document that has it: a
passage in a thousand documents gives a thousand pairs. Only the words around the places are
fetched, and the match is verified and extended on both sides, also across words that only
one has.

That first document may hold just a part of what later ones share. Places that found no
repeat are therefore compared with all earlier places of their seed, by the shingles
around them and in blocks, so that no place misses the document that holds the whole passage.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.stored import stored
from cadence.llm.text import NOT_BLANK, pieces, shingles
from cadence.llm.texts_by_id import MAX_SENT_IDS
from cadence.sources.warehouse import bounded_broadcast

SHINGLE_WORDS = 5
#: Most words on one side of a place that make its seed.
SEED_WORDS = 64
#: Places of one seed that are compared with each other at once.
BLOCK = 500
#: Pairs of places whose words are laid over each other at once.
PAIRS = 20_000
#: Bytes of one word's code in a stored text.
CODE = 4


@lru_cache
def least_run(min_words: int, percent: int) -> int:
    """Shingles in a row that two passages have in common at least, if ``percent`` % of all are common.

    Where one run ends and the next begins, either passage has ``SHINGLE_WORDS - 1`` shingles or more of its own.
    With ``gaps`` such places, that and the length of a passage set the number of common shingles.
    """
    size, own = min_words - SHINGLE_WORDS + 1, SHINGLE_WORDS - 1
    return min(-(-max(-(-2 * own * gaps * percent // (100 - percent)), -(-(size + own * gaps) * percent // 100))
                 // (gaps + 1)) for gaps in range(size))


def compact_windows(values: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """(left, c, right) of the Cartesian tree's nodes that span at least ``shortest`` values."""
    found, todo = [], [(0, len(values))]
    while todo:
        left, right = todo.pop()
        if right - left < shortest:
            continue
        part = values[left:right]
        c = int(part.argmin())
        if c < len(part) >> 8:  # equal smallest values: the middle one keeps the tree flat
            same = np.flatnonzero(part == part[c])
            c = int(same[len(same) // 2])
        c += left
        found.append((left, c, right))
        todo += (left, c), (c + 1, right)
    return found


def _word_hashes(column: pa.Array) -> Iterator[np.ndarray]:
    for _, _, piece in pieces(column):
        starts, stops = piece.runs(NOT_BLANK[piece.data])
        words, at = piece.hashes(starts, stops, fold_case=True), piece.per_text(starts)
        for i in range(piece.n):
            yield words[at[i]:at[i + 1]]


def _code_bytes(words: np.ndarray) -> bytes:
    return words.astype(np.uint32).tobytes()


def _mark(codes: bytes) -> int:
    """Tells the versions of a document apart."""
    return int.from_bytes(hashlib.sha256(codes).digest()[:8], "little", signed=True)


def _codes(shortest: int, digests: bool):
    """Arrow function from (id, text) to the word codes, or their digest and number, of each text that can hold a passage."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, codes = [], []
            for i, words in enumerate(_word_hashes(batch.column(1))):
                if len(words) >= shortest:
                    rows.append(i)
                    codes.append(_code_bytes(words))
            columns = {"id": batch.column(0).take(pa.array(rows, pa.int64()))}
            if digests:
                columns |= {"mark": pa.array(map(_mark, codes), pa.int64()),
                            "text_key": pa.array([hashlib.sha256(c).digest() for c in codes], pa.binary()),
                            "n": pa.array([len(c) // CODE for c in codes], pa.int64())}
            else:
                columns["words"] = pa.array(codes, pa.binary())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
    return run


def _chain_ends(key: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Seeds and places without those inside a stretch that repeats itself.

    Equal seeds of ``size`` words that overlap make such a stretch, and its first and last place stand for all.
    """
    order = np.lexsort((at, key))
    key, at = key[order], at[order]
    linked = (key[1:] == key[:-1]) & (at[1:] - at[:-1] <= size)
    inner = np.concatenate(([False], linked)) & np.concatenate((linked, [False]))
    return key[~inner], at[~inner]


def _seeds(min_words: int, run_size: int):
    """Arrow function from (id, text) to the seeds of each text and their places."""
    half = min(run_size // 2 + 1, SEED_WORDS - SHINGLE_WORDS + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, marks, keys, places, ends = [], [], [], [], [0]
            for i, words in enumerate(_word_hashes(batch.column(1))):
                if len(words) < min_words:
                    continue
                left, c, right = np.array(compact_windows(shingles(words, SHINGLE_WORDS), run_size), np.int64).T
                around = shingles(words, half + SHINGLE_WORDS - 1) & ~np.uint64(1)
                before, after = c[c - left >= half - 1], c[right - c >= half]
                own, at = _chain_ends(np.concatenate((around[before - half + 1], around[after] | np.uint64(1))),
                                      np.concatenate((before, after)), half + SHINGLE_WORDS - 1)
                keys.append(own)
                places.append(at)
                ends.append(ends[-1] + len(at))
                rows.append(i)
                marks.append(_mark(_code_bytes(words)))
            key = np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)
            at = np.concatenate([*places, np.zeros(0, np.int64)]).astype(np.int32)
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(marks, pa.int64()),
                 *(pa.ListArray.from_arrays(ends, pa.array(x)) for x in (key, at))], ["id", "mark", "key", "c"])
    return run


def _reach(a: np.ndarray, b: np.ndarray, cost: float) -> tuple[int, float]:
    """Length and score of the best match from the start of both, word by word."""
    room = min(len(a), len(b))
    if not room:
        return 0, 0.0
    score = np.cumsum(np.where(a[:room] == b[:room], 1.0, -cost))
    best = int(score.argmax())
    return (best + 1, float(score[best])) if score[best] > 0 else (0, 0.0)


def _resumed(a: np.ndarray, b: np.ndarray, score: float, cost: float) -> tuple[float, list[tuple[int, int, int]]]:
    """Best score, and the parts (start in a, start in b, length) in which a match goes on.

    Both texts begin where a match of this score ended. Words that only one of them has shift
    the rest, so the match is taken up at the nearest common shingle that the score can pay for.
    """
    parts: list[tuple[int, int, int]] = []
    best, kept, at_a, at_b = score, 0, 0, 0
    while True:
        size = int(score / cost) + SHINGLE_WORDS
        x, y = a[at_a:at_a + size], b[at_b:at_b + size]
        if min(len(x), len(y)) < SHINGLE_WORDS:
            break
        _, in_x, in_y = np.intersect1d(shingles(x, SHINGLE_WORDS), shingles(y, SHINGLE_WORDS), return_indices=True)
        if not len(in_x):
            break
        skipped = np.maximum(in_x, in_y)
        near = int(skipped.argmin())
        at_a, at_b = at_a + int(in_x[near]), at_b + int(in_y[near])
        length, gain = _reach(a[at_a:], b[at_b:], cost)
        if not length:
            break
        parts.append((at_a, at_b, length))
        score += gain - cost * float(skipped[near])
        at_a, at_b = at_a + length, at_b + length
        if score > best:
            best, kept = score, len(parts)
    return best, parts[:kept]


def _extended(a: np.ndarray, b: np.ndarray, at_a: int, at_b: int, percent: int) -> list[tuple[int, int, int]]:
    """Parts (start in a, start in b, length) of the best match around an anchor, in text order.

    A differing, added or missing word costs as much as the matching words it may stand
    among, so that at least ``percent`` of the words in either direction match. The part
    around the anchor is always there; others follow where words were added or left out.
    """
    cost = percent / (100 - percent)
    right, gain = _reach(a[at_a:], b[at_b:], cost)
    left, more = _reach(a[:at_a][::-1], b[:at_b][::-1], cost)
    score, after = _resumed(a[at_a + right:], b[at_b + right:], gain + more, cost)
    start_a, start_b = at_a - left, at_b - left
    _, before = _resumed(a[:start_a][::-1], b[:start_b][::-1], score, cost)
    return [*((start_a - x - n, start_b - y - n, n) for x, y, n in reversed(before)),
            (start_a, start_b, left + right),
            *((at_a + right + x, at_b + right + y, n) for x, y, n in after)]


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    x, y = np.unique(shingles(a, SHINGLE_WORDS)), np.unique(shingles(b, SHINGLE_WORDS))
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _exact_runs(a: np.ndarray, b: np.ndarray, shortest: int) -> Iterator[tuple[int, int]]:
    """Start and end of the runs of ``shortest`` words or more that two equally long stretches have in common."""
    other = np.concatenate(([-1], np.flatnonzero(a != b), [len(a)]))
    for i in np.flatnonzero(np.diff(other) > shortest):
        yield int(other[i]) + 1, int(other[i + 1])


def _equal_around(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray, reach: int) -> np.ndarray:
    """Per pair of places, which of the ``reach`` words before and after them are equal; none beyond the texts."""
    around = np.arange(-reach, reach)
    x, y = at_a[:, None] + around, at_b[:, None] + around
    inside = (np.minimum(x, y) >= 0) & (x < len(a)) & (y < len(b))
    return inside & (a[np.clip(x, 0, len(a) - 1)] == b[np.clip(y, 0, len(b) - 1)])


def _run_around(equal: np.ndarray, middle: int) -> np.ndarray:
    """Length of the run of equal words around the column ``middle`` in each row."""
    return (np.logical_and.accumulate(equal[:, middle:], axis=1).sum(axis=1)
            + np.logical_and.accumulate(equal[:, :middle][:, ::-1], axis=1).sum(axis=1))


def _spans(a: np.ndarray, b: np.ndarray, anchors: list[tuple[int, int]], min_words: int,
           percent: int) -> Iterator[tuple[int, int, int]]:
    """(start in b, end in b, start in a) of the repeats around the anchors (place in b, place in a).

    The shift of most anchors comes first, as it explains most of the text, and places come scattered.
    An anchor is passed over if too few words around it are equal for a passage, or if all
    words that a passage around it can have are in repeats already.
    """
    at = np.array(anchors)
    reach = least_run(min_words, percent) + SHINGLE_WORDS - 1
    equal = _equal_around(a, b, at[:, 1], at[:, 0], reach)
    anchors = [anchors[i] for i in np.flatnonzero(_run_around(equal, reach) >= reach)]
    often = Counter(at_a - at_b for at_b, at_a in anchors)
    known: dict[int, list[tuple[int, int]]] = {}  # by shift; anchors in the same part end the same way
    covered = np.zeros(len(b), bool)
    for at_b, at_a in sorted(anchors, key=lambda x: (-often[x[1] - x[0]], x[0] * 40503 & 0xFFFF, x)):
        shift = at_a - at_b
        if any(s <= at_b < e for s, e in known.get(shift, ())):
            continue
        if covered[max(0, at_b + SHINGLE_WORDS - min_words):at_b + min_words].all():
            continue
        parts = _extended(a, b, at_a, at_b, percent)
        around = next(p for p in parts if p[0] - p[1] == shift and p[1] <= at_b <= p[1] + p[2])
        for tried in (parts, [around]):
            (start_a, start, _), (last_a, last_b, n) = tried[0], tried[-1]
            stop = last_b + n
            if stop - start >= min_words and _similar(a[start_a:last_a + n], b[start:stop], percent):
                found = [(start, stop, start_a)]
                break
        else:
            tried, (x, y, n) = [around], around
            found = [(y + s, y + e, x + s) for s, e in _exact_runs(a[x:x + n], b[y:y + n], min_words)]
        for x, y, n in tried:
            known.setdefault(x - y, []).append((y, y + n))
        for start, stop, start_a in found:
            covered[start:stop] = True
            yield start, stop, start_a


def _verify(min_words: int, percent: int):
    """Arrow function from (a, b, anchors, first words, stretches) to the repeated spans of b."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, int, int, int]] = []
            for a, b, anchors, from_a, from_b, words_a, words_b in zip(*(c.to_pylist() for c in batch.columns)):
                places = [(x["cb"] - from_b, x["ca"] - from_a) for x in anchors]
                first, second = np.frombuffer(words_a, np.uint32), np.frombuffer(words_b, np.uint32)
                out += ((b, start + from_b, stop + from_b, a, start_a + from_a) for start, stop, start_a in
                        _spans(first.astype(np.uint64), second.astype(np.uint64), places, min_words, percent))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], _SPAN_NAMES)
    return run


_SPAN_NAMES = ["id", "first_word", "end_word", "other_id", "other_first_word"]


def _cut_words(words: str, first: str, end: str) -> Column:
    """Codes of the words ``[first, end)`` of a stored text."""
    return F.expr(f"substring({words}, {CODE} * ({first}) + 1, {CODE} * (({end}) - ({first})))")


def _repeats(anchors: DataFrame, texts: DataFrame, min_words: int, percent: int) -> DataFrame:
    """Verified spans for anchors (a, ca, b, cb); only the words around them are brought together."""
    margin = 2 * min_words
    pairs = anchors.groupBy("a", "b").agg(
        F.collect_set(F.struct("ca", "cb")).alias("anchors"),
        *(F.greatest(F.min(c) - margin, F.lit(0)).alias(f"from_{c[1]}") for c in ("ca", "cb")),
        *((F.max(c) + margin).alias(f"to_{c[1]}") for c in ("ca", "cb")))
    for side in ("b", "a"):
        pairs = (pairs.join(texts.toDF(side, "words"), side)
                 .withColumn(f"words_{side}", _cut_words("words", f"from_{side}", f"to_{side}")).drop("words"))
    return stored(pairs.select("a", "b", "anchors", "from_a", "from_b", "words_a", "words_b").mapInArrow(
        _verify(min_words, percent), ", ".join(f"{name} long" for name in _SPAN_NAMES)))


def _best_reach(equal: np.ndarray, cost: float) -> np.ndarray:
    """:func:`_reach` of many pairs at once, from the first column on."""
    score = np.cumsum(np.where(equal, np.float32(1), np.float32(-cost)), axis=1)
    best = score.argmax(axis=1)
    return np.where(score[np.arange(len(score)), best] > 0, best + 1, 0)


def _goes_on(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether the words of each row of ``x`` have a shingle in common with the same row of ``y``."""
    found, size = np.zeros(len(x), bool), x.shape[1]
    for shift in range(SHINGLE_WORDS - size, size - SHINGLE_WORDS + 1):
        equal = x[:, max(0, shift):size + min(0, shift)] == y[:, max(0, -shift):size - max(0, shift)]
        whole = equal[:, SHINGLE_WORDS - 1:].copy()
        for k in range(SHINGLE_WORDS - 1):
            whole &= equal[:, k:k - SHINGLE_WORDS + 1]
        found |= whole.any(axis=1)
    return found


def _likely(x: np.ndarray, y: np.ndarray, min_words: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose words match over a whole passage around the middle, and rows where it takes added or left out words."""
    middle, cost = x.shape[1] // 2, percent / (100 - percent)
    equal = x == y
    right, left = _best_reach(equal[:, middle:], cost), _best_reach(equal[:, :middle][:, ::-1], cost)
    total = np.zeros((len(x), x.shape[1] - SHINGLE_WORDS + 2), np.int32)
    np.cumsum(np.logical_and.reduce([equal[:, k:x.shape[1] - SHINGLE_WORDS + 1 + k] for k in range(SHINGLE_WORDS)]),
              axis=1, out=total[:, 1:])
    rows, n = np.arange(len(x)), left + right
    common = total[rows, np.maximum(middle + right - SHINGLE_WORDS + 1, 0)] - total[rows, middle - left]
    similar = (n >= min_words) & (100 * common >= percent * (2 * (n - SHINGLE_WORDS + 1) - common))
    rest = np.flatnonzero(~similar)
    beyond = np.arange(int(x.shape[1] / 2 / cost) + SHINGLE_WORDS)
    after = np.minimum((middle + right[rest])[:, None] + beyond, x.shape[1] - 1)
    before = np.maximum((middle - left[rest])[:, None] - 1 - beyond, 0)
    bridged = np.zeros(len(x), bool)
    for at in (after, before):
        bridged[rest] |= _goes_on(x[rest[:, None], at], y[rest[:, None], at])
    return similar, bridged


def _held_before(cell: np.ndarray, ids: np.ndarray, asked: np.ndarray, words: np.ndarray, min_words: int,
                 percent: int) -> Iterator[tuple[int, int]]:
    """(place, earlier place of the same cell with a whole passage in common) for the places asked for.

    Places are sorted by cell and id; ``words`` holds the words around each, the place in the middle.
    """
    reach = least_run(min_words, percent) + SHINGLE_WORDS - 1
    middle = words.shape[1] // 2
    near = np.ascontiguousarray(words[:, middle - reach:middle + reach])
    new_cell = np.concatenate(([True], cell[1:] != cell[:-1]))
    new_id = new_cell | np.concatenate(([True], ids[1:] != ids[:-1]))
    order = np.arange(len(cell))
    first, own = np.maximum.accumulate(order * new_cell), np.maximum.accumulate(order * new_id)
    later = np.flatnonzero(asked & (own > first))
    todo = np.cumsum(own[later] - first[later])
    for part in np.split(later, np.flatnonzero(np.diff(todo // PAIRS)) + 1):
        n = own[part] - first[part]
        i = np.repeat(part, n)
        j = np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n) + first[i]
        runs = _run_around(near[i] == near[j], reach)
        able = np.flatnonzero(runs >= reach)
        able = able[np.lexsort((-runs[able], i[able]))]
        i, j = i[able], j[able]
        if not len(i):
            continue
        similar, bridged = _likely(words[i], words[j], min_words, percent)
        done = set()
        for k in (*np.flatnonzero(similar), *np.flatnonzero(bridged)):
            if i[k] not in done and (similar[k] or any(True for _ in _spans(
                    words[j[k]], words[i[k]], [(middle, middle)], min_words, percent))):
                done.add(i[k])
                yield int(i[k]), int(j[k])


def _compare(min_words: int, percent: int):
    """Arrow function from the places of cells to anchors (a, ca, b, cb)."""
    around = np.arange(-2 * min_words, 2 * min_words)

    def compared(places: pa.StructArray, cell: np.ndarray) -> pa.RecordBatch:
        ids, c, start, asked = (places.field(x).to_numpy(zero_copy_only=False) for x in ("id", "c", "start", "asked"))
        order = np.lexsort((c, ids, cell))
        near = places.field("near")
        ends = np.cumsum([0, *(len(x.as_buffer()) // CODE for x in near)])
        codes = np.frombuffer(b"".join(x.as_buffer() for x in near), np.uint32)
        at = (ends[:-1] + c - start)[:, None] + around
        inside = (at >= ends[:-1, None]) & (at < ends[1:, None])
        # Beyond a text stand words that no other text has.
        words = np.where(inside, codes[np.clip(at, 0, len(codes) - 1)].astype(np.uint64),
                         (np.arange(at.size, dtype=np.uint64) + np.uint64(1 << 32)).reshape(at.shape))[order]
        ids, c = ids[order], c[order]
        pairs = np.array([*_held_before(cell[order], ids, asked[order], words, min_words, percent)], np.int64).reshape(-1, 2)
        b, a = pairs.T
        return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (ids[a], c[a], ids[b], c[b])],
                                          ["a", "ca", "b", "cb"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column(0)
            sizes = cells.value_lengths().to_numpy()
            for part in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(np.cumsum(sizes) // (4 * BLOCK))) + 1):
                if len(part):
                    yield compared(cells.slice(part[0], len(part)).flatten(), np.repeat(part, sizes[part]))
    return run


def _later_anchors(members: DataFrame, found: DataFrame, texts: DataFrame, min_words: int, percent: int) -> DataFrame:
    """Anchors for places that found no repeat at the first place of their seed, but have other earlier ones.

    Places with equal words around them are compared once. A seed with many different surroundings is cut into
    blocks, and each block meets all earlier ones, so a task never holds more than two.
    """
    spans = found.groupBy("id").agg(F.collect_list(F.struct("first_word", "end_word")).alias("spans"))
    covered = F.expr(f"exists(spans, s -> s.first_word <= c and c + {SHINGLE_WORDS} <= s.end_word)")
    places = (members.join(spans, "id", "left")
              .withColumn("open", ~F.coalesce(covered, F.lit(False))).drop("spans"))
    places = places.join(places.where("open and id != a and place > 2").select("key").distinct(), "key", "left_semi")
    margin = 2 * min_words
    around = (places.join(texts, "id").withColumn("start", F.greatest(F.col("c") - margin, F.lit(0)))
              .withColumn("near", _cut_words("words", "start", f"c + {margin}"))
              .select("key", "id", "c", "open", "start", "near", F.xxhash64("near", F.col("c") - F.col("start")).alias("same")))
    alike = Window.partitionBy("key", "same").orderBy("id", "c")
    around = stored(around.withColumn("a", F.first("id").over(alike)).withColumn("ca", F.first("c").over(alike)))
    copies = around.where("open and id != a").select("a", "ca", F.col("id").alias("b"), F.col("c").alias("cb"))
    order = Window.partitionBy("key").orderBy("id", "c")
    blocks = (around.where("id = a and c = ca").select("key", "id", "c", "open", "start", "near")
              .withColumn("block", F.floor((F.row_number().over(order) - 1) / BLOCK)))
    last = blocks.groupBy("key").agg(F.max("block").alias("last"))
    cells = (blocks.join(last, "key")
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
             .groupBy("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
             .agg(F.collect_list(F.struct("id", "c", "start", "near", (F.col("open") & (F.col("block") >= F.col("other"))).alias("asked")))
                  .alias("places")))
    compared = cells.where("size(places) > 1").select("places").mapInArrow(
        _compare(min_words, percent), "a long, ca long, b long, cb long")
    return copies.union(compared)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = 50, percent: int = 80) -> DataFrame:
    """Spans of ``min_words`` words or more that an earlier document holds as well.

    Returns ``id_col, first_word, end_word, other_id, other_first_word``: words
    ``[first_word, end_word)`` of the document, counted from 0 and split at ASCII
    white space, match those of the document ``other_id`` from ``other_first_word``
    on. ``other_id`` is always the smaller id, so a passage's first document is
    never listed for it. Passages match without regard to the case of A-Z, if at
    least ``percent`` % of their five-word shingles are common. Spans of one document
    may overlap. Null, empty and short texts and rows without an id have no spans; rows that
    share an id are versions of one document and not compared with each other.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).alias("text")).where("id is not null")
    equal = stored(texts.mapInArrow(_codes(min_words, True), "id long, mark long, text_key binary, n long"))
    start = F.lit(0).cast("long")
    copies = stored(equal.join(equal.groupBy("text_key").agg(F.min("id").alias("entry")), "text_key")
                    .where("id != entry").select("id", "mark", "n", "entry"))
    seeds = (texts.mapInArrow(_seeds(min_words, least_run(min_words, percent)),
                              "id long, mark long, key array<long>, c array<int>")
             .join(bounded_broadcast(copies.select("id", "mark"), MAX_SENT_IDS), ["id", "mark"], "left_anti")
             .select("id", F.inline(F.arrays_zip("key", "c"))))
    order = Window.partitionBy("key").orderBy("id", "c")
    members = stored(seeds.withColumn("a", F.first("id").over(order)).withColumn("ca", F.first("c").over(order))
                     .withColumn("place", F.row_number().over(order))
                     .withColumn("last", F.max("id").over(Window.partitionBy("key")))
                     .where("a < last").drop("last"))
    codes = stored(texts.join(bounded_broadcast(members.select("id").distinct(), MAX_SENT_IDS), "id", "left_semi")
                   .mapInArrow(_codes(min_words, False), "id long, words binary"))
    anchors = members.where("id != a").select("a", "ca", F.col("id").alias("b"), F.col("c").alias("cb"))
    found = _repeats(anchors, codes, min_words, percent)
    rest = _repeats(_later_anchors(members, found, codes, min_words, percent), codes, min_words, percent)
    whole = copies.select("id", start, "n", "entry", start)
    return found.union(rest).union(whole).distinct().withColumnRenamed("id", id_col)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, spans) to the text without the words of the spans; other columns pass through."""
    for batch in batches:
        texts = []
        names = batch.schema.names
        column, spans = batch.column(names.index("text")), batch.column(names.index("_spans")).to_pylist()
        for first, last, piece in pieces(column):
            starts, stops = piece.runs(NOT_BLANK[piece.data])
            at = piece.per_text(starts)
            for i in range(piece.n):
                begin, own = piece.ends[i], spans[first + i] or []
                kept = []
                for span in sorted(own, key=lambda s: s["first_word"]):
                    stop = starts[at[i] + span["first_word"]]
                    kept.append(piece.data[begin:max(begin, stop)].tobytes())
                    begin = max(begin, stops[at[i] + span["end_word"] - 1])
                kept.append(piece.data[begin:piece.ends[i + 1]].tobytes())
                texts.append(b"".join(kept).decode())
        columns = [pa.array(texts, pa.string()) if n == "text" else batch.column(k)
                   for k, n in enumerate(names) if n != "_spans"]
        yield pa.RecordBatch.from_arrays(columns, [n for n in names if n != "_spans"])


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with every repeated passage left only in its first document.

    All rows and columns stay; only the column ``text`` of documents with a
    repeated passage changes. Ids are unique here, or one text is cut by another's spans.
    """
    spans = (repeated_passages(docs, id_col).groupBy(id_col)
             .agg(F.collect_list(F.struct("first_word", "end_word")).alias("_spans")))
    joined = docs.join(spans, id_col, "left").select(*docs.columns, "_spans")
    cut = joined.where("_spans is not null").mapInArrow(_cut, docs.schema)
    return joined.where("_spans is null").drop("_spans").union(cut)
