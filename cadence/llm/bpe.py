"""Byte-level BPE encoding and decoding of whole corpora.

White space separates almost all text into short stretches that recur, so each is
encoded once per worker and then looked up. Text without a place to split,
such as base64 blocks or endless lines of one script, is encoded as a tree: both halves
apart, then a window of tokens around the join is encoded anew and grown
until its first and last tokens are those that the halves had there. Every
two neighbouring tokens then stand as BPE leaves them, which makes the whole
sequence the one that encoding in one go gives.

The halves of very long texts are encoded by different tasks and joined
in the same way afterwards.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE cuts a text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters with the Unicode property White_Space.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space and what follows up to the next white space; pieces never cross these cuts.
STRETCH = regex.compile(f"[{_BLANK}]*[^{_BLANK}]+|[{_BLANK}]+")
_KINDS = regex.compile(rf"([{_BLANK}])|(\p{{L}})|(\p{{N}})|(.)", regex.S)

LEAF_BYTES = 256
SHORT_BYTES = 40
#: Texts of more code points are encoded in parts by several tasks.
PART_CHARS = 65_536
#: Bound on the stretches, and on the pieces of stretches, that a worker remembers. With at most
#: ``CACHED_CHARS`` characters each they take about 50 MB, whatever the texts hold.
CACHED_STRETCHES = 100_000
CACHED_CHARS = 64


def byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    names = {chr(b): b for b in shown}
    hidden = [b for b in range(256) if b not in set(shown)]
    return names | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """A byte-level BPE vocabulary, read from the JSON file of a trained tokenizer."""

    def __init__(self, spec: dict):
        names, vocab = byte_names(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.table = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.table[i] = bytes(names[c] for c in token) if token not in self.special else b""
        for token, i in self.special.items():
            self.table[i] = token.encode()
        self.of_byte = [0] * 256
        for c, b in names.items():
            self.of_byte[b] = vocab[c]
        self.ranks, self.by_rank = {}, []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[vocab[left], vocab[right]] = rank
            self.by_rank.append(vocab[left + right])
        self.around_special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None
        self.known = _Stretches(self)

    def merged(self, data: bytes) -> list[int]:
        """Merge the best-ranked pair, leftmost first, until none is left."""
        ids, ranks = [self.of_byte[b] for b in data], self.ranks
        if len(ids) <= SHORT_BYTES:
            return self._merged_short(ids)
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(rank, i, *pair) for i, pair in enumerate(zip(ids, ids[1:]))
                 if (rank := ranks.get(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i, left, right = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue
            ids[i], ids[j] = self.by_rank[rank], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
                self._queue(queue, i, ids[i], ids[after[i]])
            if before[i] >= 0:
                self._queue(queue, before[i], ids[before[i]], ids[i])
        return [x for x in ids if x >= 0]

    def _queue(self, queue: list, i: int, left: int, right: int) -> None:
        rank = self.ranks.get((left, right))
        if rank is not None:
            heapq.heappush(queue, (rank, i, left, right))

    def _merged_short(self, ids: list[int]) -> list[int]:
        """As :meth:`merged`; for a word, a list of ranks is quicker than a queue."""
        rank, ids_by_rank, none = self.ranks.get, self.by_rank, len(self.by_rank)
        found = [rank(pair, none) for pair in zip(ids, ids[1:])]
        while found:
            best = min(found)
            if best == none:
                break
            i = found.index(best)
            new = ids_by_rank[best]
            ids[i:i + 2] = [new]
            del found[i]
            if i:
                found[i - 1] = rank((ids[i - 1], new), none)
            if i < len(found):
                found[i] = rank((new, ids[i + 1]), none)
        return ids

    def joined(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two encoded halves of one unsplit stretch."""
        width = 4
        while left and right:
            own = left[-width:] + right[:width]
            new = self.merged(b"".join(map(self.table.__getitem__, own)))
            if ((width >= len(left) or new[0] == own[0])
                    and (width >= len(right) or new[-1] == own[-1])):
                return left[:-width] + new + right[width:]
            width *= 2
        return left + right

    def unsplit(self, data: bytes) -> list[int]:
        """Tokens of a stretch that the split pattern leaves whole, as a tree of halves."""
        if len(data) <= LEAF_BYTES:
            return self.merged(data)
        half = len(data) // 2
        return self.joined(self.unsplit(data[:half]), self.unsplit(data[half:]))

    def plain(self, text: str) -> bytes:
        """Ids of text without special tokens, as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.known.__getitem__, STRETCH.findall(text)))

    def encode(self, text: str) -> bytes:
        """Ids of a text; the strings of special tokens become their ids."""
        if self.around_special is None or not self.around_special.search(text):
            return self.plain(text)
        return b"".join(
            self.special[part].to_bytes(4, "little") if k % 2 else self.plain(part)
            for k, part in enumerate(self.around_special.split(text)))

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.table.__getitem__, ids.tolist())).decode(errors="replace")


class _Stretches(dict):
    """Encoded stretches by text; starts anew when it has grown to its bound."""

    def __init__(self, bpe: ByteBpe):
        super().__init__()
        self.bpe, self.pieces = bpe, {}

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= CACHED_STRETCHES:
            self.clear()
        if len(self.pieces) >= CACHED_STRETCHES:
            self.pieces.clear()
        out = []
        for piece in SPLIT.findall(stretch):
            ids = self.pieces.get(piece)
            if ids is None:
                tokens = self.bpe.unsplit(piece.encode())
                ids = pack(f"<{len(tokens)}I", *tokens)
                if len(piece) <= CACHED_CHARS:
                    self.pieces[piece] = ids
            out.append(ids)
        found = b"".join(out)
        if len(stretch) <= CACHED_CHARS:
            self[stretch] = found
        return found


@lru_cache(maxsize=2)
def _loaded(name: str) -> ByteBpe:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return ByteBpe(json.load(file))


def _shipped(docs: DataFrame, tokenizer: str) -> str:
    """Send the tokenizer's file to all executors; its name there."""
    docs.sparkSession.sparkContext.addFile(tokenizer)
    return tokenizer.rstrip("/").rpartition("/")[2]


def _kind(text: str, i: int) -> int:
    return _KINDS.match(text, i).lastindex


def parts(text: str, special: list[str], size: int = PART_CHARS) -> list[tuple[str, bool]]:
    """A long text in parts of about ``size``; true where a part goes on within one stretch.

    A part ends before white space where there is any in its second half, else where
    letters, digits and signs meet, else anywhere in a run of one kind.
    """
    out, begin, inside = [], 0, False
    while len(text) - begin > size:
        end, low = begin + size, begin + size // 2
        cut = next((i for i in range(end, low, -1)
                    if _kind(text, i) == 1 and _kind(text, i - 1) != 1), 0)
        goes_on = False
        if not cut:
            cut = next((i for i in range(end, low, -1)
                        if _kind(text, i - 1) in (2, 3) and _kind(text, i) != _kind(text, i - 1)), 0)
        if not cut:
            cut = next((i for i in range(end, low, -1)
                        if len({_kind(text, k) for k in range(i - 1, min(i + 2, len(text)))}) == 1
                        and text[i] != "'"), 0)
            goes_on = bool(cut)
        if not cut or any(s in text[max(0, cut - len(s) + 1):cut + len(s) - 1] for s in special):
            cut = _past(text, cut or end, special)
            if not cut:
                break
            goes_on = False
        out.append((text[begin:cut], inside))
        begin, inside = cut, goes_on
    return [*out, (text[begin:], inside)]


def _past(text: str, i: int, special: list[str]) -> int:
    """The next place after i, clear of special tokens, where white space follows something else."""
    for k in range(i + 1, len(text)):
        if _kind(text, k) == 1 and _kind(text, k - 1) != 1 and not any(
                s in text[max(0, k - len(s) + 1):k + len(s) - 1] for s in special):
            return k
    return 0


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, ids`` for every row: the text's token ids, none dropped or cut.

    ``ids`` is binary, one little-endian unsigned 32-bit integer per token, as
    training shards store them. ``tokenizer`` is the path of a byte-level BPE tokenizer's
    JSON file. Special tokens found in a text get their own ids and none is
    added. A null text is empty and has no tokens. Repeated rows stay repeated,
    and other columns are left out.
    """
    name = _shipped(docs, tokenizer)
    kind = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [_loaded(name).encode(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())],
                                             ["id", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = list(_loaded(name).special)
        for batch in batches:
            for row in range(batch.num_rows):
                own = parts(batch.column(1)[row].as_py(), special)
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch.column(0)[row].as_py()] * len(own), batch.schema.field(0).type),
                    pa.array([batch.column(2)[row].as_py()] * len(own), pa.int64()),
                    pa.array([batch.column(3)[row].as_py()] * len(own), pa.int64()),
                    pa.array(range(len(own)), pa.int32()), pa.array([x[1] for x in own]),
                    pa.array([x[0] for x in own])], ["id", "key", "copies", "part", "inside", "text"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [_loaded(name).encode(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(ids, pa.binary())],
                                             ["id", "key", "copies", "part", "inside", "ids"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for own in batch.column(1).to_pylist():
                done: list[list[int]] = []
                for part in own:
                    ids = np.frombuffer(part["ids"], "<u4").tolist()
                    if part["inside"]:
                        ids = _rejoined(_loaded(name), done, ids)
                    done.append(ids)
                out.append(b"".join(np.array(x, "<u4").tobytes() for x in done))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())],
                                             ["id", "ids"])

    flat = f"id {kind.simpleString()}, ids binary"
    in_parts = f"id {kind.simpleString()}, key long, copies long, part int, inside boolean"
    size = F.length("text")
    long = (rows.where(size > PART_CHARS).groupBy("id", "text").agg(F.count(F.lit(1)).alias("copies"))
            .select("id", "text", F.xxhash64("text").alias("key"), "copies")
            .mapInArrow(cut, in_parts + ", text string").repartition("key", "part")
            .mapInArrow(each, in_parts + ", ids binary").groupBy("id", "key", "copies")
            .agg(F.array_sort(F.collect_list(F.struct("part", "inside", "ids"))).alias("own"))
            .select(F.struct("id", "copies").alias("id"), "own")
            .mapInArrow(join, f"id struct<id: {kind.simpleString()}, copies: long>, ids binary")
            .select("id.id", "ids", F.explode(F.sequence(F.lit(1), "id.copies"))).drop("col"))
    return (rows.where(size <= PART_CHARS).mapInArrow(whole, flat).union(long)
            .select(F.col("id").alias(id_col),
                    (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids"))


def _rejoined(bpe: ByteBpe, done: list[list[int]], right: list[int]) -> list[int]:
    """Join a part to the one before it where both lie in a single stretch.

    Only the stretch's own tokens take part: those of the last piece before the
    cut and the first one behind it.
    """
    left = done.pop()
    cut_left = len(left) - _piece_tokens(bpe, left[::-1], last=True)
    cut_right = _piece_tokens(bpe, right, last=False)
    return left[:cut_left] + bpe.joined(left[cut_left:], right[:cut_right]) + right[cut_right:]


def _piece_tokens(bpe: ByteBpe, ids: list[int], last: bool) -> int:
    """How many tokens the outermost piece has; ``ids`` begin at the cut and lead away from it."""
    data = [bpe.table[i] for i in ids]
    text = b"".join(data[::-1] if last else data).decode()
    found = None
    for found in SPLIT.finditer(text):
        if not last:
            break
    size, count = len(found[0].encode()), 0
    while size > 0:
        size -= len(data[count])
        count += 1
    return count


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with the column ``text`` that its ``ids`` stand for, special tokens included.

    Bytes that are no UTF-8, which ids of cut texts can give, become U+FFFD. Null ids are
    an empty text.
    """
    name = _shipped(encoded, tokenizer)
    schema = encoded.drop("text").withColumn("text", F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_loaded(name).decode(np.frombuffer(ids.as_py() or b"", "<u4")) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "text"])
    return encoded.drop("text").mapInArrow(run, schema)
