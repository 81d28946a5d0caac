"""Near-duplicate documents by a chosen-path similarity join on word shingles.

A document is its set of word shingles. A tree sends each document down paths of
minwise tokens: at every node, two of the document's 64 minwise values are chosen
by position, and documents with the same value go on together. Two documents of
similarity 0.8 stay together along at least one path of a tree with probability
0.94, whatever its depth, so the four independent trees miss such a pair about
once in 80,000; more similar pairs are missed less.

Documents with equal sets are one entry from the start. In every node the entries
are first compared with the node's smallest one. Only nodes that still hold
entries of several groups are looked at again. Each entry outside the node's largest
group first meets one block of the node, and its nearest entry there is tried. What is
still outside then is compared with the whole node by the minwise values. A thousand
near copies so cost a thousand comparisons, not half a million. Families of texts just
below the limit agree in many minwise values without a link. Their sets are therefore
compared where they lie together, and only links that join two groups come out, not
all pairs of a family. Nodes with many entries outside that group branch deeper first; at
the last level they are compared whatever their number, so nothing is capped. Each link is
confirmed on the full sets of both texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.components import connected_components
from cadence.llm.stored import stored
from cadence.llm.text import NOT_BLANK, mixed, pieces, shingles
from cadence.llm.texts_by_id import MAX_SENT_IDS, with_texts
from cadence.sources.warehouse import bounded_broadcast

VALUES, TREES, START_DEPTH = 64, 4, 3
#: Nodes with more entries than this outside their largest group branch.
MANY_OUTSIDE = 1024
#: Levels below the start at which such nodes still branch.
LEVELS = 4
#: Entries of either side that are held at once while nodes are compared.
BLOCK = 256
#: Shingles of a set that are compared within a node; larger sets are halved by hash until they fit.
SAMPLE = 2048

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(1, 1 << 63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)


def _start_paths() -> np.ndarray:
    """Positions of the minwise values along each path of each tree, down to the start depth."""
    paths = []
    for _ in range(TREES):
        chosen = {}
        for path in product(range(2), repeat=START_DEPTH):
            places: list[int] = []
            for depth in range(START_DEPTH):
                if path[:depth] not in chosen:
                    free = np.setdiff1d(np.arange(VALUES), places)
                    chosen[path[:depth]] = _rng.choice(free, 2, replace=False)
                places.append(int(chosen[path[:depth]][path[depth]]))
            paths.append(places)
    return np.array(paths)


_PATHS = _start_paths()
_PATH_CODES = _rng.integers(1, 1 << 63, _PATHS.shape, np.uint64) | np.uint64(1)


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    for _, _, piece in pieces(column):
        starts, stops = piece.runs(NOT_BLANK[piece.data])
        words, at = piece.hashes(starts, stops, fold_case=True), piece.per_text(starts)
        for i in range(piece.n):
            yield np.unique(shingles(words[at[i]:at[i + 1]], size))


def _least_agreeing(percent: int) -> int:
    """Minwise values that a pair of the given similarity shares, less five standard deviations."""
    share = percent / 100
    return max(1, int(VALUES * share - 5 * (VALUES * share * (1 - share)) ** 0.5))


def _minwise(found: np.ndarray) -> np.ndarray:
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(found), 4096):
        np.minimum(least, (found[k:k + 4096, None] * _FACTORS).min(axis=0), out=least)
    return (least >> np.uint64(24)).astype(np.uint32)


def _sketches(size: int):
    """Arrow function from (id, text) to set size, set key, minwise values and start nodes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            count, keys = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
            values = np.zeros((n, VALUES), np.uint32)
            for i, found in enumerate(_sets(batch.column(1), size)):
                count[i] = len(found)
                keys[i] = found.sum(), np.bitwise_xor.reduce(mixed(found)) if len(found) else 0
                if len(found):
                    values[i] = _minwise(found)
            nodes = np.zeros((n, len(_PATHS)), np.uint64)
            for depth in range(START_DEPTH):
                nodes += (values[:, _PATHS[:, depth]] + np.uint64(1)) * _PATH_CODES[:, depth]
            nodes = mixed(nodes)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(count), pa.array(keys[:, 0].view(np.int64).copy()),
                pa.array(keys[:, 1].copy().view(np.int64)), _lists(values.view(np.int32)),
                _bytes(values), _lists(nodes.view(np.int64))],
                ["id", "n", "k1", "k2", "values", "sketch", "nodes"])
    return run


def _lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def _bytes(values: np.ndarray) -> pa.Array:
    """The low byte of every minwise value, one binary string per row."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * VALUES
    data = np.ascontiguousarray(values.astype(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _sketch_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, VALUES)


def _confirm(size: int, percent: int):
    """Arrow function that keeps the pairs (a, b, text of a, text of b) whose sets are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            hub, last = None, None
            hubs = batch.column(0).to_pylist()
            for i, one in enumerate(_sets(batch.column(3), size)):
                if hubs[i] != last or hub is None:
                    hub, last = next(_sets(batch.column(2).slice(i, 1), size)), hubs[i]
                both = len(np.intersect1d(hub, one, assume_unique=True))
                keep[i] = both and 100 * both >= percent * (len(hub) + len(one) - both)
            yield batch.select([0, 1]).filter(pa.array(keep))
    return run


def _linked(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    return with_texts(pairs, texts).mapInArrow(_confirm(size, percent), "a long, b long")


def _hubs(members: DataFrame) -> DataFrame:
    """Entries of nodes with several entries, with the node's size and smallest entry."""
    nodes = members.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("hub"))
    return members.join(nodes.where("size > 1"), "node")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """``id_col, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked when ``100 * |A ∩ B| >= percent * |A ∪ B|`` over their
    distinct shingles of ``words`` words (A-Z folded, split at ASCII white space).
    ``component_id`` is the smallest id reachable over links; ``kept`` marks that
    document. A text of fewer words is one shingle; an empty or null text has none
    and is linked with nothing. Rows with the same id are versions of one document
    and linked as soon as one version is. A row without an id is kept, alone.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).alias("text"))
    sets = stored(texts.mapInArrow(
        _sketches(words), "id long, n long, k1 long, k2 long, values array<int>, sketch binary, nodes array<long>"))
    usable = sets.where("n > 0 and id is not null")
    equal = stored(usable.groupBy("k1", "k2", "n").agg(F.min("id").alias("entry")))
    entries = usable.join(equal, ["k1", "k2", "n"]).where("id = entry")
    values, sketches = entries.select("id", "values"), stored(entries.select("id", "n", "sketch"))
    agreeing = _least_agreeing(percent)
    members = stored(_hubs(entries.select("id", F.explode("nodes").alias("node"))))
    near = stored(_promising(_hub_pairs(members), sketches, agreeing, percent))
    best = stored(near.groupBy("b").agg(F.max_by("a", "agree").alias("a")).select("a", "b"))
    groups = connected_components(_linked(best, texts, words, percent))
    untried = _apart(near.select("a", "b").join(best, ["a", "b"], "left_anti"), groups)
    level = 0
    while members is not None:
        level += 1
        nearest = stored(_nearest_in_block(_mixed(members, groups), sketches, agreeing, percent).groupBy("b").agg(F.max_by("a", "agree").alias("a")).select("a", "b"))
        groups = connected_components(_linked(nearest, texts, words, percent).union(groups.toDF("a", "b")))
        mixed_nodes = _mixed(members, groups)
        branching = mixed_nodes.where(F.col("outside") > MANY_OUTSIDE)
        if level > LEVELS or branching.isEmpty():
            members, pairs = None, _joining_pairs(mixed_nodes, sketches, texts, words, agreeing, percent)
        else:
            members = stored(_hubs(_branched(branching, values)))
            few = mixed_nodes.where(F.col("outside") <= MANY_OUTSIDE)
            pairs = _joining_pairs(few, sketches, texts, words, agreeing, percent).union(
                _promising(_hub_pairs(members), sketches, agreeing, percent).select("a", "b"))
        if level == 1:
            pairs = pairs.union(untried)
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        found = _linked(stored(_apart(pairs, groups)), texts, words, percent)
        groups = connected_components(found.union(groups.toDF("a", "b")))
    return (sets.join(equal, ["k1", "k2", "n"], "left")
            .join(groups.withColumnRenamed("id", "entry"), "entry", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "entry", "id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def _mixed(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the nodes that hold several groups, with the largest one and the number outside it."""
    tagged = members.join(groups, "id", "left").withColumn(
        "group", F.coalesce("component_id", "id")).drop("component_id")
    parts = (tagged.groupBy("node", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("node")
             .agg(F.max_by("group", F.struct("n", "group")).alias("main"),
                  (F.sum("n") - F.max("n")).alias("outside")))
    return stored(tagged.join(parts.where("outside > 0"), "node"))


def _hub_pairs(members: DataFrame) -> DataFrame:
    return members.where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b"))


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose documents are in different groups so far."""
    return (pairs.join(groups.toDF("a", "_a"), "a", "left").join(groups.toDF("b", "_b"), "b", "left")
            .where(F.coalesce("_a", "a") != F.coalesce("_b", "b")).select("a", "b"))


def _promising(pairs: DataFrame, sketches: DataFrame, agreeing: int, percent: int) -> DataFrame:
    """``a, b, agree``: the pairs that share enough minwise values, before any text is read.

    Sets whose sizes alone rule the similarity out are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            agree = (_sketch_rows(batch.column(2)) == _sketch_rows(batch.column(3))).sum(axis=1)
            whole = pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(agree.astype(np.int32))], ["a", "b", "agree"])
            yield whole.filter(pa.array(agree >= agreeing))
    return (pairs.distinct().join(sketches.toDF("a", "_n", "_a"), "a").join(sketches.toDF("b", "_m", "_b"), "b")
            .where(100 * F.least("_n", "_m") >= percent * F.greatest("_n", "_m"))
            .select("a", "b", "_a", "_b").mapInArrow(run, "a long, b long, agree int"))


def _cells(nodes: DataFrame, sketches: DataFrame, first_block: bool = False) -> DataFrame:
    """Entries outside each node's largest group, brought together with the whole node or its first block.

    Both sides come in blocks, entry by entry and sorted, so that neither a row nor a task holds a whole node.
    """
    def blocks(size: str) -> Column:
        return F.ceil(F.col(size) / BLOCK).cast("int")

    def dealt(rows: DataFrame, own: str, other: str, outside: bool) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("id"), blocks(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), blocks(other) - 1)))
                .select(F.xxhash64("node", "outside", "size").alias("cell"), F.lit(outside).alias("is_outside"),
                        "id", "group", "n", "sketch"))
    entries = nodes.join(sketches, "id")
    if first_block:
        in_first = F.pmod(F.xxhash64("id"), blocks("size")) == 0
        whole = entries.where(in_first).withColumn("size", F.lit(1))
        entries = entries.withColumn("size", F.lit(1))
    else:
        whole = entries
    cells = dealt(entries.where("group != main"), "outside", "size", True).union(dealt(whole, "size", "outside", False))
    return cells.repartition("cell").sortWithinPartitions("cell")


def _near_entries(cell: list[np.ndarray], agreeing: int, percent: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each entry outside, the entries of other groups that may be similar to it, and their equal minwise values."""
    _, outside, _, groups, sizes, sketch = cell
    own = np.flatnonzero(~outside)
    for i in np.flatnonzero(outside):
        agree = (sketch[own] == sketch[i]).sum(axis=1)
        near = ((agree >= agreeing) & (groups[own] != groups[i]) & (
            100 * np.minimum(sizes[own], sizes[i]) >= percent * np.maximum(sizes[own], sizes[i])))
        if near.any():
            yield i, own[near], agree[near]


def _nearest_in_block(nodes: DataFrame, sketches: DataFrame, agreeing: int, percent: int) -> DataFrame:
    """``a, b, agree``: entries ``b`` outside a node's largest group with the nearest ``a`` of one block of the node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cuts in _whole_cells(batches):
            pairs = [(cell[2][at[agree.argmax()]], cell[2][i], agree.max())
                     for cell in _each_cell(rows, cuts) for i, at, agree in _near_entries(cell, agreeing, percent)]
            columns = np.array(pairs, np.int64).reshape(-1, 3).T.copy()
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["a", "b", "agree"])
    return _cells(nodes, sketches, first_block=True).mapInArrow(run, "a long, b long, agree long")


def _joining_pairs(nodes: DataFrame, sketches: DataFrame, texts: DataFrame, size: int, agreeing: int,
                   percent: int) -> DataFrame:
    """``a, b``: similar entries that join the groups of a node, after each entry outside met the whole node.

    Sets are fetched only for entries that have others near them by their minwise values.
    """
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cuts in _whole_cells(batches):
            near = np.zeros(len(rows[0]), bool)
            for first, cell in zip(cuts, _each_cell(rows, cuts)):
                for i, at, _ in _near_entries(cell, agreeing, percent):
                    near[first + i] = near[first + at] = True
            yield pa.RecordBatch.from_arrays([pa.array(x[near]) for x in rows[:4]], ["cell", "is_outside", "id", "group"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, cuts in _whole_cells(batches, _sample_rows):
            pairs = [pair for cell in _each_cell(rows, cuts) for pair in _joining(cell, percent)]
            columns = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["a", "b"])
    near = stored(_cells(nodes, sketches).mapInArrow(marked, "cell long, is_outside boolean, id long, group long"))
    ids = bounded_broadcast(near.select("id").distinct(), MAX_SENT_IDS)
    samples = texts.join(ids, "id", "left_semi").mapInArrow(_samples(size), "id long, n long, sample binary")
    return (near.join(samples.where("length(sample) > 0"), "id")
            .select("cell", "is_outside", "id", "group", "n", "sample")
            .repartition("cell").sortWithinPartitions("cell").mapInArrow(joined, "a long, b long"))


def _halvings(n: np.ndarray) -> np.ndarray:
    """How often sets of these sizes are halved to fit the sample."""
    return np.ceil(np.log2(np.maximum(n / SAMPLE, 1))).astype(np.int64)


def _samples(size: int):
    """Arrow function from (id, text) to the set's size and its shingles, halved by hash until they fit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, samples = [], []
            for found in _sets(batch.column(1), size):
                n.append(len(found))
                rest = np.uint64((1 << int(_halvings(np.array(len(found))))) - 1)
                samples.append((found[mixed(found) & rest == 0] if rest else found).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(samples, pa.binary())], ["id", "n", "sample"])
    return run


def _sample_rows(column: pa.Array) -> np.ndarray:
    rows = np.empty(len(column), object)
    for i, sample in enumerate(column.to_pylist()):
        rows[i] = np.frombuffer(sample, np.uint64)
    return rows


def _joining(cell: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Similar pairs of a cell that join different groups.

    Whole sets give the exact similarity, and one link then joins two groups for the rest of the cell. For halved
    sets the common part is an estimate; pairs within five standard deviations come out all, to be confirmed.
    """
    _, outside, ids, groups, sizes, samples = cell
    own, groups, halvings = np.flatnonzero(~outside), groups.copy(), _halvings(sizes)
    if not len(own):
        return
    lengths = np.array([len(x) for x in samples])
    codes = np.unique(np.concatenate(samples), return_inverse=True)[1]
    parts = np.split(codes, np.cumsum(lengths)[:-1])
    every, starts = np.concatenate([parts[k] for k in own]), np.cumsum(lengths[own]) - lengths[own]
    present = np.zeros(codes.max() + 1, bool)
    for i in np.flatnonzero(outside):
        present[parts[i]] = True
        both = np.add.reduceat(present[every], starts, dtype=np.int64)
        present[parts[i]] = False
        halved = np.maximum(halvings[own], halvings[i])
        common = both * 2.0 ** halved * np.where(halved > 0, 1 + 5 / np.sqrt(both + 1), 1)
        similar = (both > 0) & (100 * common >= percent * (sizes[own] + sizes[i] - common))
        for exact in (True, False):
            for k in own[similar & ((halved == 0) == exact) & (groups[own] != groups[i])]:
                if groups[k] != groups[i]:
                    yield ids[k], ids[i]
                    if exact:
                        groups[groups == groups[k]] = groups[i]


def _each_cell(rows: list[np.ndarray], cuts: np.ndarray) -> Iterator[list[np.ndarray]]:
    for first, last in zip(cuts[:-1], cuts[1:]):
        yield [x[first:last] for x in rows]


def _whole_cells(batches: Iterator[pa.RecordBatch], last_column: Callable[[pa.Array], np.ndarray] = _sketch_rows
                 ) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Columns of rows sorted by their first column, and where its values begin and end; no value is split."""
    held = None
    for batch in chain(batches, [None]):
        rows, done = held, batch is None
        if batch is not None:
            rows = [*(c.to_numpy(zero_copy_only=False) for c in batch.columns[:-1]), last_column(batch.column(5))]
            rows = [np.concatenate(both) for both in zip(held, rows)] if held else rows
        if not rows or not len(rows[0]):
            continue
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(rows[0])) + 1, [len(rows[0])] if done else [])).astype(np.int64)
        held = [x[cuts[-1]:] for x in rows]
        yield rows, cuts


def _branched(nodes: DataFrame, values: DataFrame) -> DataFrame:
    """Two children of each node, each by a minwise value at a position that the node chooses."""
    place = F.pmod(F.xxhash64("node", "branch"), F.lit(VALUES)).cast("int")
    return (nodes.select("node", "id").join(values, "id")
            .withColumn("branch", F.explode(F.array(F.lit(0), F.lit(1))))
            .select("id", F.xxhash64("node", "branch", F.get("values", place)).alias("node")))
