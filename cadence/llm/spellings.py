"""Groups of spelling variants: words that one inserted, deleted or replaced letter apart.

The search follows variable-length gram indexes (Li, Wang and Yang, 2007):

1. A gram dictionary is pruned by frequency. Short grams that stand at many places grow by
   the next letters, so no gram is both common and short.
2. Each word is cut into the dictionary grams that start at its letters.
3. An edit can only change the grams that cover its place. This bound is taken per word and
   place, and all other grams must agree. The lists of words of these grams are therefore
   merged into one list per set of unchanged grams, and only words on one merged list meet.
   A list per single gram would be as long as the number of words with a common ending.
4. Words that meet are compared letter by letter.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.stored import stored

#: Runs of basic and Western European letters.
LETTERS = "A-Za-z\u00C0-\u00FF"
#: A text is read in parts of about so many characters, cut between two words.
PART_CHARS = 1 << 20
#: Words sent on at once.
SENT_WORDS = 1 << 17

SHORTEST_GRAM, LONGEST_GRAM = 2, 4
#: A gram grows if it stands at more than this share of all places. There are fewer than
#: the inverse of such grams of each length, however many words there are.
FREQUENT_SHARE = 1e-4


def _words(text: str, word: re.Pattern, gap: re.Pattern) -> Counter:
    """Words of a whole text, A-Z in lower case, with their number."""
    found, start = Counter(), 0
    while start < len(text):
        cut = gap.search(text, start + PART_CHARS)
        end = cut.start() if cut else len(text)
        # Lower-casing bytes changes A-Z alone.
        part = text[start:end].encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
        found.update(word.findall(part))
        start = end
    return found


def document_words(documents: DataFrame, letters: str = LETTERS) -> DataFrame:
    """``doc_id, word, n`` for every distinct word of every whole text, A-Z in lower case.

    ``letters`` is the inside of a character class; a word is a longest run of them. Null and
    empty texts have no words. Columns but ``doc_id`` and ``text`` are ignored.
    """
    word, gap = re.compile(f"[{letters}]+"), re.compile(f"[^{letters}]")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent():
            chosen = batch.column(0).take(pa.array(rows, pa.int32()))
            return pa.RecordBatch.from_arrays(
                [chosen, pa.array(words, pa.string()), pa.array(numbers, pa.int64())], ["doc_id", "word", "n"])
        for batch in batches:
            rows, words, numbers = [], [], []
            for row, text in enumerate(batch.column(1)):
                found = _words(text.as_py() or "", word, gap)
                rows += [row] * len(found)
                words += found.keys()
                numbers += found.values()
                if len(rows) > SENT_WORDS:
                    yield sent()
                    rows, words, numbers = [], [], []
            yield sent()

    chosen = documents.select("doc_id", "text")
    return chosen.mapInArrow(counted, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, word string, n long")


def word_counts(words: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n`` of all words of at least ``min_chars`` code points that occur ``min_count`` times or more.

    ``words`` has columns ``word`` and ``n``; rows of one word are added up, null words left out.
    """
    return (words.where(F.length("word") >= min_chars).groupBy("word")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def frequent_grams(counts: DataFrame, share: float = FREQUENT_SHARE) -> frozenset[str]:
    """Grams shorter than the longest that stand at more than ``share`` of all places of the words."""
    sizes = F.array(*[F.lit(size) for size in range(SHORTEST_GRAM, LONGEST_GRAM)])
    starts = F.sequence(F.lit(1), F.length("word"))
    places = (counts.select("word", F.explode(starts).alias("start"))
              .select(F.explode(F.transform(sizes, lambda size: F.substring("word", F.col("start"), size))).alias("gram")))
    total = counts.agg(F.sum(F.length("word"))).first()[0] or 0
    found = places.groupBy("gram").count().where(F.col("count") > share * total)
    return frozenset(r["gram"] for r in found.select("gram").collect())


def gram_ends(word: str, frequent: frozenset[str]) -> list[int]:
    """Where the dictionary gram ends that starts at each letter: it grows while it is frequent.

    A gram that the end of the word cuts short ends beyond it, since more letters would change it.
    """
    ends = []
    for start in range(len(word)):
        end = start + SHORTEST_GRAM
        while end <= len(word) and end - start < LONGEST_GRAM and word[start:end] in frequent:
            end += 1
        ends.append(end)
    return ends


def unchanged_grams(word: str, frequent: frozenset[str]) -> tuple[list[int], list[int]]:
    """Checksums of the grams that end at or before, and that start at or after, each place of a word.

    A gram depends on nothing but its own letters. An edit at a place therefore leaves all
    grams before it and all grams behind it unchanged, in both words.
    """
    ends = gram_ends(word, frequent)
    letters = word.encode("utf-32-le", "surrogatepass")
    ending = [[] for _ in range(len(word) + LONGEST_GRAM)]
    after = [0]
    for start in range(len(word) - 1, -1, -1):
        gram = letters[4 * start:4 * ends[start]]
        ending[ends[start]].append(gram)
        after.append(crc32(gram, after[-1]))
    before = [0]
    for place in range(1, len(word) + 1):
        before.append(crc32(b"".join(ending[place]), before[-1]))
    return before, after[::-1]


def near_words(counts: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: all pairs of words exactly one edit apart, in both directions.

    ``counts`` holds distinct words with their number.
    """
    frequent = frequent_grams(counts)

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, takens, before, after = [], [], [], [], []
            for row, word in enumerate(batch.column(0).to_pylist()):
                left, right = unchanged_grams(word, frequent)
                # An added letter takes none of the word's own; a replaced or deleted one takes one.
                for taken in (0, 1):
                    places += range(len(left) - taken)
                    before += left[:len(left) - taken]
                    after += right[taken:]
                    takens += [taken] * (len(left) - taken)
                rows += [row] * (2 * len(left) - 1)
            keys = np.array(before, np.uint64) << np.uint64(32) | np.array(after, np.uint64)
            keys ^= np.array(places, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(places, pa.int32()), pa.array(takens, pa.int32()),
                 *batch.take(pa.array(rows, pa.int32())).columns], ["list", "place", "taken", "word", "n"])

    entries = counts.select("word", "n").mapInArrow(lists, "list long, place int, taken int, word string, n long")
    longer = entries.where("taken = 1")
    other = entries.toDF("list", "_place", "other_taken", "other", "other_n")
    # Two words part at one place only, so every pair is found once.
    same_start = "left(word, place) = left(other, place)"
    parts_here = "substr(word, place + 1, 1) != substr(other, place + 1, 1)"
    same_end = "substr(word, place + 2) = substr(other, place + 1 + other_taken)"
    pairs = (longer.join(other, "list").where("other_taken = 0 or word < other")
             .where(f"place = _place and {same_start} and {parts_here} and {same_end}")
             .select(F.explode(F.array(
                 F.struct("word", "n", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
                 F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("near"),
                          F.col("n").alias("near_n")))).alias("pair")))
    return pairs.select("pair.*")


def spelling_forms(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word of ``counts(word, n)``.

    ``n_near`` counts the words one edit away. ``form`` is the most frequent of them (of
    equally frequent ones the first in code-point order) if it occurs at least ``ratio`` times
    as often as the word, else null. ``root`` is where following forms ends; a word without a
    form is its own root. An empty table gives an empty table.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead back to a word")
    counts = stored(counts.select("word", "n"))
    near = near_words(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.max("near_n").alias("form_n"),
        F.min_by("near", F.struct(-F.col("near_n"), F.col("near"))).alias("form"))
    enough = F.col("form_n") >= ratio * F.col("n")
    found = stored(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, F.col("form")).alias("form"), F.when(enough, F.col("form_n")).alias("form_n")))
    # Each form is at least ``ratio`` times as frequent, so chains are short, and each round doubles the steps taken.
    most = counts.agg(F.max("n")).first()[0] or 1
    steps = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(math.log(most, ratio) + 1))):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return found.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
