"""Mix sources to target weights by whole blocks of words.

Each source's target is its share by weight, limited to a multiple of what it has; what lies
above a limit goes to the other sources. The mix is dealt out as equal blocks of words by the
Sainte-Laguë method: the next block always goes to the highest quotient ``target / (2 k + 1)``,
``k`` being the blocks a source has. A source's blocks are dealt out to its shards in the same
way, and each shard then repeats all its blocks equally often, but for a seeded, evenly spread
selection that is taken once more.

Everything is a DataFrame expression. Only sizes are shuffled, never texts, and a large source
has many shards, so no task orders more than a few hundred documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import cut_lineage
from cadence.sources.warehouse import bounded_broadcast

BLOCK_WORDS = 32
SHARD_DOCUMENTS, MAX_SHARDS = 256, 65_536
#: Shares of the sources in code point order, over and over; null comes last.
WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
#: Rows of per-source or per-shard figures sent to every executor; more are joined by a shuffle.
MAX_SENT_ROWS = 200_000
WORD = r"[^ \t\n\x0B\f\r]+"


def apportion(parties: DataFrame, weight: str, seats: str, within: Sequence[str] = ()) -> DataFrame:
    """``parties`` with ``quota``: the whole seats each gets by the Sainte-Laguë method.

    ``seats`` is the number of seats of each group ``within``. Final quotas differ from the shares
    so little that most seats are dealt out at once and at most about four quotients a party
    have to be ranked. Equal quotients go by the order of ``party``, a unique column.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    share = lambda spare: F.col(weight) * F.greatest(F.col(seats) + spare, F.lit(0)) / F.col("_all")
    bounded = (parties.withColumn("_all", F.sum(weight).over(group))
               .withColumn("_half", F.count(F.lit(1)).over(group) / 2)
               .withColumn("_least", F.greatest(F.floor(share(-F.col("_half")) - 0.5), F.lit(0)))
               .withColumn("_most", F.floor(share(F.col("_half")) + 1.5))
               .withColumn("_open", F.col(seats) - F.sum("_least").over(group)))
    ranked = (bounded.where(F.col(weight) > 0)
              .select(*within, "party", "_open", F.explode(F.sequence(F.col("_least") + 1, "_most")).alias("_seat"),
                      F.col(weight).alias("_weight"))
              .withColumn("_rank", F.row_number().over(
                  (Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0)))
                  .orderBy(F.desc(F.col("_weight") / (2 * F.col("_seat") - 1)), "party", "_seat")))
              .where(F.col("_rank") <= F.col("_open"))
              .groupBy("party").agg(F.count(F.lit(1)).alias("_won")))
    return (bounded.join(ranked, "party", "left")
            .withColumn("quota", (F.col("_least") + F.coalesce("_won", F.lit(0))).cast("long"))
            .drop("_all", "_half", "_least", "_most", "_open", "_won"))


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (source, source_size) with ``party``, its place in code point order, and ``target``.

    Sources are limited to ``max_repeats`` times their size in ascending order of limit to weight.
    The first that its share doesn't lift above its limit ends this: it and all after it
    split what is left by weight. There is one row per source, so one task orders them.
    """
    everything = Window.partitionBy(F.lit(0))
    by_limit = everything.orderBy(F.col("_limit") / F.col("_weight"), "party")
    from_here = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    shares = F.array(*map(F.lit, weights))
    ranked = (sources.withColumn("party", F.row_number().over(
                  everything.orderBy(F.asc_nulls_last("source"))).cast("long") - 1)
              .withColumn("_weight", F.get(shares, (F.col("party") % len(weights)).cast("int")))
              .withColumn("_limit", F.col("source_size") * max_repeats)
              .withColumn("_left", F.sum("source_size").over(everything) - F.sum("_limit").over(everything)
                          + F.sum("_limit").over(from_here))
              .withColumn("_level", F.col("_left") / F.sum("_weight").over(from_here)))
    fits = F.when(F.col("_limit") >= F.col("_level") * F.col("_weight"), F.col("_level"))
    level = F.first(fits, ignorenulls=True).over(
        by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (ranked.withColumn("target", F.least(F.col("_limit").cast("double"),
                                                F.coalesce(level * F.col("_weight"), F.col("_limit"))))
            .drop("_weight", "_limit", "_left", "_level"))


def _again(block: Column) -> Column:
    """Blocks before ``block`` that a shard takes once more: evenly spread from a seeded start."""
    return F.floor((block * F.col("_extra") + F.col("_start")) / F.col("_blocks"))


def _taken_before(word: Column) -> Column:
    block = F.least(F.floor(word / F.lit(BLOCK_WORDS)), F.col("_blocks") - 1)
    return (_again(block) * BLOCK_WORDS
            + (_again(block + 1) - _again(block)) * (word - block * BLOCK_WORDS))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: Sequence[int] = WEIGHTS,
                max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """``id_col, size, source_size, target, taken`` for every row, and where its words are taken.

    ``size`` counts words between ASCII white space, 0 for a null text. ``target`` is the source's
    share of all words; ``taken`` counts the words that the mix takes from the document, repeats
    included, at most ``max_repeats`` times its size. The same rows and ``seed`` always give the
    same mix. Other columns are left out. :func:`mixed_texts` applies the result.
    """
    sized = cut_lineage(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count(F.lit(1)).alias("_documents"))
    seats = F.round(F.sum("source_size").over(Window.partitionBy(F.lit(0))) / BLOCK_WORDS)
    dealt = cut_lineage(apportion(source_targets(sources, weights, max_repeats)
                                  .withColumn("_seats", seats), "target", "_seats"))
    own = dealt.select(
        F.col("source").alias("_source"), "party", "source_size", "target", "quota",
        F.least(F.ceil(F.col("_documents") / SHARD_DOCUMENTS), F.lit(MAX_SHARDS)).alias("_shards"))
    order = F.xxhash64("id", F.lit(seed))
    placed = (sized.join(bounded_broadcast(own, MAX_SENT_ROWS), F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_order", order)
              .withColumn("shard", F.col("party") * MAX_SHARDS + F.pmod("_order", "_shards")))
    shards = (placed.groupBy("shard").agg(F.first("party").alias("_of"), F.sum("size").alias("_words"),
                                          F.first("quota").alias("_seats"))
              .withColumnRenamed("shard", "party"))
    quotas = cut_lineage(apportion(shards, "_words", "_seats", ["_of"])
                         .withColumn("_blocks", F.greatest(F.floor(F.col("_words") / BLOCK_WORDS), F.lit(1)))
                         .withColumn("quota", F.least("quota", F.col("_blocks") * max_repeats))
                         .select(F.col("party").alias("shard"), "_blocks",
                                 F.floor(F.col("quota") / F.col("_blocks")).alias("_times"),
                                 (F.col("quota") % F.col("_blocks")).alias("_extra"),
                                 F.pmod(F.xxhash64("party", F.lit(seed)), "_blocks").alias("_start")))
    running = Window.partitionBy("shard").orderBy("_order", "id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (placed.drop("quota").withColumn("_end", F.sum("size").over(running))
            .join(bounded_broadcast(quotas, MAX_SENT_ROWS), "shard")
            .withColumn("_from", F.col("_end") - F.col("size"))
            .withColumn("taken", (F.col("size") * F.col("_times") + _taken_before(F.col("_end"))
                                  - _taken_before(F.col("_from"))).cast("long"))
            .select(F.col("id").alias(id_col), "size", F.col("source_size").cast("long"), "target", "taken",
                    "_from", "_times", "_extra", "_start", "_blocks"))


def mixed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", **options) -> DataFrame:
    """The mix itself: each document as often as it is taken whole, then its selected blocks.

    All columns stay. A document that the mix doesn't take is missing, one that it takes
    repeatedly is repeated. Ids must be unique.
    """
    plan = mix_sources(docs, id_col, text_col, source_col, **options).where("taken > 0")
    words = F.regexp_extract_all(F.col(text_col), F.lit(rf"[ \t\n\x0B\f\r]*{WORD}"), F.lit(0))

    def selected(_, i: Column) -> Column:
        block = F.least(F.floor((F.col("_from") + i) / F.lit(BLOCK_WORDS)), F.col("_blocks") - 1)
        return _again(block + 1) > _again(block)
    part = F.when(F.col("taken") > F.col("size") * F.col("_times"),
                  F.array(F.ltrim(F.array_join(F.filter(words, selected), ""))))
    copies = F.concat(F.array_repeat(text_col, F.col("_times").cast("int")),
                      F.coalesce(part, F.array().cast("array<string>")))
    return (docs.join(plan.drop("source_size", "target"), id_col)
            .withColumn("_copy", F.explode(copies))
            .select(*(F.col("_copy").alias(c) if c == text_col else F.col(c) for c in docs.columns)))
