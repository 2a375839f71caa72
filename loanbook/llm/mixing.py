"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is made of equal blocks of words. Each source has a target number of words, and
blocks are seats: they go to the sources, and within a source to its shards, by the
highest quotients weight / (2 * seats + 1). That gives every shard a whole number of
blocks, and the rounding favours neither large nor small ones.

A shard lays its documents end to end in a seeded order and cuts them into blocks. It
takes all its blocks as often as the quota allows and spreads the rest of the quota
evenly over the shard from a seeded start. Where a block starts and whether it is taken
follow from its number alone, so no row per block is ever made.

Documents are dealt to shards of bounded size, so a source that holds most of the corpus
is many shards. Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.store import Scratch

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
BLOCK_WORDS = 50
SHARD_WORDS = 5_000_000
SEED = 17

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source of (source, source_size): target words.

    Sources in code point order, null last, weigh WEIGHTS in turn and share TOTAL_SHARE of
    all words. A target stops at MOST_COPIES times the source; what is over goes to the
    others by weight. The table has one row per source.
    """
    everything = Window.partitionBy()
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*(F.lit(float(w)) for w in WEIGHTS))
    weighed = sizes.select(
        "source", "source_size", (F.lit(float(MOST_COPIES)) * F.col("source_size")).alias("cap"),
        F.element_at(weights, ((F.row_number().over(ordered) - 1) % len(WEIGHTS) + 1).cast("int")).alias("weight"),
        (TOTAL_SHARE * F.sum("source_size").over(everything)).alias("total"))
    # Sources fill up in the order of cap / weight. With all before a source full, the rest
    # is shared by weight, and the first source whose share stays below its cap sets the
    # level of all that follow. (Later ones see a lower level, counting it as full.)
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = weighed.withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                               / F.sum("weight").over(after))
    shared = level.withColumn("shared", F.max(F.when(
        F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))).over(everything))
    return shared.select("source", "source_size", F.least(
        "cap", F.coalesce(F.col("shared") * F.col("weight"), F.col("cap"))).alias("target"))


def apportion(parties: DataFrame, within: list[str], weight: str, seats: Column, order: list[str]) -> DataFrame:
    """parties with `quota`: whole seats by the Sainte-Laguë method.

    Parties that are equal in the columns `within` share `seats`; ties go by `order`.
    Quotas differ from rounded shares by a few seats only, so only seats near the rounded
    share compete by their quotient; all lower ones are certain.
    """
    group = Window.partitionBy(*within)
    share = F.coalesce(F.try_divide(weight, F.sum(weight).over(group)), F.lit(0.0))
    ranged = parties.withColumn("seats", seats).withColumn("fair", share * F.col("seats"))
    slack = F.ceil(share * F.count(F.lit(1)).over(group)) + 2
    ranged = (ranged.withColumn("sure", F.greatest(F.lit(0), F.floor("fair") - slack).cast("long"))
              .withColumn("most", (F.ceil("fair") + slack).cast("long"))
              .withColumn("open", F.col("seats") - F.sum("sure").over(group)))
    contested = ranged.withColumn("seat", F.explode(F.sequence("sure", "most")))
    rank = Window.partitionBy(*within).orderBy(
        (F.col(weight) / (2 * F.col("seat") + 1)).desc(), *(F.col(c).asc_nulls_last() for c in order), "seat")
    won = contested.withColumn("won", (F.row_number().over(rank) <= F.col("open")) & (F.col(weight) > 0))
    keys = [F.col(c) for c in parties.columns]
    return won.groupBy(*keys).agg((F.first("sure") + F.sum(F.col("won").cast("long"))).alias("quota"))


def _taken_before(position: Column, quota: Column, blocks: Column, start: Column) -> Column:
    """Words the shard's selection takes before a position, full rounds left out."""
    def chosen(block: Column) -> Column:
        return F.floor((block * quota + start) / blocks)

    block = F.floor(position / BLOCK_WORDS)
    inside = chosen(block + 1) - chosen(block)
    return chosen(block) * BLOCK_WORDS + inside * (position - block * BLOCK_WORDS)


def mix_sources(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, size, source_size, target (both of its source), taken.

    taken counts the document's words in the mix, repeats included, at most MOST_COPIES
    times its size. Texts without words, null ones too, take part with size 0; documents
    without a source form one of their own. The same rows always give the same mix.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    sizes = scratch.write(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = scratch.write(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    sources = targets.select(F.col("source").alias("of"), "source_size", "target")
    dealt = sizes.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.ceil((F.col("source_size") + 1) / SHARD_WORDS)))

    shards = dealt.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    by_source = apportion(targets, [], "target", F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS), ["source"])
    by_source = by_source.select(F.col("source").alias("of"), F.col("quota").alias("source_quota"))
    seated = shards.join(by_source, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    quotas = scratch.write(apportion(seated, ["source"], "shard_size", F.col("source_quota"), ["shard"]), "quotas")
    quotas = quotas.select(F.col("source").alias("of"), F.col("shard").alias("in_shard"), "shard_size", "quota")

    laid = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(SEED), "doc_id"), "doc_id")
    placed = dealt.drop("of").withColumn("end", F.sum("size").over(laid.rowsBetween(Window.unboundedPreceding, 0)))
    joined = placed.join(quotas, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("in_shard")))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("shard_size") / BLOCK_WORDS))
    quota = F.least(F.col("quota"), MOST_COPIES * blocks)
    rounds = F.floor(quota / blocks)
    start = F.pmod(F.xxhash64("source", "shard", F.lit(SEED)), blocks)
    rest = quota - rounds * blocks
    taken = (rounds * F.col("size") + _taken_before(F.col("end"), rest, blocks, start)
             - _taken_before(F.col("end") - F.col("size"), rest, blocks, start))
    return joined.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "source")


def documents_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document of a folder of tables that the mix takes."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
