"""Mixes sources to target weights by hash thresholds, without sorting documents.

Every document gets a fixed pseudo-random position from a hash. Words are summed by source and hash
bucket; in the running sum of a source's buckets one bucket holds the point where its budget is
spent. Only that boundary bucket is split into finer ones, until it is a single position. A source
then takes exactly the documents below its threshold, found by a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landtake.session import save_work

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2.0
#: Bits of the hash that one histogram resolves, and how many histograms use up all its 60 bits.
BUCKET_BITS = 12
LEVELS = 5


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """Target words of each source: ``source, source_size, target``.

    ``sizes`` has one row for each document with ``source`` and ``size``. Weights repeat along the
    sources in code point order, null last. A source gets its weight's share of ``share`` times all
    words, but at most ``most`` times its own; the excess goes to the others by weight. With the
    sources in the order in which they reach that limit, running sums give the level at which
    everything is shared out. These windows see one short row for each source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    full = F.col("source_size") * most
    by_limit = Window.orderBy(F.col("limit"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = (
        totals.withColumn("weight", weight)
        .withColumn("limit", full / F.col("weight"))
        .withColumn("spent", F.coalesce(F.sum(full).over(before), F.lit(0.0)))
        .withColumn("sharing", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(everything) * share - F.col("spent")) / F.col("sharing"))
        # The first source below its limit sets the level; counting later ones as full lowers it.
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("limit"), F.col("level"))).over(everything))
    )
    target = F.least(full, F.coalesce(F.col("level") * F.col("weight"), full))
    return ranked.select("source", "source_size", target.alias("target"))


def _bucket(level: int) -> Column:
    """Place of a row among the buckets of one level."""
    return F.shiftright("position", BUCKET_BITS * (LEVELS - 1 - level))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
        most: float = MOST_REPEATS) -> DataFrame:
    """How many words the mix takes from each document.

    Returns doc_id, source, size (words of the text, null: 0), source_size, target (of its source),
    copies (how often the document is taken) and taken (size times copies). A source whose target
    exceeds its size takes all its documents once and some again; none is taken more than ``most``
    times, rounded up. The words taken miss the target by at most half a document, or half a group
    of rows that repeat in id and text, which are taken together. Null sources form one source. An
    empty table gives no rows. The result depends only on the rows, not on their order.

    Sizes and positions are written once to a small table in the shared work folder.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    position = F.shiftright(F.xxhash64("doc_id", "text"), 4).bitwiseAND((1 << (BUCKET_BITS * LEVELS)) - 1)
    rows = save_work(docs.select("doc_id", "source", size.alias("size"), position.alias("position")))
    targets = source_targets(rows, weights, share, most)
    per_size = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # The work left after whole copies of the source: words below the open bucket, and that bucket.
    state = targets.withColumn("whole", F.floor(per_size + 1e-12)).select(
        "*", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"), F.lit(0).cast("long").alias("open")
    )
    state = save_work(state)
    same = F.col("r.source").eqNullSafe(F.col("s.source"))
    for level in range(LEVELS):
        inside = _bucket(level - 1) == F.col("s.open") if level else F.lit(True)
        sums = (
            rows.alias("r").join(state.alias("s"), same & inside)
            .groupBy("s.source", _bucket(level).alias("bucket")).agg(F.sum("r.size").alias("words"))
        )
        running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        # The bucket in which the budget runs out: the first whose running sum reaches it.
        boundary = (
            sums.withColumn("upto", running).alias("b")
            .join(state.select("source", "budget").alias("s"), F.col("b.source").eqNullSafe(F.col("s.source")))
            .filter(F.col("upto") >= F.col("budget"))
            .groupBy("b.source")
            .agg(F.min(F.struct("bucket", (F.col("budget") - F.col("upto") + F.col("words")).alias("left"), "words")).alias("at"))
        )
        state = save_work(
            state.alias("s").join(boundary.alias("r"), same, "left").select(
                "s.source", "source_size", "target", "whole",
                F.coalesce("at.left", F.lit(0.0)).alias("budget"),
                # Rounding can leave a full budget a hair above the last sum: then take everything.
                F.coalesce("at.bucket", F.lit((1 << (BUCKET_BITS * (level + 1))) - 1)).alias("open"),
                F.coalesce("at.words", F.lit(0)).alias("words"),
            )
        )
    below = (F.col("position") < F.col("open")) | (
        (F.col("position") == F.col("open")) & (2 * F.col("budget") >= F.col("words")) & (F.col("budget") > 0)
    )
    copies = (F.col("whole") + below.cast("long")).cast("long")
    return (
        rows.alias("r").join(state.alias("s"), same)
        .select("doc_id", "r.source", "size", "source_size", "target", copies.alias("copies"))
        .withColumn("taken", F.col("size") * F.col("copies"))
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken")
