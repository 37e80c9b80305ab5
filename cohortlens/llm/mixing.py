"""Mixing sources to target weights, with DataFrame functions only.

Every document has a fixed position, a hash of its id. A source's share is the
documents below a threshold position, so a larger share always contains a
smaller one and a rerun takes the same documents. The threshold is found from
sums per source and bucket of positions; only the bucket in which the budget
ends is then split further. No document is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.words import WORD
from cohortlens.operators.keys import join_checked
from cohortlens.session import materialize

POSITION_BITS = 60
BUCKET_BITS = 12
ROUNDS = 3


def position() -> Column:
    """Where a document stands in its source's order: a hash of its id, or of its text where it has none."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.col("text"))), 64 - POSITION_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[int], most_repeats: int) -> DataFrame:
    """Words that the mix takes of each source, from rows of source and size.

    Sources in order (null last) weigh ``weights``, repeating, and share the
    size of all; none gets more than ``most_repeats`` times its own size, and
    what it can't use goes to the others by weight. That is the same as one
    level of words per unit of weight, under which each source takes the
    lesser of its limit and its weight times the level.
    """
    one_row_each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((rank - 1) % len(weights) + 1).cast("int")).cast("double")
    limit = F.col("source_size") * F.lit(float(most_repeats))
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    used_up = F.coalesce(F.sum("limit").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        one_row_each.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", (F.col("total") - used_up) / weight_left)
        .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def position_thresholds(placed: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the position below which its documents add up to its budget.

    ``placed`` has source, position and size; ``budgets`` source and budget.
    After the last round the sum misses the budget by at most half the size of
    the documents that share its last bucket, normally a single one.
    """
    found = materialize(budgets.select(F.col("source").alias("of"), F.lit(0).cast("bigint").alias("bucket"), F.col("budget").alias("left"), F.lit(0.0).alias("own")))
    for step in range(1, ROUNDS + 1):
        shift = POSITION_BITS - step * BUCKET_BITS
        parent = F.shiftright("position", min(shift + BUCKET_BITS, 63)) == F.col("bucket")
        inside = join_checked(placed, found, F.col("source").eqNullSafe(F.col("of")) & parent)
        sums = inside.groupBy("of", "left", F.shiftright("position", shift).alias("next")).agg(F.sum("size").alias("own"))
        running = F.sum("own").over(Window.partitionBy("of").orderBy("next"))
        over = sums.withColumn("running", running).where(F.col("running") > F.col("left"))
        first = over.groupBy("of").agg(F.min(F.struct("next", (F.col("left") - F.col("running") + F.col("own")).alias("left"), F.col("own").cast("double").alias("own"))).alias("at"))
        found = materialize(first.select("of", F.col("at.next").alias("bucket"), "at.left", "at.own"))
    last = F.col("bucket") + F.when(2 * F.col("left") > F.col("own"), 1).otherwise(0)
    return found.select("of", F.shiftleft(last, POSITION_BITS - ROUNDS * BUCKET_BITS).alias("threshold"))


def _shares(placed: DataFrame, weights: Sequence[int], most_repeats: int) -> DataFrame:
    """One row per source, as a struct ``share``: source, source_size, target, how often its documents
    are taken whole, and the position below which they are taken once more."""
    targets = source_targets(placed, weights, most_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = targets.withColumn("whole", whole).withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
    targets = materialize(targets)
    shares = targets.join(position_thresholds(placed, targets), F.col("source").eqNullSafe(F.col("of")), "left")
    return materialize(shares.select(F.struct("source", "source_size", "target", "whole", F.coalesce("threshold", F.lit(0)).alias("threshold")).alias("share")))


def _placed(docs: DataFrame) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    return materialize(docs.select("doc_id", "source", position().alias("position"), size.alias("size")))


def _copies(at: Column) -> Column:
    return (F.col("share.whole") + F.when(at < F.col("share.threshold"), 1).otherwise(0)).cast("int")


def plan_mix(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """How often the mix takes each document, from doc_id, source and text:
    doc_id, source, size (words), source_size, target, copies, taken (size
    times copies).

    A source whose target exceeds its size is taken whole as often as it fits,
    and once more below the threshold. Equal ids have equal positions and are
    taken alike. Documents without words have size 0 and take part without
    changing any sum. An empty table gives no rows.
    """
    placed = _placed(docs)
    shares = _shares(placed, weights, most_repeats)
    rows = join_checked(placed, shares, F.col("source").eqNullSafe(F.col("share.source"))).withColumn("copies", _copies(F.col("position")))
    return rows.select("doc_id", placed["source"], "size", "share.source_size", "share.target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mix(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as ``plan_mix`` says, with all their columns."""
    shares = _shares(_placed(docs), weights, most_repeats)
    rows = docs.select(F.struct(*map(docs.__getitem__, docs.columns)).alias("row"), docs["source"].alias("from"), position().alias("position"))
    taken = join_checked(rows, shares, F.col("from").eqNullSafe(F.col("share.source")))
    return taken.select(F.explode(F.array_repeat("row", _copies(F.col("position")))).alias("row")).select("row.*")
