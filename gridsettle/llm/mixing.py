"""Mixing of document sources to target weights by weighted fair queueing.

Every source hands out its documents in a random order, over again when it runs out.
A document finishes at the words its source has handed out by then, divided by the
source's target, so all sources reach their targets at the same virtual time. The
mix is all documents in the order of their finish, up to the total budget.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridsettle.llm.common import decided, row_key, running_total, stored, words

# Weights of the sources in the order of their names, over again from the start.
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
# Rows of one source that one task puts in order.
ROWS_PER_BUCKET = 20_000
# Steps of virtual time in which the mix is added up.
TIME_STEPS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Share the total of `sizes` (source, size) among its sources: source, source_size, target.

    Sources share by weight, but none gets more than `most_repeats` times its size; what
    is over goes to the others, again by weight. Sources fill up in the order of
    capacity per weight, so the common level of those left follows from running sums.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    most = most_repeats * F.col("source_size")
    by_level = Window.orderBy(most / F.col("weight"), F.col("source").isNull(), "source")
    before, everything = by_level.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    earlier = lambda x: F.coalesce(F.sum(x).over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - earlier(most)) / (F.sum("weight").over(everything) - earlier(F.col("weight")))
    shared = F.max(F.when(most / F.col("weight") > F.col("level"), F.col("level"))).over(everything)
    return (
        totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
        .withColumn("level", level)
        .select("source", "source_size", F.least(most.cast("double"), shared * F.col("weight")).alias("target"))
    )


def mix_schedule(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Decide how often and when each of `documents` (doc_id, source, text) enters the mix.

    One row per row: doc_id, row_key (of all columns), source, size (words),
    source_size, target (words of its source in the mix) and finishes, the virtual
    times of its copies in the mix; none if it is left out. A null or empty text has
    size 0. A null source comes last. Repeated rows are scheduled one by one. Reruns
    agree. Other columns are ignored; an empty table gives no rows.
    """
    sized = documents.select(F.col("doc_id").cast("long"), "source", row_key(documents).alias("row_key"), F.size(words(F.col("text"))).cast("long").alias("size"))
    sized = stored(sized, "sized-documents")
    bits = max(1, ceil(log2(max(1, sized.count()) / ROWS_PER_BUCKET)))
    targets = stored(source_targets(sized, weights, most_repeats), "targets")
    ticket = F.xxhash64("row_key", F.lit("mix"))
    drawn = sized.withColumns({"ticket": ticket, "bucket": F.shiftrightunsigned(ticket, 64 - bits)})
    handed = running_total(drawn, ["source"], "bucket", ["ticket", "doc_id", "size"], "size", "handed_out")
    named = targets.withColumnRenamed("source", "_source")
    queued = handed.join(F.broadcast(named) if targets.count() <= 10_000 else named, F.col("source").eqNullSafe(F.col("_source")))

    def finish(repeat: Column) -> Column:
        return F.try_divide(repeat * F.col("source_size") + F.col("handed_out"), "target")

    finishes = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), finish)
    queued = queued.select("doc_id", "row_key", "source", "size", "source_size", "target", finishes.alias("all_finishes"))
    queued = stored(queued, "queued-documents")
    end = _end_of_mix(queued)
    within = F.when(F.col("size") > 0, F.filter("all_finishes", lambda t: t <= end))
    return queued.withColumn("finishes", F.coalesce(within, F.array().cast("array<double>"))).drop("all_finishes")


def _end_of_mix(queued: DataFrame) -> float:
    """The virtual time of the last copy within the budget, when all are taken in order of finish."""
    copies = queued.where("size > 0").select("size", F.explode("all_finishes").alias("finish"))
    step = F.least(F.floor(F.col("finish") * TIME_STEPS), F.lit(2 * TIME_STEPS))
    steps = copies.groupBy(step.alias("step")).agg(F.sum("size").alias("size"))
    budget = queued.agg(F.sum("size")).first()[0] or 0
    up_to = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    full = steps.withColumn("total", F.sum("size").over(up_to)).where(F.col("total") <= budget)
    done, total = full.agg(F.coalesce(F.max("step"), F.lit(-1)), F.coalesce(F.max("total"), F.lit(0))).first()
    # Only the next step holds the end; its copies are put in order one by one.
    following = copies.where(step == F.lit(done + 1)).groupBy("finish").agg(F.sum("size").alias("size"))
    in_order = Window.orderBy("finish").rowsBetween(Window.unboundedPreceding, 0)
    last = following.withColumn("total", F.sum("size").over(in_order)).where(F.col("total") + total <= budget)
    return max((done + 1) / TIME_STEPS, last.agg(F.coalesce(F.max("finish"), F.lit(0.0))).first()[0])


def mix_documents(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The mix itself: all columns of `documents`, a row per copy, in the order of finish.

    Copies of repeated rows stand for the rows together. The order is global over the
    partitions of the result.
    """
    schedule = mix_schedule(documents, weights, most_repeats).where(F.size("finishes") > 0)
    copies = schedule.groupBy("row_key").agg(F.flatten(F.collect_list("finishes")).alias("finishes"))
    mixed = decided(documents, copies).select("document", "row_key", F.explode("finishes").alias("finish"))
    return mixed.orderBy("finish", "row_key").select("document.*")
