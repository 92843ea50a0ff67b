"""Mix the sources of a corpus to target weights with a low-discrepancy schedule.

1. Every source has a weight.  Its target is its share of all words, but at most ``MAX_PASSES`` times
   its own size; what that cuts off goes to the other sources by weight.
2. The documents of a source are laid end to end in a random order that a seed fixes, and that line
   of words is cut into blocks of equal size.
3. The schedule has one slot per block of the mix.  Slot ``t`` takes the source in whose part of the
   cumulative targets the golden-ratio point ``frac(t * phi)`` falls, so every stretch of the
   schedule holds the sources in nearly the target proportions.
4. The k-th slot of a source takes its k-th block of words, running on from its end to its start.  The last slot is
   cut at the target, and a source whose slots end before it gets one more, so each source takes its target exactly.

A document takes part with as many words as the scheduled blocks cover of it, repeats counted.

Everything is DataFrame expressions.  Positions within a source and ranks within the schedule come from sums
over hashed or numbered ranges plus a running sum over the ranges, so no task sorts a whole source.
Null texts have no words and are never taken; documents without a source form one of their own, the last.
Repeated rows are separate documents.  An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import land, row_key, table

#: weights of the sources in code-point order, repeating; a source without a name comes last
WEIGHTS = (5.0, 2.0, 1.0)
MAX_PASSES = 3
#: words in a block
BLOCK_WORDS = 64
#: slots of the schedule that one task ranks, and documents of a source that one task orders
RANGE_SLOTS, RANGES = 65_536, 1_024
GRID = 1_024
GOLDEN = 0.6180339887498949
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """(source, source_size, target, low, high) from (source, source_size), one row a source.

    Sources that reach their limit are those with the least size per weight; the level at which the
    others share the rest follows from running sums in that order.  ``low`` and ``high`` bound the source's
    part of the cumulative targets, from 0 to 1.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    ranked = sizes.withColumn("place", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    limit = F.col("source_size").cast("double") * max_passes
    by_level = Window.orderBy("full_at", "place")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    levels = (ranked.withColumn("weight", weight).withColumn("limit", limit)
              .withColumn("full_at", F.col("limit") / F.col("weight")).withColumn("level", level)
              # the first source that does not reach its limit sets the level of all that follow
              .withColumn("common", F.min(F.when(F.col("level") <= F.col("full_at"),
                                                 F.struct("full_at", "place", "level"))).over(every)["level"]))
    target = F.least(F.col("limit"), F.coalesce(F.col("common"), F.col("full_at")) * F.col("weight"))
    up_to = F.sum("target").over(Window.orderBy("place"))
    total = F.sum("target").over(every)
    return (levels.withColumn("target", target).withColumn("sum", up_to).withColumn("total", total)
            .select("source", "place", "source_size", "target",
                    F.try_divide(F.col("sum") - F.col("target"), F.col("total")).alias("low"),
                    F.when(F.col("sum") >= F.col("total"), F.lit(1.0))
                    .otherwise(F.try_divide("sum", "total")).alias("high")))


def _running(df: DataFrame, group: str, part: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of ``group`` before this one, in (part, order)."""
    valued = df.withColumn("__value", value)
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    bases = (valued.groupBy(group, part).agg(F.sum("__value").alias("__sum"))
             .select(group, part, F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__base")))
    within = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (valued.withColumn("__in", F.coalesce(F.sum("__value").over(within), F.lit(0)))
            .join(bases, [group, part]).withColumn(name, F.col("__base") + F.col("__in"))
            .drop("__value", "__in", "__base"))


def schedule(targets: DataFrame, total_words: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(place, block, from, to, times): how often the mix takes each stretch of words of each source's blocks.

    A source repeats endlessly, and each of its slots takes the next ``block_words`` words, across its end where need
    be.  The slot that reaches the source's target is cut there; a closing slot takes what is left when its slots end before.
    """
    spark = targets.sparkSession
    slots = spark.range(-(-total_words // block_words)).withColumn(
        "point", F.col("id") * F.lit(GOLDEN) - F.floor(F.col("id") * F.lit(GOLDEN)))
    # sources and slots meet in the cells of a grid; then every slot falls into exactly one source's part
    cell = F.floor(F.col("point") * GRID)
    cells = F.sequence(F.floor(F.col("low") * GRID), F.floor(F.col("high") * GRID))
    wanted = targets.where("low < high").select("place", "source_size", F.round("target").cast("bigint").alias("goal"), "low", "high")
    drawn = (slots.withColumn("cell", cell).join(wanted.withColumn("cell", F.explode(cells)), "cell")
             .where("point >= low and point < high"))
    ranked = land(_running(drawn.select("id", "place", F.floor(F.col("id") / RANGE_SLOTS).alias("part")),
                           "place", "part", ["id"], F.lit(1), "rank").select("place", "rank"), "slots")
    ends = ranked.groupBy("place").agg(F.count(F.lit(1)).alias("rank"))
    goals = wanted.select("place", "source_size", "goal")
    closing = goals.join(ends, "place", "left").select(
        *goals.columns, (F.coalesce("rank", F.lit(0)) * block_words).alias("at"), F.col("goal").alias("end"))
    taken = ranked.join(goals, "place").select(
        *goals.columns, (F.col("rank") * block_words).alias("at"),
        F.least("goal", (F.col("rank") + 1) * block_words).alias("end")).unionByName(closing).where("at < end")
    size, turn = F.col("source_size"), F.col("turn")
    once = (taken.withColumn("turn", F.explode(F.sequence(F.floor(F.col("at") / size), F.floor((F.col("end") - 1) / size))))
            .select("place", (F.greatest("at", turn * size) - turn * size).alias("from"),
                    (F.least("end", (turn + 1) * size) - turn * size).alias("to")))
    return _by_block(once, "from", "to", block_words).groupBy("place", "block", "from", "to").agg(F.count(F.lit(1)).alias("times"))


def _by_block(stretches: DataFrame, start: str, end: str, block_words: int) -> DataFrame:
    """Cut stretches of words at the edges of blocks and add ``block``."""
    blocks = F.sequence(F.floor(F.col(start) / block_words), F.floor((F.col(end) - 1) / block_words))
    return (stretches.withColumn("block", F.explode(blocks))
            .withColumn(start, F.greatest(start, F.col("block") * block_words))
            .withColumn(end, F.least(end, (F.col("block") + 1) * block_words)))


def mix_sources(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                seed: int = 17, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target, taken (words), passes and row.

    ``passes`` is how often the mix starts the document: the number of whole copies to write when documents
    are not to be cut.  ``row`` is the ``row_key`` of the document.
    """
    sized = land(documents.select(row_key(doc_id, text).alias("row"), F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                                  word_count(F.col(text)).alias("size")), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = land(source_targets(sizes), "targets")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    named = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    shuffled = named.withColumn("draw", F.xxhash64(F.lit(seed), "row"))
    placed = land(_running(shuffled.withColumn("part", F.pmod("draw", F.lit(RANGES))), "place", "part",
                           ["draw"], F.col("size"), "start"), "placed")
    words = placed.where("size > 0").select("place", "start", F.col("start").alias("first"), (F.col("start") + F.col("size")).alias("last"))
    covered = F.greatest(F.lit(0), F.least("last", "to") - F.greatest("first", "from"))
    starts = F.col("start").between(F.col("from"), F.col("to") - 1).cast("int")
    taken = (_by_block(words, "first", "last", block_words).join(schedule(targets, total, block_words), ["place", "block"])
             .groupBy("place", "start").agg(F.sum(covered * F.col("times")).alias("taken"),
                                            F.sum(starts * F.col("times")).alias("passes")))
    zero = F.lit(0).cast("bigint")
    return (placed.join(taken,
                        (placed["place"] == taken["place"]) & (placed["start"] == taken["start"]) & (placed["size"] > 0),
                        "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.coalesce("taken", zero).alias("taken"), F.coalesce("passes", zero).alias("passes"), "row"))


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mix_sources(table(spark, data_dir, "documents")).drop("row")
