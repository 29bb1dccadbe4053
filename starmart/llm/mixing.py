"""Mixing sources to target weights by a low-discrepancy schedule of equal blocks.

Every source's documents are shuffled and laid end to end on a line of words, which is
cut into blocks of equal size; a source that is wanted more than once is laid out again.
Slot t of the mix takes the point frac(t * golden ratio) and gives the slot to the source
whose stretch of the cumulated weights holds it, so any run of slots is close to the
wanted weights. The n-th slot of a source takes its n-th block.

All sums along a line and all ranks are built from per-bucket totals, so a source that
holds most of the rows is still worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import materialize
from starmart.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"

#: Words in a block.
BLOCK = 1024

#: Weights of the sources in code-point order, over and over.
WEIGHTS = (3, 1, 2)

GOLDEN = (5**0.5 - 1) / 2

#: Cells of the lookup from a point to its source, and slots ranked together.
CELLS, RANKED = 1 << 12, 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, passes: float) -> DataFrame:
    """Words to take from each source: by weight, but at most ``passes`` times what it has.

    ``sizes`` holds a row per ``source`` with its ``source_size``. The total is ``share``
    times all sizes. What a full source can't take goes to the others by weight: with
    sources in the order in which they fill up, the level that the rest reach is the first
    one that lies below their own limit. Adds ``rank`` (code-point order, null last) and ``target``.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("rank", F.row_number().over(every) - 1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = ranked.withColumn("weight", F.get(cycle, F.col("rank") % len(weights))).withColumn("most", F.col("source_size") * F.lit(float(passes)))
    filling = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = weighted.withColumn("level", level)
    reached = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "rank", "level"))).over(Window.partitionBy())
    return levels.withColumn("reached", reached["level"]).select(
        "source", "rank", "source_size",
        F.coalesce(F.least("most", F.col("reached") * F.col("weight")), F.col("most")).alias("target"),
    )


def running_total(rows: DataFrame, group: str, bucket: str, order: list, amount) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the rows of the same group that come earlier, by bucket and then ``order``."""
    totals = rows.groupBy(group, bucket).agg(F.sum(amount).alias("in_bucket"))
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, bucket, F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
        .join(offsets, [group, bucket])
        .withColumn("before", F.col("offset") + F.col("within"))
        .drop("offset", "within")
    )


def schedule(quotas: DataFrame) -> DataFrame:
    """Deal slots to sources: (``rank``, ``block``, ``slot``), ``slots`` of them to each ``rank``.

    The sequence gives each source its number of slots but for a few; surplus ones are
    left out and missing ones follow at the end.
    """
    spark = quotas.sparkSession
    count = quotas.agg(F.sum("slots")).first()[0] or 0
    line = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    low = F.coalesce(F.sum("slots").over(line), F.lit(0)) / F.lit(float(max(count, 1)))
    stretches = quotas.withColumn("low", low).withColumn("high", F.col("low") + F.col("slots") / F.lit(float(max(count, 1))))
    cell = lambda point: F.least(F.floor(point * CELLS), F.lit(CELLS - 1)).cast("int")
    lookup = stretches.where("slots > 0").withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    step = 1 << 20
    point = (F.floor(F.col("id") / step) * F.lit(step * GOLDEN % 1) + F.col("id") % step * F.lit(GOLDEN)) % 1
    dealt = (
        spark.range(count)
        .withColumn("point", point)
        .withColumn("cell", cell(F.col("point")))
        .join(lookup, "cell")
        .where("point >= low and point < high")
        .select("rank", "slots", F.col("id").alias("slot"), F.floor(F.col("id") / RANKED).alias("run"))
    )
    ranked = running_total(dealt, "rank", "run", ["slot"], F.lit(1)).where("before < slots").select("rank", F.col("before").alias("block"), "slot")
    got = dealt.groupBy("rank").agg(F.count("*").alias("got"))
    missing = (
        quotas.join(got, "rank", "left")
        .withColumn("got", F.coalesce("got", F.lit(0)))
        .where("got < slots")
        .select("rank", F.explode(F.sequence("got", F.col("slots") - 1)).alias("block"))
        .select("rank", "block", (F.col("block") + count).alias("slot"))
    )
    return ranked.union(missing)


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = 1.5,
    passes: int = 2,
    block: int = BLOCK,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Say how many words the mix takes of every document.

    Returns one row per input row: the id, ``size`` in words (null text: 0),
    ``source_size``, ``target`` (both of its source), ``taken`` (repeats counted, at most
    ``passes`` times the size), ``times`` (how often the mix holds the document's first
    word) and ``first_slot``, where the mix first uses it (null if it never does). A null
    source is a source of its own. Rows that repeat an id count as separate documents.
    """
    sized = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_column).alias("id"),
            F.col(source_column).cast("string").alias("source"),
            F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "sized-documents",
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes, weights, share, passes), "source-targets")
    wanted = F.round("target").cast("long")
    slots = schedule(targets.select("rank", F.ceil(wanted / block).alias("slots")))
    shuffled = F.xxhash64("id", F.lit("mix"))
    known = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop("source")
    spread = known.withColumn("order", shuffled).withColumn("bucket", F.shiftright("order", 54))
    lines = running_total(spread, "rank", "bucket", ["order", "row"], F.col("size"))
    laid = (
        lines.where("size > 0")
        .withColumn("start", F.explode(F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), lambda n: F.col("before") + n * F.col("source_size"))))
        .withColumn("end", F.least(F.col("start") + F.col("size"), wanted))
        .where("start < end")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block))))
    )
    words = F.least("end", (F.col("block") + 1) * block) - F.greatest("start", F.col("block") * block)
    taken = (
        laid.join(slots, ["rank", "block"])
        .groupBy("row")
        .agg(
            F.sum(words).alias("taken"),
            F.sum((F.col("start") >= F.col("block") * block).cast("long")).alias("times"),
            F.min("slot").alias("first_slot"),
        )
    )
    return known.join(taken, "row", "left").select(
        F.col("id").alias(id_column), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).alias("taken"), F.coalesce("times", F.lit(0)).alias("times"), "first_slot",
    )


def mix_sources_job(spark: SparkSession, data: str) -> DataFrame:
    """How much of every document a mix of one and a half times the corpus takes."""
    return mix_sources(read_table(spark, data, "documents"))
