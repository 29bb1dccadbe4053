"""Conversations rebuilt from messages that quote what they answer.

Lines that begin with ``>`` are quotations, nested as deep as they have such marks. What a
message quotes directly comes from the message it answers: its whole text, paragraphs or
single lines. Each of these passages is normalised, hashed and looked up among the passages
of earlier messages. A message goes first whose whole text is quoted with all that is quoted below it. Only where
there is none, paragraphs and lines are looked up, and the message that holds most of the quoted text is the one answered.
The deeper levels are what that message quoted in turn. They are part of the key, as many of
them as both sides have, so a text that was sent many times is told apart by what it answered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import materialize

#: Marks of quotation at the start of a line; without a group to repeat, its length costs no stack.
MARKS = r"^[\s>]*>"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"\s", ""))


def _lines(text: Column) -> Column:
    """The lines without their marks, each with its level."""
    bare = lambda line: F.regexp_replace(line, MARKS + r" ?", "")
    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), lambda x: F.struct(_level(x).alias("level"), bare(x).alias("line")))


def _at_level(lines: Column, level: Column) -> Column:
    """The text quoted exactly so many times."""
    return F.array_join(F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["line"]), "\n")


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _passages(lines: Column, level: int) -> Column:
    """Hashes and lengths of the whole text at a level, which comes first, its paragraphs and its lines; other levels part paragraphs."""
    text = F.array_join(F.transform(lines, lambda x: F.when(x["level"] == level, x["line"]).otherwise("")), "\n")
    parts = F.transform(F.concat(F.array(text), F.split(text, r"\n\s*\n"), F.split(text, "\n")), _normal)
    return F.transform(F.array_distinct(F.filter(parts, lambda x: x != "")), lambda x: F.struct(F.md5(x).alias("passage"), F.length(x).alias("length")))


def _quoted(lines: Column) -> Column:
    """The levels of quotations, the least deep first, each with the hash of its text."""
    levels = F.array_sort(F.array_distinct(F.transform(F.filter(lines, lambda x: x["level"] > 0), lambda x: x["level"])))
    return F.transform(levels, lambda k: F.struct(k.alias("level"), F.md5(_normal(_at_level(lines, k))).alias("text")))


def _keys(messages: DataFrame, passages: Column, above: int, wanted: DataFrame | None = None, fully: bool = False) -> DataFrame:
    """A row per passage and number of levels deeper than ``above`` in its ``key``; the last ``depth`` says that no more follow.

    Passages that aren't in ``wanted`` are left out, and with ``fully`` keys that hold only some of the levels.
    """
    deeper = F.transform(F.filter("quoted", lambda x: x["level"] > above), lambda x: x["text"])
    key = lambda *parts: F.md5(F.concat_ws("\n", "p.passage", *parts))
    some = F.transform(F.sequence(F.size("deeper") if fully else F.lit(0), F.size("deeper")), lambda n: key(F.slice("deeper", F.lit(1), n)))
    each = messages.where("id is not null").select("id", "bucket", deeper.alias("deeper"), F.explode(passages).alias("p"))
    if wanted is not None:
        each = each.join(wanted, F.col("p.passage") == F.col("wanted"), "left_semi")
    return each.select("id", "bucket", "p", F.posexplode(F.concat(some, F.array(key("deeper", F.lit("end"))))).alias("depth", "key"))


def latest_before(asked: DataFrame, said: DataFrame) -> DataFrame:
    """Add ``parent`` to the asked rows: the largest smaller id that was said with the same key.

    ``bucket`` grows with the id. What earlier buckets hold is found from one row for each,
    so a key that many messages share is looked up by many tasks.
    """
    both = asked.withColumn("said", F.lit(None).cast(said.schema["id"].dataType)).unionByName(said.withColumn("said", F.col("id")), allowMissingColumns=True)
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("key", "bucket").agg(F.max("said").alias("last")).select("key", "bucket", F.max("last").over(earlier).alias("carried"))
    within = Window.partitionBy("key", "bucket").orderBy("id", F.col("said").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    near = both.withColumn("near", F.max("said").over(within)).where("said is null")
    return near.join(carried, ["key", "bucket"]).withColumn("parent", F.coalesce("near", "carried")).where("parent is not null")


def _answered(asked: DataFrame, said: DataFrame) -> DataFrame:
    """The message (``id``) and the one before it (``parent``) that holds most of what it quotes; of equal ones the latest."""
    asked = asked.select("id", "bucket", "key", "depth", "p.passage", "p.length")
    return (
        latest_before(asked, said.select("id", "bucket", "key"))
        .groupBy("id", "passage")
        .agg(F.max(F.struct("depth", "parent", "length")).alias("best"))
        .groupBy("id", "best.parent")
        .agg(F.sum("best.length").alias("matched"), F.max("best.depth").alias("depth"))
        .groupBy("id")
        .agg(F.max(F.struct("matched", "depth", "parent"))["parent"].alias("parent"))
    )


def rebuild_conversations(messages: DataFrame, id_column: str = "message_id", text_column: str = "text") -> DataFrame:
    """Find what each message answers and remove its quotations.

    Ids must grow with time: a message answers an earlier one, the latest if several are
    alike. Returns one row per input row with its other columns: ``text`` without
    quotations, ``parent_id`` (null if it answers nothing known), ``conversation_id`` (the
    id of the message that began it) and ``depth`` (answers since then), which put a
    conversation in reply order. Null texts are empty, and an empty text is never what a
    quotation is looked up by. A null id starts a conversation of its own; rows that repeat
    an id count as one message.
    """
    lines = _lines(F.col(text_column))
    kept = [c for c in messages.columns if c not in (id_column, text_column, "parent_id", "conversation_id", "depth")]
    spread = F.when(F.col(id_column).isNull(), F.xxhash64(text_column))
    split = messages.repartitionByRange(F.col(id_column), spread).select(
        F.col(id_column).alias("id"), F.spark_partition_id().alias("bucket"), lines.alias("lines"),
        F.struct(*[F.col(c) for c in kept] or [F.lit(None).cast("string").alias("none")]).alias("rest"),
    )
    parsed = materialize(
        split.select(
            "id", "bucket", "rest", F.trim(_at_level(F.col("lines"), F.lit(0))).alias("own"),
            _passages(F.col("lines"), 0).alias("says"), _passages(F.col("lines"), 1).alias("asks"), _quoted(F.col("lines")).alias("quoted"),
        ),
        "parsed-messages",
    )
    first = lambda passages: F.slice(passages, 1, 1)
    by_whole = materialize(_answered(_keys(parsed, first("asks"), 1, fully=True), _keys(parsed, first("says"), 0)), "answered-by-whole-text")
    rest = parsed.where(F.size("asks") > 0).join(by_whole, "id", "left_anti")
    wanted = rest.select(F.explode("asks.passage").alias("wanted")).distinct()
    parents = by_whole.union(_answered(_keys(rest, F.col("asks"), 1), _keys(parsed, F.col("says"), 0, wanted)))
    roots = conversation_roots(parents)
    return parsed.join(roots, "id", "left").select(
        F.col("id").alias(id_column), F.col("own").alias(text_column), F.col("parent").alias("parent_id"),
        F.coalesce("root", "id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), *[F.col("rest")[c].alias(c) for c in kept],
    )


def conversation_roots(parents: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to (``id``, ``parent``) rows by doubling the steps up.

    Only rows that haven't reached their root go on, so one long conversation costs the short ones nothing.
    """
    climbing = materialize(parents.select("id", "parent", F.col("parent").alias("root"), F.lit(1).alias("depth")), "reply-steps")
    arrived = climbing.limit(0)
    while not climbing.isEmpty():
        above = arrived.union(climbing).select(F.col("id").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        stepped = materialize(climbing.join(above, "root", "left"), "reply-steps")
        arrived = arrived.union(stepped.where("higher is null").select("id", "parent", "root", "depth"))
        climbing = stepped.where("higher is not null").select("id", "parent", F.col("higher").alias("root"), (F.col("depth") + F.col("more")).alias("depth"))
    return arrived
