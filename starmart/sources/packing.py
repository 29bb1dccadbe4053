"""Many small files packed, each one whole, into few stored files near a chosen size.

Files are planned in shares, one task a share. In each share the largest file goes first, and each
into the fullest stored file that still has room. That leaves at most one stored file a share no more than half full,
and these few are packed once more, so in the end no two stored files would fit into one.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import materialize, staging_path
from starmart.sources.csv import land_files
from starmart.sources.tables import read_table

#: Files that one task plans for.
FILES_PER_SHARE = 100_000

#: Bytes a stored file holds at most, unless it is a single larger file.
TARGET_BYTES = 1_000_000


def pack(sizes: Sequence[int], target: int) -> list[int]:
    """The bin of each size. No bin exceeds ``target`` but for a single larger size; at most one is no more than half full."""
    bins, room, opened = [0] * len(sizes), [], 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = bisect_left(room, (sizes[i],))
        if at < len(room):
            left, bins[i] = room.pop(at)
        else:
            left, bins[i], opened = target, opened, opened + 1
        insort(room, (left - sizes[i], bins[i]))
    return bins


def plan_packing(sizes: DataFrame, target: int = TARGET_BYTES, per_share: int = FILES_PER_SHARE) -> DataFrame:
    """Add ``stored_file`` to rows of (``source_file``, ``size_bytes``)."""
    shares = max(1, -(-sizes.count() // per_share))

    def plan(files: pd.DataFrame) -> pd.DataFrame:
        bins = pack(files["size_bytes"].tolist(), target)
        return files.assign(stored_file=[b * shares + s for b, s in zip(bins, files["share"], strict=True)]).drop(columns="share")

    dealt = sizes.select("source_file", "size_bytes", F.pmod(F.xxhash64("source_file"), F.lit(shares)).alias("share"))
    planned = materialize(dealt.groupBy("share").applyInPandas(plan, "source_file string, size_bytes long, stored_file long"), "packing-plan")
    moves = _half_full_together(planned, target)
    if not moves:
        return planned
    moved = F.broadcast(planned.sparkSession.createDataFrame([*moves.items()], "stored_file long, moved_to long"))
    return planned.join(moved, "stored_file", "left").select("source_file", "size_bytes", F.coalesce("moved_to", "stored_file").alias("stored_file"))


def _half_full_together(planned: DataFrame, target: int) -> dict[int, int]:
    """Which stored files to put into which others; only those no more than half full, at most one a share, are looked at here."""
    filled = planned.groupBy("stored_file").agg(F.sum("size_bytes").alias("size"))
    half_full = F.col("size") * 2 <= target
    small = filled.where(half_full).orderBy("stored_file").collect()
    bins = pack([r.size for r in small], target)
    names = {b: r.stored_file for b, r in zip(bins, small, strict=True)}
    moves = {r.stored_file: names[b] for b, r in zip(bins, small, strict=True)}
    held = Counter()
    for r in small:
        held[moves[r.stored_file]] += r.size
    last = next((name for name, size in held.items() if 2 * size <= target), None)
    if last is not None:
        others = [(size, name) for name, size in held.items() if name != last]
        least = filled.where(~half_full).agg(F.min(F.struct("size", "stored_file")).alias("least")).first().least
        size, name = min([*others, *([tuple(least)] if least else [])], default=(target, last))
        if size + held[last] <= target:
            moves = {old: name if new == last else new for old, new in moves.items()}
    return {old: new for old, new in moves.items() if old != new}


def pack_files(lines: DataFrame, root: str, target: int = TARGET_BYTES, per_share: int = FILES_PER_SHARE) -> DataFrame:
    """Store the lines of many files in few files under ``root``, a new folder, and return what is stored.

    ``lines`` holds (``source_file``, ``line_no``, ``line``), and a file's size is that of its lines as UTF-8 with a
    line feed each. A source file is never split, so one larger than ``target`` is stored by itself, by one task.
    Lines are stored unchanged, with carriage returns and byte-order marks. No lines give no files.
    """
    size = F.sum(F.octet_length("line") + F.lit(1).cast("long"))
    plan = plan_packing(lines.groupBy("source_file").agg(size.alias("size_bytes")), target, per_share)
    placed = lines.select("source_file", "line_no", "line").join(plan.drop("size_bytes"), "source_file")
    ordered = placed.repartition("stored_file").sortWithinPartitions("stored_file", "source_file", "line_no")
    ordered.write.partitionBy("stored_file").parquet(root)
    return packed_files(lines.sparkSession, root)


def packed_files(spark: SparkSession, root: str) -> DataFrame:
    """All lines under ``root`` with the number of the stored file that holds them."""
    return spark.read.schema("source_file string, line_no long, line string, stored_file long").parquet(root)


def restore_files(spark: SparkSession, root: str, names: Sequence[str], raw_root: str) -> None:
    """Write packed source files back as they were, each under its name in ``raw_root``."""
    land_files(packed_files(spark, root).where(F.col("source_file").isin(*names)), raw_root)


def raw_file_compaction_job(spark: SparkSession, root: str) -> DataFrame:
    """The delivered CSV files packed: each one's size and the stored file that holds it, read from the stored files."""
    packed = pack_files(read_table(spark, root, "trip_csv_lines"), staging_path(spark, "packed-files"))
    size = F.sum(F.octet_length("line") + F.lit(1).cast("long"))
    return packed.groupBy("source_file", "stored_file").agg(size.alias("size_bytes")).select("source_file", "size_bytes", "stored_file")
