"""Documents that share most of their word shingles: a similarity join by Jaccard.

The number of shingles that two documents share is an entry of M times its transpose,
where M has a row per document and a column per shingle. The product is made in blocks:

1. *Rare columns.* Each row lists its rarest columns only, as many as the size of any
   partner allows: rows linked at 90 % meet in one of the rarest tenth. How rare a column
   is comes from counts over all documents, in a table of fixed size.
2. *Bounds.* From both sizes follows how many columns a linked pair must share and in how
   many it may differ. Pairs that meet too late in either list, or whose column blocks
   differ in more counts than that (compared by parity), are dropped uncounted.
3. *All columns.* Overlaps of the pairs left are added up over blocks of columns, until
   the pair has enough or can't reach it any more.

Equal rows are one row, so copies cost nothing. Of many rows that meet in one column,
each is first compared with a single one of them. Rows that this connects need no further
comparison with each other; only those still apart are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.text import LOWER, Memo, id_and_text, map_texts
from starmart.session import materialize
from starmart.sources.tables import read_table

#: Cells in which columns are counted. Columns that share a cell count as equally common, which costs time, never links.
CELLS = 1 << 18

#: Tasks pass their counts on in so many pieces.
PIECES = 64

#: Blocks of columns whose counts are compared by parity.
PARITY_BLOCKS = 512

#: Columns of a row whose overlap is counted at once.
COLUMN_BLOCK = 4_096

#: Bits that remember which documents must be read again: 2 MB.
FLAGS = 1 << 24

_ODD = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio


def _word_hashes() -> Memo:
    return Memo(xxhash.xxh64_intdigest)


def columns_of(text: bytes, width: int, word_hash: Memo) -> np.ndarray:
    """64-bit hashes of the different shingles of a UTF-8 text, ascending. With fewer than ``width`` words all of them are one shingle."""
    words = text.translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(word_hash.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * _ODD
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def column_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents hold the columns of each cell, over all documents, on a logarithmic scale."""
    size = CELLS // PIECES

    def pieces(cells: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"piece": np.arange(PIECES), "cells": pa.array([c.tobytes() for c in cells], pa.binary())})

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_hash, cells = _word_hashes(), np.zeros(CELLS, np.int64)
        for part in parts:
            waiting = [columns_of(text, width, word_hash) for text in part.column("body").to_pylist()]
            if waiting:
                cells += np.bincount((np.concatenate(waiting) % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        yield pieces(cells.reshape(PIECES, size))

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for part in parts:
            for piece, cells in zip(part.column("piece").to_pylist(), part.column("cells").to_pylist(), strict=True):
                total[piece] = total.get(piece, 0) + np.frombuffer(cells, np.int64)
        yield pa.RecordBatch.from_pydict({"piece": pa.array(total, pa.int64()), "cells": pa.array([c.tobytes() for c in total.values()], pa.binary())})

    schema = "piece long, cells binary"
    summed = docs.select("body").mapInArrow(count, schema).repartition(PIECES, "piece").mapInArrow(add, schema)
    found = np.zeros((PIECES, size), np.int64)
    for row in summed.collect():
        found[row.piece] = np.frombuffer(row.cells, np.int64)
    return np.round(8 * np.log2(found.ravel() + 1)).astype(np.uint16)


def _needed(a: Column, b: Column, share: int) -> Column:
    """How many columns rows of these sizes must share to be linked at ``share`` percent."""
    return F.ceil(share * (a + b) / (100 + share))


def _rows(docs: DataFrame, width: int, share: int, common: np.ndarray) -> DataFrame:
    """Each document's row of M: size, signature, rarest columns in order, and parities of its column blocks."""

    def mark(ids, texts):
        word_hash = _word_hashes()
        sizes, signatures, rare, parity = [], [], [], []
        for text in texts:
            columns = columns_of(text, width, word_hash)
            size = len(columns)
            sizes.append(size)
            signatures.append(hashlib.md5(columns.tobytes(), usedforsecurity=False).digest())
            listed = size + share * size // -100 + 1 if 100 * size >= share * (size + 1) else 0
            order = np.lexsort((columns, common[(columns % np.uint64(CELLS)).astype(np.int64)]))[:listed]
            rare.append(columns[order].view(np.int64))
            blocks = np.bincount((columns >> np.uint64(55)).astype(np.int64), minlength=PARITY_BLOCKS)
            parity.append(np.packbits(blocks & 1).view(np.int64))
        lists = [pa.array(values, pa.list_(pa.int64())) for values in (rare, parity)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(signatures, pa.binary()), *lists],
            names=["id", "size", "signature", "rare", "parity"],
        )

    return map_texts(docs, mark, "id long, size int, signature binary, rare array<long>, parity array<long>")


def shares_enough(a: np.ndarray, b: np.ndarray, needed: int) -> bool:
    """Whether two ascending rows have ``needed`` columns in common, adding up block by block."""
    shared = done = 0
    for start in range(0, len(a), COLUMN_BLOCK):
        block = a[start : start + COLUMN_BLOCK]
        end = done + int(np.searchsorted(b[done:], block[-1], side="right"))
        shared += len(np.intersect1d(block, b[done:end], assume_unique=True))
        done = end
        if shared >= needed or shared + min(len(a) - start - len(block), len(b) - done) < needed:
            break
    return shared >= needed


def _differ(a: str, b: str) -> Column:
    """In how many column blocks one row has an even and the other an odd count: no more than columns in which they differ."""
    words = [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(PARITY_BLOCKS // 64)]
    return sum(words[1:], words[0])


def _in_time(share: int) -> Column:
    """Whether rows a and b can still share enough if the column in which they meet is their first common one."""
    needed = _needed(F.col("a_size"), F.col("b_size"), share)
    return (F.col("a_place") <= F.col("a_size") - needed) & (F.col("b_place") <= F.col("b_size") - needed)


def _alike(share: int) -> Column:
    """Whether the counts in the column blocks of rows a and b leave room for a link."""
    return _differ("a_parity", "b_parity") <= F.col("a_size") + F.col("b_size") - 2 * _needed(F.col("a_size"), F.col("b_size"), share)


def _side(rows: DataFrame, side: str, *kept: str | Column) -> DataFrame:
    """``rows`` with the columns of a matrix row named for one side of a pair; ``kept`` columns keep their names."""
    own = [F.col(c).alias(f"{side}_{c}") for c in ("size", "place", "parity") if c in rows.columns]
    return rows.select(*kept, F.col("node").alias(side), *own)


def _again(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose id is in ``wanted.low``, and a few others.

    A table of FLAGS bits is enough to tell most others apart before their texts leave the scan.
    """
    flag = lambda name: F.pmod(F.xxhash64(name), F.lit(FLAGS)) + 1
    flags = wanted.select(flag("low").alias("flag")).groupBy(F.bitmap_bucket_number("flag").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("flag")).alias("bits")
    )
    octet = "cast(conv(hex(substring(bits, cast(bitmap_bit_position(flag) div 8 as int) + 1, 1)), 16, 10) as int)"
    is_set = F.expr(f"shiftright({octet}, cast(bitmap_bit_position(flag) % 8 as int)) % 2 = 1")
    flagged = docs.withColumn("flag", flag("id"))
    return flagged.join(F.broadcast(flags), F.bitmap_bucket_number("flag") == F.col("bucket")).where(is_set).select("id", "body")


def _counted_links(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, share: int) -> DataFrame:
    """Those of the pairs (a, b) whose rows share enough of all columns.

    The first eighth of the columns is counted first. Rows with little in common there can't reach
    enough even if all others are shared, so whole rows travel for few other pairs than links.
    """
    for end in (1 << 61, 1 << 64):
        pairs = materialize(_able_pairs(pairs.select("a", "b").distinct(), sets, docs, width, share, end), "counted-pairs")
    return pairs


def _able_pairs(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, share: int, end: int) -> DataFrame:
    """Pairs (a, b) that can share enough columns, going by their overlap in the columns below ``end``."""
    pairs = materialize(pairs, "pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = materialize(sets.select("node", "size", "signature", "low").join(nodes, "node"), "rows-in-pairs")

    def begin(ids, texts):
        word_hash = _word_hashes()
        rows = [columns_of(text, width, word_hash) for text in texts]
        signatures = [hashlib.md5(row.tobytes(), usedforsecurity=False).digest() for row in rows]
        begun = [row[: np.searchsorted(row, np.uint64(end - 1), side="right")].tobytes() for row in rows]
        yield pa.RecordBatch.from_pydict({"signature": pa.array(signatures, pa.binary()), "columns": pa.array(begun, pa.binary())})

    def compare(parts):
        for part in parts:
            rows = [[np.frombuffer(c, np.uint64) for c in part.column(name).to_pylist()] for name in ("a_columns", "b_columns")]
            sizes = [part.column(name).to_pylist() for name in ("a_size", "b_size")]
            able = [
                shares_enough(a, b, -(share * (m + n) // -(100 + share)) - min(m - len(a), n - len(b)))
                for a, b, m, n in zip(*rows, *sizes, strict=True)
            ]
            yield part.select(["a", "b"]).filter(pa.array(able, pa.bool_()))

    rows = map_texts(_again(docs, wanted), begin, "signature binary, columns binary")
    for side in ("a", "b"):
        pairs = pairs.join(wanted.select("node", "size", "signature").toDF(side, f"{side}_size", f"{side}_signature"), side)
    for side in ("a", "b"):  # both joins read one shuffle of the rows
        pairs = pairs.join(rows, F.col(f"{side}_signature") == F.col("signature")).drop("signature", f"{side}_signature")
        pairs = pairs.withColumnRenamed("columns", f"{side}_columns")
    return pairs.mapInArrow(compare, "a long, b long").distinct()


def _links(sets: DataFrame, docs: DataFrame, width: int, share: int) -> DataFrame:
    """Links (a, b) that connect all rows linked at ``share`` percent."""
    listed = sets.select("node", "size", F.posexplode("rare").alias("place", "column"))
    repeated = listed.groupBy("column").count().where("count > 1").select("column")
    met = materialize(listed.join(repeated, "column"), "rare-columns")
    parity = sets.select("node", "parity")

    first = met.groupBy("column").agg(F.min(F.struct("place", "size", "node")).alias("first")).select("column", "first.*")
    stars = _side(first, "a", "column").join(_side(met, "b", "column"), "column").where("a <> b").where(_in_time(share))
    stars = stars.select("a", "a_size", "b", "b_size").distinct()
    for side in ("a", "b"):
        stars = stars.join(parity.toDF(side, f"{side}_parity"), side)
    links = _counted_links(stars.where(_alike(share)), sets, docs, width, share)

    group = components(links).withColumnRenamed("component", "group")
    grouped = materialize(met.join(group, "node", "left").withColumn("group", F.coalesce("group", "node")), "grouped-columns")
    sizes = grouped.groupBy("column", "group").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("column").agg(F.count("*").alias("groups"), F.max(F.struct("n", "group"))["group"].alias("largest"))
    apart = materialize(grouped.join(largest.where("groups > 1").drop("groups"), "column").join(parity, "node"), "columns-apart")
    outside = _side(apart.where("group <> largest"), "a", "column", F.col("group").alias("a_group"))
    others = _side(apart, "b", "column", F.col("group").alias("b_group"), "largest")
    once = (F.col("b_group") == F.col("largest")) | (F.col("a") < F.col("b"))
    rest = outside.join(others, "column").where((F.col("a_group") != F.col("b_group")) & once & _in_time(share) & _alike(share))
    return links.union(_counted_links(rest, sets, docs, width, share))


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 3, share: int = 90) -> DataFrame:
    """Group documents whose shingle sets are alike: 100 * shared >= ``share`` * all shingles of both.

    Shingles are runs of ``width`` words, A-Z lower-cased. Returns one row per input row: the id,
    ``n_shingles`` (different ones) and ``component_id``, the smallest id reachable through links.
    Texts without a word, null ones included, have no shingles and are linked with nothing: their component
    is their own id. A null id is never a ``component_id`` unless the group has no other. An empty table
    gives an empty result.
    """
    texts = id_and_text(docs, id_column, text_column)
    rows = materialize(_rows(texts, width, share, column_counts(texts, width)), "rows")
    same = rows.where("size > 0").groupBy("signature").agg(
        F.min("id").alias("low"), *[F.first(c).alias(c) for c in ("size", "rare", "parity")]
    )
    sets = materialize(same.withColumn("node", F.monotonically_increasing_id()), "sets")
    named = sets.join(components(_links(sets, texts, width, share)), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    found = named.select("signature", "component").join(smallest, "component").select("signature", "component_id")
    return rows.join(found, "signature", "left").select(
        F.col("id").alias(id_column),
        F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def similar_documents_job(spark: SparkSession, data: str) -> DataFrame:
    """Every document with its group at nine tenths of all three-word shingles."""
    return similar_documents(read_table(spark, data, "documents"))
