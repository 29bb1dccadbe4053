"""Exact duplicates: texts that are equal after lower-casing A-Z.

Rows are grouped by a 128-bit hash of the normalised text *and* by its bytes, so
texts that merely share a hash stay apart. Spark combines copies inside each map
task first: a text that makes up a third of all rows costs one row per task in
the shuffle. Documents then find their group by hash and SHA-256, without their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.text import LOWER, id_and_text, map_texts
from starmart.sources.tables import read_table


def content_hash(body: bytes) -> bytes:
    """128 bits that stand for a text."""
    return hashlib.md5(body, usedforsecurity=False).digest()


def _keyed(docs: DataFrame, id_column: str, text_column: str, hash_text: Callable[[bytes], bytes], with_body: bool) -> DataFrame:
    def keys(ids, texts):
        texts = [t.translate(LOWER) for t in texts]
        columns = {"id": pa.array(ids, pa.int64()), "key": pa.array(map(hash_text, texts), pa.binary())}
        if with_body:
            columns["body"] = pa.array(texts, pa.binary())
        else:
            columns["sha256"] = pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())
        yield pa.RecordBatch.from_pydict(columns)

    schema = "id long, key binary, " + ("body binary" if with_body else "sha256 string")
    return map_texts(id_and_text(docs, id_column, text_column), keys, schema)


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: str = "smallest",
    hash_text: Callable[[bytes], bytes] = content_hash,
) -> DataFrame:
    """Say for every row which copy of its text stays.

    ``keep`` is ``smallest`` or ``largest``, by id. Returns one row per input row:
    the id, ``keep_id``, ``group_size`` (rows with this text), ``kept`` and
    ``text_sha256`` of the normalised text. A null text equals an empty one. A null
    id is never the one that stays unless its group has no other; rows that
    repeat the id that stays are all kept. An empty table gives an empty result.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    groups = (
        _keyed(docs, id_column, text_column, hash_text, with_body=True)
        .groupBy("key", "body")
        .agg(F.count("*").alias("group_size"), pick("id").alias("keep_id"))
        .select("key", F.sha2("body", 256).alias("sha256"), "keep_id", "group_size")
    )
    return (
        _keyed(docs, id_column, text_column, hash_text, with_body=False)
        .join(groups, ["key", "sha256"])
        .select(
            F.col("id").alias(id_column),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("sha256").alias("text_sha256"),
        )
    )


def exact_duplicates_job(spark: SparkSession, data: str) -> DataFrame:
    """Every document with the copy of its text that stays, the one with the largest id."""
    return exact_duplicates(read_table(spark, data, "documents"), keep="largest")
