"""Small helpers shared by the text operations.

Words are maximal runs of bytes other than the six ASCII white-space characters,
which is how ``bytes.split()`` cuts UTF-8 text. Lower-casing touches A-Z only, so
it never changes the length of a text.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())

#: Words a task remembers before it starts afresh, which bounds its memory.
REMEMBERED_WORDS = 300_000


class Memo(dict):
    """Remembers ``compute(key)`` for at most ``limit`` keys, then starts afresh."""

    def __init__(self, compute: Callable, limit: int = REMEMBERED_WORDS):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def fold(id_column: str, parts: int) -> Column:
    """The part (0 to ``parts`` - 1) of an id, from the CRC-32 of its decimal text; a null id is in part 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % parts, F.lit(0))


def id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The two columns under fixed names, the text as UTF-8 bytes; a null text is empty."""
    return docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(F.col(text_column).cast("binary"), F.lit("").cast("binary")).alias("body"),
    )


def map_texts(rows: DataFrame, function: Callable[[list, list[bytes]], Iterable[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``function(ids, texts)`` to each Arrow batch of :func:`id_and_text` rows."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            yield from function(part.column("id").to_pylist(), part.column("body").to_pylist())

    return rows.mapInArrow(batches, schema)
