"""The best documents for each query text, ranked by weighted term matches.

Each Arrow batch of documents is a shard. Its posting lists hold, for each query term, its
documents in id order with their impacts (what the term adds to a score), and over each
list lies a sparse table that gives the largest impact of any stretch in two look-ups.
The sum of these maxima over a query's terms bounds the score of every document in an
interval. The search takes the interval with the highest bound, scores the document with
the largest impact in it, and puts back the two intervals beside that document. It ends when no
bound reaches the scores found already; short intervals are scored whole.

Texts are read once, to count terms. Queries are taken in blocks of bounded size, so what
the tasks hold of them is bounded too.
"""

from __future__ import annotations

import heapq
import string
from collections import Counter
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.text import id_and_text, map_texts
from starmart.session import materialize
from starmart.sources.tables import read_table

_BREAKS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
TERM_BYTES = bytes.maketrans((string.ascii_uppercase + _BREAKS).encode(), (string.ascii_lowercase + " " * len(_BREAKS)).encode())

#: Bytes of query texts in one block; more queries mean more passes over the documents.
BLOCK_BYTES = 8_000_000

#: Documents in an interval that is scored whole.
WHOLE = 1_024

#: Stands for a null id inside a task; it sorts last.
NO_ID = np.iinfo(np.int64).max


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: maximal runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` hold."""
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


@dataclass
class Shard:
    """Posting lists of a run of documents, one after the other, with a range-maximum table over all."""

    ids: np.ndarray
    place: np.ndarray  # term number * documents + document, ascending
    impact: np.ndarray
    largest: list[np.ndarray]  # at level k: where the largest impact of 2**k postings from here on lies

    @classmethod
    def build(cls, ids: np.ndarray, document: np.ndarray, term: np.ndarray, impact: np.ndarray) -> Shard:
        """Index postings; ``ids`` are ascending and ``document`` points into them."""
        place = term.astype(np.int64) * len(ids) + document
        order = np.argsort(place, kind="stable")
        place, impact = place[order], impact[order]
        longest = int(np.bincount(term).max(initial=0))
        levels = [np.arange(len(impact), dtype=np.int32)]
        while 2 ** len(levels) <= longest:
            below, half = levels[-1], 2 ** (len(levels) - 1)
            left, right = below[:-half], below[half:]
            levels.append(np.where(impact[left] >= impact[right], left, right))
        return cls(ids, place, impact, levels)

    def maxima(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the largest impact of each stretch of postings lies; no stretch is empty."""
        level = np.frexp(end - start)[1] - 1
        found = np.empty(len(start), np.int64)
        for k in np.unique(level):
            at = level == k
            left, right = self.largest[k][start[at]], self.largest[k][end[at] - (1 << int(k))]
            found[at] = np.where(self.impact[left] >= self.impact[right], left, right)
        return found

    def interval(self, query: np.ndarray, low: int, high: int):
        """Bound, document of the largest impact, and the query's stretches in documents ``low`` to ``high`` - 1; None if it has no postings."""
        base = query * len(self.ids)
        start, end = np.searchsorted(self.place, base + low), np.searchsorted(self.place, base + high)
        held = end > start
        if not held.any():
            return None
        start, end, held = start[held], end[held], query[held]
        peaks = self.maxima(start, end)
        top = int(self.impact[peaks].argmax())
        return int(self.impact[peaks].sum()), int(self.place[peaks[top]] - held[top] * len(self.ids)), start, end

    def scores(self, low: int, high: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Scores of documents ``low`` to ``high`` - 1 from their postings."""
        total = np.zeros(high - low, np.int64)
        for a, b in zip(start.tolist(), end.tolist(), strict=True):
            total[self.place[a:b] % len(self.ids) - low] += self.impact[a:b]
        return total

    def search(self, query: np.ndarray, best: Best, whole: int = WHOLE) -> None:
        """Offer ``best`` every document that can be among the highest for a query, given as term numbers."""
        waiting = []

        def add(low: int, high: int) -> None:
            if low < high and (found := self.interval(query, low, high)) and found[0] >= best.least:
                heapq.heappush(waiting, (-found[0], low, high, found))

        add(0, len(self.ids))
        while waiting and -waiting[0][0] >= best.least:
            _, low, high, (_, peak, start, end) = heapq.heappop(waiting)
            if high - low <= whole:
                best.offer(self.ids[low:high], self.scores(low, high, start, end))
                continue
            at = self.interval(query, peak, peak + 1)
            best.offer(self.ids[peak : peak + 1], np.array([at[0]]))
            add(low, peak)
            add(peak + 1, high)


class Best:
    """The highest scores above 0 so far, of equal ones those with the smallest ids."""

    def __init__(self, size: int):
        self.size, self.least = size, 1
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        able = scores >= self.least
        if able.any():
            ids, scores = np.append(self.ids, ids[able]), np.append(self.scores, scores[able])
            order = np.lexsort((ids, -scores))[: self.size]
            self.ids, self.scores = ids[order], scores[order]
            if len(order) == self.size:
                self.least = int(self.scores[-1])


def _count_terms(docs: DataFrame, numbers: dict[bytes, int], id_column: str, text_column: str) -> DataFrame:
    """(id, n, terms, times): a document's length in terms, and which of the numbered terms it holds how often."""

    def count(ids, texts):
        lengths, offsets, held, times = [], [0], [], []
        for text in texts:
            found = terms(text)
            lengths.append(len(found))
            counted = Counter(filter(None, map(numbers.get, found)))
            held.extend(counted.keys())
            times.extend(counted.values())
            offsets.append(len(held))
        offsets = pa.array(offsets, pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (held, times)]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), *lists], names=["id", "n", "terms", "times"])

    return map_texts(id_and_text(docs, id_column, text_column), count, "id long, n long, terms array<int>, times array<int>")


def _shard(rows: pa.RecordBatch, weights: np.ndarray, documents: int, length: int) -> Shard:
    """Index the counted terms of one Arrow batch of documents."""
    ids = rows.column("id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    held = rows.column("terms")
    row = np.repeat(np.arange(len(ids)), held.value_lengths().to_numpy(zero_copy_only=False))
    term, times = held.flatten().to_numpy(), rows.column("times").flatten().to_numpy().astype(np.int64)
    share = 50 + (50 * rows.column("n").to_numpy() * documents) // length
    impact = weights[term] * ((1_000_000_000 * times) // (1000 * times + 20 * share[row]))
    able = impact > 0
    return Shard.build(ids[order], rank[row][able], term[able], impact[able])


def _search_block(docs: DataFrame, queries: DataFrame, size: int, id_column: str, text_column: str) -> DataFrame:
    """(item, doc, score): at least the ``size`` best documents for each query; the queries fit in memory."""
    wanted: dict[int | None, set[bytes]] = {}
    for row in queries.collect():
        wanted.setdefault(row.id, set()).update(terms(row.body))
    numbers = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())), 1)}
    counted = materialize(_count_terms(docs, numbers, id_column, text_column).where("n > 0"), "term-counts")
    documents, length = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(numbers) + 1, np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[row.term] = term_weight(documents, row["count"])
    items = [(i, np.array(sorted(numbers[t] for t in held), np.int64)) for i, held in wanted.items() if held]

    def search(parts):
        best = [Best(size) for _ in items]
        for part in parts:
            shard = _shard(part, weights, documents, length)
            for (_, query), found in zip(items, best, strict=True):
                shard.search(query, found)
        for (item, _), found in zip(items, best, strict=True):
            yield pa.RecordBatch.from_pydict({
                "item": pa.array([item] * len(found.ids), pa.int64()),
                "doc": pa.array(found.ids, mask=found.ids == NO_ID),
                "score": pa.array(found.scores),
            })

    return counted.where(F.size("terms") > 0).mapInArrow(search, "item long, doc long, score long")


def ranked_search(
    docs: DataFrame, queries: DataFrame, size: int = 50, id_column: str = "doc_id", text_column: str = "text",
    query_id: str = "item_id", query_text: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The ``size`` documents with the highest scores above 0 for each query.

    A term weighs 1000 * ln((2N + 2) / (2df + 1)), rounded down, where df of all N documents with a term hold it.
    It adds its weight times tf / (tf + length share / 50), in whole billionths, for a document that holds it tf times; the
    length share is 50 for an empty document and 100 for one of average length. Repeats in a query don't count.

    Returns the query's id, ``rank`` from 1, the document's id and ``score``. Of equal scores the smaller
    id comes first, a null id last. Queries that share an id count as one with the terms of all.
    Null and empty texts have no terms: such a query has no rows, and such a document is never found.
    Each repeated document row takes a rank of its own. Without documents or queries the result is empty.
    """
    asked = id_and_text(queries, query_id, query_text)
    volume = asked.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = 1 + volume // block_bytes
    found = None
    for block in range(blocks):
        part = _search_block(docs, asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block), size, id_column, text_column)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    return ranked.select(F.col("item").alias(query_id), "rank", F.col("doc").alias(id_column), "score")


def benchmark_search_job(spark: SparkSession, data: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search(read_table(spark, data, "documents"), read_table(spark, data, "benchmark"))
