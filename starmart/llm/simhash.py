"""Near duplicates by SimHash fingerprints, linked by the generalised pigeonhole principle.

A fingerprint's 64 bits are cut into partitions that keep correlated bits together.
Two fingerprints that differ in at most ``distance`` bits must, in some partition,
differ in no more bits than that partition's threshold, provided the thresholds add
up to ``distance - partitions + 1``. The thresholds (-1 skips a partition) come from
dynamic programming over estimated candidate counts. Each fingerprint is stored under
its partition values, probed under values up to the threshold away, and verified on
all 64 bits inside the join, so only true links leave it.

Equal fingerprints are one row before linking. A partition value shared by very many
different fingerprints is not paired: those fingerprints are listed under every
64-bit value up to half the distance away instead, where all that meet are linked
to the smallest, which costs each a fixed number of rows whatever the crowd.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.text import LOWER, id_and_text, map_texts
from starmart.session import materialize
from starmart.sources.tables import read_table

BITS = 64
SEED = 42

#: Different fingerprints under one partition value beyond which they are linked through shared
#: neighbours. Up to here comparing each pair is the cheaper way.
CROWD = 10_000

#: Cost of verifying a candidate pair, in rows listed or probed.
PAIR_COST = 0.05

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a UTF-8 text over its word shingles, repeats included; 0 if it has no word."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    width = min(shingle, len(words))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))),
        np.uint64,
        len(words) - width + 1,
    )
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4) -> DataFrame:
    """(id, fp) for every row; ``fp`` holds the 64 bits as a signed long."""

    def batch(ids, texts):
        values = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_pydict({"id": pa.array(ids, pa.int64()), "fp": pa.array(values)})

    return map_texts(id_and_text(docs, id_column, text_column), batch, "id long, fp long")


@dataclass(frozen=True)
class Partition:
    """Bit positions compared together, and how many of them a candidate may differ in."""

    bits: tuple[int, ...]
    threshold: int


def bit_statistics(values: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each pair of bits, in how many both are set."""

    def count(parts):
        total, rows = np.zeros((BITS, BITS)), 0
        for part in parts:
            fps = part.column("fp").to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(fps, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            rows += len(bits)
        cells = np.append(total.ravel(), rows).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(cells)), "n": cells})

    counted = values.select("fp").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = np.zeros(BITS * BITS + 1)
    for row in counted.collect():
        cells[row.cell] = row.n
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def group_bits(correlation: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Cut the bits into ``parts`` near-equal groups, each grown by the bit most correlated with it."""
    left, groups = set(range(BITS)), []
    for part in range(parts):
        size = BITS // parts + (part < BITS % parts)
        group = [max(left, key=lambda b: (correlation[b, list(left)].sum(), -b))]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (correlation[b, group].sum(), -b)))
            left.remove(group[-1])
        groups.append(tuple(sorted(group)))
    return groups


def _differing(mismatch: np.ndarray) -> np.ndarray:
    """Probability that 0, 1, 2 ... of these bits differ between two fingerprints."""
    chance = np.ones(1)
    for p in mismatch:
        chance = np.convolve(chance, [1 - p, p])
    return chance


def _listed(width: int, threshold: int) -> int:
    """Rows that store and probe one fingerprint in a partition."""
    return sum(comb(width, k) for r in (threshold // 2, threshold - threshold // 2) for k in range(r + 1))


def plan_partitions(rows: int, together: np.ndarray, distance: int) -> list[Partition]:
    """The partitions and thresholds with the least estimated work."""
    share = np.diag(together) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs((together / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread))
    mismatch = 2 * share * (1 - share)
    best = None
    for parts in range(1, distance + 2):
        groups = group_bits(correlation, parts)
        plans = {0: (0.0, ())}  # by the sum of (threshold + 1)
        for bits in groups:
            chance = np.cumsum(_differing(mismatch[list(bits)]))
            grown = {}
            for used, (cost, chosen) in plans.items():
                for t in range(-1, distance - used + 1):
                    own = 0 if t < 0 else rows * _listed(len(bits), t) + PAIR_COST * rows * rows / 2 * chance[t]
                    option = (cost + own, (*chosen, t))
                    if used + t + 1 not in grown or option < grown[used + t + 1]:
                        grown[used + t + 1] = option
            plans = grown
        cost, thresholds = plans[distance + 1]
        if best is None or cost < best[0]:
            best = (cost, [Partition(b, t) for b, t in zip(groups, thresholds, strict=True) if t >= 0])
    return best[1]


def _signed(value: int) -> int:
    """The same 64 bits as a signed long."""
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits: tuple[int, ...], radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of the given bits."""
    return [_signed(sum(1 << b for b in chosen)) for k in range(radius + 1) for chosen in combinations(bits, k)]


def _under(values: DataFrame, plan: list[Partition], probe: bool) -> DataFrame:
    """(part, value, fp): each fingerprint under every partition value it is stored or probed under."""
    places = []
    for number, part in enumerate(plan):
        radius = part.threshold - part.threshold // 2 if probe else part.threshold // 2
        own = _signed(sum(1 << b for b in part.bits))
        places += [f"named_struct('part', {number}, 'own', {own}L, 'flip', {flip}L)" for flip in _flips(part.bits, radius)]
    listed = values.select("fp", F.expr(f"explode(array({', '.join(places)}))").alias("at"))
    return listed.select("at.part", F.col("at.own").bitwiseAND(F.col("fp")).bitwiseXOR(F.col("at.flip")).alias("value"), "fp")


def _crowd_links(crowd: DataFrame, distance: int) -> DataFrame:
    """Links that connect all given fingerprints within ``distance``, through values between them.

    Two fingerprints at most ``distance`` bits apart share a value at most half of
    that, rounded down, from one and rounded up from the other. All fingerprints that
    list a value in the wider range are within ``distance`` of one that lists it in the narrower.
    """

    def listed(radius: int) -> DataFrame:
        flips = crowd.select("fp", F.explode(F.lit(_flips(tuple(range(BITS)), radius))).alias("flip"))
        return flips.select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("middle"))

    lowest = listed(distance // 2).groupBy("middle").agg(F.min("fp").alias("a"))
    reached = listed(distance - distance // 2).withColumnRenamed("fp", "b").join(lowest.hint("merge"), "middle")
    return reached.where("a <> b").select("a", "b").distinct()


def link_fingerprints(values: DataFrame, distance: int, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``distance`` bits apart.

    ``values`` holds each fingerprint once, in a long column ``fp``.
    """
    rows, together = bit_statistics(values)
    plan = plan_partitions(rows, together, distance)
    stored, probed = _under(values, plan, probe=False), _under(values, plan, probe=True)
    crowded = materialize(
        stored.groupBy("part", "value").count().where(F.col("count") > crowd).select("part", "value"), "crowded-values"
    )
    links = (
        stored.withColumnRenamed("fp", "a")
        .join(probed.withColumnRenamed("fp", "b").hint("merge"), ["part", "value"])  # larger than Spark estimates
        .where("a <> b")
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    )
    if crowded.isEmpty():
        return links.select("a", "b")
    links = links.join(crowded, ["part", "value"], "left_anti").select("a", "b")
    members = stored.union(probed).join(crowded, ["part", "value"], "left_semi").select("fp").distinct()
    return links.union(_crowd_links(members, distance))


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = 4,
    distance: int = 4,
    crowd: int = CROWD,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of its group. Texts without a word, null ones
    included, have fingerprint zero and link like any other. A null id is never a
    ``component_id`` unless the group has no other.
    """
    marked = materialize(fingerprints(docs, id_column, text_column, shingle), "fingerprints")
    values = materialize(marked.groupBy("fp").agg(F.min("id").alias("low")), "distinct-fingerprints")
    groups = values.join(
        components(link_fingerprints(values, distance, crowd)).withColumnRenamed("node", "fp"), "fp", "left"
    ).withColumn("component", F.coalesce("component", "fp"))
    smallest = groups.groupBy("component").agg(F.min("low").alias("component_id"))
    named = groups.join(smallest, "component").select("fp", "component_id")
    return marked.join(named, "fp").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicates_job(spark: SparkSession, data: str) -> DataFrame:
    """Every document with its fingerprint over four-word shingles and its group at 4 or fewer differing bits."""
    return near_duplicates(read_table(spark, data, "documents"))
