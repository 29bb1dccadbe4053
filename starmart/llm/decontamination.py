"""Documents that contain benchmark questions, also with other numbers, names or units.

Texts become templates: numbers and units after a number are replaced by typed placeholders.
Windows of eight template tokens are hashed and joined to those of the benchmark. Windows
with names, which are capitalised words inside a sentence, are hashed a second time with
placeholders for these: so other names are found, and copies in capitals as well. Where a
run of windows lines up with an item, equal values of the item must have become equal ones;
windows that contradict the others are left out. That tells a question with new parameters
from text that merely has its form.

A bitmap of fixed size, made from the benchmark's windows, keeps all other windows of the
documents inside their task. A document that holds half of an item's windows holds at least one of
the rarest half, so pairs are found by these alone, and the common windows, such as an opening that
many items share, are compared for those pairs only.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.text import Memo, id_and_text, map_texts
from starmart.session import materialize
from starmart.sources.tables import read_table

#: Tokens in a window, and how many of them must be plain words for the others to be replaced.
WINDOW, PLAIN = 8, 4

#: Share of an item's windows that a document must hold.
COVERED = 0.5

BITMAP_BITS = 24

#: Words that count as a unit after a number.
UNITS = frozenset(
    b"mm cm m km in inch inches ft foot feet yd yard yards mi mile miles mg g kg lb lbs oz ton tons ml l litre litres liter liters "
    b"s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years "
    b"percent % degrees euro euros eur dollar dollars usd cents pounds gbp mph kmh v w kw kwh hz khz mhz ghz kb mb gb tb".split()
)

NUMBER = re.compile(rb"[-+$\x24]?\d[\d.,:/]*[a-z%]{0,3}")
MARKS = b".,;:!?\"'()[]{}<>*#|"
_IS_NUMBER, _IS_UNIT, _IS_CAPITAL, _ENDS = 1, 2, 4, 8
_NUMBER, _UNIT, _NAME = (np.uint64(xxhash.xxh64_intdigest(x)) for x in (b"<number>", b"<unit>", b"<name>"))
_WHOLE = np.uint64(xxhash.xxh64_intdigest(b"<whole text>"))
_POWERS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(WINDOW)], np.uint64)


def _token(word: bytes) -> int:
    """A 60-bit hash of a word without its marks and in lower case, and four flags."""
    core = word.strip(MARKS).decode("utf-8", "surrogateescape")
    low = core.casefold().encode("utf-8", "surrogateescape")
    flags = _IS_NUMBER * bool(NUMBER.fullmatch(low)) | _IS_UNIT * (low in UNITS) | _ENDS * (word[-1] in b".!?")
    flags |= _IS_CAPITAL * core[:1].isupper()
    return (xxhash.xxh64_intdigest(low) & ~15) | flags


_EMPTY = np.uint64(xxhash.xxh64_intdigest(b"") >> 4)


def template(text: bytes, memo: Memo) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words' hashes, the same with numbers and units replaced, which words those are, and which are names."""
    words = text.replace(b"\n", b"\n. ").split()
    packed = np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))
    flags, values = packed & np.uint64(15), packed >> np.uint64(4)
    real = values != _EMPTY  # words made of marks only end a sentence but are no tokens
    starts = np.append(True, (flags & _ENDS) != 0)[:-1][real]
    flags, values = flags[real], values[real]
    number = (flags & _IS_NUMBER) != 0
    unit = ((flags & _IS_UNIT) != 0) & np.append(False, number)[:-1]
    name = ((flags & _IS_CAPITAL) != 0) & ~starts & ~number & ~unit
    return values, np.select([number, unit], [_NUMBER, _UNIT], values), number | unit, name


def _hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` tokens, put together from runs of 1, 2, 4 and 8."""
    count = len(tokens) - length + 1
    total, run, size, start = np.zeros(count, np.uint64), tokens, 1, 0
    while start < length:
        if length & size:
            total += run[start : start + count] * _POWERS[start]
            start += size
        if start < length:
            run = run[:-size] + run[size:] * _POWERS[size]
            size *= 2
    return total


def _marked(marks: np.ndarray, length: int) -> np.ndarray:
    """How many of each ``length`` neighbours are marked."""
    sums = np.append(0, np.cumsum(marks))
    return sums[length:] - sums[:-length]


def windows(words: tuple[np.ndarray, ...], length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where windows start and their hashes: first with names as words, then with placeholders for them.

    Windows with few words besides numbers keep their numbers, and those with few plain words their names.
    """
    values, tokens, counted, names = words
    plain, named = length - _marked(counted, length), _marked(names, length)
    keys = _hashes(tokens, length)
    poor = (plain < PLAIN) & (plain < length)
    if poor.any():
        keys[poor] = _hashes(values, length)[poor]
    yield np.arange(len(keys)), keys
    at = np.flatnonzero((named > 0) & (plain - named >= PLAIN))
    if len(at):
        yield at, _hashes(np.where(names, _NAME, tokens), length)[at]


def whole_text(words: tuple[np.ndarray, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A text too short for a window as a single one that only texts of the same length can equal."""
    values, tokens, counted, names = words
    if 0 < len(values) < WINDOW and not (counted | names).all():
        yield np.zeros(1, np.int64), _hashes(np.where(names, _NAME, tokens), len(values)) ^ _WHOLE


def benchmark_windows(benchmark: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The windows of each item: (``item``, ``item_at``, ``key``, ``slots``, ``free``, ``total``, ``free_total``).

    ``slots`` holds the hashes of the words behind placeholders and 0 for the others.
    ``free`` tells the windows that can be found with other values for all of them;
    ``total`` and ``free_total`` count the item's windows.
    """

    def batch(ids, texts):
        memo, found = Memo(_token), []
        for number, text in zip(ids, texts, strict=True):
            words = template(text, memo)
            values, _, counted, names = words
            length = min(len(values), WINDOW)
            if not length:
                continue
            kinds = [*windows(words, length), *whole_text(words)]
            slots = np.where(counted | names, values, np.uint64(0)).view(np.int64)
            free = (length - _marked(counted | names, length) >= PLAIN) | (length < WINDOW)
            for at, keys in kinds:
                for a, key in zip(at.tolist(), keys.view(np.int64).tolist(), strict=True):
                    found.append((number, a, key, slots[a : a + length].tolist(), bool(free[a]), len(free), int(free.sum())))
        yield _batch(found, ITEM_WINDOWS)

    return map_texts(id_and_text(benchmark, id_column, text_column), batch, _ddl(ITEM_WINDOWS))


def document_windows(docs: DataFrame, id_column: str, text_column: str, bitmap: np.ndarray, lengths: list[int]) -> DataFrame:
    """The windows of the given lengths that are in the bitmap: (``id``, ``at``, ``key``, ``words``), the last as hashes.

    Of those shorter than usual, which are an item's only one, a document gives each wording once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def batch(ids, texts):
        memo, bits, found = Memo(_token), shared.value, []
        for number, text in zip(ids, texts, strict=True):
            words = template(text, memo)
            values = words[0].view(np.int64)
            kinds = [(len(values), *kind) for kind in whole_text(words)]
            kinds += [(length, *kind) for length in lengths if length <= len(values) for kind in windows(words, length)]
            for length, at, keys in kinds:
                place = keys >> np.uint64(64 - BITMAP_BITS)
                hit = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                at, keys = at[hit], keys[hit]
                if length < WINDOW and len(at):
                    wording = np.column_stack([keys.view(np.int64), np.lib.stride_tricks.sliding_window_view(values, length)[at]])
                    first = np.unique(wording, axis=0, return_index=True)[1]
                    at, keys = at[first], keys[first]
                for a, key in zip(at.tolist(), keys.view(np.int64).tolist(), strict=True):
                    found.append((number, a, key, values[a : a + length].tolist()))
        yield _batch(found, FOUND_WINDOWS)

    return map_texts(id_and_text(docs, id_column, text_column), batch, _ddl(FOUND_WINDOWS))


_LONG, _LONGS = pa.int64(), pa.list_(pa.int64())
ITEM_WINDOWS = {"item": _LONG, "item_at": _LONG, "key": _LONG, "slots": _LONGS, "free": pa.bool_(), "total": _LONG, "free_total": _LONG}
FOUND_WINDOWS = {"id": _LONG, "at": _LONG, "key": _LONG, "words": _LONGS}
FITTING = {"id": _LONG, "item": _LONG, "total": _LONG, "free_total": _LONG, "held": _LONGS, "free_held": _LONGS, "length": _LONG, "changed": pa.bool_()}


def _ddl(kinds: dict[str, pa.DataType]) -> str:
    names = {_LONG: "long", _LONGS: "array<long>", pa.bool_(): "boolean"}
    return ", ".join(f"{name} {names[kind]}" for name, kind in kinds.items())


def _batch(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(kinds.items())})


def _changed(window: dict) -> bool:
    return any(slot and slot != word for slot, word in zip(window["slots"], window["words"], strict=True))


def fitting(run: list[dict]) -> list[dict]:
    """The windows of a run without those that contradict it.

    A value of the item stands for the word that most of its places in the run hold. Windows
    with other words are left out, but those that repeat the item's own values always count.
    """
    if not any(map(_changed, run)):
        return run
    places = defaultdict(set)
    for w in run:
        for k, (slot, word) in enumerate(zip(w["slots"], w["words"], strict=True)):
            if slot:
                places[slot].add((w["item_at"] + k, word))
    usual = {}
    for slot, held in places.items():
        word, times = Counter(word for _, word in held).most_common(1)[0]
        usual[slot] = word if 2 * times > len(held) else None
    fits = lambda w: all(not slot or usual[slot] == word for slot, word in zip(w["slots"], w["words"], strict=True))
    return [w for w in run if not _changed(w) or fits(w)]


def _fitting_runs(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        rows = []
        for r in part.to_pylist():
            kept = fitting(r["run"])
            held, free = {w["item_at"] for w in kept}, {w["item_at"] for w in kept if w["free"]}
            rows.append((r["id"], r["item"], r["total"], r["free_total"], [*held], [*free], len(r["run"][0]["slots"]), any(map(_changed, kept))))
        yield _batch(rows, FITTING)


def key_bitmap(keyed: DataFrame) -> tuple[np.ndarray, list[int]]:
    """A bitmap of the top bits of all keys, which Spark combines into at most 2^18 words of 64 bits, and the windows' lengths."""
    place = F.shiftrightunsigned("key", 64 - BITMAP_BITS)
    one = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - BITMAP_BITS}) % 64 as int))")
    found = keyed.groupBy(F.floor(place / 64).alias("word")).agg(F.bit_or(one).alias("bits"), F.bit_or(F.expr("shiftleft(1, size(slots))")).alias("lengths")).toArrow()
    words = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    words[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    lengths = np.bitwise_or.reduce(found.column("lengths").to_numpy(), initial=0)
    return words.view(np.uint8), [n for n in range(1, WINDOW + 1) if lengths >> n & 1]


def telling_keys(items: DataFrame, found: DataFrame, covered: float) -> DataFrame:
    """The (``item``, ``key``) of each item's rarest windows: so many that a document with none of them holds less than ``covered``.

    How rare a window is comes from counts over all documents. The same holds among the windows that can be found with other values.
    """
    counts = found.groupBy("key").agg(F.count("*").alias("times"))
    places = (
        items.join(counts, "key", "left")
        .groupBy("item", "item_at")
        .agg(F.max("free").alias("free"), F.max("total").alias("total"), F.max("free_total").alias("free_total"), F.sum("times").alias("times"), F.collect_set("key").alias("keys"))
    )
    item = Window.partitionBy("item")
    rarest_first = Window.partitionBy("item", "free").orderBy(F.col("times").asc_nulls_first(), "item_at")
    telling = F.lit(False)
    for kind, total, rank in (
        (F.lit(True), "total", F.row_number().over(item.orderBy(F.col("times").asc_nulls_first(), "item_at"))),
        (F.col("free"), "free_total", F.row_number().over(rarest_first)),
    ):
        needed = F.greatest(F.lit(1), F.ceil(covered * F.max(total).over(item) - 1e-6))
        telling |= kind & (rank <= F.count_if(kind).over(item) - needed + 1)
    return places.withColumn("telling", telling).where("telling and times > 0").select("item", F.explode("keys").alias("key"))


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, covered: float = COVERED, id_column: str = "doc_id", item_column: str = "item_id", text_column: str = "text"
) -> DataFrame:
    """Pairs of a document and a benchmark item it contains.

    Returns the two ids, ``coverage`` (share of the item's windows found in it, or
    of those that can be found with other values if that is more), ``words`` (how many words
    the windows found span in a row) and ``changed`` (whether
    any placeholder holds another value than in the item). An item of very few words is in many
    documents that leak nothing, so look at ``words`` before dropping any. An item
    of fewer than eight words is found anywhere in a document, with other values only if it
    has four plain words or is all that the document holds. Null and empty
    texts match nothing; of rows that repeat an id the windows count together.
    """
    items = materialize(benchmark_windows(benchmark, item_column, text_column), "benchmark-windows")
    found = materialize(document_windows(docs, id_column, text_column, *key_bitmap(items)), "found-windows")
    pairs = found.select("id", "key").join(telling_keys(items, found, covered), "key").select(F.col("id").alias("held_by"), F.col("item").alias("of")).distinct()
    compared = pairs.join(items, F.col("of").eqNullSafe(F.col("item"))).withColumnRenamed("key", "item_key")
    runs = (
        found.join(compared, F.col("id").eqNullSafe(F.col("held_by")) & (F.col("key") == F.col("item_key")))
        .groupBy("id", "item", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(
            F.max("total").alias("total"),
            F.max("free_total").alias("free_total"),
            F.collect_set(F.struct("item_at", "free", "slots", "words")).alias("run"),
        )
    )
    number = lambda held: F.size(F.array_distinct(F.flatten(F.collect_set(held))))
    share = lambda held, total: number(held) / F.nullif(F.max(total), F.lit(0))
    return (
        runs.mapInArrow(_fitting_runs, _ddl(FITTING))
        .groupBy("id", "item")
        .agg(
            F.least(F.lit(1.0), F.greatest(share("held", "total"), share("free_held", "free_total"))).alias("coverage"),
            (number("held") + F.max("length") - 1).alias("words"),
            F.max("changed").alias("changed"),
        )
        .where(F.col("coverage") >= covered)
        .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "coverage", "words", "changed")
    )


def benchmark_leaks_job(spark: SparkSession, data: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return benchmark_leaks(read_table(spark, data, "documents"), read_table(spark, data, "benchmark"))
