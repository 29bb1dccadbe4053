"""Variant spellings of a corpus's words, found through pivotal bigrams.

Two words are near when one inserted, deleted or replaced code point turns one into
the other. That edit can spoil at most one of two bigrams that don't overlap, so of
two such *pivots* of a word one survives in the other word. Sorting all bigrams from
rare to common, the survivor lies in the other word's *prefix*, its three rarest
bigrams, whenever the word's own prefix ends no later than the other's; else the roles
change. So pivots need to meet prefixes only.

The edit lies on one side of the surviving pivot, and the other side is equal up to its
end. That fixes where the bigram may stand in the other word: at the same distance from
the start, after the same letters, or at the same distance from the end, before the same
letters. If the equal side is short, half of the edited side is compared too: its first
or its last letters are untouched. So pivots and prefixes meet by plain join keys, few
pairs meet, and each is then verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from math import ceil, log2, log10
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.text import LOWER, id_and_text
from starmart.session import materialize
from starmart.sources.tables import read_table

#: Code points that make up a word: Latin letters, and the rest of the block that holds the accented ones.
LETTERS = r"[A-Za-zÀ-ÿ]"

#: One of so many runs, chosen by a hash of document and run, loses a code point.
SLIP = 31

#: Edits between near words, and the code points of a gram.
EDITS, GRAM = 1, 2

#: Letters that are distinctive enough as a join key.
DISTINCTIVE = 5

#: Different words a task counts before it passes its counts on.
COUNTED_WORDS = 500_000


def word_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shortest: int = 7) -> DataFrame:
    """(word, n): how often each word of at least ``shortest`` code points occurs in all texts.

    Words are maximal runs of LETTERS with A-Z lower-cased. With h the CRC-32 of
    ``<id>:<run>``, a run whose h is a multiple of SLIP loses its code point
    number h % length: typing slips, the same at each run. A null id reads as no text.
    """
    runs = re.compile(f"{LETTERS}{{{shortest},}}")

    def count(parts):
        found = Counter()
        for part in parts:
            for i, text in zip(part.column("id").to_pylist(), part.column("body").to_pylist(), strict=True):
                start = crc32(b"%s:" % (b"" if i is None else str(i).encode()))
                for run, times in Counter(runs.findall(text.translate(LOWER).decode())).items():
                    h = crc32(run.encode(), start)
                    if h % SLIP == 0:
                        at = h % len(run)
                        run = run[:at] + run[at + 1 :]
                        if len(run) < shortest:
                            continue
                    found[run] += times
            if len(found) > COUNTED_WORDS:
                yield _counted(found)
                found = Counter()
        yield _counted(found)

    partial = id_and_text(docs, id_column, text_column).mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def _counted(found: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})


def gram_counts(words: DataFrame) -> dict[str, int]:
    """How many places in the words hold each bigram; there are at most 90 x 90 bigrams of LETTERS."""
    starts = F.sequence(F.lit(1), F.char_length("word") - (GRAM - 1))
    grams = words.select(F.explode(F.transform(starts, lambda at: F.substring("word", at, F.lit(GRAM)))).alias("gram"))
    return {r.gram: r.n for r in grams.groupBy("gram").agg(F.count("*").alias("n")).collect()}


def gram_prefix(word: str, counts: dict[str, int]) -> list[int]:
    """Where the rarest grams of a word stand, rarest first: enough of them that some survive any edit.

    All places of the last gram belong to the prefix, so that it ends between two different grams.
    """
    order = lambda at: (counts[word[at : at + GRAM]], word[at : at + GRAM])
    places = sorted(range(len(word) - GRAM + 1), key=lambda at: (order(at), at))
    size = GRAM * EDITS + 1
    if size < len(places):
        last = order(places[size - 1])
        while size < len(places) and order(places[size]) == last:
            size += 1
    return places[:size]


def choose_pivots(places: Sequence[int], cost: Sequence[int], number: int = EDITS + 1) -> tuple[int, ...]:
    """``number`` places of grams that don't overlap, of the least total cost, by dynamic programming.

    Goes through the places from left to right and keeps, for each number of pivots,
    the cheapest choice among the places so far.
    """
    ordered = sorted(zip(places, cost, strict=True))
    best = [[(0, ())] + [None] * number]
    for i, (place, own) in enumerate(ordered):
        free = sum(p + GRAM <= place for p, _ in ordered[:i])
        row = list(best[i])
        for k in range(1, number + 1):
            if before := best[free][k - 1]:
                option = (before[0] + own, (*before[1], place))
                row[k] = min(row[k] or option, option)
        best.append(row)
    return best[-1][number][1]


def meeting_keys(word: str, place: int, pivot: bool) -> Iterator[str]:
    """Keys under which the gram at ``place`` meets its like in near words, as a pivot or as a prefix gram.

    An edited side of n letters leaves its first or last n // 2 letters alone. The other word's side
    may be a letter shorter or longer, so prefix grams are listed for each length their partner's can have.
    """
    for mark, equal, edited in ((">", word[: place + GRAM], word[place + GRAM :]), ("<", word[place:], word[:place])):
        if len(equal) >= DISTINCTIVE:
            yield mark + equal
            continue
        n = len(edited)
        for half in {n // 2} if pivot else {max(n - 1, 0) // 2, n // 2, (n + 1) // 2}:
            yield f"{mark}{equal}|{edited[:half]}"
            yield f"{mark}{equal}||{edited[n - half:]}"


def _listed(words: DataFrame, counts: dict[str, int], pivot: bool) -> DataFrame:
    """(key, word, n): each word under the hashed keys of its pivots, or of its prefix grams."""

    def list_keys(parts):
        for part in parts:
            keys, rows = [], []
            for row, word in enumerate(part.column("word").to_pylist()):
                places = gram_prefix(word, counts)
                if pivot:
                    places = choose_pivots(places, [counts[word[at : at + GRAM]] for at in places])
                for at in places:
                    keys.extend(map(xxh64_intdigest, meeting_keys(word, at, pivot)))
                rows.extend([row] * (len(keys) - len(rows)))
            listed = part.take(pa.array(rows, pa.int64()))
            hashed = pa.array(np.array(keys, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([hashed, listed.column("word"), listed.column("n")], names=["key", "word", "n"])

    return words.select("word", "n").mapInArrow(list_keys, "key long, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every pair of near words, in both directions.

    ``words`` holds each word once, of at least four code points and of LETTERS only, with its count ``n``.
    """
    counts = gram_counts(words)
    pivots = _listed(words, counts, pivot=True).toDF("key", "a", "a_n")
    prefixes = _listed(words, counts, pivot=False).toDF("key", "b", "b_n")
    met = pivots.join(prefixes.hint("merge"), "key")  # larger than Spark estimates
    pairs = met.where(F.levenshtein("a", "b", EDITS) == EDITS)
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.inline(both)).distinct()


def _roots(forms: DataFrame, largest: int) -> DataFrame:
    """(word, root): where following forms ends. Each round doubles the steps taken.

    A form is at least ten times as common as its word, so no word is more steps away than
    the count of the most common word has digits.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(1, int(log10(max(largest, 1))))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return roots


def spelling_variants(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shortest: int = 7, least: int = 2, ratio: int = 10
) -> DataFrame:
    """Group the words of a corpus around their usual spellings.

    Takes the words of :func:`word_counts` that occur at least ``least`` times. A word's
    ``form`` is its most common near word (of equally common ones the first in code-point order)
    if that is ``ratio`` times as common or more, else null. ``root`` is where following forms
    ends, the word itself if it has none. Also returns ``n``, ``n_near`` (near words) and ``form_n``.
    Null and empty texts have no words; repeated rows count each time; an empty table gives an empty result.
    """
    if ratio < 10 or shortest < 4:
        raise ValueError("ratio must be at least 10, and words at least 4 code points long")
    words = materialize(word_counts(docs, id_column, text_column, shortest).where(F.col("n") >= least), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    )
    usual = -F.col("best.minus_n") >= ratio * F.col("n")
    named = materialize(
        words.join(near, "word", "left").select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("best.minus_n")).alias("form_n"),
        ),
        "forms",
    )
    largest = words.agg(F.max("n")).first()[0] or 1
    roots = _roots(named.where("form is not null"), largest)
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants_job(spark: SparkSession, data: str) -> DataFrame:
    """The words of all documents with their usual spellings."""
    return spelling_variants(read_table(spark, data, "documents"))
