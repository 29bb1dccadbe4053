"""Language identification by rank-order profiles of letter n-grams.

A language's profile lists its most frequent n-grams (one to three letters, a space
standing for whatever lies between words) in order of frequency, counted over all
documents known to be in it. A document gets the language whose profile its own
ranking is least out of place with: each of its n-grams adds the difference between
the two ranks, or the length of the profile if it isn't there.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.text import fold, id_and_text, map_texts
from starmart.sources.tables import read_table

#: N-grams in a language's profile and in a document's ranking.
PROFILE = 400

LONGEST = 3
UNKNOWN = "und"

_CODE_BITS = 21


@cache
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter and else 0."""
    return np.fromiter((i if chr(i).isalpha() else 0 for i in range(0x110000)), np.int64, 0x110000)


def ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of a text, as numbers of 21 bits a character, and their counts."""
    codes = _letters()[np.frombuffer(text.decode("utf-8", "replace").lower().encode("utf-32-le", "replace"), "<u4")]
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[(codes != 0) | np.append(True, codes[:-1] != 0)]
    grams, found = codes, [codes]
    for _ in range(LONGEST - 1):
        grams = grams[:-1] << _CODE_BITS | codes[len(codes) - len(grams) + 1 :]
        found.append(grams)
    values, counts = np.unique(np.concatenate(found), return_counts=True)
    return values[values != 0], counts[values != 0]


def most_frequent(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The top of the ranking; of equally frequent n-grams the smaller number comes first."""
    if len(grams) > PROFILE:
        least = np.partition(counts, len(counts) - PROFILE)[len(counts) - PROFILE]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.argsort(-counts, kind="stable")][:PROFILE]


def language_profiles(docs: DataFrame, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """(``lang``, ``gram``, ``rank``) from all rows with a language; null and empty texts add nothing."""

    def count(parts):
        for part in parts:
            found = defaultdict(list)
            for lang, text in zip(part.column("lang").to_pylist(), part.column("body").to_pylist(), strict=True):
                found[lang].append(ngrams(text))
            for lang, each in found.items():
                grams, place = np.unique(np.concatenate([g for g, _ in each]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([n for _, n in each]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": counts})

    known = docs.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    rows = known.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).cast("binary").alias("body"))
    counted = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return counted.withColumn("rank", place).where(F.col("rank") < PROFILE).select("lang", "gram", "rank")


class Profiles:
    """All profiles as one table of ranks: a row a language, a column an n-gram."""

    def __init__(self, rows: list[tuple[str, int, int]]):
        self.languages = sorted({r[0] for r in rows})
        self.grams = np.unique(np.array([r[1] for r in rows], np.int64))
        self.ranks = np.full((len(self.languages), len(self.grams) + 1), PROFILE, np.int32)
        number = {lang: i for i, lang in enumerate(self.languages)}
        for lang, gram, rank in rows:
            self.ranks[number[lang], np.searchsorted(self.grams, gram)] = rank

    def nearest(self, text: bytes) -> tuple[str, float]:
        """The language of a text and how well it fits, from 0 to 1; ``und`` and 0 if the text has no letter."""
        grams = most_frequent(*ngrams(text))
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        ranks = self.ranks[:, np.where(self.grams[at] == grams, at, len(self.grams))]
        apart = np.where(ranks == PROFILE, PROFILE, np.abs(ranks - np.arange(len(grams)))).sum(1)
        best = int(apart.argmin())
        return self.languages[best], 1 - float(apart[best]) / (PROFILE * len(grams))


def identify_language(docs: DataFrame, profiles: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ``lang_pred``, ``score``) for every whole text.

    The profiles are sent to every executor: :data:`PROFILE` rows a language. Ties go to
    the language that sorts first. Null and empty texts are ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Profiles([tuple(r) for r in profiles.select("lang", "gram", "rank").collect()]))

    def batch(ids, texts):
        found = [shared.value.nearest(t) for t in texts]
        yield pa.RecordBatch.from_pydict({
            "id": pa.array(ids, pa.int64()), "lang_pred": pa.array([f[0] for f in found], pa.string()), "score": pa.array([f[1] for f in found], pa.float64()),
        })

    return map_texts(id_and_text(docs, id_column, text_column), batch, "id long, lang_pred string, score double").withColumnRenamed("id", id_column)


def language_job(spark: SparkSession, data: str) -> DataFrame:
    """Every document's language, learned from the documents outside part 1 of 3 of the ids."""
    docs = read_table(spark, data, "documents")
    found = identify_language(docs, language_profiles(docs.where(fold("doc_id", 3) != 1)))
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
