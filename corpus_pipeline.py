"""From raw documents to token files: clean, deduplicate, decontaminate, mix, encode.

``run(spark, folder)`` takes the ``documents`` table of a data folder through STAGES.
Each stage gets what its predecessor kept, stored as Parquet, and all but the last
return documents with their columns unchanged. Ids must be unique, since a document is
dropped by its id. Null and empty texts are documents too, of which one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import benchmark_leaks
from starmart.llm.mixing import mix_sources
from starmart.llm.simhash import near_duplicates
from starmart.llm.token_store import default_vocabulary, token_store
from starmart.llm.toxicity import toxicity
from starmart.session import materialize, staging_path
from starmart.sources.tables import read_table

#: Words that a document must share with a benchmark item to be dropped; shorter items, such as a single common word, are in clean text too.
LEAKED_WORDS = 6


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the documents whose id is in ``rejected``; those without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the model trained on the labels doesn't reject."""
    return _without(docs, toxicity(docs, read_table(spark, folder, "labels")).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id."""
    return _without(docs, near_duplicates(docs).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item of LEAKED_WORDS or more, in its own words or with other values."""
    leaks = benchmark_leaks(docs, read_table(spark, folder, "benchmark"))
    return _without(docs, leaks.where(F.col("words") >= LEAKED_WORDS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents once, and half as many words again from the sources by weight.

    The mix repeats whole documents, none more than once, so nothing clean is lost.
    """
    again = mix_sources(docs, share=0.5, passes=1).where("times > 0").select("doc_id").distinct()
    return docs.unionByName(docs.join(again, "doc_id", "left_semi").select(*docs.columns))


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files under the staging folder, and where each document lies in them."""
    return token_store(docs, staging_path(spark, "tokens"), default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("token output", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
