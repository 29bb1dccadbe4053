import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A small corpus made up for the tests: toxic texts, copies, a benchmark question, nulls, and clean texts."""
    made = random.Random(3)
    words = [f"{a}{b}" for a in ("ba", "co", "di", "fe", "gu", "lo") for b in ("lan", "mer", "nit", "pos", "rud", "tav", "vek")]
    sentence = lambda *extra: " ".join(made.choices(words, k=12) + list(extra)) + "."
    texts = {i: " ".join(sentence() for _ in range(4)) for i in range(300)}
    toxic = range(200, 300)
    for i in toxic:
        texts[i] += " " + " ".join(sentence("vileword", "nastyword") for _ in range(2))
    question = "Which of the seven painted bridges over the river Orlen was built first, and who paid for its tall iron towers?"
    texts |= {400: texts[5], 401: texts[5].upper(), 402: texts[7] + " " + question, 403: None, 404: "", 405: "the mill"}
    rows = [(i, text, "en", made.choice(["a", "b", None])) for i, text in texts.items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question), (2, "the"), (3, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_what_it_should_and_nothing_else(spark, corpus):
    docs, left = spark.read.parquet(f"{corpus}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = {*range(200), 405}
    first, second, third, fourth = left
    assert first == clean | {400, 401, 402, 403, 404}
    assert second == clean | {402, 403}  # one of the equal texts and one of the empty ones stay
    assert third == fourth == clean | {403}
    once = docs.groupBy("doc_id").count()
    assert once.where("count > 2").isEmpty() and not once.where("count = 2").isEmpty()
    files = corpus_pipeline.write_token_files(spark, docs, corpus)
    assert files.count() == docs.count() and files.where("n_tokens = 1").count() == docs.where(F.coalesce("text", F.lit("")) == "").count()


def test_an_empty_corpus_gives_an_empty_result(spark, corpus, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
