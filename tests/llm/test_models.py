import math
import re
import zlib
from collections import Counter

import pytest

from starmart.llm.language import language_job, language_profiles, identify_language
from starmart.llm.language_model import language_model_scores
from starmart.llm.quality import quality
from starmart.llm.toxicity import toxicity


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def tables(spark, folder):
    return {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")}


def accuracy(scored, labels, label):
    rows = [r for r in scored.where("held_out").join(labels, "doc_id").collect() if r[label] is not None]
    return sum(r.predicted == r[label] for r in rows) / len(rows), sum(r[label] == 0 or r.predicted == 1 for r in rows) / len(rows)


def test_quality_of_held_out_documents(tables):
    assert accuracy(quality(tables["documents"], tables["labels"]), tables["labels"], "quality")[0] > 0.95


def test_toxicity_of_held_out_documents(tables):
    scored = toxicity(tables["documents"], tables["labels"])
    assert accuracy(scored, tables["labels"], "toxic")[0] > 0.9
    flagged = scored.where("predicted = 1 and size(offending) > 0").first()
    assert flagged.offending[0].text and flagged.offending[0].score > 0.5


def test_language_of_held_out_documents(spark, folder, tables):
    rows = language_job(spark, folder).where("held_out").join(tables["documents"].where("lang is not null"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_language_model_counts_exactly_and_beats_them(tables):
    words = lambda text: re.findall(rb"[^\x20\x09-\x0d]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())) + [b""]
    docs = tables["documents"].collect()
    counts = Counter(w for d in docs if zlib.crc32(str(d.doc_id).encode()) % 5 != 1 for w in words(d.text))
    total = sum(counts.values())
    scored = {r.doc_id: r for r in language_model_scores(tables["documents"]).collect()}
    for d in docs:
        r, tokens = scored[d.doc_id], words(d.text)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens))
    held = [r for r in scored.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_odd_and_empty_tables_give_a_score_for_every_row(odd_documents, no_documents, tables):
    for docs, rows in ((odd_documents, 14), (no_documents, 0)):
        for scored in (toxicity(docs, tables["labels"]), quality(docs, tables["labels"]), language_model_scores(docs), identify_language(docs, language_profiles(docs))):
            got = scored.collect()
            assert len(got) == rows and all(r.score is not None and not math.isnan(r.score) for r in got)
    assert {r.lang_pred for r in identify_language(odd_documents, language_profiles(odd_documents)).where("doc_id in (0, 1, 2)").collect()} == {"und"}
