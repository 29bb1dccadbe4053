import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.lexical_search import Best, Shard, ranked_search


def terms(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_force(docs, queries, size):
    held = [(i, terms(t)) for i, t in docs]
    held = [(i, t) for i, t in held if t]
    n, length = len(held), sum(len(t) for _, t in held)
    asked = {}
    for i, t in queries:
        asked.setdefault(i, set()).update(terms(t))
    weight = {
        t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for _, d in held) + 1))) for t in set().union(*asked.values())
    }
    rows = set()
    for item, wanted in asked.items():
        scores = []
        for i, d in held:
            m = 50 + 50 * len(d) * n // length
            score = sum(weight[t] * (10**9 * d.count(t) // (1000 * d.count(t) + 20 * m)) for t in wanted if t in d)
            if score:
                scores.append((-score, i is None, i))
        rows |= {(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:size], 1)}
    return rows


@pytest.mark.parametrize("whole", [1, 5, 64, 1000])
def test_interval_search_finds_the_highest_sums(whole):
    made = np.random.default_rng(whole)
    for size in (1, 2, 77, 600):
        impact = np.where(made.random((20, size)) < 0.3, made.integers(1, 9, (20, size)) ** 4, 0)
        term, document = np.nonzero(impact)
        order = made.permutation(len(term))
        shard = Shard.build(np.arange(size) * 3, document[order], term[order], impact[term, document][order])
        for terms in (4, 20):
            query = np.sort(made.choice(20, terms, replace=False))
            sums = impact[query].sum(axis=0)
            best = Best(10)
            shard.search(query, best, whole)
            want = sorted((-s, 3 * i) for i, s in enumerate(sums.tolist()) if s)[:10]
            assert list(zip((-best.scores).tolist(), best.ids.tolist(), strict=True)) == want


def test_ranking_matches_brute_force(spark):
    random.seed(1)
    words = [f"w{i}" for i in range(60)] + ["Été", "été", "A1", "don't"]
    docs = [(i, random.choice(" .-").join(random.choices(words, weights=range(1, 65), k=random.choice([0, 1, 5, 40, 300])))) for i in range(700)]
    docs += [(i + 700, t) for i, t in docs[:90]]  # equal scores
    queries = [(i, " ".join(random.choices(words, k=random.choice([1, 3, 25])))) for i in range(20)] + [(3, "A1"), (90, None), (91, "?!"), (92, "unseen")]
    got = ranked_search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(queries, "item_id long, text string"), 7)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(docs, queries, 7))


def test_blocks_of_queries_give_the_same_result(spark, odd_documents):
    queries = odd_documents.select(F.col("doc_id").alias("item_id"), "text", "score")
    whole = sorted(map(str, ranked_search(odd_documents, queries).collect()))
    assert whole == sorted(map(str, ranked_search(odd_documents, queries, block_bytes=100_000).collect()))
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert whole == sorted(f"Row(item_id={a}, rank={b}, doc_id={c}, score={d})" for a, b, c, d in brute_force(rows, rows, 50))


def test_empty_tables(no_documents, odd_documents):
    queries = odd_documents.withColumnRenamed("doc_id", "item_id")
    assert ranked_search(no_documents, queries).count() == 0
    assert ranked_search(odd_documents, queries.limit(0)).count() == 0
