import random

import numpy as np

from starmart.llm import shingle_join
from starmart.llm.shingle_join import shares_enough, similar_documents
from tests.llm.test_duplicates import groups, lower


def shingles(text, width=3):
    words = lower(text).encode().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, share=90):
    """(id, set size, component) of every row; rows that repeat an id count as one another's kin only if their texts link."""
    sets = [shingles(t) for _, t in rows]
    links = [
        (i, j)
        for i, a in enumerate(sets)
        for j, b in enumerate(sets[:i])
        if a and b and 100 * len(a & b) >= share * len(a | b)
    ]
    root = groups(range(len(rows)), links)
    low = {}
    for n, r in root.items():
        known = [i for i in (rows[n][0], low.get(r)) if i is not None]
        low[r] = min(known, default=None)
    return sorted(((i, len(s), low[root[n]] if s else i) for n, ((i, _), s) in enumerate(zip(rows, sets, strict=True))), key=str)


def test_groups_match_brute_force(spark):
    # texts made up for this test: crowds of near copies of a few templates, at about the threshold
    random.seed(9)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for length in (3, 9, 11, 12, 14, 40, 41, 150, 400):
        template = random.choices(words, k=length)
        for _ in range(45):
            copy = list(template)
            for _ in range(random.randint(0, 1 + length // 45)):
                at = random.randrange(len(copy))
                copy[at : at + 1] = random.choice([[], [random.choice(words)], [copy[at], random.choice(words)]])
            rows.append((" ".join(copy)))
    rows += [" ".join(random.choices(words[:3], k=60)) for _ in range(60)] + [None, "", " . ", "a b", "A b", "a b c"] * 2
    random.shuffle(rows)
    rows = list(enumerate(rows))
    for share in (90, 80):
        got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), share=share)
        assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows, share)


def test_overlap_adds_up_over_blocks(monkeypatch):
    monkeypatch.setattr(shingle_join, "COLUMN_BLOCK", 7)
    made = np.random.default_rng(1)
    for _ in range(200):
        a, b = (np.unique(made.integers(0, 90, made.integers(1, 80)).astype(np.uint64)) for _ in range(2))
        shared = len(np.intersect1d(a, b))
        assert [shares_enough(a, b, n) for n in (shared - 1, shared, shared + 1)] == [True, True, False]


def test_odd_and_missing_documents(odd_documents, no_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert sorted(map(tuple, similar_documents(odd_documents).collect()), key=str) == brute_force(rows)
    assert similar_documents(no_documents).count() == 0
