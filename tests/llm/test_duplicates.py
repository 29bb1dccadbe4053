import random
from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.exact_dedup import exact_duplicates
from starmart.llm.simhash import link_fingerprints, near_duplicates


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def groups(nodes, links):
    """The smallest member reachable from each node, by brute force."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_exact_duplicates_match_brute_force_even_when_all_hashes_collide(odd_documents):
    ids = defaultdict(list)
    for r in odd_documents.collect():
        ids[lower(r.text)].append(r.doc_id)
    for options in ({}, {"keep": "largest"}, {"hash_text": lambda text: b"same"}):
        pick = max if options.get("keep") else min
        got = exact_duplicates(odd_documents, **options).collect()
        assert len(got) == 14
        want = {i: (pick(x for x in g if x is not None) if g != [None] else None, len(g)) for g in ids.values() for i in g}
        assert all((r.keep_id, r.group_size) == want[r.doc_id] and r.kept == (r.keep_id == r.doc_id) for r in got)


def test_fingerprints_follow_the_definition(odd_documents):
    got = {r.doc_id: r for r in near_duplicates(odd_documents).collect()}
    for r in odd_documents.collect():
        words = lower(r.text).encode().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[r.doc_id].fingerprint == f"{value:016x}"
    assert got[0].component_id == got[1].component_id == got[11].component_id == 0


def test_links_connect_what_brute_force_connects(spark):
    random.seed(3)
    values = {random.getrandbits(64) for _ in range(150)} | {0, (1 << 64) - 1, 1 << 63}
    for centre in list(values)[:12]:
        for _ in range(12):
            centre ^= sum(1 << b for b in random.sample(range(64), random.randint(1, 5)))
            values.add(centre)
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    fps = spark.createDataFrame([(v,) for v in signed], "fp long")
    for distance, crowd in ((4, 1000), (4, 0), (3, 0), (3, 1000)):
        pairs = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance]
        links = [tuple(r) for r in link_fingerprints(fps, distance, crowd).collect()]
        assert all(((a ^ b) & (2**64 - 1)).bit_count() <= distance for a, b in links)
        assert groups(signed, links) == groups(signed, pairs)


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(9, 7), (9, 9), (200, 201), (201, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups({n for link in links for n in link}, links)
    assert found == {n: c for n, c in want.items() if n != c}


def test_empty_tables(no_documents):
    assert exact_duplicates(no_documents).count() == 0
    assert near_duplicates(no_documents.where(F.lit(True))).count() == 0
