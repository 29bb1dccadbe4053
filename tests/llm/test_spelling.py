import random
import re
import zlib
from collections import Counter

from starmart.llm.spelling import choose_pivots, near_words, spelling_variants


def is_near(a, b):
    """Whether exactly one inserted, deleted or replaced code point turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(rows, ratio=10):
    counts = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            if h % 31 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            if len(run) >= 7:
                counts[run] += 1
    counts = {w: n for w, n in counts.items() if n >= 2}
    found = {}
    for w, n in counts.items():
        near = [v for v in counts if is_near(v, w)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        usual = best is not None and counts[best] >= ratio * n
        found[w] = (best if usual else None, n, len(near), counts[best] if usual else None)
    root = {}
    for w in found:
        r = w
        while found[r][0]:
            r = found[r][0]
        root[w] = r
    return {(w, form, root[w], n, k, form_n) for w, (form, n, k, form_n) in found.items()}


def test_variants_match_brute_force(spark):
    # words made up for this test, with random slips of up to three letters
    random.seed(5)
    stems = ["".join(random.choices("abcdeé", k=random.randint(6, 11))) for _ in range(60)] + ["aaaaaaaa", "abababab", "Straße×÷x"]
    rows = []
    for i in range(400):
        words = random.choices(stems, weights=range(1, 64), k=60)
        for at in range(0, 60, 9):
            for _ in range(random.randint(1, 3)):
                w, p = words[at], random.randrange(len(words[at]))
                words[at] = w[:p] + random.choice(["", "a", "é", w[p] + "b"]) + w[p + 1 :]
        rows.append((i, " ".join(words).capitalize() if i % 2 else "1".join(words)))
    got = spelling_variants(spark.createDataFrame(rows, "doc_id long, text string"))
    want = brute_force(rows)
    assert {tuple(r) for r in got.collect()} == want
    assert got.count() == len(want) and any(r[1] for r in want) and any(r[1] and r[2] != r[1] for r in want)


def test_all_near_pairs_are_found_among_words_of_few_letters(spark):
    random.seed(6)
    words = {"".join(random.choices("aab", k=random.randint(5, 9))) for _ in range(500)}
    got = near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).collect()
    assert sorted((r.word, r.near) for r in got) == sorted((a, b) for a in words for b in words if is_near(a, b))


def test_pivots_are_the_cheapest_that_do_not_overlap():
    assert choose_pivots([3, 4, 5], [5, 1, 5]) == (3, 5)
    assert choose_pivots([0, 1, 7], [9, 2, 3]) == (1, 7)
    assert choose_pivots([0, 2, 4, 5, 8], [1, 9, 9, 3, 2], 3) == (0, 5, 8)


def test_odd_and_missing_documents(odd_documents, no_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert {tuple(r) for r in spelling_variants(odd_documents).collect()} == brute_force(rows)
    assert spelling_variants(no_documents).count() == 0
