import random
from collections import defaultdict

import pytest

from starmart.llm import decontamination
from starmart.llm.decontamination import benchmark_leaks
from starmart.llm.mixing import mix_sources
from starmart.llm.quotations import rebuild_conversations


def water_levels(sizes, weights=(3, 1, 2), share=1.5, passes=2):
    """Targets by filling sources up one after the other."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full = set()
    while True:
        rest = share * sum(sizes.values()) - sum(passes * sizes[s] for s in full)
        unit = rest / max(sum(weight[s] for s in names if s not in full), 1)
        target = {s: passes * sizes[s] if s in full else unit * weight[s] for s in names}
        over = {s for s in names if s not in full and target[s] > passes * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_takes_each_source_to_its_target(spark, odd_documents):
    made = [(i, "word " * (i * 37 % 400), f"s{i % 7}" if i % 11 else None) for i in range(400)]
    for docs in (spark.createDataFrame(made, "doc_id long, text string, source string"), odd_documents):
        rows, source = mix_sources(docs, block=64).collect(), defaultdict(set)
        sizes, taken = defaultdict(int), defaultdict(int)
        for r in docs.collect():
            sizes[r.source] += len((r.text or "").encode().split())
            source[r.doc_id].add(r.source)
        targets = water_levels(sizes)
        assert len(rows) == docs.count()
        for r in rows:
            assert r.taken <= 2 * r.size
            assert any(r.source_size == sizes[s] and r.target == pytest.approx(targets[s]) for s in source[r.doc_id])
            taken[r.source_size, round(r.target, 6)] += r.taken
        assert all(abs(words - target) <= 1 for (_, target), words in taken.items())


def test_mix_of_nothing(no_documents):
    assert mix_sources(no_documents).count() == 0


def test_questions_are_found_with_other_numbers_but_not_with_values_that_contradict(spark):
    # all questions and answers are made up for this test
    item = "A train travels 60 km in the first hour and then 60 km in the next hour. How far does it travel before it reaches Berlin at noon?"
    docs = {
        1: "Some words come first. " + item + " More words follow it.",
        2: item.replace("60", "75").replace("Berlin", "Madrid"),
        3: item.replace("60", "75", 1).replace("60", "80"),
        4: "A train travels through the night and nobody asks how far it goes before noon.",
        5: None,
        6: "",
    }
    benchmark = spark.createDataFrame([(10, item), (11, "short one here"), (12, None)], "item_id long, text string")
    found = benchmark_leaks(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in found} == {(1, 10, False), (2, 10, True)}


def leaks(spark, docs, items):
    frame = lambda texts, name: spark.createDataFrame(list(enumerate(texts)), f"{name} long, text string")
    return {(r.doc_id, r.item_id, r.changed) for r in benchmark_leaks(frame(docs, "doc_id"), frame(items, "item_id")).collect()}


def test_copies_in_capitals_are_found(spark):
    # the question is made up for this test
    item = "Wie viele Äpfel trägt der Baum, den Jana im Frühling neben das Haus gepflanzt hat, nach 12 Jahren?"
    assert leaks(spark, [item.upper(), item.upper().replace("12", "15"), item.title()], [item]) == {(0, 0, False), (1, 0, True), (2, 0, False)}


def test_short_items_and_those_of_names_and_numbers_are_found_inside_documents(spark):
    # all questions are made up for this test
    items = ["What is the capital of France?", "Did Marie Curie, Albert Einstein or Niels Bohr win in 1921?", "Add 3, 5, 7, 11, 13, 17, 19 and 23.", "Who is Ada?"]
    docs = ["Some words first. " + item + " More words follow." for item in items] + ["They ask: what is the capital of Spain? Nobody knows.", "Who is Bob?", "Ask who is Bob?"]
    assert leaks(spark, docs, items) == {(0, 0, False), (1, 1, False), (2, 2, False), (3, 3, False), (4, 0, True), (5, 3, True)}


def test_values_may_become_equal_and_a_misspelt_name_costs_only_its_windows(spark):
    # both texts are made up for this test, the misspelling too
    boxes = "If 3 boxes and 5 bags stand in the hall, how many things do the porters carry upstairs before lunch?"
    letter = "The letter from Harlan reached the office late, so the clerk asked Harlan to write again and sent the answer to Harlan by the next train."
    docs = [boxes.replace("3", "4").replace("5", "4"), letter.replace("Harlan", "Harlen", 1), letter.replace("Harlan", "Jonas").replace("Jonas", "Jonsa", 1)]
    assert leaks(spark, docs, [boxes, letter]) == {(0, 0, True), (1, 1, False), (2, 1, True)}


def test_replies_are_linked_and_quotations_removed(spark):
    # all messages are made up for this test
    rows = [
        (1, "Hello there"), (2, "Hello there"), (3, "Yes?\n> Hello there"), (4, "What about\ntomorrow?\n> Yes?\n> > Hello there"),
        (5, "Fine.\n>  what ABOUT tomorrow?\n>> Yes?"), (6, "Lost\n> never sent"), (7, None), (8, ""), (None, "no id"),
    ]
    got = {r.message_id: r for r in rebuild_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: (r.parent_id, r.conversation_id, r.depth) for i, r in got.items()} == {
        1: (None, 1, 0), 2: (None, 2, 0), 3: (2, 2, 1), 4: (3, 2, 2), 5: (4, 2, 3), 6: (None, 6, 0), 7: (None, 7, 0), 8: (None, 8, 0), None: (None, None, 0),
    }
    assert got[4].text == "What about\ntomorrow?"


def test_the_words_found_tell_short_items_from_leaks(spark):
    # a benchmark made up for this test
    benchmark = spark.createDataFrame([(1, "the"), (2, "Which river runs through the old town of Wexham today?")], "item_id long, text string")
    text = "the mill by the lake. Which river runs through the old town of Wexham today? Nobody knows"
    found = {(r.doc_id, r.item_id): r.words for r in benchmark_leaks(spark.createDataFrame([(5, text), (6, "the mill")], "doc_id long, text string"), benchmark).collect()}
    assert found == {(5, 1): 1, (6, 1): 1, (5, 2): 10}


def test_rarest_windows_first_finds_what_all_windows_find(spark, odd_documents, no_documents, monkeypatch):
    # items and documents made up for this test: many share an opening, some hold just under or over half of an item
    made = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    opening = " ".join(words[:14])
    items = [f"{opening} {' '.join(made.choices(words, k=made.randint(6, 40)))} {i} km" for i in range(60)] + ["w1 w2", "", None]
    docs = [f"{opening} {' '.join(made.choices(words, k=60))}" for _ in range(60)]
    for item in items[:60]:
        tokens = item.split()
        docs.append(" ".join(made.choices(words, k=9) + tokens[made.randint(0, len(tokens) // 2 + 6) :]).replace(" km", made.choice([" km", "0 km"])))
    docs = spark.createDataFrame([*enumerate(docs), (None, items[0])], "doc_id long, text string").repartition(4)
    benchmark = spark.createDataFrame([*enumerate(items), (None, items[1]), (2, items[3])], "item_id long, text string")
    got = {covered: sorted(map(str, benchmark_leaks(docs, benchmark, covered).collect())) for covered in (0.5, 0.9)}
    assert benchmark_leaks(odd_documents, benchmark).columns == benchmark_leaks(no_documents, benchmark).columns
    assert benchmark_leaks(no_documents, benchmark).count() == benchmark_leaks(odd_documents, benchmark.limit(0)).count() == 0
    monkeypatch.setattr(decontamination, "telling_keys", lambda items, found, covered: items.select("item", "key").distinct())
    for covered, rows in got.items():
        assert len(rows) > 20 and rows == sorted(map(str, benchmark_leaks(docs, benchmark, covered).collect()))
