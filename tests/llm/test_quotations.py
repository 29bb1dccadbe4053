import random

from starmart.llm.quotations import rebuild_conversations


def parents(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "message_id long, text string")
    return [r.parent_id for r in sorted(rebuild_conversations(frame).collect(), key=lambda r: r.message_id)]


def test_a_reply_may_quote_parts_of_messages(spark):
    # all messages are made up for this test
    texts = [
        "The hall is booked.\n\nWho brings the chairs\nand the long tables?",
        "Lunch is at one.\n\nPlease tell the cook how many will come.",
        "I do.\n> Who brings the chairs and\n> the long tables?",
        "Twelve, in the hall.\n> Please tell the cook how many will come.\nand\n> The hall is booked.",
        "Good.\n> and the long tables?",
    ]
    assert parents(spark, texts) == [None, None, 0, 1, 0]


def test_deeper_quotations_tell_messages_apart_that_look_alike(spark):
    # all messages are made up for this test
    texts = [
        "Is it red?", "Is it blue?", "Hello\n> Is it red?", "Hello\n> Is it blue?",
        "Yes\n> Hello\n>> Is it red?", "Yes\n> Hello\n>> Is it blue?",
        "Fine\n> Yes\n>> Hello\n>>> Is it red?", "Fine\n> Yes\n>> Hello\n>>> Is it blue?", "Hello", "Hello", "Who?\n> Hello",
    ]
    assert parents(spark, texts) == [None, None, 0, 1, 2, 3, 4, 5, None, None, 9]


def test_a_line_of_very_many_marks_is_read(spark):
    # messages made up for this test
    assert parents(spark, ["Hello there", ">" * 100_000 + " deep", "Hi\n> Hello there"]) == [None, None, 0]


def by_hand(texts):
    """The latest earlier message whose whole text is quoted, told apart by what it quoted itself."""
    levels, found = [], []
    for text in texts:
        held = {}
        for line in text.split("\n"):
            bare = line.lstrip("> ")
            held.setdefault(len(line) - len(line.lstrip(">")), []).append(bare)
        levels.append([" ".join(held.get(n, [])) for n in range(max(held) + 1)])
        asked, best = levels[-1][1:], None
        for at, said in enumerate(levels[:-1] if asked else []):
            if said[0] == asked[0]:
                same = next((n for n, (a, b) in enumerate(zip(said[1:], asked[1:])) if a != b), min(len(said), len(asked)) - 1)
                best = max(best or (0, 0), (same + (len(said) == len(asked) == same + 1), at + 1))
        found.append(best and best[1] - 1)
    return found


def test_replies_to_whole_messages_match_a_plain_search(spark):
    # messages made up for this test from few words, so that many look alike
    made, texts = random.Random(8), []
    for _ in range(400):
        text = made.choice(["yes", "no", "why", "when\nand where"])
        if texts and made.random() < 0.8:
            answered = made.choice(texts[-30:])
            text += "\n" + "\n".join(">" + line if line.startswith(">") else "> " + line for line in answered.split("\n"))
        texts.append("\n".join(line for line in text.split("\n") if not line.startswith(">>>>")))
    assert parents(spark, texts) == by_hand(texts)
