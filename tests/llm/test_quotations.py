import random

from retainwise.llm import quotations

SCHEMA = "message_id int, sent_at int, text string, depth string, root int, level int"


def linked(spark, texts):
    rows = spark.createDataFrame([(i, i, t, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA)
    return {r["message_id"]: tuple(r[c] for c in ("conversation_id", "parent_id", "depth", "text")) for r in quotations.conversations(rows).collect()}


def test_nested_quotes_build_conversations(spark):
    # Made-up mail with nested, re-wrapped and partial quotes.
    texts = [
        "Who can bring the\nlong ladder on Friday?\n\nAnd who has the keys to the shed?",
        "I can bring it, if it fits the car.\n\n> Who can bring the long\n> ladder on FRIDAY?",
        "> I can bring it, if it fits the car.\n>> Who can bring the long ladder\n>> on Friday?\n\nIt did last time.",
        "> > > Who can bring the long ladder on Friday?\n> > I can bring it, if it fits the car.\n> It did last time.\nThen all is settled.",
        "The keys are with me.\r\n>And who has the keys to the shed?\r\n",
        "Something else entirely.",
        "> ok\nok",
        None,
        "",
        "> quoted from nowhere at all",
    ]
    got = linked(spark, texts)
    assert [got[i][:3] for i in range(10)] == [
        (0, None, 0), (0, 0, 1), (0, 1, 2), (0, 2, 3), (0, 0, 1), (5, None, 0), (6, None, 0), (7, None, 0), (8, None, 0), (9, None, 0)
    ]
    assert [got[i][3] for i in (1, 2, 3, 4, 7, 9)] == [
        "I can bring it, if it fits the car.", "It did last time.", "Then all is settled.", "The keys are with me.", "", ""
    ]


def test_equal_and_short_words_in_different_threads(spark):
    # Made-up mail.
    mill, shop = "Shall we meet at the old mill?", "Is the shop open on Sunday?"
    texts = [
        mill, f"I think so, let me check.\n\n> {mill}", shop, f"I think so, let me check.\n\n> {shop}",
        f"Thanks!\n\n> I think so, let me check.\n> > {shop}", f"Bye.\n\n> Thanks!\n>> I think so, let me check.\n>>> {shop}",
        "And?\n\n> I think so, let me check.",
    ]
    got = linked(spark, texts)
    assert [got[i][:3] for i in range(7)] == [(0, None, 0), (0, 0, 1), (2, None, 0), (2, 2, 1), (2, 3, 2), (2, 4, 3), (0, 1, 2)]


def test_a_message_without_a_time_hides_no_other(spark):
    # Made-up mail.
    said = "Where did we leave the garden hose?"
    rows = spark.createDataFrame([(0, None, said), (1, 1, said), (2, 2, f"Behind the shed.\n> {said}")], "message_id int, sent_at int, text string")
    assert {r["message_id"]: r["parent_id"] for r in quotations.conversations(rows).collect()} == {0: None, 1: None, 2: 1}


def test_long_chains_repeated_rows_and_no_rows(spark):
    texts = ["This is message number zero"] + [f"> This is message number {'zero' if i == 1 else 'x' * i}\nThis is message number {'x' * (i + 1)}" for i in range(1, 40)]
    got = linked(spark, texts)
    assert all(got[i][:3] == (0, i - 1, i) for i in range(1, 40))
    rows = spark.createDataFrame([(i, i, t, "x", 1, 2) for i, t in [*enumerate(texts[:4]), (2, texts[2])]], SCHEMA)
    assert quotations.conversations(rows).count() == 5
    assert quotations.conversations(rows.limit(0)).count() == 0


def test_repeated_ids_never_lead_in_a_circle(spark):
    # Made-up mail: message 1 is sent again later, with an answer to its own answer.
    first, second = "Shall we paint the fence in May?", "Let us wait until the rain stops."
    rows = [(1, 1, first), (2, 2, f"{second}\n> {first}"), (1, 3, f"As you like.\n> {second}"), (3, 4, f"Good.\n> {second}")]
    got = quotations.conversations(spark.createDataFrame(rows, "message_id int, sent_at int, text string")).collect()
    assert {(r["message_id"], r["parent_id"], r["conversation_id"]) for r in got} == {(1, None, 1), (2, 1, 1), (3, 2, 1)}


def test_short_passages_link_where_one_message_says_them(spark):
    # Made-up mail.
    got = linked(spark, ["Lunch?", "Yes.", "Yes.", "At noon.\n> Lunch?", "Fine.\n> Yes."])
    assert got[3][:3] == (0, 0, 1) and got[4][:3] == (4, None, 0)


def test_very_long_lines_and_deep_quotes_end(spark):
    # Made-up junk: long runs of marks and blanks, and quotes of ever deeper level.
    n = 1_000_000
    texts = [">" * n, " " * n + "x" + " " * n + "y", "> " * n + "words at the end of it", "\n".join(">" * i + f" line {i}" for i in range(500)), "a\n" * 20_000]
    got = linked(spark, texts)
    assert [got[i][0] for i in range(5)] == list(range(5)) and got[1][3] == "x" + " " * n + "y" and got[0][3] == ""


def test_random_threads_are_rebuilt(spark):
    """Each message answers a random earlier one and quotes it with all that it quotes."""
    rng = random.Random(11)
    own = [" ".join(rng.choice("red blue green old new big small cat dog bird house tree".split()) for _ in range(rng.randint(4, 9))) + f" {i}" for i in range(120)]
    texts, parents = [], []
    for i, words in enumerate(own):
        parent = rng.randrange(i) if i and rng.random() < 0.9 else None
        quote = "" if parent is None else "\n" + "\n".join(f"> {line}" for line in texts[parent].split("\n"))
        texts.append(words + quote)
        parents.append(parent)
    got = linked(spark, texts)
    assert [got[i][1] for i in range(len(own))] == parents
    assert [got[i][3] for i in range(len(own))] == own
