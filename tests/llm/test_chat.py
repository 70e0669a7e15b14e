"""The chat turns here are made up for the tests."""

import hashlib
import random

from redeemkit.llm import chat


def test_template_reads_back_any_text():
    pick = random.Random(3)
    pieces = ["\\", "###", "#", "</turn>", "<", "/turn>", " ", "\n", "### user: ", "a", "é", "日"]
    for _ in range(2000):
        turns = [(pick.choice(["user", "assistant", "", "a:b\n"]), "".join(pick.choices(pieces, k=pick.randrange(9)))) for _ in range(pick.randrange(5))]
        text, spans = chat.format_turns(turns)
        assert chat.parse_turns(text) == turns
        assert [chat.plain(text[a:b]) for a, b in spans] == [t for r, t in turns if r == "assistant"]


def test_best_branch_becomes_the_conversation(table):
    rows = [
        (1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 2.0), (1, 4, 2, 5.0), (1, 5, 3, 1.0), (1, 6, 5, None), (1, 7, 6, 0.0),
        (2, 1, 99, 1.0), (3, 1, 2, 1.0), (3, 2, 1, 1.0),  # a lost parent; a circle
    ]
    messages = table(rows, "tree_id long, message_id long, parent_id long, score double")
    found = sorted((r.tree_id, r.path_rank, r.path) for r in chat.reply_paths(messages, keep=2).collect())
    assert found == [(1, 1, [1, 2, 4]), (1, 2, [1, 3, 5, 6, 7]), (2, 1, [1])]


def test_digests_cover_all_turns(table):
    rows = [(1, 2, "assistant", "b\\###"), (1, 1, "user", "a"), (1, 3, "assistant", None), (2, None, None, "x"), (2, None, None, "x"), (3, 0, "user", "y" * 100_000)]
    turns = table(rows, "conv_id long, turn long, role string, text string")
    found = {r.tree_id: r for r in chat.conversation_digests(chat.format_conversations(chat.threaded(turns))).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (found[1].n_turns, found[1].turns_sha256) == (3, digest("user\na\nassistant\nb\\###\nassistant\n\n"))
    assert (found[1].loss_chars, found[1].loss_sha256) == (5, digest("b\\###"))
    assert (found[2].n_turns, found[2].loss_chars, found[3].n_turns) == (2, 0, 1)
    assert chat.format_conversations(chat.threaded(turns.filter("conv_id > 5"))).count() == 0


def test_turns_without_an_id_form_one_conversation(table):
    turns = table([(None, 2, "assistant", "b"), (None, 1, "user", "a"), (1, 1, "user", "c")], "conv_id long, turn long, role string, text string")
    found = {r.tree_id: chat.parse_turns(r.formatted) for r in chat.format_conversations(chat.threaded(turns)).collect()}
    assert found == {None: [("user", "a"), ("assistant", "b")], 1: [("user", "c")]}


def test_a_very_long_thread(spark):
    turns = spark.range(20_000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "string(id) text")
    (found,) = chat.format_conversations(chat.threaded(turns)).collect()
    assert [text for _, text in chat.parse_turns(found.formatted)] == [str(i) for i in range(20_000)]
