import random

from pyspark.sql import functions as F

from redeemkit.llm import fingerprints


def _words(seed, n, letters="abcdefghijklmnopqrstuvwxyz"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(n))


def test_phrases_are_shortest_unseen_stretches():
    assert fingerprints.phrases("abababab") == {"a", "b", "ab", "aba"}
    assert fingerprints.phrases("") == set()


def test_likeness_follows_common_phrases(table):
    text = _words(1, 800)
    rows = [
        (1, text, text), (2, text, text[: len(text) * 3 // 4] + _words(2, 200)), (3, text, _words(3, 800)),
        (4, None, ""), (5, "", "some text"), (5, "", "some text"), (6, "日本語", "日本語"),
    ]
    prints = fingerprints.add_fingerprints(table([(*r, "old") for r in rows], "id int, a string, b string, x string"), {"a": "x", "b": "y"})
    assert prints.columns == ["id", "x", "y"]
    found = [tuple(r) for r in prints.select("id", fingerprints.likeness("x", "y"), F.col("x") == F.col("y")).orderBy("id").collect()]
    near = {i: value for i, value, _ in found}
    for i in (2, 3):
        a, b = (fingerprints.phrases(t) for t in rows[i - 1][1:])
        assert abs(near[i] - len(a & b) / len(a | b)) < 0.15
    assert near[1] == near[4] == near[6] == 1 and near[5] == 0 and near[2] > near[3] + 0.2
    assert [same for *_, same in found] == [True, False, False, True, False, False, True]


def test_empty_table(table):
    assert fingerprints.add_fingerprints(table([], "doc_id long, text string")).columns == ["doc_id", "fingerprint"]
