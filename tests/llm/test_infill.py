import hashlib
import re

import pytest

from redeemkit.llm import infill

TEXTS = {
    1: "Two words, then 3 more.", 2: None, 3: "", 4: "x", 5: "mark <S> inside", 6: "tail <", 7: "Ünï © 日本 word\n\n", 8: "ab " * 900,
    **{i: f"text number {i} says: hello" for i in range(100, 160)},
}


def expected(doc_id, text):
    """The sample of a text, made from a plain list of its units."""
    text, digest = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    units, h = re.findall("[A-Za-z]+|[^A-Za-z]", text), [int(digest[i: i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("piece_units", [1 << 16, 3])
def test_samples_and_restored_texts(table, monkeypatch, piece_units):
    monkeypatch.setattr(infill, "PIECE_UNITS", piece_units)
    rows = [(i, t, "x") for i, t in TEXTS.items()] + [(1, TEXTS[1], "x"), (1, "same id, other text", None), (None, "no id", "y"), (None, None, "y")]
    samples = infill.fill_in_middle(table(rows, "doc_id long, text string, form string"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    known = sorted(((i, *(e := expected(i, t))[:4], sha(e[4]), sha(t or "")) for i, t, _ in rows), key=repr)
    assert {e[2] for e in known} == {"plain", "psm", "spm"}
    assert sorted((tuple(r) for r in infill.sample_digests(samples).collect()), key=repr) == known


def test_joined_pieces_are_the_sample(table):
    samples = infill.fill_in_middle(table([(100, TEXTS[100])], "doc_id long, text string")).collect()
    assert b"".join(r.piece for r in samples).decode() == expected(100, TEXTS[100])[4]


def test_empty_table(table):
    assert infill.sample_digests(infill.fill_in_middle(table([], "doc_id long, text string"))).count() == 0
