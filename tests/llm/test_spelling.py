import random
import re
from collections import Counter

import pytest

from redeemkit.llm import spelling


def _near(a, b):
    """One edit apart, by trying out all edits."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(texts):
    n = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", t.translate({c: c + 32 for c in range(65, 91)})))
    n = {w: k for w, k in n.items() if len(w) >= 6 and k >= 5}
    near = {w: sorted((v for v in n if _near(v, w)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] if v and n[v[0]] >= 5 * n[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def _texts():
    """Made-up words with slips, each often enough to count."""
    draw = random.Random(4)
    words = ["".join(draw.choices("aeinrstÀé", k=draw.randint(6, 9))) for _ in range(60)] + ["letter", "x" * 5000]
    texts = []
    for word in words:
        texts += [f"{word}, " * draw.choice((5, 40, 130))]
        for _ in range(4):
            at, new = draw.randrange(len(word)), draw.choice("aeinrst")
            slip = draw.choice((word[:at] + word[at + 1:], word[:at] + new + word[at:], word[:at] + new + word[at + 1:]))
            texts += [f"{slip} " * draw.choice((3, 5, 6, 26))]
    return texts


@pytest.mark.parametrize("part_letters", [1 << 15, 60])
def test_equals_brute_force(table, monkeypatch, part_letters):
    monkeypatch.setattr(spelling, "PART_LETTERS", part_letters)
    texts = [*_texts(), None, "", "LETTER lettér Étterl 12", "letters " * 900, "letters " * 900, "lettersy " * 100, "lettersyq " * 6]
    found = spelling.spelling_variants(table([(t, 1) for t in texts], "text string, n int")).collect()
    known = brute_force(texts)
    assert len(found) == len(known) and {tuple(r) for r in found} == known
    assert any(form and root != form for _, form, root, *_ in known)


def test_nothing_frequent(table):
    assert spelling.spelling_variants(table([("some rare words", 1)], "text string, n int")).count() == 0
    assert spelling.spelling_variants(table([], "text string")).count() == 0
