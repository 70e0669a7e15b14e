import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from redeemkit.llm import language

ENGLISH = ["the cat sat on the mat with the other cats", "this is the weather that they think of", "where there is smoke there is fire"]
GERMAN = ["der hund schläft auf der straße und träumt", "ich weiß nicht was das für ein wetter ist", "über den wolken muss die freiheit sein"]
SCHEMA = "doc_id long, text string, lang string, score string"


@pytest.fixture()
def profiles(table):
    rows = [(i, t, lang, None) for lang, texts in (("en", ENGLISH), ("de", GERMAN)) for i, t in enumerate(texts)]
    return language.language_profiles(table([*rows, (9, None, "en", "x"), (10, "no label", None, "x"), (11, "123", "xx", "")], SCHEMA))


def test_predicts_unseen_sentences(table, profiles):
    rows = [(1, "THE THING is that there was rain", None, "a"), (2, "und das ist für die katze", "en", None)]
    found = {r.doc_id: r for r in language.identify_language(table(rows, SCHEMA), profiles).collect()}
    assert (found[1].lang_pred, found[2].lang_pred) == ("en", "de")
    assert all(0 < r.score <= 1 for r in found.values())


def test_texts_without_letters_are_undetermined(table, profiles):
    rows = [(1, None, None, None), (2, "", None, None), (3, "12 34 !?\n", None, None), (3, "12 34 !?\n", None, None)]
    found = language.identify_language(table(rows, SCHEMA), profiles).collect()
    assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)] * 4


def test_nothing_to_learn_from(table):
    assert language.language_profiles(table([], SCHEMA)) == {}
    found = language.identify_language(table([(1, "some text", None, None)], SCHEMA), {}).first()
    assert (found.lang_pred, found.score) == ("und", 0.0)


def test_vectors_ignore_neighbours_and_case():
    alone = language.text_vectors(pa.array(["Straße 7"]))
    among = language.text_vectors(pa.array(["x" * 5000, "STRAßE", None, "日本語"]))
    assert abs(float(alone[0] @ among[1]) - 1) < 1e-5
    assert not among[2].any() and among[3].any()


def _summed(text):
    """The text's vector, trigram by trigram."""
    total = np.zeros(language.DIMENSIONS)
    padded = f"\0{text}\0"
    for trigram in zip(padded, padded[1:], padded[2:]):
        total += np.prod([np.roll(language._letter_vector(ord(c)), k) for k, c in enumerate(trigram)], axis=0)
    return total / np.linalg.norm(total)


def test_many_different_trigrams_need_little_memory():
    draw = np.random.default_rng(1)
    chinese = lambda n: "".join(map(chr, draw.integers(0x4E00, 0x9FA5, n)))
    short, long = [chinese(33) for _ in range(2000)], chinese(60_000)
    tracemalloc.start()
    vectors = language.text_vectors(pa.array([*short, long]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 250e6
    for i in (0, 1999):
        assert abs(float(vectors[i] @ _summed(short[i])) - 1) < 1e-5
    assert abs(np.linalg.norm(vectors[2000]) - 1) < 1e-5
