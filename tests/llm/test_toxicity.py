"""The insults and labels here are made up for the tests."""

import itertools
import random

import numpy as np
import pytest

from redeemkit.llm import toxicity


def test_forward_backward_equals_enumeration():
    random_numbers = np.random.default_rng(1)
    lengths = np.array([3, 1, 4])
    scores, moves = random_numbers.normal(size=8), random_numbers.normal(size=(2, 2))
    marginal, pairs = toxicity.forward_backward(scores, moves, lengths)
    expected, expected_pairs, at = [], np.zeros((2, 2)), 0
    for n in lengths:
        total, tagged, moved = 0.0, np.zeros(n), np.zeros((2, 2))
        for tags in itertools.product((0, 1), repeat=int(n)):
            weight = np.exp(sum(scores[at + i] * t for i, t in enumerate(tags)) + sum(moves[a, b] for a, b in zip(tags, tags[1:])))
            total += weight
            tagged += weight * np.array(tags)
            for a, b in zip(tags, tags[1:]):
                moved[a, b] += weight
        expected.append(tagged / total)
        expected_pairs += moved / total
        at += n
    assert np.allclose(marginal, np.concatenate(expected)) and np.allclose(pairs, expected_pairs)


def test_long_sentences_are_one_chain():
    draw = np.random.default_rng(4)
    lengths = np.array([250, 3, 100, 101])
    scores, moves = draw.normal(size=lengths.sum()), draw.normal(size=(2, 2))
    marginal, _ = toxicity.forward_backward(scores, moves, lengths)
    for own, found in zip(np.split(scores, np.cumsum(lengths)[:-1]), np.split(marginal, np.cumsum(lengths)[:-1])):
        weight, step = np.stack([np.ones(len(own)), np.exp(own)], axis=1), np.exp(moves)
        forward, backward = [weight[0]], [np.ones(2)]
        for w in weight[1:]:
            forward.append((forward[-1] @ step) * w)
        for w in weight[:0:-1]:
            backward.append(step @ (w * backward[-1]))
        both = np.array(forward) * np.array(backward[::-1])
        assert np.allclose(found, both[:, 1] / both.sum(axis=1))


def test_spans_fit_letters_that_grow_in_lower_case():
    tagger = toxicity.Tagger({"": -9.0, "insult": 20.0}, np.zeros((2, 2)), 1.0)
    text = "\u0130stanbul \u0130 insult b"
    _, (numbers,) = toxicity.tag_texts(tagger, [text], {})
    assert [text[s["start"]: s["end"]] for s in toxicity._spans(text, numbers)] == ["insult"]


@pytest.fixture(scope="module")
def corpus():
    pick = random.Random(2)
    rows = []
    for i in range(400):
        words = [f"w{pick.randrange(300)}" for _ in range(80)]
        toxic = int(i % 4 == 0)
        for _ in range(3 * toxic):
            words.insert(pick.randrange(80), "grumblehead" + pick.choice(["", "s", "ish"]))
        rows.append((i, " ".join(words) + ".", toxic))
    return rows


def test_scores_held_out_documents(table, corpus):
    docs = table([(i, t, None) for i, t, _ in corpus], "doc_id long, text string, score string")
    labels = table([(i, y) for i, _, y in corpus if i % 5], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.train_tagger(docs, labels)).collect()}
    held_out = [(i, t, y) for i, t, y in corpus if i % 5 == 0]
    assert all((found[i].score >= 0.5) == bool(y) for i, _, y in held_out)
    for i, text, y in held_out:
        said = {text[s.start: s.end] for s in found[i].toxic_spans}
        assert all(word.startswith("grumblehead") for word in said) and bool(said) == bool(y)


def test_odd_rows_and_nothing_to_learn(table):
    docs = table([(1, None), (2, ""), (3, "... !"), (4, "word " * 30_000), (4, "x\x1ey")], "doc_id long, text string")
    for labels in ([], [(1, 1), (2, None), (None, 0)], [(4, 0)]):
        tagger = toxicity.train_tagger(docs, table(labels, "doc_id long, toxic int"))
        found = toxicity.score_toxicity(docs, tagger).collect()
        assert len(found) == 5 and all(r.score < 0.5 and r.toxic_spans == [] for r in found)
