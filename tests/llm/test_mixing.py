import numpy as np
import pytest

from redeemkit.llm import mixing

WEIGHTS = lambda sources: [(3, 1, 2)[i % 3] for i in range(len(sources))]


def test_excess_is_shared_again():
    targets = mixing.source_targets({"a": 10, "b": 100, "c": 100}, {"a": 3, "b": 1, "c": 2}, 1.5)
    assert targets["a"] == 20 and sum(targets.values()) == pytest.approx(315)
    assert targets["c"] == 2 * targets["b"] or targets["c"] == 200


@pytest.mark.parametrize("count", [1, 2, 5, 64, 1000])
def test_permutation_takes_every_number_once(count):
    numbers = np.arange(count)
    full = lambda x: np.full(count, x)
    results = [mixing.permuted(numbers, full(count), full(k).astype(np.uint64)).tolist() for k in (1, 3)]
    assert all(sorted(r) == list(range(count)) for r in results)
    assert count < 64 or results[0] != results[1]


def test_tiny_sources_get_their_share():
    assert mixing.whole_slots(np.full(1000, 0.4)).sum() == 400
    assert mixing.whole_slots(np.array([0.5, 2.0, 1.0, 0.0, 0.5])).tolist() == [1, 2, 1, 0, 0]


def test_draws_add_up():
    slots = np.array([5000, 0, 70, 900])
    drawn = mixing.draw_slots(slots, 1000, 1)
    assert drawn.sum(axis=0).tolist() == slots.tolist() and (drawn >= 0).all() and (drawn.sum(axis=1) <= 1000).all()


def documents(table):
    rows = [(i, " ".join(f"w{i}_{k}" for k in range(150 + i % 200)), f"s{i % 4}", 0) for i in range(300)]
    return rows, table([*rows, (900, None, None, 1), (901, "a b\nc", None, None), (902, " ", "s0", 1)], "doc_id long, text string, source string, size int")


def test_takes_near_the_targets(table):
    rows, docs = documents(table)
    found = mixing.taken_words(docs, WEIGHTS).collect()
    assert len(found) == 303 and all(r.taken <= 2 * r["size"] for r in found)
    words = {r.doc_id: r["size"] for r in found}
    assert [words[i] for i in (0, 900, 901, 902)] == [150, 0, 3, 0]
    for target in {r.target for r in found if r.doc_id < 900}:
        own = [r for r in found if r.target == target]
        assert sum(r.taken for r in own) == pytest.approx(target, rel=0.03)
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.taken_words(docs, WEIGHTS).collect()))


def test_documents_hold_the_taken_words(table):
    rows, docs = documents(table)
    taken = {r.doc_id: r.taken for r in mixing.taken_words(docs, WEIGHTS).collect()}
    mixed = mixing.mixed_documents(docs, WEIGHTS)
    assert mixed.schema == docs.schema
    texts, words = {i: t.split() for i, t, _, _ in rows}, {}
    for r in mixed.filter("doc_id < 900").collect():
        own = r.text.split()
        assert set(own) <= set(texts[r.doc_id]) and len(own) == len(set(own))
        words[r.doc_id] = words.get(r.doc_id, 0) + len(own)
    assert words == {i: n for i, n in taken.items() if i < 900 and n}


def test_empty_table(table):
    empty = table([], "doc_id long, text string, source string")
    assert mixing.taken_words(empty, WEIGHTS).count() == 0
    assert mixing.mixed_documents(empty, WEIGHTS).count() == 0


def test_cut_words_keeps_white_space():
    assert mixing.cut_words(" a  b\nc d ", 4, [(0, 2), (2, 4)]) == " a  b\nc d "
    assert mixing.cut_words(" a  b\nc d ", 4, [(0, 1), (2, 4)]) == "a\nc d"
