import random
import re
import tracemalloc

import numpy as np
import pytest

from redeemkit.llm import similar
from redeemkit.llm.graph import connected_components


def brute_force(rows):
    """(n_shingles, smallest linked id) by comparing every pair."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def near_copies(seed, texts, copies, words=60):
    pick = random.Random(seed)
    rows = []
    for _ in range(texts):
        base = [f"w{pick.randrange(400)}" for _ in range(words)]
        for _ in range(copies):
            own = list(base)
            for _ in range(pick.randrange(4)):
                own[pick.randrange(words)] = f"x{pick.randrange(999)}"
            rows.append((len(rows), " ".join(own)))
    return rows


def test_equals_brute_force_with_odd_rows(table):
    rows = near_copies(1, 12, 6) + [
        (900, None), (901, ""), (902, " \n\t"), (903, "one two"), (904, "ONE  two"), (905, "one two three"),
        (906, "w " * 3000), (907, "w " * 5000), (908, "é ü 日本 ß x"), (909, "É ü 日本 ß x"),
    ]
    found = similar.similarity_groups(table(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force(rows)


def test_clusters_in_several_blocks_lose_no_link(table, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_SETS", 12)
    monkeypatch.setattr(similar, "SHARED_SETS", 2)
    rows = near_copies(2, 3, 50)
    found = similar.similarity_groups(table(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force(rows)


def test_parts_grow_with_the_postings_and_lose_no_link(spark, table, monkeypatch):
    monkeypatch.setattr(similar, "PART_POSTINGS", 500)
    monkeypatch.setattr(similar, "SLICE_POSTINGS", 60)
    rows = near_copies(4, 60, 4)
    postings = sum(n for n, _ in brute_force(rows).values())
    assert similar._parts(spark, postings) == -(-postings // 500)
    assert similar._parts(spark, 10 * postings) == -(-10 * postings // 500)
    found = similar.similarity_groups(table(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force(rows)


def test_empty_table_and_repeated_rows(table):
    schema = "doc_id long, text string, component_id string"
    assert similar.similarity_groups(table([], schema)).count() == 0
    rows = [(5, "a b c d e f", "x"), (5, "a b c d e f", None), (3, "A b c d e f", "y")]
    found = similar.similarity_groups(table(rows, schema)).collect()
    assert [tuple(r) for r in found] == [(i, 2, 3) for i in [r.doc_id for r in found]] and len(found) == 3


def test_search_finds_all_links_at_the_threshold():
    sets = [np.arange(a, a + n, dtype=np.uint64) for a, n in [(0, 7), (0, 8), (1, 7), (100, 4), (100, 3), (101, 4)]]
    links = similar.search_block(np.arange(6), np.array([len(s) for s in sets]), sets)
    assert {frozenset(x) for x in links} >= {frozenset((3, 4))}
    joined = {frozenset(x) for x in links}
    assert all(not (x & {0, 1, 2}) or x <= {0, 1, 2} for x in joined)
    assert len([x for x in joined if x <= {0, 1, 2}]) == 2


@pytest.mark.parametrize("edges", [[(i, i + 1) for i in range(60)], [(0, i) for i in range(1, 40)] + [(100, 101), (7, 7)]])
def test_components(table, edges):
    found = {r.node: r.component for r in connected_components(table(edges, "a long, b long")).collect()}
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    assert set(found) == nodes
    assert all(found[a] == found[b] for a, b in edges if a != b)
    assert len(set(found.values())) == (1 if (100, 101) not in edges else 2)


def test_parts_are_taken_in_small_batches_and_held_once():
    sets, each = np.arange(4_000, dtype=np.int64) << 32, 500
    rng = np.random.default_rng(3)

    def batches():
        for own in np.split(sets, 40):
            shingles = rng.integers(0, 1 << 63, len(own) * each, dtype=np.uint64)
            columns = [own, np.full(len(own), each, np.int32), np.full(len(own), each, np.int32), shingles]
            yield similar._record_batch([dict(zip(
                ["part", "sets", "sizes", "counts", "shingles", "lengths"], [0, *[c.tobytes() for c in columns], b""]
            ))])

    next(similar._slices(batches(), "set"))  # modules that are loaded at first use don't count
    tracemalloc.start()
    found = [len(shingles) for _, _, shingles, _ in similar._slices(batches(), "set")]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(found) == len(sets) * each and len(found) > 1
    assert peak < 2.5 * 8 * sum(found)
