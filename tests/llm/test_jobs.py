"""The corpus jobs on whole tables, each compared with a plain computation in Python."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from redeemkit.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def read(data_dir):
    return lambda name, size="sf0.001": pq.read_table(f"{data_dir}/{size}/{name}.parquet").to_pylist()


def texts(read):
    return {r["doc_id"]: r["text"] or "" for r in read("documents")}


def fold(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_toxicity_scores(spark, small, read):
    found = by_id(jobs.toxicity_scores(spark, small))
    assert found.keys() == texts(read).keys()
    for doc_id, r in found.items():
        assert r.held_out == (fold(doc_id, 5) == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)


def test_language_predictions(spark, small, read):
    found = by_id(jobs.language_predictions(spark, small))
    docs = {r["doc_id"]: r for r in read("documents")}
    assert found.keys() == docs.keys()
    assert all(r.held_out == (fold(doc_id, 4) == 2) and 0 <= r.score <= 1 for doc_id, r in found.items())
    judged = [r.lang_pred == docs[doc_id]["lang"] for doc_id, r in found.items() if r.held_out and docs[doc_id]["lang"]]
    assert sum(judged) >= 0.9 * len(judged)


def test_similar_documents(spark, data_dir, read):
    """Every pair that shares a shingle is compared."""
    sets, holders = {}, defaultdict(list)
    for row in read("documents", "sf0.01"):
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), row["text"] or ""))
        sets[row["doc_id"]] = {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        for shingle in sets[row["doc_id"]]:
            holders[shingle].append(row["doc_id"])
    root = {d: d for d in sets}

    def top(d):
        while root[d] != d:
            d = root[d]
        return d

    shared = {(a, b) for held in holders.values() for i, a in enumerate(held) for b in held[i + 1:]}
    for a, b in shared:
        same = len(sets[a] & sets[b])
        if 100 * same >= 75 * (len(sets[a]) + len(sets[b]) - same):
            a, b = sorted((top(a), top(b)))
            root[b] = a
    found = by_id(jobs.similar_documents(spark, f"{data_dir}/sf0.01"))
    assert {d: (r.n_shingles, r.component_id) for d, r in found.items()} == {d: (len(s), top(d)) for d, s in sets.items()}


def test_token_shards(spark, small, read):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, expected = 0, {}
    for doc_id, text in sorted(texts(read).items()):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        expected[doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {d: (r.start, r.n_tokens, r.ids_crc32) for d, r in by_id(jobs.token_shards(spark, small)).items()} == expected


def test_nearest_embeddings(spark, small, read):
    rows = [r for r in read("embeddings") if r["embedding"] and all(x is not None and np.isfinite(x) for x in r["embedding"])]
    ids = np.array([r["vec_id"] for r in rows])
    vectors = np.floor(256 * np.array([r["embedding"] for r in rows], np.float64)).astype(np.int64)
    expected = set()
    for i in np.flatnonzero(ids % 50 == 0):
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        expected |= {(int(ids[i]), k, int(ids[j]), int(scores[j])) for k, j in enumerate(best, 1)}
    found = jobs.nearest_embeddings(spark, small).select("query_id", "rank", "vec_id", "score").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_secrets_found(spark, small, read):
    patterns = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
        "access": (r"AKIA[A-Z0-9]+", 0, 18),
        "hex": (r"[0-9a-f]+", 0, 16),
    }
    found = by_id(jobs.secrets_found(spark, small))
    assert found.keys() == texts(read).keys()
    for doc_id, text in texts(read).items():
        spans = [
            (m.start(), k, f"{kind}:{m.start()}:{m.end()}")
            for k, (kind, (pattern, group, least)) in enumerate(patterns.items())
            for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least
        ]
        r = found[doc_id]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]
        assert r.base_sha256 == hashlib.sha256(",".join(s[2] for s in sorted(spans)).encode()).hexdigest()


def test_archived_pages(spark, small, read):
    payloads = {r["page_id"]: (r["html"] or "").encode() for r in read("pages")}
    first = {}
    for page_id, payload in sorted(payloads.items()):
        first.setdefault(payload, page_id)
    expected = {}
    for page_id, payload in payloads.items():
        again = len(payload) >= 100 and first[payload] != page_id
        expected[page_id] = (
            len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first[payload] if again else None
        )
    found = by_id(jobs.archived_pages(spark, small), "page_id")
    assert {p: tuple(r)[1:] for p, r in found.items()} == expected


def test_source_mixture(spark, small, read):
    docs = {r["doc_id"]: r for r in read("documents")}
    sizes = {d: len(WORD.findall(r["text"] or "")) for d, r in docs.items()}
    total = defaultdict(int)
    for d, r in docs.items():
        total[r["source"]] += sizes[d]
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(total, key=lambda s: (s is None, s or "")))}
    # Sources at their limit keep it; the others share the rest, until none is above.
    target, full = {}, set()
    while True:
        rest = 1.5 * sum(total.values()) - sum(2 * total[s] for s in full)
        free = sum(w for s, w in weights.items() if s not in full)
        target = {s: 2.0 * total[s] if s in full else rest * w / free for s, w in weights.items()}
        above = {s for s in target if s not in full and target[s] > 2 * total[s]}
        if not above:
            break
        full |= above
    found = by_id(jobs.source_mixture(spark, small))
    taken = defaultdict(int)
    assert found.keys() == docs.keys()
    for d, r in found.items():
        source = docs[d]["source"]
        taken[source] += r.taken
        assert (r.size, r.source_size) == (sizes[d], total[source]) and r.taken <= 2 * r.size
        assert r.target == pytest.approx(target[source])
    assert all(taken[s] == pytest.approx(target[s], rel=0.1, abs=256) for s in target)
    assert {d: r.taken for d, r in by_id(jobs.source_mixture(spark, small)).items()} == {d: r.taken for d, r in found.items()}
