import os
import zlib

import numpy as np
import pytest

from redeemkit.llm import token_files


@pytest.mark.parametrize("counts", [[5], [0, 3, 0], [1, 1], list(range(300)), [2**k for k in range(40)]])
def test_codes_round_trip(counts):
    counts = np.array(counts, np.int64)
    lengths = token_files.code_lengths(counts)
    assert lengths.max() <= token_files.MAX_CODE_BITS and ((lengths > 0) == (counts > 0)).all()
    assert sum(2.0 ** -int(n) for n in lengths if n) <= 1
    ids = np.random.default_rng(0).choice(np.flatnonzero(counts), 1000).astype(np.uint32)
    for n in (0, 1, 255, 256, 257, 1000):
        words, offsets = token_files.pack_codes(ids[:n], token_files.canonical_codes(lengths), lengths)
        assert (token_files.unpack_codes(words, offsets, n, lengths.tobytes()) == ids[:n]).all()


def test_frequent_ids_get_short_codes():
    lengths = token_files.code_lengths(np.array([100, 50, 1, 1]))
    assert lengths.tolist() == [1, 2, 3, 3]


def test_files_hold_what_the_tokenizer_gives(table, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = {
        5: "Hello World, it's 2024!", 1: None, 3: "", -2: "tab\tand\r\nlines\n\n  é é  x y", 9: "<|endoftext|> a<|startoftext|>b",
        7: "ΣΑΣ İstanbul 日本語 " * 40, 8: "long " * 20_000,
        10: "a\x01b \x02 c", 11: "all \x01\x02\x03\x04 marks",
    }
    rows = [(i, t, "x") for i, t in texts.items()] + [(5, texts[5], None), (None, "no id", "y")]
    tokens = token_files.encode_texts(table(rows, "doc_id long, text string, ids string"), path, 2)
    found = token_files.read_token_files(token_files.write_token_files(tokens)).collect()
    tokenizer = Tokenizer.from_file(path)
    expected, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted((tuple(r) for r in found), key=lambda r: r[1]) == expected


def test_words_are_encoded_once_whatever_their_case_and_punctuation(monkeypatch):
    path, kind = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), np.dtype("<u2")
    asked = []
    for name in ("_pack_letters", "_pack_words"):
        pack = getattr(token_files, name)
        monkeypatch.setattr(token_files, name, lambda words, *a, pack=pack: asked.extend(words) or pack(words, *a))
    words = {"Harbour", "harbour!!", "HARBOUR.***", "harbour,", "été", "été?!", "it's", "'s", "it'", "x<|endoftext|>", ""}
    known = {}
    token_files._learn(words, known, path, kind)
    assert sorted(w for w in asked if "harb" in w.lower() or "été" in w) == ["harbour", "été"]
    assert {w: known[w] for w in words} == {w: token_files._pack([w], token_files._tokenizer(path), kind)[0] for w in words}


def test_empty_table(table):
    tokens = table([], "doc_id long, n_tokens long, ids binary")
    assert token_files.read_token_files(token_files.write_token_files(tokens)).count() == 0
