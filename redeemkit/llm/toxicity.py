"""Toxic spans and document scores from a linear-chain conditional random field.

The field tags every word of a sentence as toxic or not.  Its features are the word
and its beginning and end, so unseen forms of a known insult are found too.
Forward-backward gives each word's probability; the squares of a document's word
probabilities add up to its evidence e, and its score is e / (e + e0).

Documents are labelled, words aren't.  So a word, or a word's beginning, counts as
toxic when the labels make it so beyond chance: it is seen in many different places in
toxic documents and hardly ever elsewhere.  Places are told apart by the word before,
so one text that was copied many times counts once.

The field is fitted to a bounded sample: ``FIT_DOCUMENTS`` documents for each label,
chosen by a hash of their ids.  Everything else covers whole texts of all documents.
Null and empty texts have score 0, as has every text when one of the labels never
occurs.  Null labels are ignored; a document that has both labels is toxic.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from redeemkit.llm.words import text_chunks

FIT_DOCUMENTS = 1000
TOXIC = 0.5
# Learning cuts longer sentences into pieces of this many words; scoring never does.
SENTENCE_WORDS = 100
SIDE_BY_SIDE = 100
BREAKS, END = ".!?\n", "\x1e"
_TOKEN = re.compile(rf"[^\W_]+|[{BREAKS}{END}]")
REMEMBERED_WORDS = 400_000


@dataclass
class Tagger:
    """``weights`` by feature; ``moves[a, b]`` for tag b after tag a; ``half``: the
    evidence that makes a document as likely toxic as not."""

    weights: dict[str, float]
    moves: np.ndarray
    half: float


def features(word: str) -> tuple[str, ...]:
    return ("", word, f"^{word[:5]}", f"^{word[:4]}", f"{word[-4:]}$")


def tokenise(texts: list[str]) -> list[str]:
    """Lower-case words and the breaks between sentences (``BREAKS``) and texts."""
    # The capital dotted i is the only letter that gets longer in lower case.
    return _TOKEN.findall(END.join(t.replace(END, " ") for t in texts).replace("\u0130", "i").lower())


def sentence_lengths(is_word: np.ndarray) -> np.ndarray:
    """Words in each run between breaks."""
    lengths = np.diff(np.flatnonzero(~np.r_[False, is_word, False])) - 1
    return lengths[lengths > 0]


def cut_lengths(lengths: np.ndarray, most: int) -> np.ndarray:
    """``lengths`` with those above ``most`` cut into several."""
    pieces = -(-lengths // most)
    cut = np.full(int(pieces.sum()), most)
    cut[np.cumsum(pieces) - 1] = lengths - (pieces - 1) * most
    return cut


def forward_backward(scores: np.ndarray, moves: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic tag for each word, and the expected number of moves
    between tags.  ``scores`` (log odds of the tag) has the sentences one after another;
    all sentences advance together, the longest first.  The few that go on after
    ``SIDE_BY_SIDE`` words do so one by one."""
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    odds = np.exp(np.clip(scores, -30, 30))
    (s00, s01), (s10, s11) = np.exp(moves - moves.max()).tolist()
    # Shares of the toxic tag, given the words up to here and those after it.
    ahead, behind = odds / (1 + odds), np.full(len(scores), 0.5)
    active = [int(np.searchsorted(-sizes, -t, "left")) for t in range(min(SIDE_BY_SIDE, int(sizes.max(initial=0))))]
    for t in range(1, len(active)):
        at = starts[: active[t]] + t
        a = ahead[at - 1]
        toxic = odds[at] * (s01 + (s11 - s01) * a)
        ahead[at] = toxic / (toxic + s00 + (s10 - s00) * a)
    longer = int(np.searchsorted(-sizes, -SIDE_BY_SIDE, "left"))
    for start, end in zip((starts[:longer] + SIDE_BY_SIDE).tolist(), (starts + sizes)[:longer].tolist()):
        rest, a, b, after, before = odds[start:end].tolist(), float(ahead[start - 1]), 0.5, [], []
        for o in rest:
            toxic = o * (s01 + (s11 - s01) * a)
            a = toxic / (toxic + s00 + (s10 - s00) * a)
            after.append(a)
        for o in reversed(rest):
            clean, toxic = 1 - b, o * b
            one = s10 * clean + s11 * toxic
            b = one / (one + s00 * clean + s01 * toxic)
            before.append(b)
        ahead[start:end], behind[start - 1: end - 1] = after, before[::-1]
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        clean, toxic = 1 - behind[at], odds[at] * behind[at]
        one = s10 * clean + s11 * toxic
        behind[at - 1] = one / (one + s00 * clean + s01 * toxic)
    toxic = ahead * behind
    inner = np.ones(len(scores), bool)
    inner[starts] = False
    later = np.flatnonzero(inner)
    a, b, o = ahead[later - 1], behind[later], odds[later]
    pairs = np.stack([(1 - a) * s00 * (1 - b), (1 - a) * s01 * o * b, a * s10 * (1 - b), a * s11 * o * b])
    return toxic / (toxic + (1 - ahead) * (1 - behind)), (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2)


def toxic_terms(words: np.ndarray, toxic: np.ndarray) -> set[str]:
    """Terms that are toxic beyond chance.  ``words`` run in text order; ``toxic``
    tells for each whether its document is."""
    before = pd.factorize(np.r_[[""], words[:-1]])[0]
    places = pd.DataFrame({"term": words, "before": before, "toxic": toxic})
    stems = places.assign(term=["^" + w[:5] if len(w) > 4 else None for w in words]).dropna()
    counts = pd.concat([places, stems]).drop_duplicates().groupby("term")["toxic"].agg(["sum", "count"])
    base = np.clip(toxic.mean(), 1e-6, 1 - 1e-6)
    share = np.clip(counts["sum"] / counts["count"], 1e-6, 1 - 1e-6)
    # Log likelihood against the share of all words, beyond what the best of as many
    # random terms would reach.
    gain = counts["sum"] * np.log(share / base) + (counts["count"] - counts["sum"]) * np.log((1 - share) / (1 - base))
    return set(counts.index[(share > 0.9) & (gain > np.log(len(counts)) + 1)])


def fit_tagger(texts: list[str], toxic: list[int]) -> Tagger:
    """Fits the field to labelled documents (plain gradient steps on the likelihood)."""
    tokens = np.array(tokenise(texts), object)
    is_word = ~np.isin(tokens, [*BREAKS, END])
    words, of_doc = tokens[is_word], np.cumsum(tokens == END)[is_word]
    if not len(words) or len(set(toxic)) < 2:
        return Tagger({"": -20.0}, np.zeros((2, 2)), 1.0)
    terms = toxic_terms(words, np.array(toxic)[of_doc])
    tags = np.array([w in terms or "^" + w[:5] in terms for w in words]) & (np.array(toxic)[of_doc] == 1)

    # Learn from every sentence that holds a toxic word, and as many words of others.
    lengths = cut_lengths(sentence_lengths(is_word), SENTENCE_WORDS)
    of_sentence = np.repeat(np.arange(len(lengths)), lengths)
    hit = np.bincount(of_sentence, tags, len(lengths)) > 0
    others = np.random.default_rng(3).permutation(np.flatnonzero(~hit))
    chosen = hit.copy()
    chosen[others[np.cumsum(lengths[others]) <= 4 * lengths[hit].sum() + 20_000]] = True
    picked = chosen[of_sentence]
    lengths, y = lengths[chosen], tags[picked].astype(float)
    codes, names = pd.factorize(np.array([f for w in words[picked] for f in features(w)], object))
    used = codes.reshape(-1, len(features("")))
    starts = np.cumsum(lengths) - lengths
    later = np.setdiff1d(np.arange(len(y)), starts)
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[later - 1].astype(int), y[later].astype(int)), 1)

    weights, moves = np.zeros(len(names)), np.zeros((2, 2))
    mean, spread = np.zeros(len(names) + 4), np.zeros(len(names) + 4)
    for turn in range(1, 81):
        p, expected = forward_backward(weights[used].sum(axis=1), moves, lengths)
        slope = np.bincount(codes, np.repeat(y - p, used.shape[1]), len(names)) - 0.05 * weights
        slope = np.r_[slope, (seen - expected - 0.05 * moves).ravel()]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        change = 0.2 * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
        weights, moves = weights + change[:-4], moves + change[-4:].reshape(2, 2)
    keep = np.abs(weights) > 1e-3
    tagger = Tagger(dict(zip(names[keep].tolist(), weights[keep].tolist())), moves, 1.0)

    evidence = tag_texts(tagger, texts, {})[0]
    label = np.array(toxic)
    cuts = np.unique(evidence)
    cuts = np.sqrt(np.maximum(cuts[:-1], 1e-3) * np.maximum(cuts[1:], 1e-3))
    if len(cuts):
        right = [np.mean(evidence[label == 1] >= c) + np.mean(evidence[label == 0] < c) for c in cuts]
        # One word at even odds is the least that makes a document toxic.
        tagger.half = max(TOXIC**2, float(np.median(cuts[np.array(right) == max(right)])))
    return tagger


def tag_texts(tagger: Tagger, texts: list[str], known: dict[str, float]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The evidence of each text, and the numbers of its toxic words.  ``known`` keeps
    word scores from call to call."""
    tokens = tokenise(texts)
    known.update({**dict.fromkeys(BREAKS, -np.inf), END: np.inf})
    get = tagger.weights.get
    for word in set(tokens).difference(known):
        known[word] = sum([get(f, 0.0) for f in features(word)])
    scores = np.fromiter(map(known.__getitem__, tokens), float, len(tokens))
    is_word = np.isfinite(scores)
    of_text = np.cumsum(scores == np.inf)[is_word]
    p, _ = forward_backward(scores[is_word], tagger.moves, sentence_lengths(is_word))
    first = np.searchsorted(of_text, np.arange(len(texts)))
    toxic = np.flatnonzero(p >= TOXIC)
    numbers = np.split(toxic - first[of_text[toxic]], np.searchsorted(of_text[toxic], np.arange(1, len(texts))))
    return np.bincount(of_text, np.square(p), len(texts)), numbers


def train_tagger(docs: DataFrame, labels: DataFrame) -> Tagger:
    """Fits a tagger to ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic), in one
    task: the sample that it gets has at most 2 * ``FIT_DOCUMENTS`` rows."""
    known = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    first = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = known.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= FIT_DOCUMENTS).drop("n")
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic").dropna()

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for b in batches for row in zip(b.column("text").to_pylist(), b.column("toxic").to_pylist()))
        model = pickle.dumps(fit_tagger([t for t, _ in rows], [int(y) for _, y in rows]))
        yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], names=["model"])

    fitted = texts.repartition(1).mapInArrow(fit, "model binary").first()
    return pickle.loads(bytes(fitted[0])) if fitted else fit_tagger([], [])


def score_toxicity(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``toxic_spans``, the (start, end) of toxic
    words in code points."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        known: dict[str, float] = {}
        for batch in batches:
            for part in text_chunks(batch):
                texts = [t or "" for t in part.column("text").to_pylist()]
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                evidence, numbers = tag_texts(tagger, texts, known)
                scores = evidence / (evidence + tagger.half)
                spans = [_spans(t, own) for t, own in zip(texts, numbers)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(scores, pa.float64()), pa.array(spans, kind)],
                    names=[*part.schema.names, "score", "toxic_spans"],
                )

    docs = docs.drop("score", "toxic_spans")
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    added = [T.StructField("score", T.DoubleType()), T.StructField("toxic_spans", T.ArrayType(span))]
    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, *added]))


def _spans(text: str, numbers: np.ndarray) -> list[dict[str, int]]:
    if not len(numbers):
        return []
    found = [m.span() for m in _TOKEN.finditer(text) if m[0] not in BREAKS + END]
    return [{"start": found[i][0], "end": found[i][1]} for i in numbers.tolist() if i < len(found)]
