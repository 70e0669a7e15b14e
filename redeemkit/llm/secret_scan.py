"""Secret scan: one automaton finds the matches of all rules in one pass.

The rules' regular expressions become one nondeterministic automaton, which the
subset construction turns into a deterministic one; after minimisation it is a
plain transition array, and each character of a text costs one look-up.  Where a
rule is met, the reversed rule gives the start of the match and the rule itself its
greatest length.  Matches of a rule don't overlap, and the leftmost comes first.

A null or empty text has no spans; texts of any length are scanned whole.
Offsets count code points, ends are exclusive.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from redeemkit.llm.words import text_chunks

VALUE = "[A-Za-z0-9+/_.=-]"


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds a match, which is reported if the part after ``skip``
    has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    skip: str = ""


_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
RULES = (
    Rule("assign", _ASSIGNED + VALUE + "+", 12, _ASSIGNED),
    Rule("access", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "[0-9a-f]{16,}"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("private_key", "-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
)


class _Automaton:
    """Transitions over byte values: ``edges[state]`` lists (bytes, next state)."""

    def __init__(self) -> None:
        self.edges: list[list[tuple[frozenset, int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def add(self, items, start: int, backwards: bool, fold: bool = False) -> int:
        """Adds a parsed expression after ``start`` and returns its end."""
        for kind, value in reversed(list(items)) if backwards else items:
            if kind is syntax.SUBPATTERN:
                start = self.add(value[3], start, backwards, fold or bool(value[1] & re.IGNORECASE))
            elif kind is syntax.BRANCH:
                end = self.state()
                for option in value[1]:
                    self.free[self.add(option, start, backwards, fold)].append(end)
                start = end
            elif kind is syntax.MAX_REPEAT:
                low, high, inner = value
                for _ in range(low):
                    start = self.add(inner, start, backwards, fold)
                if high is syntax.MAXREPEAT:
                    loop = self.state()
                    self.free[start].append(loop)
                    self.free[self.add(inner, loop, backwards, fold)].append(loop)
                    start = loop
                else:
                    end = self.state()
                    for _ in range(high - low):
                        self.free[start].append(end)
                        start = self.add(inner, start, backwards, fold)
                    self.free[start].append(end)
                    start = end
            else:
                end = self.state()
                self.edges[start].append((_bytes_of(kind, value, fold), end))
                start = end
        return start

    def closure(self, states) -> frozenset:
        seen, todo = set(states), list(states)
        while todo:
            for other in self.free[todo.pop()]:
                if other not in seen:
                    seen.add(other)
                    todo.append(other)
        return frozenset(seen)


def _bytes_of(kind, value, fold: bool) -> frozenset:
    found: set[int] = set()
    for k, v in value if kind is syntax.IN else [(kind, value)]:
        if k is syntax.LITERAL:
            found.add(v)
        elif k is syntax.RANGE:
            found.update(range(v[0], v[1] + 1))
        else:
            raise ValueError(f"a rule may not use {k}")
    if fold:
        found |= {ord(c) for b in found for c in (chr(b).lower(), chr(b).upper())}
    return frozenset(found)


@dataclass(frozen=True)
class Scanner:
    """``symbols`` maps a byte to its class; ``table[state + class]`` is the next
    state; states from ``accepting`` on meet the rules in ``meets``."""

    symbols: bytes
    table: list[int]
    accepting: int
    start: int
    meets: dict[int, tuple[int, ...]]


def compile_patterns(patterns: list[str], anywhere: bool, backwards: bool = False) -> Scanner:
    """One minimal automaton for all patterns; with ``anywhere``, a match may
    start at every character."""
    nfa = _Automaton()
    first = nfa.state()
    ends = {nfa.add(syntax.parse(p), first, backwards): i for i, p in enumerate(patterns)}
    sets = list({s for out in nfa.edges for s, _ in out})
    kinds: dict[tuple, int] = {}
    symbols = bytes(kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256))
    sample = [symbols.index(k) for k in range(len(kinds))]

    start = nfa.closure([first])
    numbers, rows, todo = {start: 0}, [], [start]
    for subset in todo:
        row = []
        for byte in sample:
            after = {n for s in subset for allowed, n in nfa.edges[s] if byte in allowed}
            target = nfa.closure(after | {first} if anywhere else after)
            if target not in numbers:
                numbers[target] = len(numbers)
                todo.append(target)
            row.append(numbers[target])
        rows.append(row)

    met = [tuple(sorted(ends[s] for s in subset if s in ends)) for subset in todo]
    rows = np.array(rows)
    blocks = np.unique([str(m) for m in met], return_inverse=True)[1]
    while True:  # states stay together while they lead to the same blocks
        finer = np.unique(np.column_stack([blocks, blocks[rows]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == blocks.max():
            break
        blocks = finer
    sample_of = {b: i for i, b in reversed(list(enumerate(blocks.tolist())))}
    order = sorted(sample_of, key=lambda b: (bool(met[sample_of[b]]), sample_of[b]))
    width = len(kinds)
    place = {b: i * width for i, b in enumerate(order)}
    table = [place[int(blocks[t])] for b in order for t in rows[sample_of[b]]]
    accepting = [b for b in order if met[sample_of[b]]]
    return Scanner(
        symbols, table, min(place[b] for b in accepting), place[int(blocks[0])],
        {place[b]: met[sample_of[b]] for b in accepting},
    )


def _longest(scanner: Scanner, data: bytes) -> int:
    """Length of the longest match at the beginning of ``data``; 0 for none."""
    state, found = scanner.start, 0
    table, accepting, symbols = scanner.table, scanner.accepting, scanner.symbols
    dead = table[state + symbols[0]]
    for i, byte in enumerate(data, 1):
        state = table[state + symbols[byte]]
        if state >= accepting:
            found = i
        elif state == dead:
            break
    return found


@functools.lru_cache(maxsize=4)
def _compiled(rules: tuple[Rule, ...]):
    each = lambda **how: [compile_patterns([r.pattern], anywhere=False, **how) for r in rules]
    skips = [compile_patterns([r.skip], anywhere=False) if r.skip else None for r in rules]
    return compile_patterns([r.pattern for r in rules], anywhere=True), each(), each(backwards=True), skips


def find_secrets(text: str, rules: tuple[Rule, ...] = RULES) -> list[tuple[int, int, int]]:
    """(start, end, number of the rule), by start and then by rule."""
    scanner, forwards, backwards, skips = _compiled(rules)
    # One byte per code point; all beyond Latin-1 count as byte 255.
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    data = np.minimum(codes, 255).astype(np.uint8).tobytes()
    table, accepting, state = scanner.table, scanner.accepting, scanner.start
    done = [0] * len(rules)
    spans = []
    for i, symbol in enumerate(data.translate(scanner.symbols), 1):
        state = table[state + symbol]
        if state >= accepting:
            for r in scanner.meets[state]:
                if i <= done[r]:
                    continue
                back = _longest(backwards[r], _reversed(data, done[r], i))
                if not back:  # it began inside the rule's last match
                    continue
                start = i - back
                length = _match_length(forwards[r], data, start)
                done[r] = start + length
                value = length - (_match_length(skips[r], data, start) if skips[r] else 0)
                if value >= rules[r].least:
                    spans.append((start, done[r], r))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _reversed(data: bytes, low: int, high: int) -> Iterator[int]:
    return (data[k] for k in range(high - 1, low - 1, -1))


def _match_length(scanner: Scanner, data: bytes, start: int) -> int:
    return _longest(scanner, (data[k] for k in range(start, len(data))))


def scan_secrets(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end) by start, then in
    the order of the rules."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for part in text_chunks(batch, text_column):
                spans = [
                    [{"kind": rules[r].kind, "start": a, "end": b} for a, b, r in find_secrets(text or "", rules)]
                    for text in part.column(text_column).to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(spans, kind)], names=[*part.schema.names, "secrets"])

    docs = docs.drop("secrets")
    spans = T.ArrayType(T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())
    ]))
    return docs.mapInArrow(scan, T.StructType([*docs.schema.fields, T.StructField("secrets", spans)]))
