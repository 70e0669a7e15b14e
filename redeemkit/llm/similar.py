"""Exact similarity join on word shingles, by T-occurrence search.

Two documents are linked when the Jaccard similarity of their sets of distinct
5-word shingles is at least 0.75.  An inverted list holds the sets that contain
one shingle; a set is similar to a query when it occurs on at least T of the
query's lists.  DivideSkip merges the short lists only, asking for a few
occurrences there, and looks the survivors up in the long lists by binary search.

How the search is spread over a cluster:

1. Equal sets are one set from the start, however many documents have it.
2. Postings (shingle, set) are dealt by shingle, to more parts the more postings there
   are, so that a part always fits a task.  Tasks take their part in small batches and
   sort a slice of it at a time.  Each part reports the shingles that several
   sets share, with their list lengths.  A set that shares less than
   75% of its shingles has no partner and is done.
3. A linked pair must meet on a list that is short for both of them.  Sets that
   meet on short lists form clusters; every link lies inside one.
4. Each cluster is searched in blocks of bounded size.  Blocks of one cluster have
   a few sets in common, which ties together what is similar throughout.  Then
   only the sets outside the cluster's largest component are still looked up in
   every block, so a huge group of near copies is never compared pair by pair.

Results: a null text or one without words has no shingles and no links; repeated
rows are linked as equal texts are; an empty table gives an empty result; columns
other than the id and the text are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redeemkit.llm.graph import connected_components
from redeemkit.llm.words import bound_batches, mix, shingle_sets, text_chunks
from redeemkit.sources.staging import materialize

SIMILARITY_PERCENT = 75
# Postings that a task gathers before it deals them out (8 bytes each).
GATHERED_POSTINGS = 2_000_000
# Postings in one part, on average, and those of them that are sorted at a time.
PART_POSTINGS = 8_000_000
SLICE_POSTINGS = 1_000_000
# Sets that a task hands on at a time.
GATHERED_SETS = 1_000
# Size of a block to search: postings, and sets.
BLOCK_POSTINGS = 2_000_000
BLOCK_SETS = 4_000
# Sets that all blocks of one cluster have in common.
SHARED_SETS = 8
# DivideSkip's weight of a binary search against a step of the merge.
PROBE_WEIGHT = 0.0085
# Postings that are read in the time of one binary search.
PROBE_COST = 10


def similarity_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``; ``component_id``
    is the smallest id that links lead to, itself included.  Bounds the session's batches."""
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sizes = materialize(docs.mapInArrow(_set_sizes, "id long, set_id long, n_shingles long"), "shingle-sets")
    postings = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    links = _links(docs, _parts(docs.sparkSession, postings))
    labels = connected_components(links)
    sets = (
        sizes.filter("set_id is not null").groupBy("set_id").agg(F.min("id").alias("first"))
        .join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    smallest = sets.groupBy("component").agg(F.min("first").alias("component_id"))
    of_set = materialize(sets.join(smallest, "component").select("set_id", "component_id"), "components")
    return sizes.join(of_set, "set_id", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def _parts(spark: SparkSession, postings: int) -> int:
    """Parts to deal so many postings to.  Each part that a set has shingles in gets the
    set's id too, so there are no more parts than cores and memory need."""
    return max(2 * spark.sparkContext.defaultParallelism, -(-postings // PART_POSTINGS))


def set_id(shingles: np.ndarray) -> int:
    """A 63-bit fingerprint of a whole set: equal sets, equal fingerprints."""
    spread = shingles ^ (shingles >> np.uint64(29))
    spread = spread * np.uint64(0xD6E8FEB86659FD93)
    return int(mix(np.array([spread.sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0]) >> 1


def _set_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_chunks(batch):
            sets = shingle_sets(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                ],
                names=["id", "set_id", "n_shingles"],
            )


# Postings travel as packed arrays: for each set its id, its full size and how
# many shingles follow for it, then those shingles (and their list lengths).
_PACKED = "part int, sets binary, sizes binary, counts binary, shingles binary, lengths binary"


def _packed_rows(part_of: np.ndarray, parts: int, sets, sizes, shingles, lengths) -> Iterator[dict]:
    """One packed row per part.  The arrays are aligned by posting and sorted so
    that the postings of a set are adjacent within a part."""
    order = np.argsort(part_of, kind="stable")
    bounds = np.searchsorted(part_of[order], np.arange(parts + 1))
    for part in np.flatnonzero(np.diff(bounds)).tolist():
        rows = order[bounds[part]: bounds[part + 1]]
        own = sets[rows]
        first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        yield {
            "part": part,
            "sets": own[first].tobytes(),
            "sizes": sizes[rows][first].tobytes(),
            "counts": np.diff(np.r_[first, len(own)]).astype(np.int32).tobytes(),
            "shingles": shingles[rows].tobytes(),
            "lengths": lengths[rows].tobytes() if lengths is not None else b"",
        }


def _unpacked(batch: pa.RecordBatch, name: str, kind) -> np.ndarray:
    """The packed arrays of a column as one."""
    return np.frombuffer(b"".join(batch.column(name).to_pylist()), kind)


def _slices(batches: Iterator[pa.RecordBatch], by: str) -> Iterator[tuple[np.ndarray, ...]]:
    """The postings (sets, sizes, shingles, lengths) of a part, some at a time.  Those of one
    set, or of one shingle, come together, as ``by`` says."""
    slices = -(-PART_POSTINGS // SLICE_POSTINGS)
    held = [[] for _ in range(slices)]
    sets, sizes, known = [], [], 0
    for batch in batches:
        own, shingles = _unpacked(batch, "sets", np.int64), _unpacked(batch, "shingles", np.uint64)
        lengths, counts = _unpacked(batch, "lengths", np.int32), _unpacked(batch, "counts", np.int32)
        owner = np.repeat(np.arange(known, known + len(own), dtype=np.int32), counts)
        # The lower bits chose the part.
        keys = shingles if by == "shingle" else np.repeat(own.astype(np.uint64), counts)
        slice_of = ((keys >> np.uint64(32)) % np.uint64(slices)).astype(np.int16)
        order = np.argsort(slice_of, kind="stable")
        bounds = np.searchsorted(slice_of[order], np.arange(slices + 1))
        for number in np.flatnonzero(np.diff(bounds)).tolist():
            rows = order[bounds[number]: bounds[number + 1]]
            held[number].append((owner[rows], shingles[rows], lengths[rows] if len(lengths) else lengths))
        sets.append(own)
        sizes.append(_unpacked(batch, "sizes", np.int32))
        known += len(own)
    if known:
        sets, sizes = np.concatenate(sets), np.concatenate(sizes)
    while held:
        if some := held.pop():
            owner, shingles, lengths = (np.concatenate(x) for x in zip(*some))
            yield sets[owner], sizes[owner], shingles, lengths


def _record_batch(rows: Sequence[dict]) -> pa.RecordBatch:
    names = ["part", "sets", "sizes", "counts", "shingles", "lengths"]
    kinds = [pa.int32()] + [pa.binary()] * 5
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names=names)


def _shared_postings(docs: DataFrame, parts: int) -> DataFrame:
    """(set_id, n, shared, short): the sets that share at least 75% of their
    shingles with others, those shingles, and the ones whose lists are short."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[int, np.ndarray] = {}
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            if gathered:
                counts = [len(s) for s in gathered.values()]
                shingles = np.concatenate(list(gathered.values()))
                sets = np.repeat(np.fromiter(gathered, np.int64), counts)
                sizes = np.repeat(np.array(counts, np.int32), counts)
                rows = _packed_rows((shingles % np.uint64(parts)).astype(np.int32), parts, sets, sizes, shingles, None)
                for some in batched(rows, 1 + parts // 100):
                    yield _record_batch(some)
                gathered.clear()

        for batch in batches:
            for part in text_chunks(batch):
                for own in shingle_sets(part.column("text")):
                    if len(own) and (key := set_id(own)) not in gathered:
                        gathered[key] = own
                        held += len(own)
                if held >= GATHERED_POSTINGS:
                    yield from flush()
                    held = 0
        yield from flush()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keeps the postings of shingles that several sets have."""
        for sets, sizes, shingles, _ in _slices(batches, "shingle"):
            order = np.lexsort((sets, shingles))
            sets, sizes, shingles = sets[order], sizes[order], shingles[order]
            new = np.r_[True, (shingles[1:] != shingles[:-1]) | (sets[1:] != sets[:-1])][: len(sets)]
            sets, sizes, shingles = sets[new], sizes[new], shingles[new]
            first = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]][: len(sets)])
            lengths = np.diff(np.r_[first, len(shingles)]).astype(np.int32)
            lengths = np.repeat(lengths, lengths)
            keep = lengths > 1
            sets, sizes, shingles, lengths = (x[keep] for x in (sets, sizes, shingles, lengths))
            order = np.argsort(sets, kind="stable")
            sets, sizes, shingles, lengths = (x[order] for x in (sets, sizes, shingles, lengths))
            rows = _packed_rows((sets % parts).astype(np.int32), parts, sets, sizes, shingles, lengths)
            for some in batched(rows, 1 + parts // 10):
                yield _record_batch(some)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Puts each set's shared shingles together and marks its short lists."""
        for sets, sizes, shingles, lengths in _slices(batches, "set"):
            order = np.lexsort((shingles, lengths, sets))
            sets, sizes, shingles = sets[order], sizes[order], shingles[order]
            bounds = np.flatnonzero(np.r_[True, sets[1:] != sets[:-1], True])
            out = []
            for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
                size = int(sizes[a])
                needed = _least_overlap(size)
                if b - a >= needed:
                    own = shingles[a:b]
                    out.append((int(sets[a]), size, np.sort(own).tobytes(), own[: b - a - needed + 1].astype(np.int64)))
            for some in batched(out, GATHERED_SETS):
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*some), kinds)], names=["set_id", "n", "shared", "short"]
                )

    return (
        docs.select("text").mapInArrow(deal, _PACKED)
        .repartitionById(parts, "part").mapInArrow(measure, _PACKED)
        .repartitionById(parts, "part").mapInArrow(gather, "set_id long, n long, shared binary, short array<long>")
    )


def _least_overlap(size: int) -> int:
    """Shingles that a set of this size has in common with any set linked to it."""
    return -(-SIMILARITY_PERCENT * size // 100)


def _links(docs: DataFrame, parts: int) -> DataFrame:
    """(a, b): enough links between sets to connect all that are connected."""
    sets = materialize(_shared_postings(docs, parts), "shared-postings")
    met = sets.select("set_id", F.explode("short").alias("shingle"))
    leaders = met.groupBy("shingle").agg(F.min("set_id").alias("b"), F.count("*").alias("n")).filter("n > 1")
    clusters = connected_components(
        met.join(leaders, "shingle").select(F.col("set_id").alias("a"), "b").distinct()
    ).select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))
    members = sets.select("set_id", "n", "shared").join(clusters, "set_id")
    blocks = members.groupBy("cluster").agg(
        F.greatest(
            F.ceil(F.sum(F.length("shared")) / F.lit(8 * BLOCK_POSTINGS)), F.ceil(F.count("*") / F.lit(BLOCK_SETS))
        ).cast("int").alias("blocks")
    )
    members = materialize(
        members.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int")),
        "clusters",
    )
    # Whole clusters share a task with others; a block of a large one has its own.
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(parts))).otherwise(
        F.xxhash64("cluster", "block", "query_block")
    )
    search = lambda rows: materialize(
        rows.select(task.alias("task"), "cluster", "block", "query_block", "role", "set_id", "n", "shared")
        .groupBy("task").applyInArrow(_search_task, "a long, b long"),
        "links",
    )
    one_of = Window.partitionBy("cluster").orderBy(F.xxhash64(F.lit(1), "set_id"))
    large = members.filter("blocks > 1")
    common = (
        large.withColumn("rank", F.row_number().over(one_of)).filter(F.col("rank") <= SHARED_SETS).drop("rank", "block")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    within = members.unionByName(common).withColumns({"query_block": F.lit(0), "role": F.lit("both")})
    links = search(within)
    if large.isEmpty():
        return links

    found = connected_components(links).withColumnRenamed("node", "set_id")
    placed = large.select("cluster", "set_id").join(found, "set_id", "left").select(
        "cluster", "set_id", F.coalesce("component", "set_id").alias("component")
    )
    main = (
        placed.groupBy("cluster", "component").count()
        .groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    )
    outside = materialize(
        placed.join(main, "cluster").filter("component <> main").select("cluster", "set_id"), "outside"
    )
    rounds = outside.groupBy("cluster").agg(F.ceil(F.count("*") / F.lit(BLOCK_SETS)).cast("int").alias("query_blocks"))
    queries = (
        large.join(outside.select("set_id"), "set_id", "left_semi").join(rounds, "cluster")
        .withColumn("query_block", F.pmod(F.xxhash64(F.lit(2), "set_id"), "query_blocks").cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("role", F.lit("query"))
    )
    index = (
        large.join(rounds, "cluster")
        .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)))
        .withColumn("role", F.lit("index"))
    )
    return links.unionByName(search(queries.unionByName(index)))


def _search_task(table: pa.Table) -> pa.Table:
    """Searches each block in the task on its own."""
    frame = table.to_pandas()
    links = []
    for _, block in frame.groupby(["cluster", "block", "query_block"], sort=False):
        shared = [np.frombuffer(x, np.uint64) for x in block["shared"]]
        role = block["role"].to_numpy()
        links += search_block(
            block["set_id"].to_numpy(), block["n"].to_numpy(), shared, None if role[0] == "both" else role == "query"
        )
    a, b = zip(*links) if links else ([], [])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def search_block(
    ids: np.ndarray, sizes: np.ndarray, shingles: list[np.ndarray], queries: np.ndarray | None = None
) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a block, by DivideSkip.

    Each set is looked up among the smaller ones; with ``queries`` (a mask), the
    marked sets are looked up among the others.
    """
    order = np.lexsort((ids, sizes))
    ids, sizes = ids[order], sizes[order]
    shingles = [shingles[i] for i in order.tolist()]
    total = len(ids)
    indexed = np.ones(total, bool) if queries is None else ~queries[order]
    counts = [len(s) for s in shingles]
    _, lists = np.unique(np.concatenate(shingles), return_inverse=True)
    bounds = np.cumsum([0, *counts]).tolist()
    # One sorted array holds all inverted lists: list number * total + set.
    owner = np.repeat(np.arange(total), counts)
    postings = np.sort((lists * total + owner)[indexed[owner]])
    members = postings % total
    times_on = lambda starts, ends: np.bincount(
        np.concatenate([members[a:b] for a, b in zip(starts.tolist(), ends.tolist())]), minlength=total
    )

    component = np.arange(total)
    links = []
    for q in range(1, total) if queries is None else np.flatnonzero(~indexed).tolist():
        own = lists[bounds[q]: bounds[q + 1]] * total
        starts = np.searchsorted(postings, own)
        ends = np.searchsorted(postings, own + (q if queries is None else total))
        lengths = ends - starts
        needed = _least_overlap(int(sizes[q]))
        if np.count_nonzero(lengths) < needed:
            continue
        by_length = np.argsort(lengths, kind="stable")
        n_long = min(needed - 1, int(needed / (PROBE_WEIGHT * math.log2(lengths.max() + 1) + 1)))
        short, long = by_length[: len(own) - n_long], by_length[len(own) - n_long:]
        overlap = times_on(starts[short], ends[short])
        found = np.flatnonzero(overlap >= needed - n_long)
        if PROBE_COST * len(found) * n_long < lengths[long].sum():
            probes = own[long][:, None] + found
            at = np.minimum(np.searchsorted(postings, probes), len(postings) - 1)
            more = (postings[at] == probes).sum(axis=0)
        else:  # so many candidates that reading the long lists is cheaper
            more = times_on(starts[long], ends[long])[found]
        overlap = overlap[found] + more
        linked = found[100 * overlap >= SIMILARITY_PERCENT * (sizes[q] + sizes[found] - overlap)]
        for label, at in zip(*np.unique(component[linked], return_index=True)):
            if label != component[q]:
                component[component == label] = component[q]
                links.append((int(ids[q]), int(ids[linked[at]])))
    return links
