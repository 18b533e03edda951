"""Near-duplicate documents: 64-bit SimHash fingerprints linked through vantage-point trees.

Two fingerprints that differ in at most three bits agree, but for one bit at most, in one of
their 32-bit halves. So there is one tree for each half. A node holds a vantage point and a
radius: halves within the radius go left, the others right, and by the triangle inequality a
pair that differs in one bit can only be parted if the outer one lies exactly one bit beyond
the radius. Those boundary fingerprints are copied to the left as well, and every pair meets in
some leaf. The top of each tree is planned on a bounded sample and sends all fingerprints to
shards; each shard goes on splitting until its leaves are small.

A leaf reports one link from each fingerprint to the smallest it is connected with, never all
pairs, and the links are joined into components by Spark.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.common import group_arrow, map_arrow, table, text_slices
from cohortflow.session import checkpointed

SHINGLE = 3
MAX_BITS = 3
SAMPLE = 1 << 14
SHARD = 1 << 12
LEAF = 1 << 9


def shingle_hashes(text: bytes, size: int = SHINGLE) -> list[int]:
    """XXH64 (seed 42) of every run of ``size`` words, A-Z lowered and joined by one space.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(joined, 42)]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], 42) for a, b in zip(starts, ends[size - 1:].tolist())]


def simhash(hashes: list[list[int]]) -> np.ndarray:
    """For each document the bits that are set in over half of its hashes; zero without any."""
    counts = np.array([len(h) for h in hashes], np.int64)
    out = np.zeros(len(hashes), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        flat = np.array([x for h in hashes for x in h], ">u8")
        starts = np.concatenate([[0], np.cumsum(counts[full])])
        for n, i in enumerate(full):
            own = flat[starts[n]:starts[n + 1]]
            ones = np.zeros(64, np.int64)
            for at in range(0, len(own), 1 << 16):
                bits = np.unpackbits(own[at:at + (1 << 16)].view(np.uint8)).reshape(-1, 64)
                ones += bits.sum(axis=0, dtype=np.int64)
            out[i] = np.packbits(2 * ones > len(own)).view(">u8")[0]
    return out


def fingerprints(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The ``carry`` columns of ``docs`` (all by default) and ``fingerprint``, a long with the
    64 bits; a ``fingerprint`` column of ``docs`` is replaced. A null text has no words."""
    kept = [c for c in (docs.columns if carry is None else carry) if c != "fingerprint"]
    rows = docs.select(*(F.col(c) for c in kept), F.col(text).alias("_text"))

    def run(batches):
        for batch in batches:
            for part, texts in text_slices(batch, "_text"):
                found = simhash([shingle_hashes(t) for t in texts]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(found)], names=[*part.schema.names[:-1], "fingerprint"])

    return map_arrow(rows, run, T.StructType(
        [*rows.schema.fields[:-1], T.StructField("fingerprint", T.LongType())]))


class Node(NamedTuple):
    """A split: halves within ``radius`` bits of ``vantage`` go to ``inner``. A leaf is an int."""

    vantage: int
    radius: int
    inner: Node | int
    outer: Node | int


def _split(halves: np.ndarray, seed: int = 0):
    """A vantage point and radius that part ``halves`` well, and the distances; None if all
    candidates leave one side empty."""
    best = None
    step = max(1, len(halves) // 8)
    for vantage in halves[seed % step::step][:8]:
        distance = np.bitwise_count(halves ^ vantage)
        radius = int(np.median(distance))
        for r in (radius, radius - 1):
            inner = int((distance <= r + 1).sum())
            outer = int((distance > r).sum())
            if r >= 0 and outer and inner < len(halves) and (best is None or max(inner, outer) < best[0]):
                best = (max(inner, outer), vantage, r, distance)
    return None if best is None else best[1:]


def plan_tree(halves: np.ndarray, leaves: int) -> Node | int:
    """A tree with about ``leaves`` leaves, numbered from 0, planned on a sample."""
    counter = iter(range(1 << 62))

    def grow(part, share):
        split = _split(part) if share > 1 and len(part) > 16 else None
        if split is None:
            return next(counter)
        vantage, radius, distance = split
        return Node(int(vantage), radius, grow(part[distance <= radius], share / 2),
                    grow(part[distance > radius], share / 2))

    return grow(halves, leaves)


def route(tree: Node | int, halves: np.ndarray, rows: np.ndarray):
    """``(leaf, rows)`` for each leaf reached; boundary rows reach several."""
    stack = [(tree, rows)]
    while stack:
        node, own = stack.pop()
        if isinstance(node, int):
            yield node, own
            continue
        distance = np.bitwise_count(halves[own] ^ np.uint32(node.vantage))
        for child, part in ((node.inner, own[distance <= node.radius + 1]), (node.outer, own[distance > node.radius])):
            if len(part):
                stack.append((child, part))


def _half(values: np.ndarray, tree: int) -> np.ndarray:
    return (values >> np.uint64(32 * tree)).astype(np.uint32)


def leaf_links(values: np.ndarray, max_bits: int = MAX_BITS):
    """``(value, smallest connected value)`` within one leaf, for values that have a neighbour.

    A search from one value at a time over the values not reached yet: a dense group is used
    up as it is found, so its pairs are never listed.
    """
    left = np.sort(values)
    while len(left):
        root, frontier, left = left[0], [left[0]], left[1:]
        while frontier and len(left):
            near = np.bitwise_count(left ^ frontier.pop()) <= max_bits
            if near.any():
                for value in left[near]:
                    frontier.append(value)
                    yield value, root
                left = left[~near]


def shard_links(values: np.ndarray, tree: int):
    """The links of one shard, splitting it further around its own vantage points."""
    stack = [np.unique(values)]
    while stack:
        part = stack.pop()
        halves = _half(part, tree)
        split = _split(halves) if len(part) > LEAF else None
        if split is None or max((split[2] <= split[1] + 1).sum(), (split[2] > split[1]).sum()) > 0.9 * len(part):
            yield from leaf_links(part)
        else:
            _, radius, distance = split
            stack += [part[distance <= radius + 1], part[distance > radius]]


def links(values: DataFrame) -> DataFrame:
    """``(a, b)``: links that connect all fingerprints within three bits of each other.

    ``values`` holds distinct ``fingerprint`` values. Only the shape of the trees comes from a
    sample of at most 16,384 of them; all fingerprints are routed and compared.
    """
    total = values.count()
    spread = values.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(max(1, total // (SAMPLE // 2)))) == 0)
    sample = np.array([r[0] for r in spread.limit(SAMPLE).collect()], np.int64).view(np.uint64)
    trees = [plan_tree(_half(sample, t), min(total / SHARD, SAMPLE / 32)) for t in (0, 1)]

    def send(batches):
        for batch in batches:
            own = batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            for t, tree in enumerate(trees):
                for leaf, rows in route(tree, _half(own, t), np.arange(len(own))):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), 2 * leaf + t)), pa.array(own[rows].view(np.int64))],
                        names=["shard", "fingerprint"])

    def connect(shard: pa.Table) -> pa.Table:
        own = shard.column("fingerprint").to_numpy().view(np.uint64)
        found = np.array(list(shard_links(own, shard.column("shard")[0].as_py() % 2)), np.uint64).reshape(-1, 2)
        return pa.table({"a": found[:, 0].copy().view(np.int64), "b": found[:, 1].copy().view(np.int64)})

    sent = map_arrow(values.select("fingerprint"), send, "shard long, fingerprint long")
    return group_arrow(sent.groupBy("shard"), connect, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)`` but the roots; the root is the
    smallest node of its component.

    Large and small stars in turn: each node passes its smallest neighbour to the larger ones,
    then to the smaller ones, until the edges are stars. Every round is one written table.
    """
    edges = checkpointed(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(down, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionAll(down.select("a", F.col("m").alias("b"))).distinct())
        edges = checkpointed(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def near_duplicates(marked: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """``(fingerprint, component_id)``: the smallest id reachable from each distinct
    fingerprint, itself included; null if no such document has an id."""
    first = checkpointed(marked.groupBy("fingerprint").agg(F.min(doc_id).alias("first")))
    joined = components(links(first))
    member = joined.select(F.col("node").alias("fingerprint"), "root").unionAll(
        joined.select(F.col("root").alias("fingerprint"), "root").distinct())
    linked = first.join(member, "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("first").alias("smallest"))
    found = linked.join(smallest, "root").select("fingerprint", "smallest")
    return first.join(found, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first").alias("component_id"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest id.

    All columns stay. Rows without an id come last in their group, repeated rows count as
    copies, and a table without rows gives none.
    """
    names = docs.columns
    marked = checkpointed(fingerprints(docs.select(
        F.monotonically_increasing_id().alias("_row"), F.struct(*names).alias("_doc"), F.col(doc_id).alias("_id"),
        F.col(text).alias("_body")), "_body", ["_row", "_doc", "_id"]))
    groups = components_of_rows(marked)
    return marked.join(groups, "_row", "left_anti").select("_doc.*")


def components_of_rows(marked: DataFrame) -> DataFrame:
    """``_row`` of every row but the first of its near-duplicate group."""
    narrow = marked.select("_row", "_id", "fingerprint")
    order = F.struct(F.col("_id").isNull().alias("late"), F.col("_id"), F.col("_row"))
    groups = near_duplicates(narrow.select(order.alias("_order"), "fingerprint"), "_order")
    return narrow.join(groups, "fingerprint").filter(F.col("component_id._row") != F.col("_row")).select("_row")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and the smallest id it is linked with."""
    marked = checkpointed(fingerprints(table(spark, root, "documents"), carry=["doc_id"]))
    return marked.join(near_duplicates(marked), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
