"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

The codebooks come from Lloyd's algorithm over cover trees. Tasks cut the vectors into blocks and
build one tree for each block and part position, once. A node of a tree has a point, the largest
distance from it to any point below, and the count and sum of those points. In each round, a node
whose whole ball is nearer to one entry than to any other goes there as one, by its sum; only the
others are opened, down to single points, which are compared exactly. So a round moves one row of
counts and sums for each block and entry, and equal vectors cost as much as one.

All numbers are integers, so that results don't depend on how the rows are dealt out.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.common import map_arrow, table
from cohortflow.session import checkpointed

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Components below this size keep every squared distance and sum within 64 bits.
LARGEST = 1 << 16
BLOCK_BYTES = 1 << 20


class Tree(NamedTuple):
    """A cover tree over rows of integers, as arrays with one element for each node.

    Nodes stand level by level and the root is first. ``first`` and ``last`` bound a node's children,
    ``begin`` and ``end`` its points within ``order``, the rows dealt out by subtree.
    """

    point: np.ndarray
    radius: np.ndarray
    count: np.ndarray
    total: np.ndarray
    first: np.ndarray
    last: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    order: np.ndarray


def _square(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    step = a - b
    return np.einsum("...i,...i->...", step, step)


def _nets(points: np.ndarray, owner: np.ndarray, centre: np.ndarray, reach: float) -> np.ndarray:
    """For each point, the net point of its own cluster within ``reach``.

    Net points of a cluster, its centre first, are more than ``reach`` from each other.
    ``owner`` is sorted; ``centre`` has a point for each cluster.
    """
    net = np.full(len(points), -1)
    left, chosen = np.arange(len(points)), centre
    while len(left):
        own = owner[left]
        near = _square(points[left], points[chosen[own]]) <= reach * reach
        net[left[near]] = chosen[own[near]]
        left = left[~near]
        heads = left[np.flatnonzero(np.diff(owner[left], prepend=-1))]
        chosen = np.full(len(centre), -1)
        chosen[owner[heads]] = heads
    return net


def cover_tree(rows: np.ndarray) -> Tree:
    """The tree of ``rows``. Each level halves the distance that a node's children may have from it
    and must have from each other, until only equal rows are left together."""
    order = np.arange(len(rows))
    begin, end, centre = np.array([0]), np.array([len(rows)]), np.array([0])
    reach = 2.0 ** np.ceil(np.log2(np.sqrt(_square(rows, rows[0]).max()) + 1))
    levels, nodes = [], 0
    while True:
        # Points of this level's nodes; each node's own are neighbours in `order`.
        size = end - begin
        owner = np.repeat(np.arange(len(begin)), size)
        at = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(len(owner))
        members = order[at]
        points = rows[members]
        away = _square(points, rows[centre[owner]])
        starts = np.cumsum(size) - size
        farthest = np.maximum.reduceat(away, starts)
        nodes += len(begin)
        level = [centre, np.sqrt(farthest), size, np.add.reduceat(points, starts), begin, end]
        open_ = farthest > 0
        first, last = np.zeros(len(begin), np.int64), np.zeros(len(begin), np.int64)
        levels.append([*level, first, last])
        if not open_.any():
            break
        reach /= 2
        inside = open_[owner]
        at, members, points = at[inside], members[inside], points[inside]
        owner = (np.cumsum(open_) - 1)[owner[inside]]
        place = np.empty(len(rows), np.int64)
        place[members] = np.arange(len(members))
        net = _nets(points, owner, place[centre[open_]], reach)
        dealt = np.lexsort((net, owner))
        order[at] = members[dealt]
        heads = np.flatnonzero(np.diff(net[dealt], prepend=-1))
        begin, end = at[heads], at[np.append(heads[1:], len(at)) - 1] + 1
        centre = members[net[dealt[heads]]]
        children = np.bincount(owner[dealt[heads]], minlength=int(open_.sum()))
        last[open_] = nodes + np.cumsum(children)
        first[open_] = last[open_] - children
    point, radius, count, total, begin, end, first, last = (np.concatenate(x) for x in zip(*levels))
    return Tree(rows[point], radius, count, total, first, last, begin, end, order)


def settle(tree: Tree, entries: np.ndarray):
    """``(nodes, nearest)``: nodes that hold each point once, and the entry nearest to all points
    of the node. The lower index wins a tie."""
    level = np.zeros(1, np.int64)
    while len(level):
        square = _square(tree.point[level, None], entries)
        nearest = square.argmin(1)
        if len(entries) > 1:
            two = np.sqrt(np.partition(square, 1, axis=1)[:, :2])
            # A little wider than the ball, for rounded roots.
            whole = two[:, 1] - two[:, 0] > 2 * tree.radius[level] * (1 + 1e-9) + 1e-3
        else:
            whole = np.ones(len(level), bool)
        whole |= tree.radius[level] == 0
        yield level[whole], nearest[whole]
        level = level[~whole]
        size = tree.last[level] - tree.first[level]
        level = np.repeat(tree.last[level] - np.cumsum(size), size) + np.arange(size.sum())


def entry_sums(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The count and the sum of the points nearest to each entry."""
    count, total = np.zeros(len(entries), np.int64), np.zeros_like(entries)
    for nodes, nearest in settle(tree, entries):
        np.add.at(count, nearest, tree.count[nodes])
        np.add.at(total, nearest, tree.total[nodes])
    return count, total


def assign(tree: Tree, entries: np.ndarray) -> np.ndarray:
    """The index of the entry nearest to each row."""
    found = np.empty(len(tree.order), np.int64)
    for nodes, nearest in settle(tree, entries):
        size = tree.end[nodes] - tree.begin[nodes]
        at = np.repeat(tree.end[nodes] - np.cumsum(size), size) + np.arange(size.sum())
        found[tree.order[at]] = np.repeat(nearest, size)
    return found


def integer_vectors(vectors: DataFrame, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``vectors`` with ``components``, the vector as integers: each component times ``scale``, rounded
    down.

    Rows go whose vector is null or empty, or holds a null, a value that isn't finite, or one of
    ``LARGEST`` or more in size.
    """
    # Comparing with NaN is false here: Spark puts it above every number.
    sound = (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return vectors.filter(F.coalesce(sound, F.lit(False))).withColumn(
        "components", F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


_BLOCK = "ids array<{key}>, labels array<{label}>, components binary, trees array<struct<{fields}>>"


def _blocks(rows: DataFrame, width: int, parts: int) -> DataFrame:
    """The rows ``id, label, components`` in blocks, with a tree for each part position."""
    size = max(1, BLOCK_BYTES // (4 * width))
    fields = [*Tree._fields]
    kind = pa.struct([(f, pa.binary()) for f in fields])

    def build(batches):
        for batch in batches:
            for start in range(0, len(batch), size):
                own = batch.slice(start, size)
                values = own.column("components").flatten().to_numpy().reshape(len(own), width)
                trees = [{f: np.ascontiguousarray(x).tobytes() for f, x in zip(fields, cover_tree(part))}
                         for part in np.split(values.astype(np.int64), parts, axis=1)]
                ends = pa.array([0, len(own)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, own.column("id")), pa.ListArray.from_arrays(ends, own.column("label")),
                     pa.array([values.tobytes()], pa.binary()), pa.array([trees], pa.list_(kind))],
                    names=["ids", "labels", "components", "trees"])

    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    return map_arrow(rows, build, _BLOCK.format(
        key=types["id"], label=types["label"], fields=", ".join(f"{f}: binary" for f in fields)))


def _tree(stored: dict, width: int) -> Tree:
    arrays = {f: np.frombuffer(x, np.float64 if f == "radius" else np.int64) for f, x in stored.items()}
    return Tree(**arrays | {f: arrays[f].reshape(-1, width) for f in ("point", "total")})


def _round(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one more round: each entry becomes the mean of the parts nearest to it,
    rounded down, and stays where there are none."""
    parts, entries, width = books.shape

    def add(batches):
        count, total = np.zeros((parts, entries), np.int64), np.zeros_like(books)
        for batch in batches:
            for trees in batch.column("trees"):
                for p, stored in enumerate(trees.as_py()):
                    n, s = entry_sums(_tree(stored, width), books[p])
                    count[p] += n
                    total[p] += s
        yield pa.RecordBatch.from_pydict({
            "entry": pa.array(range(parts * entries), pa.int32()), "n": pa.array(count.ravel()),
            "sums": pa.array(total.reshape(-1, width).tolist(), pa.list_(pa.int64()))})

    sums = map_arrow(blocks.select("trees"), add, "entry int, n long, sums array<long>")
    found = sums.groupBy("entry").agg(F.sum("n").alias("n"), F.array(*(
        F.sum(F.get("sums", F.lit(i))) for i in range(width))).alias("sums")).filter("n > 0").collect()
    books = books.reshape(-1, width).copy()
    for row in found:
        books[row["entry"]] = np.array(row["sums"]) // row["n"]
    return books.reshape(parts, entries, width)


class Codes(NamedTuple):
    """The codes of a table and the codebooks: an array by part, entry and component."""

    rows: DataFrame
    books: np.ndarray


def encode(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
           parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codes:
    """Codes for all ``vectors`` and the codebooks they refer to.

    The rows are ``vec_id, label, code, error``: the index of each part's nearest entry as two hex
    digits, and the squared distances to them, summed. Rows go that :func:`integer_vectors` leaves
    out, or whose vector is of another length than the one with the smallest id or can't be cut into
    equal parts. Codebooks start as the parts of the vectors with the smallest ids; null ids come
    last, and equal ones go by their vectors. Repeated rows count each time. Without any rows, there
    are no codes and the codebooks are empty.
    """
    rows = integer_vectors(vectors.select(
        F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")), "vector").drop("vector")
    order = [F.col("id").asc_nulls_last(), "components"]
    seed = rows.orderBy(*order).limit(1).select(F.size("components")).first()
    width = seed[0] if seed and seed[0] % parts == 0 else 0
    rows = rows.filter(F.size("components") == width)
    first = rows.orderBy(*order).limit(entries).select("components").collect()
    books = np.array([r[0] for r in first], np.int64).reshape(len(first), parts, width // parts).swapaxes(0, 1).copy()
    key, kind = (rows.schema[c].dataType.simpleString() for c in ("id", "label"))
    schema = f"vec_id {key}, label {kind}, code string, error long"
    if not first:
        return Codes(vectors.sparkSession.createDataFrame([], schema), books)
    blocks = checkpointed(_blocks(rows, width, parts))
    for _ in range(rounds):
        books = _round(blocks, books)

    def write(batches):
        for batch in batches:
            for i in range(len(batch)):
                own = batch.slice(i, 1)
                values = np.frombuffer(own.column("components")[0].as_py(), np.int32).reshape(-1, parts, width // parts)
                trees = own.column("trees")[0].as_py()
                found = np.stack([assign(_tree(t, width // parts), b) for t, b in zip(trees, books)], 1)
                error = _square(values, books[np.arange(parts), found]).sum(1)
                codes = found.astype(np.uint8).tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [own.column("ids").flatten(), own.column("labels").flatten(),
                     pa.array([codes[j:j + 2 * parts] for j in range(0, len(codes), 2 * parts)], pa.string()), pa.array(error)],
                    names=["vec_id", "label", "code", "error"])

    return Codes(map_arrow(blocks.select("ids", "labels", "components", "trees"), write, schema), books)


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code and error of every embedding, the error of all embeddings that share its label, and a
    digest of the codebooks."""
    codes = encode(table(spark, root, "embeddings"))
    rows = checkpointed(codes.rows)
    labels = checkpointed(rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, codes.books.ravel().tolist())).encode()).hexdigest()
    return rows.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
