"""Benchmark decontamination with a distributed positional inverted index.

The training documents are indexed in segments: for each term of a segment, the sorted
positions where it stands. The index is stored once and searched many times. A phrase is looked
up in each segment from its rarest term: that term's positions, shifted back by its place in
the phrase, are the candidate starts, and each further term keeps only the starts that its own
shifted positions also hold. Segments never exceed a few megabytes of text, so a term that
fills a third of the corpus is spread over all of them.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.common import map_arrow, sha256_of_list, table, text_slices
from cohortflow.session import checkpointed

WINDOW = 10
ITEMS_AT_ONCE = 2000
# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_TERMS = bytes(ord(chr(b).lower()) if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(128)) + bytes(
    range(128, 256))


def terms(text: bytes) -> list[bytes]:
    """The words of a text: runs of letters, digits and non-ASCII characters, A-Z lowered."""
    return text.translate(_TERMS).split()


def term_keys(words) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per segment of documents, stored in the shared folder.

    ``segment``, the documents (``doc_ids``, ``n_words``) and their postings: ``keys`` (sorted
    64-bit term hashes), ``ends`` (where each term's positions end) and ``positions``. Positions
    run through the segment with one free place after each document, so no phrase spans two.
    A null text has no words.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches):
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                known: dict[bytes, int] = defaultdict(lambda: len(known))
                codes, counts = [], []
                for t in texts:
                    words = terms(t)
                    counts.append(len(words))
                    codes.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                code = np.concatenate(codes)
                place = np.arange(len(code), dtype=np.uint32) + np.repeat(
                    np.arange(len(counts), dtype=np.uint32), counts)
                keys = term_keys(known)
                by_key = np.argsort(keys)
                rank = np.empty(len(keys), np.int32)
                rank[by_key] = np.arange(len(keys), dtype=np.int32)
                order = np.argsort(rank[code], kind="stable")
                ends = np.cumsum(np.bincount(rank[code], minlength=len(keys))).astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment], pa.int64()),
                     pa.ListArray.from_arrays(pa.array([0, len(counts)], pa.int32()), part.column("doc_id")),
                     pa.array([counts], pa.list_(pa.int32())),
                     *(pa.array([x.tobytes()], pa.binary()) for x in (keys[by_key], ends, place[order]))],
                    names=["segment", "doc_ids", "n_words", "keys", "ends", "positions"])
                segment += 1

    key = rows.schema["doc_id"].dataType.simpleString()
    return checkpointed(map_arrow(rows, run, f"segment long, doc_ids array<{key}>, n_words array<int>, "
                                             "keys binary, ends binary, positions binary"))


class Postings:
    """The sorted positions of each term of one segment."""

    def __init__(self, keys: bytes, ends: bytes, positions: bytes):
        self.keys = np.frombuffer(keys, np.uint64)
        self.ends = np.frombuffer(ends, np.uint32)
        self.positions = np.frombuffer(positions, np.uint32).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's index in the segment, -1 where no document has the term."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def __getitem__(self, term: int) -> np.ndarray:
        return self.positions[self.ends[term - 1] if term else 0:self.ends[term]]

    def count(self, found: np.ndarray) -> np.ndarray:
        ends = np.concatenate([[0], self.ends]).astype(np.int64)
        return np.where(found >= 0, ends[found + 1] - ends[found], 0)


def _within(sorted_values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether ``sorted_values`` holds a value from ``low`` to ``high``, for each pair."""
    return np.searchsorted(sorted_values, high, "right") > np.searchsorted(sorted_values, low, "left")


def phrase_starts(postings: Postings, found: np.ndarray, counts: np.ndarray, slack: int = 0) -> np.ndarray:
    """Starts of a phrase, intersecting its terms' shifted positions from the rarest on.

    With ``slack``, each term may stand up to that many places off its place beside the rarest.
    """
    order = np.argsort(counts, kind="stable")
    starts = postings[found[order[0]]] - order[0]
    for i in order[1:]:
        if not len(starts):
            break
        starts = starts[_within(postings[found[i]], starts + i - slack, starts + i + slack)]
    return starts


def search(index: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0,
           item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Where the documents of an index hold ``window`` consecutive words of an item.

    ``(segment, doc, item_id, start, end)``: ``doc`` is the document's index in the segment and
    the words from ``start`` to before ``end`` are covered by overlapping or adjacent matches. An
    item of fewer words is one window; an item without words, or null, matches nothing. With
    ``slack`` above 0 the matches are by proximity: the window's terms all stand within that
    many places of where the phrase would have them.

    The items are the stated query set: they are read in blocks of a fixed number and each block
    is sent to all segments.
    """
    spark = index.sparkSession
    schema = "segment long, doc int, item_id string, start int, end int"
    postings = index.select("segment", "n_words", "keys", "ends", "positions")
    found = []
    block: list = []

    def look_up(block):
        phrases: dict[tuple, list[int]] = defaultdict(list)
        for i, (_, body) in enumerate(block):
            words = terms((body or "").encode())
            for at in range(max(1, len(words) - window + 1) if words else 0):
                if i not in phrases[key := tuple(words[at:at + window])][-1:]:
                    phrases[key].append(i)
        vocabulary = {w: n for n, w in enumerate(sorted({w for p in phrases for w in p}))}
        keys = term_keys(vocabulary)
        coded = [(np.array([vocabulary[w] for w in p]), owners) for p, owners in phrases.items()]
        names = [name for name, _ in block]

        def run(batches):
            for batch in batches:
                for row in range(batch.num_rows):
                    segment, n_words, *blobs = (batch.column(c)[row].as_py() for c in range(5))
                    yield _segment_hits(segment, n_words, Postings(*blobs), keys, coded, names, slack)

        return map_arrow(postings, run, schema)

    for row in items.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        block.append(tuple(row))
        if len(block) == ITEMS_AT_ONCE:
            found.append(look_up(block))
            block = []
    found.append(look_up(block) if block else spark.createDataFrame([], schema))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _segment_hits(segment, n_words, postings, keys, phrases, names, slack) -> pa.RecordBatch:
    first = np.concatenate([[0], np.cumsum(np.array(n_words, np.int64) + 1)])
    known = postings.find(keys)
    frequency = postings.count(known)
    covered: dict[int, list[np.ndarray]] = defaultdict(list)
    for words, owners in phrases:
        counts = frequency[words]
        if counts.min() == 0:
            continue
        starts = phrase_starts(postings, known[words], counts, slack)
        if len(starts):
            places = (starts[:, None] + np.arange(len(words))).ravel()
            for owner in owners:
                covered[owner].append(places)
    out: list[list] = [[], [], [], []]
    for owner, parts in covered.items():
        places = np.unique(np.concatenate(parts))
        doc = np.searchsorted(first, places, "right") - 1
        breaks = np.flatnonzero((np.diff(places) != 1) | (np.diff(doc) != 0)) + 1
        for run in np.split(np.arange(len(places)), breaks):
            at = doc[run[0]]
            out[0].append(int(at))
            out[1].append(names[owner])
            out[2].append(int(places[run[0]] - first[at]))
            out[3].append(int(places[run[-1]] - first[at]) + 1)
    return pa.RecordBatch.from_arrays(
        [pa.array([segment] * len(out[0]), pa.int64()), pa.array(out[0], pa.int32()),
         pa.array(out[1], pa.string()), pa.array(out[2], pa.int32()), pa.array(out[3], pa.int32())],
        names=["segment", "doc", "item_id", "start", "end"])


def contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document its words, the words inside item windows and the items found.

    ``doc_id, n_words, n_hit, item_ids`` (sorted strings; an item without an id counts as the
    empty string). One row per input row, repeated or not; nothing for a table without rows.
    """
    index = build_index(docs, doc_id, text)
    runs = search(index, items)
    # Words covered by several items count once: a run adds what lies beyond all earlier ends.
    earlier = Window.partitionBy("segment", "doc").orderBy("start", "end", "item_id").rowsBetween(
        Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("end").over(earlier), F.lit(0))
    hits = (
        runs.withColumn("item_id", F.coalesce("item_id", F.lit("")))
        .withColumn("new", F.greatest(F.lit(0), F.col("end") - F.greatest("start", reached)))
        .groupBy("segment", "doc")
        .agg(F.sum("new").cast("long").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    rows = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("doc", "row")).select(
        "segment", "doc", F.col("row.doc_ids").alias("doc_id"), F.col("row.n_words").cast("long").alias("n_words"))
    return rows.join(hits, ["segment", "doc"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def remove_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no window of an item, with all their columns.

    Rows go by their text alone: ids may be null or repeated. Repeated rows stay or go together, a
    null text holds nothing, and a table without rows gives none.
    """
    texts = docs.select(F.md5(text).alias("digest"), F.col(text).alias("text"))
    found = contamination(texts, items, "digest").filter("n_hit > 0").select(F.col("doc_id").alias("_contaminated")).distinct()
    return docs.join(found, F.md5(docs[text]) == found["_contaminated"], "left_anti")


def decontaminate_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, and from how many items."""
    found = contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        sha256_of_list(F.col("item_ids")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
