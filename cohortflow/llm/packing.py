"""Packing by concatenate and cut.

All documents are laid end to end as one stream of token ids, each followed by a separator,
and the stream is cut into sequences of a fixed length. Two passes find a document's place in
the stream: every task tokenizes its documents and counts the tokens before each of them, then
a prefix sum over the tasks' totals gives the tasks' own places. No task sees more than its
own documents, and only one number per task reaches the driver.
"""

from __future__ import annotations

import array
import base64
import os
import re
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.common import map_arrow, table, text_slices
from cohortflow.session import checkpointed

# How the vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
SEPARATOR = 0
# The vocabulary's special token, which the rank file doesn't list.
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256
CACHED_WORDS = 1 << 18
_SPACE_RUN = re.compile(r" (?:\s|\Z)")


class WordTokenizer:
    """Token ids of whole texts, tokenizing each distinct word once.

    The split pattern always breaks before a space that is followed by a visible character, so
    a text without longer runs of white space is the sum of its space-separated words. Other
    texts are tokenized whole. A special token in a text has its own id, and the text on either
    side of it is tokenized by itself.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding(
            "words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._words: dict[str, bytes] = {}
        self._special = array.array("I", [SPECIAL_ID]).tobytes()

    def _ids(self, text: str) -> bytes:
        return array.array("I", self._encode(text)).tobytes()

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return self._special.join(map(self._plain, text.split(SPECIAL)))

    def _plain(self, text: str) -> bytes:
        if _SPACE_RUN.search(text):
            return self._ids(text)
        first, *words = text.split(" ")
        known, out = self._words, [self._ids(first)]
        for word in words:
            ids = known.get(word)
            if ids is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                ids = known[word] = self._ids(" " + word)
            out.append(ids)
        return b"".join(out)


_loaded: dict[str, WordTokenizer] = {}


def tokenizer_at(path: str) -> WordTokenizer:
    """The tokenizer of a rank file, loaded once in each worker process."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


def tokenize(docs: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, task, before, doc_tokens, ids)``: each document's ids and the separator, and
    the number of tokens that its task wrote before it."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches):
        tokenizer, task, before = tokenizer_at(ranks_path), TaskContext.get().partitionId(), 0
        end = array.array("I", [SEPARATOR]).tobytes()
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                ids = [tokenizer(t.decode("utf-8", "replace")) + end for t in texts]
                counts = [len(x) // 4 for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([task] * len(ids), pa.int64()),
                     pa.array(list(accumulate(counts[:-1], initial=before)), pa.int64()),
                     pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "task", "before", "doc_tokens", "ids"])
                before += sum(counts)

    key = rows.schema["doc_id"].dataType.simpleString()
    return map_arrow(rows, run, f"doc_id {key}, task long, before long, doc_tokens long, ids binary")


def pack(docs: DataFrame, ranks_path: str, length: int = 1024, doc_id: str = "doc_id",
         text: str = "text") -> DataFrame:
    """The pieces of all documents in sequences of ``length`` tokens, one row a piece.

    ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``: where the piece starts in
    its document and in its sequence, and its ids as little-endian unsigned 32-bit integers.
    Every id lies in exactly one piece and every sequence but the last is full. A null text
    packs as an empty one, which is a separator alone; repeated rows are packed each time; a
    table without rows gives none. Other columns are left out.
    """
    tokens = checkpointed(tokenize(docs, ranks_path, doc_id, text))
    totals = sorted(tokens.groupBy("task").agg(F.sum("doc_tokens")).collect())
    places = list(accumulate((n for _, n in totals[:-1]), initial=0)) if totals else []
    base = docs.sparkSession.createDataFrame(
        [(task, place) for (task, _), place in zip(totals, places)], "task long, place long")
    placed = tokens.join(F.broadcast(base), "task").select(
        "doc_id", (F.col("place") + F.col("before")).alias("at"), "doc_tokens", "ids")

    def cut(batches):
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            for rows, ids in text_slices(batch, "ids"):
                out = {n: [] for n in names}
                for i, at in enumerate(rows.column("at").to_pylist()):
                    start, n = 0, len(ids[i]) // 4
                    while start < n:
                        offset = (at + start) % length
                        size = min(length - offset, n - start)
                        for name, value in zip(names, (
                                i, start, size, ids[i][4 * start:4 * (start + size)], n,
                                (at + start) // length, offset)):
                            out[name].append(value)
                        start += size
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(out["doc_id"], pa.int64())),
                     *(pa.array(out[n], pa.binary() if n == "ids" else pa.int64()) for n in names[1:])],
                    names=names)

    key = placed.schema["doc_id"].dataType.simpleString()
    return map_arrow(placed, cut, f"doc_id {key}, start long, length long, ids binary, "
                                  "doc_tokens long, sequence_id long, offset long")


def ranks_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def packed_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    return packed_pieces(pack(table(spark, root, "documents"), ranks_file()))
