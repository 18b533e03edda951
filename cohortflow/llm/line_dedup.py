"""Removal of lines that repeat across documents.

Every long line becomes a 128-bit hash with its document and position. The hashes are dealt out by
range, and each range is sorted by document and position and streamed once, which marks the first
line that each document holds of a hash. Counting those gives the documents of every hash, and the
one that keeps it. The result is a keep bitmap per document, not its text: the lengths of the runs
of kept and dropped lines, in turn, starting with kept ones. ``[12]`` keeps all of twelve lines and
``[3, 2, 7]`` drops the fourth and the fifth.

A hash that stands in a large share of all documents is dealt out in ``SLICES`` parts by document,
so that no task has to stream it whole.

Everything here is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.common import let, running_sums, table
from cohortflow.session import checkpointed

MIN_CHARS = 40
MIN_DOCS = 5
SLICES = 32
_WHITE = "\t\n\x0b\x0c\r "
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# What the job returns, stated for DuckDB.
DEDUPLICATED_LINES_SQL = r"""
with split as (
    select doc_id, unnest(string_split(coalesce(text, ''), chr(10))) as line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) as position
    from documents
), keyed as (
    select *, translate(trim(line, e' \t\n\x0b\x0c\r'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                        'abcdefghijklmnopqrstuvwxyz') as key
    from split
), repeated as (
    select key, max(doc_id) as keeper from keyed where length(key) >= 40
    group by key having count(distinct doc_id) >= 5
), marked as (
    select k.*, keeper is not null and doc_id <> keeper as dropped from keyed k left join repeated using (key)
)
select doc_id, count(*) as n_lines, count(*) filter (dropped) as n_dropped,
       sha256(coalesce(string_agg(line, chr(10) order by position) filter (not dropped), '')) as kept_sha256
from marked group by doc_id
"""


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without outer white space, A-Z as lower case."""
    key = F.btrim(line, F.lit(_WHITE))
    # Unicode lower case is the same for ASCII lines, and faster.
    return let(key, lambda k: F.when(F.length(k) == F.octet_length(k), F.lower(k))
               .otherwise(F.translate(k, _UPPER, _LOWER)))


def long_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``hash, check, slice, doc, version, line`` for every line whose key has ``min_chars``
    characters. ``docs`` has ``doc, version, text``; lines count from 0."""
    keys = F.transform(F.split("text", "\n"), line_key)
    keyed = docs.select("doc", "version", F.posexplode(keys).alias("line", "key"))
    return keyed.filter(F.length("key") >= min_chars).select(
        F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("check"),
        F.pmod(F.xxhash64("doc"), F.lit(SLICES)).cast("int").alias("slice"), "doc", "version", "line")


def stream_first(lines: DataFrame) -> DataFrame:
    """``lines`` with ``first``: whether it is the first of its hash in its document.

    One pass over ranges of hashes, sorted by document, largest first, and position.
    """
    group = Window.partitionBy("hash", "check", "slice").orderBy(F.desc("doc"), "line")
    before = F.lag(F.struct("doc")).over(group)
    return lines.repartitionByRange("hash", "check", "slice").withColumn(
        "first", before.isNull() | ~before["doc"].eqNullSafe(F.col("doc")))


def repeated_hashes(streamed: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``hash, check, slice, keeper`` for hashes in at least ``min_docs`` documents, one row for each
    slice that holds the hash. ``keeper`` is the largest document."""
    found = streamed.filter("first").groupBy("hash", "check").agg(
        F.count("*").alias("docs"), F.max("doc").alias("keeper"), F.bit_or(F.expr("shiftleft(1L, slice)")).alias("slices"))
    held = F.filter(F.sequence(F.lit(0), F.lit(SLICES - 1)), lambda s: F.getbit("slices", s) == 1)
    return found.filter(F.col("docs") >= min_docs).select("hash", "check", F.explode(held).alias("slice"), "keeper")


def runs(lines: Column, dropped: Column) -> Column:
    """The keep bitmap of ``lines`` lines without those at the sorted positions ``dropped``."""
    starts = F.filter(dropped, lambda p, i: (i == 0) | (F.get(dropped, i - 1) != p - 1))
    ends = F.filter(dropped, lambda p, i: (i == F.size(dropped) - 1) | (F.get(dropped, i + 1) != p + 1))
    cuts = F.concat(F.flatten(F.zip_with(starts, ends, lambda a, b: F.array(a, b + 1))), F.array(lines))
    return let(cuts, lambda c: F.transform(c, lambda end, i: end - F.when(i > 0, F.get(c, i - 1)).otherwise(0)))


def keep_bitmaps(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                 min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc, version, keep``: which lines stay, for each different pair of id and text.

    A line whose key has at least ``min_chars`` characters and stands in at least ``min_docs``
    documents stays only in the one with the largest id, there each time. ``version`` is a hash of
    the text, which tells apart rows that share an id; such rows count as one document, and so do
    all rows without an id, which is smaller than any other. A null text is an empty one, and an
    empty text has one empty line. A table without rows gives none.
    """
    named = _versions(docs, doc_id, text)
    lines = checkpointed(stream_first(long_lines(named, min_chars)))
    dropped = (lines.join(repeated_hashes(lines, min_docs), ["hash", "check", "slice"])
               .filter(~F.col("doc").eqNullSafe(F.col("keeper")))
               .groupBy("doc", "version").agg(F.array_sort(F.collect_set("line")).alias("dropped")))
    sizes = named.select("doc", "version", F.regexp_count("text", F.lit("\n")).alias("breaks")).distinct()
    none = F.array().cast("array<int>")
    return _by_version(sizes, dropped).select(
        "doc", "version", runs(F.col("breaks") + 1, F.coalesce("dropped", none)).alias("keep"))


def apply_bitmap(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that its bitmap keeps, joined as they were."""
    ends = running_sums(keep)
    lines = F.split(text, "\n")
    kept = let(lines, lambda own: let(ends, lambda end: F.flatten(F.transform(
        F.filter(F.transform(keep, lambda n, i: F.struct(n.alias("n"), i.alias("i"))), lambda r: r["i"] % 2 == 0),
        lambda r: F.slice(own, F.get(end, r["i"]) - r["n"] + 1, r["n"])))))
    return F.when(F.size(keep) == 1, text).otherwise(F.array_join(kept, "\n"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """``doc, text, keep`` for every row of ``docs``: its id, the text of the lines that stay, and the
    bitmap that :func:`keep_bitmaps` found for it."""
    found = keep_bitmaps(docs, doc_id, text, **limits)
    return _by_version(_versions(docs, doc_id, text), found).select(
        "doc", apply_bitmap(F.col("text"), F.col("keep")).alias("text"), "keep")


def _versions(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(doc_id).alias("doc"), F.xxhash64(body).alias("version"), body.alias("text"))


def _by_version(left: DataFrame, right: DataFrame) -> DataFrame:
    right = right.withColumnsRenamed({"doc": "_doc", "version": "_version"})
    return left.join(right, F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("version") == F.col("_version")), "left")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document its lines, those dropped because other documents hold them, and a digest of the
    text that stays."""
    dropped = F.filter("keep", lambda n, i: i % 2 == 1)
    return drop_repeated_lines(table(spark, root, "documents")).select(
        F.col("doc").alias("doc_id"),
        F.aggregate("keep", F.lit(0).cast("long"), lambda a, n: a + n).alias("n_lines"),
        F.aggregate(dropped, F.lit(0).cast("long"), lambda a, n: a + n).alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"))
