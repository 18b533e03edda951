"""WARC archives: pages written as records, and records found by their boundaries.

An archive is read in splits, so a task may start anywhere, and the mark that opens a record may
also stand inside a page. Every mark followed by a readable header is a candidate that names its
successor by its length. Within a split a candidate's chain is followed to the first offset
behind the split; across splits, pointer jumping from the start of each file finds the ones that
are reached. All other candidates lie inside the content of a record and are rejected.
"""

from __future__ import annotations

import base64
import hashlib
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.common import group_arrow, map_arrow, table
from cohortflow.session import checkpointed, scratch_path

MARK = "WARC/1.1\r\n"
CLOSE = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(hex_digest: Column) -> Column:
    """A SHA-1 in hex as base32: each five hex digits are four characters."""
    def character(i):
        part = F.conv(F.substring(hex_digest, (i / 4).cast("int") * 5 + 1, F.lit(5)), 16, 10).cast("int")
        shifted = (part / F.pow(F.lit(2), (3 - i % 4) * 5)).cast("int") % 32
        return F.substring(F.lit(_BASE32), shifted + 1, F.lit(1))
    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(31)), character), "")


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", body: str = "html") -> None:
    """Write one record per page into uncompressed WARC files under ``path``.

    Of pages with equal content the one with the smallest id is a response; the others are
    revisits of it, without content. A null page is an empty one, and pages without an id are
    responses.
    """
    rows = pages.select(F.col(page_id).alias("page"), F.coalesce(url, F.lit("")).alias("url"),
                        F.coalesce(body, F.lit("")).alias("body"))
    rows = rows.withColumn("digest", F.sha1(F.col("body").cast("binary")))
    # Only content that occurs twice is joined. It is written first, so that Spark knows its size.
    copies = checkpointed(rows.groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("n")).filter(
        "n > 1 and first is not null").select("digest", "first"))
    revisit = F.coalesce(F.col("page") != F.col("first"), F.lit(False))
    record = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    content = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(F.col("body")))
    header = F.concat_ws(
        "\r\n",
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), F.coalesce(record(F.col("page")), F.lit("<urn:page:>"))),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record(F.col("first")))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32(F.col("digest"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(content).cast("string")))
    rows.join(copies, "digest", "left").select(
        F.concat(F.lit(MARK), header, F.lit(CLOSE), content).alias("value")
    ).write.option("lineSep", CLOSE).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text between marks in file order within each split, as bytes."""
    return spark.read.option("lineSep", MARK).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("value"))


def _in_order(batches):
    """``(file, split, number, value)`` of each piece, numbered within its split."""
    last, number = None, 0
    for batch in batches:
        for file, split, value in zip(*(batch.column(c) for c in ("file", "split", "value"))):
            at = (file.as_py(), split.as_py())
            number = number + 1 if at == last else 0
            last = at
            yield *at, number, value.as_py()


def _header(value: bytes):
    """The fields of a record header and its size, or None if this isn't one."""
    end = value.find(b"\r\n\r\n")
    fields = dict(x.split(b": ", 1) for x in value[:max(end, 0)].split(b"\r\n") if b": " in x)
    fields = {k.lower().decode("latin-1"): v.decode("utf-8", "replace").strip() for k, v in fields.items()}
    ok = end >= 0 and "warc-type" in fields and fields.get("content-length", "").isdecimal()
    return (fields, end + 4) if ok else None


_FOUND = ("file string, split long, number long, start long, size long, next long, leaves long, type string, "
          "record_id string, refers_to string, digest string, payload_bytes long, payload_digest string")


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """Every piece between marks, stored, with what its header says if it has one.

    ``start`` and ``next`` are where the record and its successor start, counted from the first
    piece of the split, and ``leaves`` is where its chain leaves the split. The payload is
    measured if the piece holds all of it.
    """
    mark = len(MARK)
    names = [c.split()[0] for c in _FOUND.split(", ")]

    def run(batches):
        for _, split in groupby(_in_order(batches), key=lambda p: p[:2]):
            rows, at = [], 0
            for file, block, number, value in split:
                row = dict.fromkeys(names) | {
                    "file": file, "split": block, "number": number, "start": at - mark, "size": len(value)}
                if read := _header(value):
                    fields, head = read
                    length = int(fields["content-length"])
                    row |= {"next": at + head + length + len(CLOSE), "type": fields["warc-type"],
                            "record_id": fields.get("warc-record-id"), "refers_to": fields.get("warc-refers-to"),
                            "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")}
                    if head + length <= len(value):
                        payload = value[head:head + length].partition(b"\r\n\r\n")[2]
                        row |= {"payload_bytes": len(payload),
                                "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode()}
                rows.append(row)
                at += len(value) + mark
            leaves = {}
            for row in reversed(rows):
                if row["next"] is not None:
                    # A record's successor starts with its mark; ``at`` is where the next split's would.
                    row["leaves"] = leaves.get(row["next"], row["next"] if row["next"] >= at - mark else None)
                    leaves[row["start"]] = row["leaves"]
            for i in range(0, len(rows), 10_000):
                part = rows[i:i + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[n] for r in part], pa.int64() if c.endswith(" long") else pa.string())
                     for n, c in zip(names, _FOUND.split(", "))], names=names)

    return checkpointed(map_arrow(_pieces(spark, path), run, _FOUND))


def reachable(found: DataFrame) -> DataFrame:
    """The candidates on the chain from the start of their file, with absolute ``offset``."""
    sizes = found.groupBy("file", "split").agg(F.sum(F.col("size") + len(MARK)).alias("bytes"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    base = sizes.select("file", "split", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base"))
    placed = checkpointed(found.join(base, ["file", "split"]).withColumns({
        "offset": F.col("base") + F.col("start"), "to": F.col("base") + F.col("leaves")}))
    # Jumps lead from one split into another. Each round doubles how far they reach.
    jumps = placed.filter("to is not null").select("file", "offset", "to")
    entries = placed.filter("next is not null").groupBy("file").agg(F.min("offset").alias("offset")).filter("offset = 0")
    known = entries.count()
    while True:
        more = entries.join(jumps, ["file", "offset"]).select("file", F.col("to").alias("offset"))
        entries = checkpointed(entries.unionAll(more).distinct())
        if entries.count() == known:
            break
        known = entries.count()
        onward = jumps.select("file", F.col("offset").alias("to"), F.col("to").alias("_next"))
        jumps = checkpointed(jumps.join(onward, ["file", "to"]).select("file", "offset", F.col("_next").alias("to")))

    def follow(split: pa.Table) -> pa.Table:
        rows = split.sort_by("offset")
        at, keep = None, []
        for offset, step, entry in zip(*(rows[c].to_pylist() for c in ("offset", "step", "entry"))):
            hit = step is not None and (entry or offset == at)
            keep.append(hit)
            at = offset + step if hit else at
        return rows.filter(pa.array(keep, pa.bool_())).select(["file", "split", "number"])

    marked = placed.join(entries.withColumn("entry", F.lit(True)), ["file", "offset"], "left").select(
        "file", "split", "number", "offset", (F.col("next") - F.col("start")).alias("step"),
        F.coalesce("entry", F.lit(False)).alias("entry"))
    kept = group_arrow(marked.groupBy("file", "split"), follow, "file string, split long, number long")
    chained = placed.join(kept.withColumn("record", F.lit(True)), ["file", "split", "number"], "left")
    upto = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    return checkpointed(chained.withColumn(
        "record", F.last(F.when(F.col("record"), F.col("offset")), ignorenulls=True).over(upto)
    ).drop("start", "leaves", "to"))


def _measure_parted(spark: SparkSession, path: str, parts: DataFrame) -> DataFrame:
    """``(file, offset, bytes, sha1)`` of records whose payload holds marks, put together again."""

    def read(batches):
        for file, split, number, value in _in_order(batches):
            yield pa.RecordBatch.from_pydict({"file": [file], "split": [split], "number": [number], "value": [value]})

    def join(own: pa.Table) -> pa.Table:
        whole = MARK.encode().join(own.sort_by("offset")["value"].to_pylist())
        fields, head = _header(whole)
        payload = whole[head:head + int(fields["content-length"])].partition(b"\r\n\r\n")[2]
        return pa.table({
            "file": own["file"][:1], "offset": own["record"][:1], "bytes": pa.array([len(payload)], pa.int64()),
            "sha1": [base64.b32encode(hashlib.sha1(payload).digest()).decode()]})

    values = map_arrow(_pieces(spark, path), read, "file string, split long, number long, value binary")
    wanted = parts.select("file", "split", "number", "offset", "record")
    return group_arrow(values.join(wanted, ["file", "split", "number"]).groupBy("file", "record"), join,
                       "file string, offset long, bytes long, sha1 string")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``: ``file, offset, type, record_id,
    refers_to, digest, payload_bytes, payload_digest``, the last two measured on the payload.

    Marks inside a record are no records. A file that doesn't start with one has none, and what
    follows a record with a wrong length is left out, as nothing says where the next one starts.
    """
    pieces = reachable(candidates(spark, path))
    records = pieces.filter("offset = record")
    parted = records.filter("payload_digest is null").select("file", "record")
    if not parted.isEmpty():
        measured = _measure_parted(spark, path, pieces.join(parted, ["file", "record"], "left_semi"))
        records = records.join(measured, ["file", "offset"], "left").withColumns({
            "payload_bytes": F.coalesce("payload_bytes", "bytes"), "payload_digest": F.coalesce("payload_digest", "sha1")})
    return records.select("file", "offset", "type", "record_id", "refers_to", "digest", "payload_bytes", "payload_digest")


def page_records(index: DataFrame) -> DataFrame:
    """``page, payload_bytes, payload_digest, record_type, refers_to`` of each record that
    :func:`write_archives` wrote; a revisit has the payload of the page it refers to."""
    page = lambda record: F.nullif(F.regexp_extract(record, "^<urn:page:(.*)>$", 1), F.lit(""))
    full = index.filter("type = 'response'").select(
        F.col("record_id").alias("refers_to"), "digest", F.col("payload_bytes").alias("full_bytes"),
        F.col("payload_digest").alias("full_digest")).distinct()
    return index.join(full, ["refers_to", "digest"], "left").select(
        page("record_id").alias("page"), F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("full_digest", "payload_digest").alias("payload_digest"), F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"))


def archive_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Archive all pages as WARC under ``out`` (by default in the checkpoint folder) and return
    what the archives hold, one row per page."""
    path = out or scratch_path(spark, "warc")
    pages = table(spark, root, "pages")
    write_archives(pages, path)
    key = pages.schema["page_id"].dataType
    return page_records(read_index(spark, path)).select(
        F.col("page").cast(key).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(key).alias("refers_to"))
