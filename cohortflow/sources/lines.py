"""Landed NDJSON lines as typed resource rows.

An archive holds numbered export folders ``NNN.name/`` with files
``Type[.origin].shard.ndjson[.gz]``, plus ``error/`` (OperationOutcome), ``deleted/``
(deletion Bundles), ``log.*.ndjson`` event logs and leftover ``*.tmp`` files. Lines may be
blank or truncated. The type of a line comes from its content, never from the file name.

Lines arrive as a DataFrame ``(export_seq, file_path, line_no, line[, source_url])``: either a
landed table or :func:`read_ndjson_folder` over real files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.fhir import HYDRATED_ORIGINS
from cohortflow.session import path_exists

# Fields every resource line is parsed for. Jobs add their own fields through `extra`.
HEADER_FIELDS = "resourceType string, id string"
# Embedded documents make single strings of any length.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}


def file_name(path: Column | str = "file_path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.element_at(F.split(p, "/"), -1)


def export_folder(path: Column | str = "file_path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.element_at(F.split(p, "/"), 1)


def origin_of(path: Column | str = "file_path") -> Column:
    """``referenced``, ``results``, ``members`` or ``searched`` from the file name's second part, else ``export``."""
    second = F.element_at(F.split(file_name(path), r"\."), 2)
    return F.when(second.isin(*HYDRATED_ORIGINS), second).otherwise(F.lit("export"))


def in_subfolder(kind: str, path: Column | str = "file_path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.concat(F.lit("/"), p).contains(f"/{kind}/")


def is_ndjson(path: Column | str = "file_path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return p.endswith(".ndjson") | p.endswith(".ndjson.gz")


def data_file(path: Column | str = "file_path") -> Column:
    """A data file: not under ``error/`` or ``deleted/`` and not a leftover ``.tmp``."""
    p = F.col(path) if isinstance(path, str) else path
    return ~in_subfolder("error", p) & ~in_subfolder("deleted", p) & ~p.endswith(".tmp")


def parse_lines(lines: DataFrame, extra: str | None = None, line_col: str = "line") -> DataFrame:
    """Add struct ``j`` with ``resourceType``, ``id`` and any ``extra`` fields (Spark DDL).

    Blank, truncated and non-object lines give a null ``j.resourceType``.
    """
    schema = HEADER_FIELDS + (", " + extra if extra else "")
    # One element exploded: filters on the parsed fields then can't be moved below the parse,
    # where they would parse each line again.
    parsed = F.from_json(F.col(line_col), schema, ANY_LENGTH)
    return lines.select(*(c for c in lines.columns if c != "j"), F.explode(F.array(parsed)).alias("j"))


def resource_lines(lines: DataFrame, extra: str | None = None) -> DataFrame:
    """Resource lines of data files: parsed objects with a resourceType and an id.

    Columns: every input column, plus ``resource_type``, ``id``, ``origin`` and struct ``j``.
    Repeats are kept.
    """
    parsed = parse_lines(lines.filter(data_file()), extra)
    return (
        parsed.filter(F.col("j.resourceType").isNotNull() & F.col("j.id").isNotNull())
        .withColumn("resource_type", F.col("j.resourceType"))
        .withColumn("id", F.col("j.id"))
        .withColumn("origin", origin_of())
    )


def read_resources(lines: DataFrame, extra: str | None = None) -> DataFrame:
    """Every NDJSON line that is a JSON object with a resourceType, from any folder.

    Leftover ``.tmp`` files, log events, blank and truncated lines give nothing; the id may be
    null (outcomes often lack one).
    """
    parsed = parse_lines(lines.filter(is_ndjson()), extra)
    return (
        parsed.filter(F.col("j.resourceType").isNotNull())
        .withColumn("resource_type", F.col("j.resourceType"))
        .withColumn("id", F.col("j.id"))
        .withColumn("origin", origin_of())
    )


def read_ndjson_folder(spark: SparkSession, root: str) -> DataFrame:
    """Landed files under ``root/NNN.name/`` as ``(export_seq, file_path, line_no, line)``.

    Reads ``.ndjson`` and ``.ndjson.gz`` one level below each export folder and in its
    ``error/`` and ``deleted/`` subfolders; gzip files are not splittable, so a file is one
    task and its lines are numbered within that task.
    """
    base = root.rstrip("/")
    globs = [f"{base}/[0-9]*.*/*.ndjson*", f"{base}/[0-9]*.*/*/*.ndjson*"]
    # An archive may have no error/ or deleted/ folders at all.
    paths = [g for g in globs if path_exists(spark, g)]
    if not paths:
        raise FileNotFoundError(f"No export folders with NDJSON files under {root}")
    raw = (
        spark.read.option("recursiveFileLookup", "false").text(paths)
        .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("abs_path"))
        .filter(~F.col("abs_path").endswith(".tmp"))
    )
    rel = F.regexp_extract("abs_path", r"([0-9]+\.[^/]+/(?:[^/]+/)?[^/]+)$", 1)
    with_rel = raw.withColumn("file_path", rel)
    # Lines keep their order within a file: number them by position inside the file's task.
    numbered = with_rel.withColumn("_mid", F.monotonically_increasing_id())
    w = Window.partitionBy("file_path").orderBy("_mid")
    return numbered.select(
        F.regexp_extract("file_path", r"^([0-9]+)\.", 1).cast("int").alias("export_seq"),
        "file_path",
        F.row_number().over(w).cast("long").alias("line_no"),
        "line",
    )


DELETION_SCHEMA = "resourceType string, type string, entry array<struct<request:struct<method:string, url:string>>>"


def deletion_entries(lines: DataFrame) -> DataFrame:
    """``DELETE`` entries of deletion Bundle lines under ``deleted/`` folders.

    Adds ``url`` (the ``Type/id`` text), ``resource_type`` and ``id`` to the line's columns; a
    Bundle without ``type`` still counts. Repeats are kept.
    """
    bundles = lines.filter(in_subfolder("deleted")).withColumn("b", F.from_json("line", DELETION_SCHEMA))
    entries = bundles.filter(F.col("b.resourceType") == "Bundle").select(
        *[c for c in lines.columns if c != "line"], F.posexplode("b.entry").alias("entry_pos", "e")
    )
    url = F.col("e.request.url")
    return entries.filter(F.col("e.request.method") == "DELETE").select(
        *[c for c in lines.columns if c != "line"], "entry_pos",
        url.alias("url"),
        F.nullif(F.substring_index(url, "/", 1), F.lit("")).alias("resource_type"),
        F.nullif(F.regexp_extract(url, r"^[^/]+/(.+)$", 1), F.lit("")).alias("id"),
    )


def bundle_deletions(lines: DataFrame) -> DataFrame:
    """``DELETE`` entries of Bundle lines (``type`` may be absent), wherever they landed.

    Adds ``url``, ``resource_type`` and ``id`` split from ``Type/id``; keeps other columns.
    """
    keep = [c for c in lines.columns if c != "line"]
    b = lines.withColumn("b", F.from_json("line", DELETION_SCHEMA)).filter(F.col("b.resourceType") == "Bundle")
    entries = b.select(*keep, F.explode("b.entry").alias("e")).filter(F.col("e.request.method") == "DELETE")
    url = F.col("e.request.url")
    return entries.select(
        *keep, url.alias("url"),
        F.nullif(F.substring_index(url, "/", 1), F.lit("")).alias("resource_type"),
        F.nullif(F.regexp_extract(url, r"^[^/]+/(.+)$", 1), F.lit("")).alias("id"),
    )


OUTCOME_SCHEMA = (
    "resourceType string, "
    "issue array<struct<severity:string, code:string, diagnostics:string, details:struct<text:string>>>"
)


def is_json_object(line: Column) -> Column:
    """The text is one well-formed JSON object, of any length."""
    parsed = F.from_json(line, "resourceType string, unreadable string",
                         {"columnNameOfCorruptRecord": "unreadable", **ANY_LENGTH})
    return F.ltrim(line).startswith("{") & parsed["unreadable"].isNull()


def split_errors(lines: DataFrame) -> DataFrame:
    """Non-blank NDJSON lines as ``kind`` ``resource`` or ``error``.

    OperationOutcome lines are errors with ``severity`` and ``code`` of their first issue; a
    line that is not a JSON object becomes an error with severity ``error`` and code
    ``exception``. Every other object is a resource, and continues.
    """
    rows = lines.filter(is_ndjson() & (F.trim(F.col("line")) != ""))
    o = F.from_json("line", OUTCOME_SCHEMA, ANY_LENGTH)
    readable = is_json_object(F.col("line"))
    outcome = readable & (o["resourceType"] == "OperationOutcome")
    first = F.get(o["issue"], 0)
    return rows.select(
        "*",
        F.when(outcome | ~readable, F.lit("error")).otherwise(F.lit("resource")).alias("kind"),
        F.when(~readable, F.lit("error")).when(outcome, first["severity"]).alias("severity"),
        F.when(~readable, F.lit("exception")).when(outcome, first["code"]).alias("code"),
    )


def outcome_messages(lines: DataFrame) -> DataFrame:
    """Distinct ``(fatal, message)`` of OperationOutcome lines under ``error/`` folders.

    The message of an issue is the first non-empty of ``diagnostics``, ``details.text`` and
    ``code``; ``fatal`` is severity ``fatal`` or ``error``.
    """
    o = F.from_json("line", OUTCOME_SCHEMA)
    outcomes = lines.filter(in_subfolder("error")).select(o.alias("o")).filter(
        F.col("o.resourceType") == "OperationOutcome"
    )
    issues = outcomes.select(F.explode("o.issue").alias("i"))
    message = F.coalesce(
        F.nullif(F.col("i.diagnostics"), F.lit("")),
        F.nullif(F.col("i.details.text"), F.lit("")),
        F.nullif(F.col("i.code"), F.lit("")),
    )
    return (
        issues.select(F.coalesce(F.col("i.severity").isin("fatal", "error"), F.lit(False)).alias("fatal"),
                      message.alias("message"))
        .filter(F.col("message").isNotNull())
        .distinct()
    )


def file_summary(lines: DataFrame) -> DataFrame:
    """Rows and UTF-8 bytes (one newline per line) per landed file, and per export.

    Per-file rows have ``n_files`` 1; per-export rows have a null ``file_path``. One
    aggregation with map-side partial sums serves both levels.
    """
    sized = lines.select("export_seq", "file_path", (F.octet_length("line") + 1).alias("b"))
    rolled = sized.rollup("export_seq", "file_path").agg(
        F.countDistinct("file_path").alias("n_files"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("b").cast("long").alias("n_bytes"),
    )
    return rolled.filter(F.col("export_seq").isNotNull())


def summary_events(summary: DataFrame) -> DataFrame:
    """Bulk-style log events of a :func:`file_summary`: ``(export_seq, event)`` JSON texts."""
    per_file = F.col("file_path").isNotNull()
    body = F.when(
        per_file,
        F.to_json(F.struct(
            F.lit("download_complete").alias("eventId"),
            F.struct(F.col("file_path").alias("fileUrl"), F.col("n_rows").alias("resourceCount"),
                     F.col("n_bytes").alias("fileSize")).alias("eventDetail"),
        )),
    ).otherwise(
        F.to_json(F.struct(
            F.lit("export_complete").alias("eventId"),
            F.struct(F.col("n_files").alias("files"), F.col("n_rows").alias("resources"),
                     F.col("n_bytes").alias("bytes")).alias("eventDetail"),
        ))
    )
    return summary.select("export_seq", body.alias("event"))
