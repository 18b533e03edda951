"""Jobs that read, split, summarise and write landed files: NDJSON lines, error outcomes, bulk
manifests, search pages, resource folders and deletion Bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.plans.common import export_lines, records
from cohortflow.session import scratch_path
from cohortflow.sources import lines as L
from cohortflow.sources import pages as P
from cohortflow.sources import sinks
from cohortflow.sources import tables as T

# Instant stamped on bulk files whose manifest has an unparseable transaction time.
DEFAULT_NOW = "2024-07-01T00:00:00Z"


def read_resources(spark: SparkSession, root: str) -> DataFrame:
    """Landed NDJSON lines as typed resource rows; type from content, non-resources dropped."""
    return L.read_resources(export_lines(spark, root)).select(
        "export_seq", "file_path", "line_no", "resource_type", "id", "origin"
    )


def split_errors(spark: SparkSession, root: str) -> DataFrame:
    """Every non-blank NDJSON line as a ``resource`` or an ``error`` with severity and code."""
    return L.split_errors(export_lines(spark, root)).select(
        "file_path", "line_no", "kind", "severity", "code"
    )


def outcome_messages(spark: SparkSession, root: str) -> DataFrame:
    """Distinct fatal and informational messages of landed OperationOutcomes."""
    return L.outcome_messages(export_lines(spark, root))


def export_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows and bytes per landed file and per export; also writes them as bulk-style log events.

    The events (one ``export_complete`` per export and one ``download_complete`` per file) go
    to ``out`` as NDJSON, one folder per export (a fresh folder in the shared checkpoint area
    by default).
    """
    summary = L.file_summary(export_lines(spark, root))
    sinks.write_log_events(L.summary_events(summary), out or scratch_path(spark, "export-log"))
    return summary


def write_resources(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the current server records as gzipped NDJSON by type, replacing earlier output.

    Returns the lines and bytes written per type, counted from the same rows as the write.
    """
    recs = records(spark, root).select("resource_type", "body")
    target = out or scratch_path(spark, "resources")
    sinks.write_ndjson(recs, target, compress=True, mode="overwrite", by=("resource_type",))
    return recs.groupBy("resource_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.octet_length("body") + 1).cast("long").alias("n_bytes"),
    )


def write_tombstones(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One deletion transaction Bundle per record deleted in the archive, per export."""
    deleted = L.deletion_entries(export_lines(spark, root)).select("export_seq", "url").distinct()
    target = out or scratch_path(spark, "tombstones")
    return sinks.write_tombstones(deleted, target)


def bulk_manifest_ingest(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Landed lines of every file a bulk manifest lists, stamped with its transaction time."""
    files = P.manifest_files(T.read_table(spark, root, T.BULK_MANIFESTS), now)
    lines = export_lines(spark, root).filter(F.col("source_url").isNotNull())
    parsed = L.parse_lines(lines).filter(F.col("j.resourceType").isNotNull())
    joined = parsed.join(files.withColumnRenamed("url", "source_url"), "source_url")
    return joined.select(
        "manifest_url", "list_name", F.col("j.resourceType").alias("resource_type"),
        F.col("j.id").alias("id"), "transaction_time",
    )


def ingest_bulk_deletions(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Tombstones from the deletion Bundles that bulk manifests list, with the transaction time."""
    files = P.manifest_files(T.read_table(spark, root, T.BULK_MANIFESTS), now).filter(
        F.col("list_name") == "deleted"
    )
    lines = export_lines(spark, root).filter(F.col("source_url").isNotNull())
    listed = lines.join(
        files.select(F.col("url").alias("source_url"), "transaction_time"), "source_url"
    )
    entries = L.bundle_deletions(listed)
    return entries.select("export_seq", "resource_type", "id", "transaction_time")


def search_pages(spark: SparkSession, root: str) -> DataFrame:
    return T.read_table(spark, root, T.SEARCH_PAGES)


def unbundle_search_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per resource contained in a landed search page."""
    return P.unbundle(search_pages(spark, root))


def follow_search_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each landed search walked from its first page, with broken chains reported."""
    pages = search_pages(spark, root)
    return P.follow_pages(pages, P.first_pages(pages))


def crawl_page_resources(spark: SparkSession, root: str) -> DataFrame:
    """Distinct resources on the pages each search walk visits, with how many walks reach them."""
    pages = search_pages(spark, root)
    walked = P.follow_pages(pages, P.first_pages(pages)).filter(F.col("status") == P.OK)
    entries = P.unbundle(pages.join(walked.select("page_url").distinct(), "page_url", "left_semi"))
    return (
        walked.select("start_url", "page_url").distinct()
        .join(entries, "page_url")
        .groupBy("resource_type", "id")
        .agg(F.countDistinct("start_url").alias("n_chains"))
    )
