"""Loading the landed tables of one source from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed tables, by name.
SERVER_RECORDS = "server_records"
EXPORT_LINES = "export_lines"
EXPORT_CONTEXTS = "export_contexts"
EXPORT_NEW_PATIENTS = "export_new_patients"
BLOB_STORE = "blob_store"
ROSTER_LINES = "roster_lines"
FETCH_FAILURES = "fetch_failures"
SERVER_CAPABILITIES = "server_capabilities"
BULK_MANIFESTS = "bulk_manifests"
SEARCH_PAGES = "search_pages"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table: ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"
