"""Shared loading steps for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.sources import lines as L
from cohortflow.sources import tables as T

# Identifier system of the source's medical record numbers.
RECORD_NUMBER_SYSTEM = "urn:oid:1.2.840.99999.7.1"


def records(spark: SparkSession, root: str) -> DataFrame:
    """Current server records ``(ref, resource_type, body)``."""
    return T.read_table(spark, root, T.SERVER_RECORDS)


def export_lines(spark: SparkSession, root: str) -> DataFrame:
    return T.read_table(spark, root, T.EXPORT_LINES)


def resource_lines(spark: SparkSession, root: str, extra: str | None = None) -> DataFrame:
    """Resource lines of every export's data files."""
    return L.resource_lines(export_lines(spark, root), extra)


def failures(spark: SparkSession, root: str) -> DataFrame:
    """``(reference, retryable)``, one row per failed reference (retryable if any attempt was)."""
    return (
        T.read_table(spark, root, T.FETCH_FAILURES)
        .groupBy("reference")
        .agg(F.max("retryable").alias("retryable"))
    )
