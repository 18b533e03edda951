"""Writers: compact NDJSON folders by type and origin, and deletion Bundles.

Files are written through Spark's commit protocol, so a failed or retried task never leaves a
half-written file, and partitioned output never writes a file for an empty partition. Each
record is written as its original JSON text, so unknown fields and number formats survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_ndjson(df: DataFrame, path: str, compress: bool = True, mode: str = "append",
                 by=("resource_type", "origin"), json_col: str = "body") -> None:
    """Write the JSON column as NDJSON under ``path/<col>=<value>/...`` per ``by`` columns.

    ``mode`` is ``append`` (add files) or ``overwrite`` (replace the folder's contents).
    Rows are gathered by folder first, so that small types share few files. Adaptive execution splits
    a type that holds a large share of all rows into tasks, and thus files, of about
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    cols = list(by)
    out = df.select(*cols, F.col(json_col).alias("value")).hint("rebalance", *(F.col(c) for c in cols))
    writer = out.write.mode(mode).partitionBy(*cols)
    if compress:
        writer = writer.option("compression", "gzip")
    writer.text(path)


def read_ndjson(spark, path: str) -> DataFrame:
    """Read a folder written by :func:`write_ndjson` back as ``value`` plus partition columns."""
    return spark.read.text(path)


def tombstone_bundle(url_col: str = "url"):
    """A ``transaction`` Bundle deleting one ``Type/id``, as compact JSON."""
    entry = F.struct(F.struct(F.lit("DELETE").alias("method"), F.col(url_col).alias("url")).alias("request"))
    return F.to_json(
        F.struct(
            F.lit("Bundle").alias("resourceType"),
            F.lit("transaction").alias("type"),
            F.array(entry).alias("entry"),
        )
    )


def write_tombstones(tombstones: DataFrame, path: str, mode: str = "append") -> DataFrame:
    """Write one deletion Bundle per ``(export_seq, url)`` under ``path/export_seq=N/``.

    Returns the rows written, with column ``bundle``. Nothing is written for an empty set.
    """
    rows = tombstones.select("export_seq", "url").distinct().withColumn("bundle", tombstone_bundle())
    rows.select("export_seq", F.col("bundle").alias("value")).write.mode(mode).partitionBy("export_seq").text(path)
    return rows


def write_log_events(events: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``(export_seq, event)`` JSON texts as NDJSON, one folder per export."""
    events.select("export_seq", F.col("event").alias("value")).write.mode(mode).partitionBy("export_seq").text(path)
