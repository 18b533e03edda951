"""The pooled dataset as files: everything that the active exports hold, in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.operators import history as H
from cohortflow.operators.rules import producer_pairs
from cohortflow.plans.common import export_lines
from cohortflow.plans.history import ledger
from cohortflow.session import checkpointed
from cohortflow.sources import lines as L
from cohortflow.sources.named_files import write_named_files
from cohortflow.sources.published import new_folder, publish


def pooled_files(lines: DataFrame, ledger_rows: DataFrame) -> DataFrame:
    """``pooled_name, export_seq, file_path`` for each file of ``lines`` that belongs to the pool.

    A file has the type of its first resource line, and belongs to the pool as long as that line does.
    Files are numbered by type, in the order of their exports and paths.
    """
    first = L.resource_lines(lines).groupBy("export_seq", "file_path").agg(
        F.min(F.struct("line_no", "resource_type", "origin")).alias("first")).select("export_seq", "file_path", "first.*")
    producers = lines.sparkSession.createDataFrame(producer_pairs(), "producer string, produced string")
    kept = H.active_resources(first, H.active_exports(ledger_rows), producers)
    # One row for each file, not for each record.
    number = F.row_number().over(Window.partitionBy("resource_type").orderBy("export_seq", "file_path")).cast("string")
    padded = F.lpad(number, F.greatest(F.lit(3), F.length(number)), F.lit("0"))
    ending = F.when(F.col("file_path").endswith(".gz"), ".ndjson.gz").otherwise(".ndjson")
    return kept.select(F.concat("resource_type", F.lit("."), padded, ending).alias("pooled_name"), "export_seq", "file_path")


def publish_pooled_folder(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the files of all active exports together, numbered by type as in
    ``Patient.001.ndjson.gz``, for tools that read a plain folder.

    Each run writes a folder of its own under ``out`` (in the shared checkpoint area by default), so
    no file of an earlier run is among them, and then appends its name to the list ``out/published``;
    readers take the latest. Lines stay as they are, in order. Returns each file's ``pooled_name`` and
    ``file_path`` and the resource lines found when the folder is read back.
    """
    lines = export_lines(spark, root)
    files = checkpointed(pooled_files(lines, ledger(spark, root)))
    folder = new_folder(spark, "pool", out)
    write_named_files(lines.join(files, ["export_seq", "file_path"]).withColumnRenamed("pooled_name", "name"), folder)
    if out is not None:
        publish(spark, out, folder)
    read = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_name").alias("pooled_name"), F.col("value").alias("line"))
    found = L.parse_lines(read).filter("j.resourceType is not null and j.id is not null").groupBy("pooled_name").agg(
        F.count("*").alias("n_resources"))
    return files.join(found, "pooled_name", "left").select(
        "pooled_name", "file_path", F.coalesce("n_resources", F.lit(0)).alias("n_resources"))
