"""Shared pieces of the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The most common words of each language.
STOP_WORDS = {
    "en": "the of and to in a is that for it was on with as be by at this are from or an not which have",
    "de": "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es werden aus",
    "fr": "le la les et des en un une du que est pour qui dans par sur au pas plus avec ce il sont",
    "es": "el los las y de se del con por una su para es al lo como más pero sus o",
}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def map_arrow(df: DataFrame, function, schema: str) -> DataFrame:
    """``df.mapInArrow(function, schema)`` with this package importable in the workers."""
    _show_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def group_arrow(grouped, function, schema: str) -> DataFrame:
    """``grouped.applyInArrow(function, schema)`` with this package importable in the workers."""
    _show_package(grouped.session)
    return grouped.applyInArrow(function, schema)


def _show_package(spark: SparkSession) -> None:
    # Workers that share the driver's disk find the package where the driver did; on a cluster
    # it is installed or shipped with --py-files, and this entry is ignored.
    home = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if home not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(p for p in (home, known) if p)


def text_slices(batch, column: str, size: int = 4 << 20):
    """``(rows, texts)`` for runs of rows holding about ``size`` bytes of text each, so that
    the memory an operator needs follows the longest text, not the batch.

    ``rows`` is the slice of the Arrow batch and ``texts`` its texts as UTF-8 bytes, null as
    empty.
    """
    values = batch.column(column)
    start, held, texts = 0, 0, []
    for i in range(len(values)):
        value = values[i].as_buffer()
        texts.append(value.to_pybytes() if value is not None else b"")
        held += len(texts[-1])
        if held >= size:
            yield batch.slice(start, len(texts)), texts
            start, held, texts = i + 1, 0, []
    if texts:
        yield batch.slice(start, len(texts)), texts


def sha256_of_list(values: Column) -> Column:
    """Lowercase hex SHA-256 of an array of strings joined by commas."""
    return F.sha2(F.array_join(values, ","), 256)


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def running_sums(values: Column) -> Column:
    """Inclusive prefix sums of an array of numbers, in as many passes as its size has bits."""
    steps = F.transform(F.sequence(F.lit(0), F.length(F.bin(F.size(values)))), lambda s: F.pow(F.lit(2), s).cast("int"))
    return F.aggregate(steps, values, lambda sums, step: F.transform(
        sums, lambda v, i: v + F.when(i >= step, F.get(sums, i - step)).otherwise(0)))
