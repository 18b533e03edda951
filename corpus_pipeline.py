"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` names each stage and its function ``(spark, docs, root) -> DataFrame``. Each works on
all that the stage before it kept, and all but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.llm import common, decontaminate, packing, personal_data, quality, simhash
from cohortflow.session import checkpointed


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate.remove_contaminated(docs, common.table(spark, root, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their personal data replaced by its kind."""
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    return packing.packed_pieces(packing.pack(docs, packing.ranks_file()))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table, each stored before the next one reads it."""
    docs = common.table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
