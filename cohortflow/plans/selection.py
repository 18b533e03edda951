"""Jobs that select records: type selection, search filters, since cutoffs, dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators import filters as flt
from cohortflow.plans.common import records
from cohortflow.sources import capabilities as caps
from cohortflow.sources import records as rec
from cohortflow.sources import tables as T

# Filters of the standing filtered extract: lab and vital Observations or amended ones,
# problem-list Conditions without a clinical status, and active orders.
STANDING_FILTERS = {
    "Observation": [{"category": ["laboratory", "vital-signs"]}, {"status": ["amended"]}],
    "Condition": [{"category": ["problem-list-item"], "clinical-status:missing": ["true"]}],
    "MedicationRequest": [{"status": ["active"], "intent": ["order"]}],
}


def select_types(spark: SparkSession, root: str, types="all") -> DataFrame:
    declared = caps.declared_types(T.read_table(spark, root, T.SERVER_CAPABILITIES))
    return flt.select_types(records(spark, root), types, declared).select("ref", "resource_type")


def apply_type_filters(spark: SparkSession, root: str, filters=None) -> DataFrame:
    return flt.apply_type_filters(records(spark, root), filters or STANDING_FILTERS).select(
        "ref", "resource_type"
    )


def default_observations(spark: SparkSession, root: str) -> DataFrame:
    return flt.default_observations(records(spark, root)).select("ref", "resource_type")


def updated_since(spark: SparkSession, root: str, since: str = "2022-09-05T12:00:00Z") -> DataFrame:
    return flt.updated_since(records(spark, root), since).select("ref", "resource_type", "updated_at")


def created_since(spark: SparkSession, root: str, since: str = "2022-09-05T12:00:00Z") -> DataFrame:
    return flt.created_since(records(spark, root), since).select("ref", "resource_type", "is_full")


def since_per_type(spark: SparkSession, root: str, cutoffs=None) -> DataFrame:
    cutoffs = cutoffs if cutoffs is not None else {
        "Observation": "2024-02-12T09:10:00Z",
        "Encounter": "2023-04-03T04:30:00Z",
        "Condition": None,
    }
    return flt.since_per_type(records(spark, root), cutoffs, "updated").select("ref", "resource_type")


def normalize_dates(spark: SparkSession, root: str) -> DataFrame:
    parsed = rec.parse_body(records(spark, root), rec.META_FIELDS + ", " + rec.CREATION_FIELD_DDL)
    return rec.with_dates(parsed).select("ref", "updated_lo", "created_lo", "created_hi")


def capability_table(spark: SparkSession, root: str) -> DataFrame:
    """Declared types and search parameters of the source, with the automatic since mode."""
    return caps.capability_table(T.read_table(spark, root, T.SERVER_CAPABILITIES))
