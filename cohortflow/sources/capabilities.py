"""The source's CapabilityStatement as tables of declared types and search parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

STATEMENT_SCHEMA = (
    "rest array<struct<mode:string, resource:array<struct<type:string, "
    "searchParam:array<struct<name:string>>>>>>"
)


def capability_table(statements: DataFrame) -> DataFrame:
    """``(resource_type, search_param, since_mode_auto)`` from ``server`` rest entries.

    A type without parameters gives one row with a null ``search_param``. ``since_mode_auto``
    is ``updated`` when Patient declares ``_lastUpdated``, else ``created``.
    """
    rest = statements.select(F.explode(F.from_json("statement", STATEMENT_SCHEMA)["rest"]).alias("r"))
    res = rest.filter(F.col("r.mode") == "server").select(F.explode("r.resource").alias("x"))
    params = res.select(
        F.col("x.type").alias("resource_type"),
        F.explode_outer(F.transform(F.col("x.searchParam"), lambda p: p["name"])).alias("search_param"),
    ).distinct()
    patient_updated = F.max(
        (F.col("resource_type") == "Patient") & (F.col("search_param") == "_lastUpdated")
    ).over(Window.partitionBy())  # the statement is one small document: a few hundred rows
    return params.withColumn(
        "since_mode_auto",
        F.when(F.coalesce(patient_updated, F.lit(False)), F.lit("updated")).otherwise(F.lit("created")),
    )


def declared_types(statements: DataFrame) -> DataFrame:
    """Distinct ``resource_type`` the source declares."""
    rest = statements.select(F.explode(F.from_json("statement", STATEMENT_SCHEMA)["rest"]).alias("r"))
    return (
        rest.filter(F.col("r.mode") == "server")
        .select(F.explode("r.resource.type").alias("resource_type"))
        .distinct()
    )
