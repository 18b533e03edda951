"""FHIR date texts as instants, and export watermarks."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cohortflow.functions.dates import fhir_hi, fhir_lo
from cohortflow.operators.history import transaction_times
from tests.conftest import lines_df


def utc(*args):
    return dt.datetime(*args)


# A text without a zone may be as early as in UTC+14.
LO_CASES = [
    ("2017", utc(2016, 12, 31, 10)),
    ("2016-03", utc(2016, 2, 29, 10)),
    ("2018-07-19", utc(2018, 7, 18, 10)),
    ("2018-07-19T08:15:30", utc(2018, 7, 18, 18, 15, 30)),
    ("2018-07-19T08:15:30Z", utc(2018, 7, 19, 8, 15, 30)),
    ("2018-07-19T08:15:30.250+05:30", utc(2018, 7, 19, 2, 45, 30, 250000)),
    ("2018-12-31T23:59:60Z", utc(2018, 12, 31, 23, 59, 59)),
    ("2018-12-31T20:59:60-03", utc(2018, 12, 31, 23, 59, 59)),
    ("2018-02-30", None), ("19/07/2018", None), ("", None), (None, None),
]

HI_CASES = [
    ("2020", utc(2020, 12, 31, 23, 59, 59, 999999)),
    ("2020-02", utc(2020, 2, 29, 23, 59, 59, 999999)),
    ("2020-01-01", utc(2020, 1, 1, 23, 59, 59, 999999)),
    ("2020-01-01T10:00:00Z", utc(2020, 1, 1, 10, 0)),
    ("nonsense", None),
]


@pytest.mark.parametrize("text,want", LO_CASES)
def test_lo(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(fhir_lo(F.col("t")).alias("x")).first()["x"]
    assert got == want


@pytest.mark.parametrize("text,want", HI_CASES)
def test_hi(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(fhir_hi(F.col("t")).alias("x")).first()["x"]
    assert got == want


def watermarks(spark, conditions, start, now):
    """The watermarks of made-up Conditions, given as ``(last updated, recorded)``, and of no Devices."""
    rows = []
    for i, (updated, recorded) in enumerate(conditions):
        record = {"resourceType": "Condition", "id": str(i), "meta": {"lastUpdated": updated}, "recordedDate": recorded}
        rows.append((1, "001.x/Condition.000.ndjson", i, json.dumps(record)))
    lines = lines_df(spark, rows).withColumn("resource_type", F.lit("Condition"))
    return {r["resource_type"]: r["watermark"] for r in transaction_times(lines, ["Condition", "Device"], start, now).collect()}


START = utc(2023, 5, 2, 12)


@pytest.mark.parametrize("conditions,want", [
    # The latest date of any record counts, whichever field holds it.
    ([("2022-11-05T07:00:00Z", None), (None, "2023-01-20T09:30:00+01:00")], utc(2023, 1, 20, 8, 30)),
    # Dates after now can't be right, and texts that aren't dates say nothing.
    ([("2031-01-01T00:00:00Z", "2022-08"), ("soon", None)], utc(2022, 7, 31, 10)),
    # A record changed while the export ran: the next one must fetch it again.
    ([("2023-05-02T15:00:00Z", None)], START),
    # Nothing to go by.
    ([("soon", "2031")], START),
    ([(None, None)], START),
])
def test_watermark(spark, conditions, want):
    out = watermarks(spark, conditions, "2023-05-02T12:00:00Z", "2023-05-02T18:00:00Z")
    assert out == {"Condition": want, "Device": START, "*": min(want, START)}
