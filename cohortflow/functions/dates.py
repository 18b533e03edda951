"""FHIR date and dateTime texts as comparable UTC instants.

A FHIR date may name a year, a month, a day or an instant, with or without a zone, and may
carry a leap second (``:60``). Two instants are derived from such a text:

* ``lo``: the earliest reading. Year and month are padded to the first day, a date alone is
  midnight, ``:60`` reads as ``:59`` and a value without a zone is read at UTC+14, the earliest
  zone on Earth, so a watermark built from it never skips a record. Bad text gives null.
* ``hi``: for a date-only text, the last microsecond of the stated year, month or day in UTC;
  for a text with a time, the same as ``lo``. A ``gt`` comparison against ``hi`` keeps a record
  dated on the cutoff's own day.

Both are pure column expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"^\d{4}$"
_MONTH = r"^\d{4}-\d{2}$"
_DAY = r"^\d{4}-\d{2}-\d{2}$"
_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
_ZONE = r"(Z|[+-]\d{2}:\d{2})$"
_HOUR_ZONE = r"[+-]\d{2}$"

# Zone assumed for a date or time without one: the earliest on Earth.
EARLIEST_ZONE = "+14:00"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fhir_lo(text: Column | str) -> Column:
    """Earliest instant a FHIR date or dateTime text can mean (see module doc)."""
    t = F.regexp_replace(_as_col(text), ":60", ":59")
    iso = (
        F.when(t.rlike(_YEAR), F.concat(t, F.lit("-01-01T00:00:00" + EARLIEST_ZONE)))
        .when(t.rlike(_MONTH), F.concat(t, F.lit("-01T00:00:00" + EARLIEST_ZONE)))
        .when(t.rlike(_DAY), F.concat(t, F.lit("T00:00:00" + EARLIEST_ZONE)))
        .when(t.rlike(_TIME + "$"), F.concat(t, F.lit(EARLIEST_ZONE)))
        .when(t.rlike(_TIME + _ZONE), t)
        .when(t.rlike(_TIME + _HOUR_ZONE), F.concat(t, F.lit(":00")))
    )
    return iso.try_cast("timestamp")


def _utc_midnight(day: Column) -> Column:
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T00:00:00Z")).try_cast("timestamp")


def fhir_hi(text: Column | str) -> Column:
    """Latest instant a FHIR date text can mean, in UTC; ``lo`` for texts with a time."""
    t = _as_col(text)
    first_day = (
        F.when(t.rlike(_YEAR), F.concat(t, F.lit("-01-01")))
        .when(t.rlike(_MONTH), F.concat(t, F.lit("-01")))
        .when(t.rlike(_DAY), t)
    ).try_cast("date")
    next_start = (
        F.when(t.rlike(_YEAR), F.add_months(first_day, 12))
        .when(t.rlike(_MONTH), F.add_months(first_day, 1))
        .otherwise(F.date_add(first_day, 1))
    )
    end_of_period = F.timestamp_add("MICROSECOND", F.lit(-1), _utc_midnight(next_start))
    return F.when(first_day.isNotNull(), end_of_period).otherwise(fhir_lo(t))


def utc_text(ts: Column | str) -> Column:
    """Render an instant as ``YYYY-MM-DDTHH:MM:SSZ`` whatever the session time zone."""
    return F.date_format(
        F.to_utc_timestamp(_as_col(ts), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"
    )


def utc_instant(text: str) -> Column:
    """A literal instant from ISO text with an explicit zone."""
    return F.lit(text).try_cast("timestamp")
