"""Scalar column expressions: references, numbers, times and ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as printed in exports: optional sign, digits with an
# optional fraction, optional exponent. Words such as NaN are not numbers.
_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(text: str | Column) -> Column:
    """``text`` trimmed and read as a double; null unless it is a plain number."""
    t = F.trim(col_(text))
    return F.when(t.rlike(_NUMBER_PATTERN), t.try_cast("double"))


def strip_reference(ref: str | Column, types: str = "[A-Za-z]+") -> Column:
    """Drop a leading ``urn:uuid:`` or ``<Type>/`` from a FHIR reference."""
    return F.regexp_replace(col_(ref), rf"^(urn:uuid:|(?:{types})/)", "")


def urn_reference(kind: str, resource_id: Column) -> Column:
    """A FHIR reference by id alone, whatever the ``kind`` of its target."""
    return F.struct(F.concat(F.lit("urn:uuid:"), resource_id).alias("reference"))


def typed_reference(kind: str, resource_id: Column) -> Column:
    """A FHIR reference as ``<kind>/<id>``; null, and so left out of JSON,
    without an id."""
    return F.when(resource_id.isNotNull(), F.struct(F.concat(F.lit(f"{kind}/"), resource_id).alias("reference")))


def utc_timestamp(text: str | Column) -> Column:
    """ISO-8601 text as a UTC timestamp; null when it does not parse. A time of
    day alone is no timestamp, though a cast would take it for today's."""
    return F.when(col_(text).rlike(r"^\s*\d{4}"), col_(text).try_cast("timestamp"))


def midnight_utc(d: str | Column) -> Column:
    """A date as the timestamp of its midnight in UTC (the session zone)."""
    return col_(d).cast("timestamp")


def completed_years(birth: str | Column, at: str | Column) -> Column:
    """Completed calendar years from date ``birth`` to the UTC date of ``at``."""
    b = col_(birth).cast("date")
    a = col_(at).cast("date")
    before_birthday = (F.month(a) < F.month(b)) | (
        (F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return (F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def norm_lower(c: str | Column) -> Column:
    """Lower-cased and trimmed, the comparison form of classes and states."""
    return F.lower(F.trim(col_(c)))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in hours as a double (microsecond precision)."""
    return (F.unix_micros(col_(end)) - F.unix_micros(col_(start))) / F.lit(3.6e9)


def days_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in days as a double (microsecond precision)."""
    return (F.unix_micros(col_(end)) - F.unix_micros(col_(start))) / F.lit(8.64e10)
