"""Column functions. Each returns a ``Column`` built from Spark built-ins, so it
stays inside whole-stage code generation and never leaves the JVM."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _session_tz() -> str:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark is not None else "UTC"


_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Universal", "Zulu"}


def _session_is_utc() -> bool:
    """In a UTC session zone-less values cast to instants unchanged, which
    lets the time functions use plain casts and ``from_utc_timestamp``;
    ``convert_timezone`` is several times slower per row and only used
    under other session zones."""
    return _session_tz() in _UTC_NAMES


def normalize_case(c) -> Column:
    """Trim U+0020 spaces, upper-case the first character and lower-case the rest.

    Unlike ``initcap`` only the first character of the whole text is raised;
    tabs and other white space are kept.
    """
    t = F.trim(_col(c))
    return F.concat(F.upper(F.substr(t, F.lit(1), F.lit(1))), F.lower(F.substr(t, F.lit(2))))


def mask_prefix(c, n: int) -> Column:
    """Keep the first ``n`` characters, e.g. the region part of a postcode."""
    return F.substr(_col(c), F.lit(1), F.lit(n))


def has_text(c) -> Column:
    """True when the text is neither NULL nor empty; never NULL."""
    return F.coalesce(_col(c), F.lit("")) != F.lit("")


def fallback_label(primary, prefix: str, *fallbacks) -> Column:
    """``primary`` if set, else ``prefix`` followed by the first non-NULL fallback.

    NULL when every input is NULL.
    """
    return F.coalesce(_col(primary), F.concat(F.lit(prefix), F.coalesce(*[_col(f) for f in fallbacks])))


def json_fields(c, keys) -> Column:
    """Parse a JSON object once into a struct of text fields.

    Keys match case-sensitively. A value that is a number, boolean or nested
    object comes back as its JSON text; a missing key, a JSON null or text
    that is not a valid object gives NULL.
    """
    # The parser stops at the object's end and takes what follows for valid. Within another object
    # and within an array such text is an error in one of the two, as only a comma may follow in both.
    schema = T.StructType([T.StructField("object", T.StructType([T.StructField(k, T.StringType()) for k in keys])), T.StructField("whole", T.BooleanType())])
    inside = F.concat(F.lit('{"object":'), _col(c), F.lit(',"whole":true}'))
    parsed = F.from_json(inside, schema, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    alone = F.json_array_length(F.concat(F.lit("["), _col(c), F.lit("]"))) == 1
    return F.when(parsed["whole"] & alone, parsed["object"])


def utc_wall_clock(c) -> Column:
    """A zone-less UTC clock reading of an instant (inverse of ``utc_instant``)."""
    if _session_is_utc():
        return _col(c).cast(T.TimestampNTZType())
    return F.convert_timezone(F.lit(_session_tz()), F.lit("UTC"), _col(c).cast(T.TimestampNTZType()))


def utc_instant(c) -> Column:
    """Read a zone-less timestamp as a UTC clock reading and return the instant."""
    if _session_is_utc():
        return _col(c).cast(T.TimestampType())
    return F.convert_timezone(F.lit("UTC"), F.lit(_session_tz()), _col(c)).cast(T.TimestampType())


def local_date(c, tz: str) -> Column:
    """Calendar date in zone ``tz`` of a zone-less UTC timestamp."""
    if _session_is_utc():
        return F.to_date(F.from_utc_timestamp(_col(c).cast(T.TimestampType()), tz))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(c)).cast(T.DateType())


def month_floor(c) -> Column:
    """First day of the month, as a date."""
    return F.trunc(_col(c).cast(T.DateType()), "month")


def local_month(c, tz: str) -> Column:
    """First day of the month in zone ``tz`` of a zone-less UTC timestamp."""
    return F.trunc(local_date(c, tz), "month")


def date_parts(prefix: str, c) -> list[Column]:
    """``<prefix>date``, ``<prefix>year`` and ``<prefix>month`` of a date column."""
    d = _col(c)
    return [d.alias(f"{prefix}date"), F.year(d).alias(f"{prefix}year"), F.month(d).alias(f"{prefix}month")]


def age_years(at_month, born_month, rounding: str = "half_even") -> Column:
    """Whole years between two month starts.

    The whole months between them are divided by 12 and rounded half to even
    (17 years 6 months is 18, 18 years 6 months is 18), or floored.
    """
    at, born = _col(at_month), _col(born_month)
    months = (F.year(at) * 12 + F.month(at)) - (F.year(born) * 12 + F.month(born))
    if rounding == "half_even":
        return F.bround(months.cast("decimal(12,0)") / F.lit(12), 0).cast(T.IntegerType())
    if rounding == "floor":
        return F.floor(months.cast("decimal(12,0)") / F.lit(12)).cast(T.IntegerType())
    raise ValueError(f"unknown age rounding {rounding!r}")


def months_to_years(c) -> Column:
    """Completed years of an age in months (floor), NULL when it is NULL."""
    return F.floor(_col(c) / F.lit(12)).cast(T.IntegerType())


def weighted_sort_key(index, weight: int, offset: int = 0) -> Column:
    """``(index + 1) * weight + offset`` as a bigint."""
    return (_col(index).cast(T.LongType()) + F.lit(1)) * F.lit(weight) + F.lit(offset)


def ratio_pct(numerator, denominator) -> Column:
    """``numerator / denominator * 100`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast(T.DoubleType()), _col(denominator)) * F.lit(100.0)


def ntz_literal(value: datetime | date) -> Column:
    """An exact zone-less timestamp literal, foldable so filters on it reach the Parquet scan."""
    if isinstance(value, datetime):
        text = value.isoformat(sep=" ")
    else:
        text = datetime(value.year, value.month, value.day).isoformat(sep=" ")
    return F.to_timestamp_ntz(F.lit(text))
