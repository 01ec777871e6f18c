"""Small hand-built tables for the tests, in the raw exports' declared schemas."""

from datetime import date, datetime

from tourlake.schemas import RAW_SCHEMAS


def raw(spark, name, rows):
    """A raw table from dicts; missing columns are NULL."""
    fields = [f.name for f in RAW_SCHEMAS[name].fields]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], RAW_SCHEMAS[name])


def d(text):
    return date.fromisoformat(text)


def ts(text):
    return datetime.fromisoformat(text)
