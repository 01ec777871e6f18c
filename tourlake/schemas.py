"""Declared schemas of the raw exports.

The booking system's exports carry no schema of their own that can be
trusted, so every read applies these declarations and
``sources.raw.schema_conformance`` checks the files against them before a
load runs. Every column is nullable in the files.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
    "double": T.DoubleType(),
}


def _struct(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


RAW_SCHEMAS: dict[str, T.StructType] = {
    "reservation": _struct(
        "id bigint, status string, tripid bigint, creatoruserid bigint, customerpersonid bigint,"
        " mainreservationid bigint, departuredate date, createtime timestamp_ntz,"
        " confirmationtime timestamp_ntz, modifytime timestamp_ntz,"
        " firstundecidedreservationview string, firstundecidedstepindex int, extractedat timestamp_ntz"
    ),
    "passenger": _struct(
        "id bigint, reservationid bigint, personid bigint, createtime timestamp_ntz,"
        " modifytime timestamp_ntz, origincityid bigint, returncityid bigint, owncar boolean,"
        " agemonths int, extractedat timestamp_ntz"
    ),
    "person": _struct(
        "id bigint, createtime timestamp_ntz, modifytime timestamp_ntz,"
        " customeraccountcreated timestamp_ntz, dateofbirth timestamp_ntz, extraprops string,"
        " bonus double, extractedat timestamp_ntz"
    ),
    "trip": _struct(
        "id bigint, name string, primarydestinationid bigint, primarytype string, tripduration int,"
        " allowowncar boolean, requireowncar boolean, isarchived boolean"
    ),
    "tripphase": _struct(
        "id bigint, tripid bigint, index int, type string, domesticbustophase boolean,"
        " domesticbusfromphase boolean, skipwhenowncar boolean"
    ),
    "travelstep": _struct(
        "id bigint, name string, type string, parentid bigint, isarchived boolean, sellhotelfromgds boolean"
    ),
    "tripdestination": _struct("tripid bigint, travelstepid bigint"),
    "triptype": _struct("tripid bigint, type string"),
    "reconfigured_trips": _struct("tripid bigint, stable_since date"),
}

# Keys of the JSON object stored in person.extraprops that the person model reads.
PERSON_PROPERTY_KEYS = ("postNumber", "city", "clubOne", "gender")

# Columns added to every stored model row.
AUDIT_COLUMNS = ("loaded_at", "run_id")


def type_name(data_type: T.DataType) -> str:
    """Lower-case simple name of a Spark type (bigint, int, timestamp_ntz, ...)."""
    return data_type.simpleString()
