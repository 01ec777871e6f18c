"""Staging models: cleaned copies of the raw exports.

Reservations, passengers and persons arrive as repeated versions of each
record; their models keep the latest version per key and are loaded
incrementally (see ``tourlake.plans.loads``). The five catalogue tables are
small and rebuilt in full on every run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourlake.functions import (
    has_text,
    json_fields,
    local_date,
    local_month,
    mask_prefix,
    month_floor,
    months_to_years,
    normalize_case,
    ntz_literal,
    utc_instant,
)
from tourlake.operators.relational import latest_per_key
from tourlake.schemas import PERSON_PROPERTY_KEYS
from tourlake.settings import DEFAULT, Settings

# Helper columns carried by version rows to choose the latest version.
CHANGED = "_changed"
EXTRACTED = "_extracted"


def reservation_versions(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Bookings that are real, dated and not add-ons, one row per exported version.

    Times become instants (raw values are UTC clock readings) and get their
    calendar date in the home zone; ``fromwebshop`` marks bookings made
    without a sales agent.
    """
    kept = raw.where(
        F.col("departuredate").isNotNull() & F.col("tripid").isNotNull() & F.col("mainreservationid").isNull()
    )
    return kept.select(
        F.col("id").alias("reservationid"),
        "status",
        "tripid",
        F.col("creatoruserid").isNull().alias("fromwebshop"),
        "customerpersonid",
        "departuredate",
        utc_instant("createtime").alias("createtime"),
        local_date("createtime", s.home_tz).alias("createdate"),
        utc_instant("confirmationtime").alias("confirmationtime"),
        local_date("confirmationtime", s.home_tz).alias("confirmationdate"),
        utc_instant("modifytime").alias("modifytime"),
        local_date("modifytime", s.home_tz).alias("modifydate"),
        "firstundecidedreservationview",
        "firstundecidedstepindex",
        F.col("modifytime").alias(CHANGED),
        F.col("extractedat").alias(EXTRACTED),
    )


def passenger_versions(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Passengers with their local creation month and child age in whole years.

    ``modifytime`` becomes the change time, ``coalesce(modifytime,
    createtime)``, unconverted. Out-of-range ages pass through; the checks
    report them.
    """
    changed = F.coalesce(F.col("modifytime"), F.col("createtime"))
    return raw.select(
        F.col("id").alias("passengerid"),
        "reservationid",
        "personid",
        local_month("createtime", s.home_tz).alias("createyearmonth"),
        changed.alias("modifytime"),
        "origincityid",
        "returncityid",
        F.col("owncar").alias("hasowncar"),
        months_to_years("agemonths").alias("childageyears"),
        changed.alias(CHANGED),
        F.col("extractedat").alias(EXTRACTED),
    )


def person_versions(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Persons with personal data minimised.

    Months replace dates, the postcode keeps its first two characters, the
    city is normalised and the loyalty fields become flags. The JSON
    properties are parsed once; the raw JSON and exact birth date are not
    carried past this projection.
    """
    props = json_fields("extraprops", PERSON_PROPERTY_KEYS)
    changed = F.coalesce(F.col("modifytime"), F.col("createtime"))
    account_month = local_month("customeraccountcreated", s.home_tz)
    born = F.col("dateofbirth")
    parsed = raw.select("*", props.alias("_props"))
    return parsed.select(
        F.col("id").alias("personid"),
        changed.alias("modifytime"),
        local_month("createtime", s.home_tz).alias("createyearmonth"),
        account_month.alias("customeraccountcreateyearmonth"),
        F.when(born >= ntz_literal(s.oldest_birth), month_floor(born)).alias("birthyearmonth"),
        F.col("_props.gender").alias("gender"),
        mask_prefix(F.col("_props.postNumber"), 2).alias("postnumber2"),
        normalize_case(F.col("_props.city")).alias("city"),
        account_month.isNotNull().alias("hascustomeraccount"),
        (F.col("bonus") > F.lit(0)).alias("customeraccounthasbonus"),
        has_text(F.col("_props.clubOne")).alias("hasclubone"),
        changed.alias(CHANGED),
        F.col("extractedat").alias(EXTRACTED),
    )


@dataclass(frozen=True)
class VersionedModel:
    """A staging model over a versioned export, loaded incrementally by key."""

    name: str
    source: str
    key: str
    versions: Callable[[DataFrame, Settings], DataFrame]
    # Raw columns that make up the change time, for the incremental extract.
    change_column: str
    change_fallback: str | None
    # Target column holding the loaded change time, for the high-water mark.
    mark_column: str = "modifytime"

    def latest(self, raw: DataFrame, s: Settings = DEFAULT, columns: Sequence[str] | None = None) -> DataFrame:
        """One row per key: the version with the latest change time, ties to the later extraction.

        ``columns`` names the columns wanted besides the key. The others are
        then neither read nor shuffled; the winning version is the same, as
        exported rows with equal times are copies.
        """
        rows = self.versions(raw, s)
        if columns is not None:
            rows = rows.select(self.key, *columns, CHANGED, EXTRACTED)
        order: list[Column] = [F.col(CHANGED), F.col(EXTRACTED)]
        return latest_per_key(rows, [self.key], order).drop(CHANGED, EXTRACTED)


STG_RESERVATION = VersionedModel("stg_reservation", "reservation", "reservationid", reservation_versions, "modifytime", None)
STG_PASSENGER = VersionedModel("stg_passenger", "passenger", "passengerid", passenger_versions, "modifytime", "createtime")
STG_PERSON = VersionedModel("stg_person", "person", "personid", person_versions, "modifytime", "createtime")

VERSIONED_MODELS = {m.name: m for m in (STG_RESERVATION, STG_PASSENGER, STG_PERSON)}


def stg_reservation(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    return STG_RESERVATION.latest(raw, s)


def stg_passenger(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    return STG_PASSENGER.latest(raw, s)


def stg_person(raw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    return STG_PERSON.latest(raw, s)


def stg_trip(raw: DataFrame) -> DataFrame:
    """The trip catalogue, every row kept."""
    return raw.select(
        F.col("id").alias("tripid"),
        "name",
        "primarydestinationid",
        "primarytype",
        "tripduration",
        "allowowncar",
        "requireowncar",
        "isarchived",
    )


def stg_tripphase(raw: DataFrame) -> DataFrame:
    """Itinerary legs of each trip, repeated indexes kept."""
    return raw.select(
        F.col("id").alias("tripphaseid"),
        "tripid",
        F.col("index").alias("tripphaseindex"),
        F.col("type").alias("tripphasetype"),
        "domesticbustophase",
        "domesticbusfromphase",
        "skipwhenowncar",
    )


def stg_travelstep(raw: DataFrame) -> DataFrame:
    """Places and carriers with their parent links, unchanged."""
    return raw.select(
        F.col("id").alias("travelstepid"),
        F.col("name").alias("travelstepname"),
        F.col("type").alias("travelsteptype"),
        "parentid",
        "isarchived",
        "sellhotelfromgds",
    )


def stg_tripdestination(raw: DataFrame) -> DataFrame:
    """Trip-to-destination bridge; repeated pairs and dangling steps kept."""
    return raw.select("tripid", "travelstepid")


def stg_triptype(raw: DataFrame) -> DataFrame:
    """Trip-to-type bridge; repeated pairs and unknown types kept."""
    return raw.select("tripid", "type")


CATALOGUE_MODELS = {
    "stg_trip": ("trip", stg_trip),
    "stg_tripphase": ("tripphase", stg_tripphase),
    "stg_travelstep": ("travelstep", stg_travelstep),
    "stg_tripdestination": ("tripdestination", stg_tripdestination),
    "stg_triptype": ("triptype", stg_triptype),
}
