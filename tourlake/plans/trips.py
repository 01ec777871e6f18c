"""Trip models: the travel-step hierarchy, a trip's defining type and
destination, its phase counts, its booking steps and the wide trip dimension.

All inputs are catalogue tables, which grow with the catalogue and not with
bookings. Lookups between them are plain joins; Spark broadcasts a side
only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourlake.functions import weighted_sort_key
from tourlake.operators.relational import map_values
from tourlake.settings import DEFAULT, PHASE_TYPES, Settings


def travelstep_hierarchy(travelstep: DataFrame) -> DataFrame:
    """City and country of every travel step, walking up to two parent links.

    Takes the travel-step staging table. Hotels and services belong to their
    parent city (kept as ``cityid`` even if it dangles) and that city's
    country; cities and bus route groups to their parent country; a
    country to itself. Parents only count when of the expected type.
    """
    node = travelstep.alias("n")
    parent = travelstep.select(
        F.col("travelstepid").alias("p_id"),
        F.col("travelstepname").alias("p_name"),
        F.col("travelsteptype").alias("p_type"),
        F.col("parentid").alias("p_parentid"),
    )
    grand = travelstep.select(
        F.col("travelstepid").alias("g_id"),
        F.col("travelstepname").alias("g_name"),
        F.col("travelsteptype").alias("g_type"),
    )
    joined = node.join(parent, F.col("n.parentid") == F.col("p_id"), "left").join(
        grand, F.col("p_parentid") == F.col("g_id"), "left"
    )
    t = F.col("n.travelsteptype")
    in_city = t.isin("Hotel", "DuringStayService")
    parent_is_city = F.col("p_type") == F.lit("City")
    parent_is_country = F.col("p_type") == F.lit("Country")
    grand_is_country = F.col("g_type") == F.lit("Country")
    under_country = t.isin("City", "BusRouteGroup")
    return joined.select(
        F.col("n.travelstepid").alias("travelstepid"),
        F.col("n.travelstepname").alias("travelstepname"),
        t.alias("travelsteptype"),
        F.col("n.isarchived").alias("isarchived"),
        F.when(t == F.lit("Hotel"), F.col("n.sellhotelfromgds")).alias("isgdshotel"),
        F.when(in_city, F.col("n.parentid"))
        .when(t == F.lit("City"), F.col("n.travelstepid"))
        .cast(T.LongType())
        .alias("cityid"),
        F.when(in_city & parent_is_city, F.col("p_name"))
        .when(t == F.lit("City"), F.col("n.travelstepname"))
        .alias("cityname"),
        F.when(in_city & parent_is_city, F.col("p_parentid"))
        .when(under_country, F.col("n.parentid"))
        .when(t == F.lit("Country"), F.col("n.travelstepid"))
        .cast(T.LongType())
        .alias("countryid"),
        F.when(in_city & parent_is_city & grand_is_country, F.col("g_name"))
        .when(under_country & parent_is_country, F.col("p_name"))
        .when(t == F.lit("Country"), F.col("n.travelstepname"))
        .alias("countryname"),
    )


def trip_type_priority(trip: DataFrame, triptype: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Each trip's defining type and its four type flags.

    The stated ``primarytype`` wins. Otherwise the trip's bridge rows of the
    highest priority present are joined with ``-`` in code-point order,
    repeats kept (``Cruise-HotelTrip``). The flags read only the bridge.
    Bridge rows are first counted per (trip, type), so each trip's list is
    bounded by the number of distinct type texts, not by its row count.
    """
    counted = (
        triptype.groupBy("tripid", "type")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("prio", map_values("type", s.trip_type_priority, 0))
    )
    flags = {f"is{t.lower()}": F.bool_or(F.col("type") == F.lit(t)) for t in ("Cruise", "HotelTrip", "SpaTrip", "Tour")}
    per_trip = counted.groupBy("tripid").agg(
        F.max("prio").alias("best"),
        F.collect_list(F.struct("prio", "type", "n")).alias("types"),
        *[agg.alias(name) for name, agg in flags.items()],
    )
    top = F.array_sort(F.filter("types", lambda x: x["prio"] == F.col("best")))
    inferred = F.array_join(F.flatten(F.transform(top, lambda x: F.array_repeat(x["type"], x["n"].cast("int")))), "-")
    per_trip = per_trip.select("tripid", inferred.alias("inferredtype"), *flags.keys())
    joined = trip.select("tripid", "primarytype").join(per_trip, "tripid", "left")
    return joined.select(
        "tripid",
        F.coalesce(F.col("primarytype"), F.col("inferredtype")).alias("definingtype"),
        *[F.coalesce(F.col(name), F.lit(False)).alias(name) for name in flags],
    )


def trip_destination_priority(
    trip: DataFrame, tripdestination: DataFrame, travelstep: DataFrame, s: Settings = DEFAULT
) -> DataFrame:
    """Each trip's defining destination.

    The stated ``primarydestinationid`` wins, even if it dangles. Otherwise
    the trip's destinations that exist as travel steps are placed at the
    granularity level of their type; among levels holding exactly one row
    (a pair stored twice counts twice), the highest level's destination is
    taken. Two hotels give NULL: no shared parent is inferred.
    """
    steps = travelstep.select(F.col("travelstepid"), F.col("travelsteptype"))
    placed = tripdestination.join(steps, "travelstepid", "inner").withColumn(
        "level", map_values("travelsteptype", s.destination_levels, 0)
    )
    single = (
        placed.groupBy("tripid", "level")
        .agg(F.count(F.lit(1)).alias("n"), F.min("travelstepid").alias("travelstepid"))
        .where(F.col("n") == 1)
    )
    best = single.groupBy("tripid").agg(F.max_by("travelstepid", "level").alias("inferreddestinationid"))
    joined = trip.select("tripid", "primarydestinationid").join(best, "tripid", "left")
    return joined.select(
        "tripid",
        F.coalesce(F.col("primarydestinationid"), F.col("inferreddestinationid")).alias("definingdestinationid"),
    )


PHASE_COUNT_COLUMNS = [f"tripnum{t.lower()}phases" for t in PHASE_TYPES]


def trip_phase_counts(trip: DataFrame, tripphase: DataFrame) -> DataFrame:
    """Phases per trip by type and in total; zeros for a trip without phases.

    The total counts every phase with a type, listed or not.
    """
    typ = F.col("tripphasetype")
    counts = tripphase.groupBy("tripid").agg(
        *[F.count_if(typ == F.lit(t)).alias(name) for t, name in zip(PHASE_TYPES, PHASE_COUNT_COLUMNS)],
        F.count(typ).alias("tripnumphases"),
    )
    joined = trip.select("tripid").join(counts, "tripid", "left")
    return joined.select(
        "tripid",
        *[F.coalesce(F.col(c), F.lit(0).cast(T.LongType())).alias(c) for c in PHASE_COUNT_COLUMNS + ["tripnumphases"]],
    )


def trip_product_steps(tripphase: DataFrame) -> DataFrame:
    """Expand each itinerary into the numbered steps of product selection.

    Every trip with phases starts with a departure step; the last flight
    gives a flight step, each hotel a hotel and a room step, each ship a
    ship and a cabin step. Steps are numbered by a weighted key (flights
    before hotels before ships, then by phase), ties sharing a number, so
    booking order is not travel order.

    One pass over the phases: a window per trip finds the last flight and
    the first phase, each phase emits its steps as an array that is
    exploded, and a rank over the same partitioning numbers them.
    """
    by_trip = Window.partitionBy("tripid")
    typ = F.col("tripphasetype")
    idx = F.col("tripphaseindex")
    phases = tripphase.select(
        "tripid",
        "tripphaseid",
        "tripphaseindex",
        "tripphasetype",
        F.max(F.when(typ == F.lit("Flight"), idx)).over(by_trip).alias("_lastflight"),
        F.row_number().over(by_trip.orderBy("tripphaseid")).alias("_nth"),
    )

    def step(name: str, key, with_phase: bool = True):
        return F.struct(
            F.lit(name).alias("productsteptype"),
            key.alias("sortkey"),
            F.lit(with_phase).alias("withphase"),
        )

    no_steps = F.array().cast(
        T.ArrayType(
            T.StructType(
                [
                    T.StructField("productsteptype", T.StringType()),
                    T.StructField("sortkey", T.LongType()),
                    T.StructField("withphase", T.BooleanType()),
                ]
            )
        )
    )
    own = (
        F.when(typ == F.lit("Hotel"), F.array(step("hotel", weighted_sort_key(idx, 1000)), step("room", weighted_sort_key(idx, 1000, 1))))
        .when(typ == F.lit("Ship"), F.array(step("ship", weighted_sort_key(idx, 1000000)), step("cabin", weighted_sort_key(idx, 1000000, 1))))
        .when((typ == F.lit("Flight")) & (idx == F.col("_lastflight")), F.array(step("flight", weighted_sort_key(idx, 10))))
        .otherwise(no_steps)
    )
    departure = F.when(F.col("_nth") == 1, F.array(step("departure", F.lit(0).cast(T.LongType()), False))).otherwise(no_steps)
    exploded = phases.select(
        "tripid", "tripphaseid", "tripphaseindex", "tripphasetype", F.explode(F.concat(departure, own)).alias("s")
    )
    with_phase = F.col("s.withphase")
    steps = exploded.select(
        "tripid",
        F.col("s.productsteptype").alias("productsteptype"),
        F.col("s.sortkey").alias("sortkey"),
        F.when(with_phase, F.col("tripphaseindex")).alias("tripphaseindex"),
        F.when(with_phase, F.col("tripphaseid")).alias("tripphaseid"),
        F.when(with_phase, F.col("tripphasetype")).alias("tripphasetype"),
    )
    numbered = steps.withColumn(
        "productstepindex", (F.rank().over(by_trip.orderBy(F.col("sortkey").asc_nulls_last())) - 1).cast(T.IntegerType())
    )
    return numbered.select(
        "tripid",
        "productstepindex",
        "productsteptype",
        "tripphaseindex",
        "tripphaseid",
        "tripphasetype",
        (F.max("productstepindex").over(by_trip) + 1).cast(T.IntegerType()).alias("numproductsteps"),
    )


def dim_trip(
    trip: DataFrame,
    types: DataFrame,
    destinations: DataFrame,
    hierarchy: DataFrame,
    phase_counts: DataFrame,
) -> DataFrame:
    """The wide trip dimension: one row per trip.

    Type and flags, the defining destination with its own name and type and
    the hotel, city, country and ship it implies, and the phase counts.
    """
    h = hierarchy.select(
        F.col("travelstepid").alias("destinationid"),
        F.col("travelstepname").alias("destinationname"),
        F.col("travelsteptype").alias("destinationtype"),
        F.col("cityid").alias("destinationcityid"),
        F.col("cityname").alias("destinationcityname"),
        F.col("countryid").alias("destinationcountryid"),
        F.col("countryname").alias("destinationcountryname"),
    )
    joined = (
        trip.select(
            "tripid",
            F.col("name").alias("tripname"),
            F.col("isarchived").alias("tripisarchived"),
            "allowowncar",
            "requireowncar",
        )
        .join(types, "tripid", "left")
        .join(destinations, "tripid", "left")
        .join(h, F.col("definingdestinationid") == F.col("destinationid"), "left")
        .join(phase_counts, "tripid", "left")
    )
    dtype = F.col("destinationtype")
    return joined.select(
        "tripid",
        "tripname",
        "tripisarchived",
        "allowowncar",
        "requireowncar",
        "definingtype",
        "iscruise",
        "ishoteltrip",
        "isspatrip",
        "istour",
        "destinationid",
        "destinationname",
        "destinationtype",
        F.when(dtype == F.lit("Hotel"), F.col("destinationid")).alias("destinationhotelid"),
        F.when(dtype == F.lit("Hotel"), F.col("destinationname")).alias("destinationhotelname"),
        "destinationcityid",
        "destinationcityname",
        "destinationcountryid",
        "destinationcountryname",
        F.when(dtype == F.lit("Ship"), F.col("destinationid")).alias("destinationshipid"),
        F.when(dtype == F.lit("Ship"), F.col("destinationname")).alias("destinationshipname"),
        "tripnumphases",
        *PHASE_COUNT_COLUMNS,
    )


def trip_models(stg: dict[str, DataFrame], s: Settings = DEFAULT) -> dict[str, DataFrame]:
    """All trip models from the catalogue staging tables, lazily."""
    hierarchy = travelstep_hierarchy(stg["stg_travelstep"])
    types = trip_type_priority(stg["stg_trip"], stg["stg_triptype"], s)
    destinations = trip_destination_priority(stg["stg_trip"], stg["stg_tripdestination"], stg["stg_travelstep"], s)
    counts = trip_phase_counts(stg["stg_trip"], stg["stg_tripphase"])
    steps = trip_product_steps(stg["stg_tripphase"])
    return {
        "int_travelstephierarchy": hierarchy,
        "int_triptypepriority": types,
        "int_tripdestinationpriority": destinations,
        "int_tripphasecounts": counts,
        "int_tripproductstep": steps,
        "dim_trip": dim_trip(stg["stg_trip"], types, destinations, hierarchy, counts),
    }


__all__ = [
    "dim_trip",
    "travelstep_hierarchy",
    "trip_destination_priority",
    "trip_models",
    "trip_phase_counts",
    "trip_product_steps",
    "trip_type_priority",
]
