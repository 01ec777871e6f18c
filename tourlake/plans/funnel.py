"""The reservation funnel fact: how far each reservation got.

Each reservation gets its final stage, and when it stopped in product
selection, the step where it stopped and its share of the trip's steps. A
trip's step numbering is only trusted for departures on or after its cut-off
date; before it the step type is reported as ``unknown``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourlake.functions import date_parts
from tourlake.operators.relational import hot_keys, salted_join
from tourlake.settings import DEFAULT, Settings
from tourlake.sources.seed import CutoffRules

FUNNEL_ORDER = ["departuredate", "reservationid"]

SELECTION = "ProductSelection"
CONFIRMED = "Confirmed"


def trip_lookup(trip: DataFrame, product_steps: DataFrame, rules: CutoffRules) -> DataFrame:
    """One row per trip with everything the funnel looks up.

    ``tripname``; ``numproductsteps``; ``cutoff``, the trip's own rule or
    else the wildcard's date; and ``steps``, a map from step number to step
    type. Tied steps share a number; the map keeps the first type in
    code-point order so every reservation stays one row. The map is
    bounded by the trip's itinerary length, and the whole table by the
    catalogue, so the funnel needs a single equi-join on ``tripid``.
    """
    numbered = product_steps.groupBy("tripid", "productstepindex").agg(
        F.min("productsteptype").alias("steptype"), F.max("numproductsteps").alias("n")
    )
    per_trip = numbered.groupBy("tripid").agg(
        F.max("n").alias("numproductsteps"),
        F.map_from_entries(F.collect_list(F.struct("productstepindex", "steptype"))).alias("steps"),
    )
    own = rules.own.select("tripid", F.col("stable_since").alias("own_since"))
    wildcard = F.lit(rules.wildcard).cast(T.DateType()) if rules.wildcard is not None else F.lit(None).cast(T.DateType())
    return (
        trip.select("tripid", F.col("name").alias("tripname"))
        .join(per_trip, "tripid", "left")
        .join(own, "tripid", "left")
        .select("tripid", "tripname", "numproductsteps", "steps", F.coalesce(F.col("own_since"), wildcard).alias("cutoff"))
    )


def final_stage(status: Column, view: Column, step: Column, steps: Column) -> Column:
    """The furthest stage a booking shows: confirmed, or the first screen not completed.

    Selection that went through all of the trip's steps counts as completed.
    """
    selected = (view == F.lit(SELECTION)) & (step == steps)
    return F.when(status == F.lit(CONFIRMED), F.lit(CONFIRMED)).when(selected, F.lit("PassengerInfo")).otherwise(view)


def reservation_funnel(
    reservation: DataFrame,
    trip: DataFrame,
    product_steps: DataFrame,
    rules: CutoffRules,
    s: Settings = DEFAULT,
    hot_trips: list | None = None,
) -> DataFrame:
    """Build the funnel from staged reservations, trips, product steps and cut-off rules.

    Reservations whose trip is unknown or that were created before the
    first analysed date are left out. Everything looked up per trip comes
    from one catalogue-sized table in one join. Spark broadcasts it while
    it is under the broadcast threshold; beyond that, trips holding a large
    share of the bookings are salted so no single task joins them alone.
    ``hot_trips`` names them; when None they are found from ``reservation``.
    Any list is correct, since salting only changes how rows are spread.
    """
    res = reservation.where(F.col("createdate") >= F.lit(s.first_funnel_date)).select(
        "reservationid",
        "status",
        "tripid",
        "departuredate",
        "createdate",
        "confirmationdate",
        F.col("firstundecidedreservationview").alias("view"),
        F.col("firstundecidedstepindex").alias("idx"),
    )
    hot = hot_trips if hot_trips is not None else hot_keys(reservation, "tripid", s.hot_key_share)
    lookup = trip_lookup(trip, product_steps, rules)
    joined = salted_join(res, lookup, "tripid", hot, s.hot_key_buckets, spread_by="reservationid")
    view, idx, n = F.col("view"), F.col("idx"), F.col("numproductsteps")
    sought = (F.col("status") != F.lit(CONFIRMED)) & (view == F.lit(SELECTION))
    staged = joined.withColumns(
        {"finalstage": final_stage(F.col("status"), view, idx, n), "steptype": F.when(sought, F.try_element_at(F.col("steps"), idx))}
    )
    in_selection = F.col("finalstage") == F.lit(SELECTION)
    found = F.col("steptype").isNotNull()
    step_type = F.when(
        in_selection,
        F.when(F.col("departuredate") < F.col("cutoff"), F.lit("unknown")).otherwise(F.col("steptype")),
    )
    staged = staged.withColumns(
        {
            "abandonproductstepindex": F.when(in_selection, idx).cast(T.IntegerType()),
            "abandonproductsteptype": step_type,
            "totalproductsteps": F.when(in_selection & found, n).cast(T.IntegerType()),
        }
    )
    score = None
    for stage, value in s.stage_scores:
        cond = F.col("finalstage") == F.lit(stage)
        score = F.when(cond, F.lit(float(value))) if score is None else score.when(cond, F.lit(float(value)))
    progress = score.when(
        in_selection,
        (F.col("abandonproductstepindex").cast(T.DoubleType()) / F.col("totalproductsteps")) * F.lit(float(s.selection_weight)),
    )
    staged = staged.withColumn("funnel_progress", progress.cast(T.DoubleType()))
    p = F.col("funnel_progress")
    thresholds = dict(s.stage_scores)
    return staged.select(
        "reservationid",
        *date_parts("create", F.col("createdate")),
        *date_parts("confirmation", F.col("confirmationdate")),
        *date_parts("departure", F.col("departuredate")),
        "tripid",
        "tripname",
        "finalstage",
        "abandonproductstepindex",
        "abandonproductsteptype",
        "totalproductsteps",
        "funnel_progress",
        (p >= F.lit(thresholds["PassengerInfo"])).alias("reached_passengerinfo"),
        (p >= F.lit(thresholds["ReserverInfo"])).alias("reached_reserverinfo"),
        (p >= F.lit(thresholds["AdditionalServices"])).alias("reached_additionalservices"),
        (p >= F.lit(thresholds["Confirmation"])).alias("reached_confirmation"),
        (F.col("finalstage") == F.lit(CONFIRMED)).alias("is_confirmed"),
    )

