"""Past states of bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tourlake.functions import local_date
from tourlake.operators.relational import latest_per_key
from tourlake.plans.funnel import final_stage
from tourlake.settings import DEFAULT, Settings


def reservation_history(raw: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Every exported version of a booking with the time span in which it held.

    Takes the raw export without add-ons and bookings that lack a departure
    or trip. Copies of a version count once, whenever they arrived. Versions
    are numbered from 1 by change time, one without a change time first; each
    holds until the next one's change time, the last one (``is_current``)
    without end. Copies are dropped before the shuffle, so a window holds
    only the real changes of one booking. ``also`` names further columns of
    the export to keep.
    """
    kept = raw.where("departuredate IS NOT NULL AND tripid IS NOT NULL AND mainreservationid IS NULL").select(
        F.col("id").alias("reservationid"),
        "status",
        "tripid",
        "departuredate",
        "firstundecidedreservationview",
        "firstundecidedstepindex",
        *also,
        F.col("modifytime").alias("valid_from"),
        "extractedat",
    )
    versions = latest_per_key(kept, ["reservationid", "valid_from"], ["extractedat"]).drop("extractedat")
    in_order = Window.partitionBy("reservationid").orderBy(F.col("valid_from").asc_nulls_first())
    following = F.lead(F.struct("valid_from")).over(in_order)
    numbered = versions.withColumns({"version": F.row_number().over(in_order), "_next": following})
    return numbered.select(
        "reservationid",
        "version",
        "status",
        "tripid",
        "departuredate",
        "firstundecidedreservationview",
        "firstundecidedstepindex",
        *also,
        "valid_from",
        F.col("_next.valid_from").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )


def funnel_month_starts(raw: DataFrame, trip: DataFrame, product_steps: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """At which funnel stage the bookings with departure still ahead stood when each month began.

    One row per first day of a month, up to the latest extraction, and stage
    that occurs. Each version of a booking enters its stage's count in the
    first month that begins while it holds and leaves it after the last one,
    so two rows a version cross the shuffle however long it held.
    """
    steps = product_steps.groupBy("tripid").agg(F.max("numproductsteps").alias("steps"))
    latest = F.lit(raw.agg(F.max("extractedat")).first()[0]).cast("timestamp_ntz")
    versions = (
        reservation_history(raw, ("createtime",))
        .where(local_date("createtime", s.home_tz) >= F.lit(s.first_funnel_date))
        .join(trip.select("tripid"), "tripid", "left_semi")
        .join(steps, "tripid", "left")
    )
    start = F.coalesce("valid_from", "createtime")
    month = F.trunc(start, "month")
    first = F.when(month.cast("timestamp_ntz") == start, month).otherwise(F.add_months(month, 1))
    end = F.trunc(F.col("valid_to") - F.expr("INTERVAL 1 MICROSECOND"), "month")
    last = F.least(F.trunc("departuredate", "month"), F.trunc(latest, "month"), end)
    stage = final_stage(F.col("status"), F.col("firstundecidedreservationview"), F.col("firstundecidedstepindex"), F.col("steps"))
    held = versions.select(stage.alias("finalstage"), first.alias("first"), last.alias("last")).where("first <= last")
    moves = F.inline(F.array(F.struct(F.col("first").alias("month"), F.lit(1).alias("n")), F.struct(F.add_months("last", 1).alias("month"), F.lit(-1).alias("n"))))
    changes = held.select("finalstage", moves).groupBy("finalstage", "month").agg(F.sum("n").alias("n"))
    in_order = Window.partitionBy("finalstage").orderBy("month")
    counts = changes.select("finalstage", "month", F.sum("n").over(in_order).alias("reservations"), F.lead("month").over(in_order).alias("next"))
    months = F.sequence("month", F.add_months("next", -1), F.expr("INTERVAL 1 MONTH"))
    return counts.where("reservations > 0").select(F.explode(months).alias("snapshotdate"), "finalstage", "reservations")
