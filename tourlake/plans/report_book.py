"""All funnel and segment reports, made from the stored marts and stored themselves."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlake.plans import reports as R
from tourlake.plans.steps import side_by_side
from tourlake.settings import DEFAULT, Settings
from tourlake.sources.tables import RunStamp, Warehouse

REPORT_KEYS = {
    "conversion_by_year": ["departureyear"],
    "abandonment_stage_share": ["departureyear", "finalstage"],
    "abandonment_step_share": ["departureyear", "step"],
    "cohort_ship_hotel_ship": ["departureyear", "step"],
    "cohort_ship_only": ["departureyear", "step"],
    "cohort_with_flights": ["departureyear", "step"],
    "segment_by_group": ["groupcategory"],
    "segment_by_group_age": ["groupcategory", "adultagecategory"],
    "segment_global_change": [],
    "segment_change_matrix": ["definingtype", "destination_group"],
}


def as_measures(report: DataFrame, name: str) -> DataFrame:
    """A report as one row per cell: its name, up to two key values as text, the column and its value."""
    keys = REPORT_KEYS[name]
    cells = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in report.columns if c not in keys]
    labels = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")] * (2 - len(keys))
    return report.select(F.lit(name).alias("report"), labels[0].alias("key1"), labels[1].alias("key2"), F.inline(F.array(*cells)))


def make_reports(wh: Warehouse, counts: DataFrame, stamp: RunStamp, s: Settings = DEFAULT) -> DataFrame:
    """Make every report from the bookings' counts and the stored trip dimension, store each, and return all their cells.

    Counts that several reports share are stored first and read by each.
    """

    def kept(name: str, df: DataFrame) -> DataFrame:
        table = wh.table(name)
        table.publish(stamp.apply(df))
        return table.read().drop("loaded_at", "run_id")

    funnel, trips = counts.withColumn("departureyear", F.year("departuredate")), wh.read("dim_trip")
    base = R.counted_segments(funnel, s)
    by_structure, by_destination = side_by_side(
        wh.spark,
        [
            partial(kept, "abandonment_by_structure", R.abandonment_by_structure(funnel, trips, s)),
            partial(kept, "segment_by_destination", R.segment_by_destination(base, trips, s)),
        ],
    )
    change = R.segment_destination_change(by_destination, s)
    reports = {
        "conversion_by_year": R.conversion_by_year(funnel, s),
        "abandonment_stage_share": R.abandonment_stage_share(R.abandonment_by_stage(funnel, s)),
        "abandonment_step_share": R.abandonment_step_share(R.abandonment_by_step(funnel, s)),
        "cohort_ship_hotel_ship": R.cohort_ship_hotel_ship(by_structure),
        "cohort_ship_only": R.cohort_ship_only(by_structure),
        "cohort_with_flights": R.cohort_with_flights(by_structure),
        "segment_by_group": R.segment_by_group(base, s),
        "segment_by_group_age": R.segment_by_group_age(base, s),
        "segment_global_change": R.segment_global_change(by_destination, s),
        "segment_change_matrix": R.segment_change_matrix(change, R.segment_totals(by_destination, s), s),
    }
    stored = side_by_side(wh.spark, [partial(kept, f"report_{name}", report) for name, report in reports.items()])
    return reduce(DataFrame.unionByName, map(as_measures, stored, reports))
