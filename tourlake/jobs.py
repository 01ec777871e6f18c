"""Runnable jobs: each takes a Spark session and the folder of raw exports.

Jobs that store tables write them to a warehouse folder; when none is given
a fresh one is made under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``). Report and model jobs return lazy DataFrames
computed from the raw exports; nothing is collected to the driver except
single high-water marks, the wildcard rule date and row counts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.operators import checks as C
from tourlake.operators.checks import run_suite
from tourlake.operators.relational import hot_keys
from tourlake.plans import customers
from tourlake.plans import reports as R
from tourlake.plans.builds import build_all, build_summary, load_versioned, nightly_refresh as _nightly
from tourlake.plans.catalog import name_models, publish_models
from tourlake.plans.funnel import FUNNEL_ORDER, reservation_funnel
from tourlake.plans.loads import (
    full_refresh,
    incremental_extract,
    incremental_load,
    missed_late_changes as _missed,
    visible_at,
)
from tourlake.plans.history import funnel_month_starts as _month_starts, reservation_history as _history
from tourlake.plans.passengers import passenger_group, reservation_passenger_bio
from tourlake.plans.report_book import make_reports
from tourlake.plans.staging import CATALOGUE_MODELS, STG_PASSENGER, STG_PERSON, STG_RESERVATION, VERSIONED_MODELS, VersionedModel
from tourlake.plans.suites import SUITES
from tourlake.plans import trips as T
from tourlake.plans.updates import update_counts, update_funnel, update_parties
from tourlake.settings import DEFAULT, TRIP_TYPES, Settings
from tourlake.sources.raw import assert_conforms, raw_path, read_raw, schema_conformance, stream_source_path
from tourlake.sources.seed import CutoffRules
from tourlake.sources.tables import RunStamp, Warehouse, sink_view
from tourlake.streaming import run_staging_stream

# Default extraction cut-off separating the first and second replayed load.
DEFAULT_CUTOFF = datetime(2024, 1, 1)


# Staging columns that the funnel and the party dimension read, besides the key.
# Both take reservations with the same columns, so Spark reduces that export once.
MODEL_INPUTS = {
    "stg_reservation": (
        "status",
        "tripid",
        "departuredate",
        "createdate",
        "confirmationdate",
        "firstundecidedreservationview",
        "firstundecidedstepindex",
    ),
    "stg_passenger": ("reservationid", "personid", "childageyears"),
    "stg_person": ("birthyearmonth", "gender"),
}


class Lake:
    """Lazy models over one folder of raw exports (staging by full refresh).

    Each model is built on first use and reused, so a job only plans the
    models it needs. ``also`` names staging columns that the job needs in
    ``inputs`` besides those of ``MODEL_INPUTS``. With a ``warehouse``, models
    stored there are read and only the others built.
    """

    def __init__(
        self, spark: SparkSession, root: str, s: Settings = DEFAULT, warehouse: str | None = None, also: dict[str, tuple] | None = None
    ):
        self.spark, self.root, self.s = spark, root, s
        self.warehouse = Warehouse(spark, warehouse) if warehouse else None
        self.also = also or {}
        self._memo: dict[str, object] = {}

    def _get(self, name: str, build):
        if name not in self._memo:
            stored = self.warehouse.read(name) if self.warehouse else None
            self._memo[name] = build() if stored is None else stored
        return self._memo[name]

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    def stg(self, name: str) -> DataFrame:
        if name in VERSIONED_MODELS:
            model = VERSIONED_MODELS[name]
            return self._get(name, lambda: model.latest(self.raw(model.source), self.s))
        source, build = CATALOGUE_MODELS[name]
        return self._get(name, lambda: build(self.raw(source)))

    def inputs(self, name: str) -> DataFrame:
        """A versioned staging table with only the columns that later models read."""
        if self.warehouse and self.warehouse.table(name).exists():
            return self.stg(name)
        model, columns = VERSIONED_MODELS[name], MODEL_INPUTS[name] + self.also.get(name, ())
        return self._get(f"{name} inputs", lambda: model.latest(self.raw(model.source), self.s, columns))

    def staging(self) -> dict[str, DataFrame]:
        names = ["stg_reservation", "stg_passenger", "stg_person", *CATALOGUE_MODELS]
        return {n: self.stg(n) for n in names}

    def hierarchy(self) -> DataFrame:
        return self._get("int_travelstephierarchy", lambda: T.travelstep_hierarchy(self.stg("stg_travelstep")))

    def trip_types(self) -> DataFrame:
        return self._get(
            "int_triptypepriority", lambda: T.trip_type_priority(self.stg("stg_trip"), self.stg("stg_triptype"), self.s)
        )

    def trip_destinations(self) -> DataFrame:
        return self._get(
            "int_tripdestinationpriority",
            lambda: T.trip_destination_priority(
                self.stg("stg_trip"), self.stg("stg_tripdestination"), self.stg("stg_travelstep"), self.s
            ),
        )

    def phase_counts(self) -> DataFrame:
        return self._get("int_tripphasecounts", lambda: T.trip_phase_counts(self.stg("stg_trip"), self.stg("stg_tripphase")))

    def product_steps(self) -> DataFrame:
        return self._get("int_tripproductstep", lambda: T.trip_product_steps(self.stg("stg_tripphase")))

    def dim_trip(self) -> DataFrame:
        return self._get(
            "dim_trip",
            lambda: T.dim_trip(
                self.stg("stg_trip"), self.trip_types(), self.trip_destinations(), self.hierarchy(), self.phase_counts()
            ),
        )

    def trips(self) -> dict[str, DataFrame]:
        return {
            "int_travelstephierarchy": self.hierarchy(),
            "int_triptypepriority": self.trip_types(),
            "int_tripdestinationpriority": self.trip_destinations(),
            "int_tripphasecounts": self.phase_counts(),
            "int_tripproductstep": self.product_steps(),
            "dim_trip": self.dim_trip(),
        }

    def rules(self) -> CutoffRules:
        return self._get("rules", lambda: CutoffRules.from_rules(self.raw("reconfigured_trips")))

    def hot_trips(self) -> list:
        """Trips holding a large share of the exported booking rows.

        Counted on the raw export (one column scan) rather than on the
        deduplicated staging rows, which would have to be computed first.
        """
        return self._get("hot_trips", lambda: hot_keys(self.raw("reservation"), "tripid", self.s.hot_key_share))

    def funnel(self) -> DataFrame:
        return self._get(
            "fct_reservation_funnel",
            lambda: reservation_funnel(
                self.inputs("stg_reservation"),
                self.stg("stg_trip"),
                self.product_steps(),
                self.rules(),
                self.s,
                hot_trips=self.hot_trips(),
            ),
        )

    def bookings(self) -> DataFrame:
        """The stored counts of bookings that most reports need, else the funnel."""
        stored = self.warehouse.read("report_counts") if self.warehouse else None
        return self.funnel() if stored is None else stored.withColumn("departureyear", F.year("departuredate"))

    def segments(self) -> DataFrame:
        """The compared years' reservations with their party, or the stored counts of them."""
        rows = self.bookings()
        return R.counted_segments(rows, self.s) if "reservations" in rows.columns else R.segment_base(rows, self.groups(), self.s)

    def bio(self) -> DataFrame:
        return self._get(
            "int_reservationpassengerbio",
            lambda: reservation_passenger_bio(
                self.inputs("stg_reservation"), self.inputs("stg_passenger"), self.inputs("stg_person"), self.s
            ),
        )

    def groups(self) -> DataFrame:
        return self._get("dim_passengergroup", lambda: passenger_group(self.bio(), self.s))

    def models(self, names=None) -> dict[str, DataFrame]:
        builders = {
            **{n: (lambda n=n: self.stg(n)) for n in ["stg_reservation", "stg_passenger", "stg_person", *CATALOGUE_MODELS]},
            "int_travelstephierarchy": self.hierarchy,
            "int_triptypepriority": self.trip_types,
            "int_tripdestinationpriority": self.trip_destinations,
            "int_tripphasecounts": self.phase_counts,
            "int_tripproductstep": self.product_steps,
            "dim_trip": self.dim_trip,
            "int_reservationpassengerbio": self.bio,
            "fct_reservation_funnel": self.funnel,
            "dim_passengergroup": self.groups,
        }
        return {n: builders[n]() for n in (names or builders)}


def _warehouse(spark: SparkSession, warehouse: str | None, label: str) -> Warehouse:
    return Warehouse(spark, warehouse) if warehouse else Warehouse.in_checkpoint_dir(spark, label)


def _store(spark, warehouse, name: str, df: DataFrame, sort_by) -> DataFrame:
    wh = _warehouse(spark, warehouse, name)
    table = wh.table(name)
    table.publish(RunStamp.new().apply(df), sort_by=sort_by)
    return table.read()


# Staging: full refresh and catalogue rebuilds.


def _full_refresh(spark, root, model: VersionedModel, warehouse, s) -> DataFrame:
    assert_conforms(spark, root, [model.source])
    wh = _warehouse(spark, warehouse, model.name)
    full_refresh(read_raw(spark, root, model.source), model, wh.table(model.name), RunStamp.new(), s)
    return wh.read(model.name)


def full_refresh_stg_reservation(spark, root, warehouse=None, s: Settings = DEFAULT) -> DataFrame:
    """Rebuild the reservation staging table from every exported version."""
    return _full_refresh(spark, root, STG_RESERVATION, warehouse, s)


def full_refresh_stg_passenger(spark, root, warehouse=None, s: Settings = DEFAULT) -> DataFrame:
    """Rebuild the passenger staging table from every exported version."""
    return _full_refresh(spark, root, STG_PASSENGER, warehouse, s)


def full_refresh_stg_person(spark, root, warehouse=None, s: Settings = DEFAULT) -> DataFrame:
    """Rebuild the minimised person staging table from every exported version."""
    return _full_refresh(spark, root, STG_PERSON, warehouse, s)


def _catalogue(spark, root, name: str, sort_by, warehouse=None) -> DataFrame:
    source, model = CATALOGUE_MODELS[name]
    assert_conforms(spark, root, [source])
    return _store(spark, warehouse, name, model(read_raw(spark, root, source)), sort_by)


def build_stg_trip(spark, root, warehouse=None) -> DataFrame:
    """Rebuild the trip staging table."""
    return _catalogue(spark, root, "stg_trip", ["tripid"], warehouse)


def build_stg_tripphase(spark, root, warehouse=None) -> DataFrame:
    """Rebuild the trip phase staging table."""
    return _catalogue(spark, root, "stg_tripphase", ["tripid", "tripphaseindex"], warehouse)


def build_stg_travelstep(spark, root, warehouse=None) -> DataFrame:
    """Rebuild the travel step staging table."""
    return _catalogue(spark, root, "stg_travelstep", ["travelstepid"], warehouse)


def build_stg_tripdestination(spark, root, warehouse=None) -> DataFrame:
    """Rebuild the trip-to-destination bridge staging table."""
    return _catalogue(spark, root, "stg_tripdestination", ["tripid"], warehouse)


def build_stg_triptype(spark, root, warehouse=None) -> DataFrame:
    """Rebuild the trip-to-type bridge staging table."""
    return _catalogue(spark, root, "stg_triptype", ["tripid"], warehouse)


def raw_schema_conformance(spark, root) -> DataFrame:
    """Each raw export's columns against their declared types."""
    return schema_conformance(spark, root)


# Incremental loads, replayed as they ran: one load of what had arrived
# before the cut-off, then one of everything.


def replay_loads(
    spark, root, model: VersionedModel, warehouse=None, cutoff: datetime = DEFAULT_CUTOFF, s: Settings = DEFAULT
):
    """Run the incremental load twice into an empty target: as of ``cutoff``, then with all rows.

    Returns the warehouse and the two load results.
    """
    assert_conforms(spark, root, [model.source])
    wh = _warehouse(spark, warehouse, model.name)
    raw = read_raw(spark, root, model.source)
    first = incremental_load(visible_at(raw, cutoff), model, wh.table(model.name), RunStamp.new(), s)
    second = incremental_load(raw, model, wh.table(model.name), RunStamp.new(), s)
    return wh, first, second


def load_stg_reservation(spark, root, warehouse=None, cutoff: datetime = DEFAULT_CUTOFF, s: Settings = DEFAULT) -> DataFrame:
    """The reservation staging table after the incremental loads."""
    wh, _, _ = replay_loads(spark, root, STG_RESERVATION, warehouse, cutoff, s)
    return wh.read(STG_RESERVATION.name)


def load_stg_passenger(spark, root, warehouse=None, cutoff: datetime = DEFAULT_CUTOFF, s: Settings = DEFAULT) -> DataFrame:
    """The passenger staging table after the incremental loads."""
    wh, _, _ = replay_loads(spark, root, STG_PASSENGER, warehouse, cutoff, s)
    return wh.read(STG_PASSENGER.name)


def load_stg_person(spark, root, warehouse=None, cutoff: datetime = DEFAULT_CUTOFF, s: Settings = DEFAULT) -> DataFrame:
    """The person staging table after the incremental loads."""
    wh, _, _ = replay_loads(spark, root, STG_PERSON, warehouse, cutoff, s)
    return wh.read(STG_PERSON.name)


def incremental_extract_reservation(
    spark, root, warehouse=None, cutoff: datetime = DEFAULT_CUTOFF, s: Settings = DEFAULT
) -> DataFrame:
    """The raw booking rows the load after the cut-off reads from the high-water mark."""
    assert_conforms(spark, root, ["reservation"])
    wh = _warehouse(spark, warehouse, "extract")
    raw = read_raw(spark, root, "reservation")
    incremental_load(visible_at(raw, cutoff), STG_RESERVATION, wh.table(STG_RESERVATION.name), RunStamp.new(), s)
    return incremental_extract(raw, wh.read(STG_RESERVATION.name), s)


def missed_late_changes(spark, root, warehouse=None, cutoff: datetime = DEFAULT_CUTOFF, s: Settings = DEFAULT) -> DataFrame:
    """Booking versions the incremental loads never applied because they arrived late."""
    wh, _, second = replay_loads(spark, root, STG_RESERVATION, warehouse, cutoff, s)
    return _missed(read_raw(spark, root, "reservation"), wh.read(STG_RESERVATION.name), second.mark, cutoff, s)


# Models.


def build_travelstep_hierarchy(spark, root, warehouse=None) -> DataFrame:
    """City and country of every travel step, stored for the trip dimension."""
    df = Lake(spark, root).hierarchy()
    return _store(spark, warehouse, "int_travelstephierarchy", df, ["travelstepid"]).drop("loaded_at", "run_id")


def build_trip_type_priority(spark, root, s: Settings = DEFAULT) -> DataFrame:
    """Defining type and type flags per trip."""
    return Lake(spark, root, s).trip_types()


def build_trip_destination_priority(spark, root, s: Settings = DEFAULT) -> DataFrame:
    """Defining destination per trip."""
    return Lake(spark, root, s).trip_destinations()


def build_trip_phase_counts(spark, root) -> DataFrame:
    """Phase counts per trip."""
    return Lake(spark, root).phase_counts()


def build_trip_product_steps(spark, root, warehouse=None) -> DataFrame:
    """Numbered booking steps of each trip, stored for the funnel."""
    df = Lake(spark, root).product_steps()
    return _store(spark, warehouse, "int_tripproductstep", df, ["tripid", "productstepindex"]).drop("loaded_at", "run_id")


def build_dim_trip(spark, root, warehouse=None, s: Settings = DEFAULT) -> DataFrame:
    """The wide trip dimension, stored."""
    return _store(spark, warehouse, "dim_trip", Lake(spark, root, s).dim_trip(), ["tripid"])


def build_reservation_passenger_bio(spark, root, s: Settings = DEFAULT) -> DataFrame:
    """Age at departure per booked passenger."""
    return Lake(spark, root, s).bio()


def build_reservation_funnel(spark, root, warehouse=None, s: Settings = DEFAULT) -> DataFrame:
    """The funnel fact, stored."""
    return _store(spark, warehouse, "fct_reservation_funnel", Lake(spark, root, s).funnel(), FUNNEL_ORDER)


def build_passenger_group(spark, root, warehouse=None, s: Settings = DEFAULT) -> DataFrame:
    """The party dimension, stored."""
    return _store(spark, warehouse, "dim_passengergroup", Lake(spark, root, s).groups(), ["departureyear", "reservationid"])


def build_all_models(spark, root, warehouse=None, s: Settings = DEFAULT) -> DataFrame:
    """Build every model in dependency order, run the checks; one row per model."""
    result = build_all(spark, root, _warehouse(spark, warehouse, "build"), s)
    return build_summary(spark, result)


def nightly_refresh(spark, root, warehouse=None, cutoff: datetime = DEFAULT_CUTOFF, s: Settings = DEFAULT) -> DataFrame:
    """The scheduled refresh after an earlier run at ``cutoff``; returns the funnel it stored.

    The earlier run's staging loads are replayed first, so the refresh
    starts from the targets as they stood then.
    """
    wh = _warehouse(spark, warehouse, "nightly")
    load_versioned(spark, root, wh, RunStamp.new(), s, visible_before=cutoff)
    result = _nightly(spark, root, wh, s)
    return result.tables["fct_reservation_funnel"]


def nightly_reports(spark, root, warehouse=None, cutoff: datetime = DEFAULT_CUTOFF, s: Settings = DEFAULT) -> DataFrame:
    """The scheduled refresh, then every report made from the marts it stored; one row per report cell."""
    wh = _warehouse(spark, warehouse, "nightly-reports")
    nightly_refresh(spark, root, wh.root, cutoff, s)
    stamp = RunStamp.new()
    return make_reports(wh, update_counts(wh, stamp), stamp, s)


def model_catalog(spark, root, warehouse=None, s: Settings = DEFAULT) -> DataFrame:
    """Build every model, name each for SQL users and profile its columns."""
    return publish_models(spark, build_all(spark, root, _warehouse(spark, warehouse, "catalog"), s))


def refresh_model_views(spark, root, warehouse=None, database: str = "default", s: Settings = DEFAULT) -> DataFrame:
    """Refresh every model and name it in a database of the catalog, where later sessions find it."""
    return name_models(spark, _nightly(spark, root, _warehouse(spark, warehouse, "views"), s), database)


def incremental_reservation_funnel(
    spark, root, warehouse=None, cutoff: datetime = DEFAULT_CUTOFF, s: Settings = DEFAULT
) -> DataFrame:
    """Update the stored funnel after each of the two replayed loads; returns the second one's changes."""
    assert_conforms(spark, root, ["reservation", "trip", "tripphase", "reconfigured_trips"])
    wh = _warehouse(spark, warehouse, "funnel-updates")
    lake, staged = Lake(spark, root, s), wh.table(STG_RESERVATION.name)
    for visible_before in (cutoff, None):
        stamp = RunStamp.new()
        incremental_load(visible_at(lake.raw("reservation"), visible_before), STG_RESERVATION, staged, stamp, s)
        changes = update_funnel(wh, lake.stg("stg_trip"), lake.product_steps(), lake.rules(), stamp, s)
    return changes


def update_report_counts(spark, root, warehouse=None, cutoff: datetime = DEFAULT_CUTOFF, s: Settings = DEFAULT) -> DataFrame:
    """Update the marts and the bookings' counts after each of the two replayed loads, then the reports.

    Returns the counts: every report is made from them and the trip dimension.
    """
    assert_conforms(spark, root)
    wh = _warehouse(spark, warehouse, "report-counts")
    lake = Lake(spark, root, s)
    for visible_before in (cutoff, None):
        stamp = RunStamp.new()
        load_versioned(spark, root, wh, stamp, s, visible_before)
        update_funnel(wh, lake.stg("stg_trip"), lake.product_steps(), lake.rules(), stamp, s)
        update_parties(wh, stamp, s)
        counts = update_counts(wh, stamp)
    wh.table("dim_trip").publish(stamp.apply(lake.dim_trip()), sort_by=["tripid"])
    make_reports(wh, counts, stamp, s)
    return counts


# Data checks.


def check_not_null(spark, root) -> DataFrame:
    """Travel steps whose type is missing."""
    stg = Lake(spark, root).stg("stg_travelstep")
    return C.check_not_null(stg, "travelsteptype").select("travelstepid", "travelstepname")


def check_parent_required(spark, root) -> DataFrame:
    """Hotels, services, cities and bus route groups without a parent."""
    stg = Lake(spark, root).stg("stg_travelstep")
    where = F.col("travelsteptype").isin("Hotel", "DuringStayService", "City", "BusRouteGroup")
    return C.check_not_null(stg, "parentid", where=where).select("travelstepid", "travelsteptype")


def check_unique(spark, root) -> DataFrame:
    """Booking ids occurring in more than one raw export row."""
    return C.check_unique(read_raw(spark, root, "reservation"), "id")


def check_unique_combination(spark, root) -> DataFrame:
    """Trip-destination pairs stored more than once."""
    stg = Lake(spark, root).stg("stg_tripdestination")
    return C.check_unique_combination(stg, ["tripid", "travelstepid"])


def check_accepted_values(spark, root) -> DataFrame:
    """Trip type values outside the known trip types, with counts."""
    stg = Lake(spark, root).stg("stg_triptype")
    return C.check_accepted_values(stg, "type", TRIP_TYPES)


def check_accepted_range(spark, root) -> DataFrame:
    """Staged passengers whose child age lies outside 0 to 17."""
    stg = Lake(spark, root).stg("stg_passenger")
    return C.check_accepted_range(stg, "childageyears", 0, 17).select("passengerid", "childageyears")


def check_relationships(spark, root) -> DataFrame:
    """Travel steps whose parent id names no travel step."""
    stg = Lake(spark, root).stg("stg_travelstep")
    return C.check_relationships(stg, "parentid", stg, "travelstepid").select("travelstepid", "parentid")


def check_not_constant(spark, root) -> DataFrame:
    """Trip staging columns holding a single distinct value."""
    stg = Lake(spark, root).stg("stg_trip")
    cols = ["name", "primarydestinationid", "primarytype", "tripduration", "allowowncar", "requireowncar", "isarchived"]
    return C.check_not_constant(stg, cols)


def check_at_least_one(spark, root) -> DataFrame:
    """Trip dimension destination columns without any value."""
    cols = [
        "definingtype",
        "destinationid",
        "destinationtype",
        "destinationhotelid",
        "destinationcityid",
        "destinationcountryid",
        "destinationshipid",
    ]
    return C.check_at_least_one(Lake(spark, root).dim_trip(), cols)


def check_equal_rowcount(spark, root) -> DataFrame:
    """The trip dimension has as many rows as the trip staging table."""
    lake = Lake(spark, root)
    return C.check_equal_rowcount(lake.dim_trip(), lake.stg("stg_trip"))


def check_expression(spark, root) -> DataFrame:
    """Funnel rows whose abandoned step type disagrees with the stage."""
    predicate = (F.col("finalstage") == F.lit("ProductSelection")) == F.col("abandonproductsteptype").isNotNull()
    funnel = Lake(spark, root).funnel()
    return C.check_expression(funnel, predicate).select("reservationid", "finalstage", "abandonproductsteptype")


def _suite(spark, root, suite: str, warehouse: str | None) -> DataFrame:
    """Run a suite over the models it names, each computed once.

    Models that an earlier build stored in ``warehouse`` are read from there.
    The others are materialised with ``checkpoint()`` into the session's
    shared checkpoint folder, so the many check branches scan stored rows
    instead of recomputing the models, and a lost executor does not send
    them back to the raw exports.
    """
    checks = SUITES[suite]()
    names = {c.model for c in checks} | {c.other for c in checks if c.other}
    lake = Lake(spark, root, warehouse=warehouse)
    models = lake.models(sorted(names))
    stored = {name for name in names if warehouse and lake.warehouse.table(name).exists()}
    return run_suite(checks, {name: df if name in stored else df.checkpoint(eager=True) for name, df in models.items()})


def check_suite_staging(spark, root, warehouse: str | None = None) -> DataFrame:
    """Every declared check of the staging tables."""
    return _suite(spark, root, "staging", warehouse)


def check_suite_intermediate(spark, root, warehouse: str | None = None) -> DataFrame:
    """Every declared check of the intermediate models."""
    return _suite(spark, root, "intermediate", warehouse)


def check_suite_mart(spark, root, warehouse: str | None = None) -> DataFrame:
    """Every declared check of the marts."""
    return _suite(spark, root, "mart", warehouse)


def failed_check_rows(spark, root, warehouse: str | None = None, s: Settings = DEFAULT) -> DataFrame:
    """Build and store all models, then store every row that fails one of their declared checks."""
    wh = _warehouse(spark, warehouse, "failed-rows")
    result = build_all(spark, root, wh, s)
    checks = [check for suite in SUITES.values() for check in suite()]
    rows = C.failing_rows(checks, result.tables | result.computed, C.reported_failures(checks, result.checks))
    table = wh.table("failed_check_rows")
    table.publish(RunStamp.new().apply(rows), sort_by=["model", "check_name"])
    return table.read()


# Reports: from the raw exports, or from what an earlier build stored in ``warehouse``.


def conversion_by_year(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    return R.conversion_by_year(Lake(spark, root, s, warehouse).bookings(), s)


def abandonment_by_stage(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    return R.abandonment_by_stage(Lake(spark, root, s, warehouse).bookings(), s)


def abandonment_stage_share(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    return R.abandonment_stage_share(abandonment_by_stage(spark, root, s, warehouse))


def abandonment_by_step(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    return R.abandonment_by_step(Lake(spark, root, s, warehouse).bookings(), s)


def abandonment_step_share(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    return R.abandonment_step_share(abandonment_by_step(spark, root, s, warehouse))


def abandonment_by_structure(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    lake = Lake(spark, root, s, warehouse)
    return R.abandonment_by_structure(lake.bookings(), lake.dim_trip(), s)


def cohort_ship_hotel_ship(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    return R.cohort_ship_hotel_ship(abandonment_by_structure(spark, root, s, warehouse))


def cohort_ship_only(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    return R.cohort_ship_only(abandonment_by_structure(spark, root, s, warehouse))


def cohort_with_flights(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    return R.cohort_with_flights(abandonment_by_structure(spark, root, s, warehouse))


def segment_base(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    """The compared years' reservations with their party, saved as the view ``segment_base``.

    The segment reports can then be written as SQL over that view, e.g.
    ``named_query(spark, "by_group", "SELECT groupcategory, count(*) FROM
    segment_base WHERE departureyear = :year GROUP BY 1", {"year": 2024})``.
    """
    lake = Lake(spark, root, s, warehouse)
    return sink_view(R.segment_base(lake.funnel(), lake.groups(), s), "segment_base")


def segment_by_group(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    return R.segment_by_group(Lake(spark, root, s, warehouse).segments(), s)


def segment_by_group_age(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    return R.segment_by_group_age(Lake(spark, root, s, warehouse).segments(), s)


def segment_by_destination(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    lake = Lake(spark, root, s, warehouse)
    return R.segment_by_destination(lake.segments(), lake.dim_trip(), s)


def _segment_counts(spark, root, s: Settings, warehouse: str | None) -> DataFrame:
    """The by-destination counts, materialised once.

    The change reports read them several times (the top-k ranking, the
    relabelled sums, the totals); the table is an aggregate bounded by the
    catalogue's labels and segments, so it is checkpointed to the shared
    checkpoint folder rather than recomputed from the exports each time.
    """
    return segment_by_destination(spark, root, s, warehouse).checkpoint(eager=True)


def segment_global_change(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    return R.segment_global_change(segment_by_destination(spark, root, s, warehouse), s)


def segment_destination_change(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    return R.segment_destination_change(_segment_counts(spark, root, s, warehouse), s)


def segment_totals(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    return R.segment_totals(segment_by_destination(spark, root, s, warehouse), s)


def segment_change_matrix(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    by_dest = _segment_counts(spark, root, s, warehouse)
    return R.segment_change_matrix(R.segment_destination_change(by_dest, s), R.segment_totals(by_dest, s), s)


# Streaming maintenance of the versioned staging tables.


def _stream(spark, root, model: VersionedModel, warehouse, s) -> DataFrame:
    assert_conforms(spark, root, [model.source])
    wh = _warehouse(spark, warehouse, f"{model.name}-stream")
    source = stream_source_path(spark, raw_path(root, model.source))
    checkpoint = f"{wh.root}/_checkpoints/{model.name}"
    return run_staging_stream(spark, source, model, wh.table(model.name), checkpoint, s)


def stream_stg_reservation(spark, root, warehouse=None, s: Settings = DEFAULT) -> DataFrame:
    """The reservation staging table maintained from the export read as a stream."""
    return _stream(spark, root, STG_RESERVATION, warehouse, s)


def stream_stg_passenger(spark, root, warehouse=None, s: Settings = DEFAULT) -> DataFrame:
    """The passenger staging table maintained from the export read as a stream."""
    return _stream(spark, root, STG_PASSENGER, warehouse, s)


def stream_stg_person(spark, root, warehouse=None, s: Settings = DEFAULT) -> DataFrame:
    """The person staging table maintained from the export read as a stream."""
    return _stream(spark, root, STG_PERSON, warehouse, s)


def stage_reach_by_year(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    """Share of each departure year's reservations reaching each funnel stage."""
    return R.stage_reach_by_year(Lake(spark, root, s, warehouse).funnel(), s)


def conversion_by_channel(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    """Conversion per departure year for web-shop and sales-agent bookings."""
    lake = Lake(spark, root, s, warehouse, also={"stg_reservation": ("fromwebshop",)})
    return R.conversion_by_channel(lake.funnel(), lake.inputs("stg_reservation"), s)


def abandonment_by_month(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    """Abandonment stage counts per departure month of the compared years."""
    return R.abandonment_by_month(Lake(spark, root, s, warehouse).bookings(), s)


def party_by_trip_type(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    """Party category mix per defining trip type and departure year."""
    lake = Lake(spark, root, s, warehouse)
    return R.party_by_trip_type(lake.funnel(), lake.groups(), lake.dim_trip())


def booking_pace(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    """How far ahead confirmed reservations were on the books, per departure month."""
    return R.booking_pace(Lake(spark, root, s, warehouse).funnel())


def departure_forecast(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    """Confirmed reservations expected in each of the next twelve departure months."""
    return R.departure_forecast(Lake(spark, root, s, warehouse).funnel())


def step_dropout(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    """Share of the reservations reaching each product step that stopped there."""
    lake = Lake(spark, root, s, warehouse)
    return R.step_dropout(lake.funnel(), lake.product_steps(), lake.rules(), s)


def origin_destination_flows(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    """Travellers per departure year from each origin city to each destination city."""
    lake = Lake(spark, root, s, warehouse, also={"stg_passenger": ("origincityid",)})
    return R.origin_destination_flows(
        lake.inputs("stg_passenger"), lake.funnel(), lake.dim_trip(), lake.stg("stg_travelstep")
    )


def abandonment_mix_effect(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    """Each step's change in abandonment, split into trip structure and behaviour."""
    return R.abandonment_mix_effect(abandonment_by_structure(spark, root, s, warehouse), s)


# Customers and past states.


def abandonment_recovery(spark, root, s: Settings = DEFAULT) -> DataFrame:
    """Each abandoned reservation with the same customer's next confirmed one."""
    lake = Lake(spark, root, s, also={"stg_reservation": ("createtime", "customerpersonid")})
    return customers.abandonment_recovery(lake.funnel(), lake.inputs("stg_reservation"))


def build_customer_dimension(spark, root, warehouse=None, s: Settings = DEFAULT) -> DataFrame:
    """The customer dimension, stored."""
    lake = Lake(spark, root, s, also={"stg_reservation": ("customerpersonid",)})
    rows = customers.customer_dimension(lake.funnel(), lake.inputs("stg_reservation"), lake.stg("stg_person"))
    return _store(spark, warehouse, "dim_customer", rows, ["customerpersonid"])


def customer_retention(spark, root, s: Settings = DEFAULT, warehouse: str | None = None) -> DataFrame:
    """How many customers travel again in each year after their first confirmed trip."""
    lake = Lake(spark, root, s, warehouse, also={"stg_reservation": ("customerpersonid",)})
    return customers.customer_retention(lake.funnel(), lake.inputs("stg_reservation"))


def erase_anonymised_persons(spark, root, warehouse=None, s: Settings = DEFAULT) -> DataFrame:
    """Store the person export without the details of anonymised persons, and rebuild their staging table from it.

    Versions of the staging table from before still hold the details, so
    the rebuilt one goes to a warehouse of its own that then replaces the
    old one. Fails if the warehouse already has such versions.
    """
    assert_conforms(spark, root, ["person"])
    wh = _warehouse(spark, warehouse, "erased")
    if wh.table(STG_PERSON.name).exists():
        raise ValueError(f"{wh.root} holds older versions of {STG_PERSON.name}; name a new warehouse")
    cleaned = wh.table("person")
    cleaned.publish(customers.erase_anonymised(read_raw(spark, root, "person")), sort_by=["id"])
    full_refresh(cleaned.read(), STG_PERSON, wh.table(STG_PERSON.name), RunStamp.new(), s)
    return cleaned.read()


def funnel_month_starts(spark, root, s: Settings = DEFAULT) -> DataFrame:
    """Funnel stages of the bookings with departure ahead, as they were at the start of every month."""
    lake = Lake(spark, root, s)
    return _month_starts(lake.raw("reservation"), lake.stg("stg_trip"), lake.product_steps(), s)


def reservation_history(spark, root, warehouse=None, s: Settings = DEFAULT) -> DataFrame:
    """Every version of every booking with the time span in which it held, stored."""
    assert_conforms(spark, root, ["reservation"])
    rows = _history(read_raw(spark, root, "reservation"))
    stored = _store(spark, warehouse, "reservation_history", rows, ["reservationid", "version"])
    return stored.drop("loaded_at", "run_id")
