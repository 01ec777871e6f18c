"""Building every model in dependency order.

Staging tables and marts are stored as snapshot tables; the two reused
intermediate tables (the travel-step hierarchy and the product steps) are
stored too, and the other intermediate models stay lazy views over the
stored tables. Reading stored tables back cuts the lineage, so a lost
executor only recomputes from the last stored layer. Checks of single rows and
columns are counted while a table is written, the others run after the build;
failures are stored and reported but never stop it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourlake.operators.checks import CheckedWrites, run_suite
from tourlake.operators.relational import map_values
from tourlake.plans.funnel import reservation_funnel
from tourlake.plans.loads import full_refresh, incremental_load, visible_at
from tourlake.plans.passengers import passenger_group, reservation_passenger_bio
from tourlake.plans.staging import CATALOGUE_MODELS, VERSIONED_MODELS
from tourlake.plans.steps import side_by_side
from tourlake.plans.suites import SUITES
from tourlake.plans.trips import dim_trip, trip_models
from tourlake.plans.updates import mart_buckets
from tourlake.settings import DEFAULT, Settings
from tourlake.sources.raw import assert_conforms, read_raw
from tourlake.sources.seed import CutoffRules
from tourlake.sources.tables import RunStamp, Warehouse

log = logging.getLogger(__name__)

MODEL_ORDER = (
    "stg_reservation",
    "stg_passenger",
    "stg_person",
    "stg_trip",
    "stg_tripphase",
    "stg_travelstep",
    "stg_tripdestination",
    "stg_triptype",
    "int_travelstephierarchy",
    "int_triptypepriority",
    "int_tripdestinationpriority",
    "int_tripphasecounts",
    "int_tripproductstep",
    "int_reservationpassengerbio",
    "fct_reservation_funnel",
    "dim_passengergroup",
    "dim_trip",
)

# Intermediate models stored because later models reuse them; the rest stay views.
STORED_INTERMEDIATE = ("int_travelstephierarchy", "int_tripproductstep")

SORT_KEYS = {
    "stg_reservation": ["reservationid"],
    "stg_passenger": ["reservationid", "passengerid"],
    "stg_person": ["personid"],
    "stg_trip": ["tripid"],
    "stg_tripphase": ["tripid", "tripphaseindex"],
    "stg_travelstep": ["travelstepid"],
    "stg_tripdestination": ["tripid"],
    "stg_triptype": ["tripid"],
    "int_travelstephierarchy": ["travelstepid"],
    "int_tripproductstep": ["tripid", "productstepindex"],
    "dim_trip": ["tripid"],
}

# Reports join these two by reservation and filter them by departure year.
BUCKETED = ("fct_reservation_funnel", "dim_passengergroup")


@dataclass
class BuildResult:
    """Tables of a build: stored ones read back, lazy ones as plans; and the check report."""

    warehouse: Warehouse
    tables: dict[str, DataFrame]
    written: dict[str, bool]
    checks: DataFrame | None = None
    #: Views that the build had to compute, as checkpointed rows.
    computed: dict[str, DataFrame] = field(default_factory=dict)


def _declared_checks() -> CheckedWrites:
    return CheckedWrites([check for suite in SUITES.values() for check in suite()])


def _store(
    wh: Warehouse, name: str, df: DataFrame, stamp: RunStamp | None, checked: CheckedWrites, s: Settings = DEFAULT
) -> DataFrame:
    table, rows = wh.table(name), stamp.apply(df) if stamp else df
    buckets = mart_buckets(s) if name in BUCKETED else None
    table.publish(rows, sort_by=SORT_KEYS.get(name), buckets=buckets, watch=checked.on(name))
    return table.read().select(rows.columns)


def _without_stamps(df: DataFrame) -> DataFrame:
    return df.drop("loaded_at", "run_id")


def build_downstream(
    spark: SparkSession,
    raw_root: str,
    wh: Warehouse,
    staging: dict[str, DataFrame],
    stamp: RunStamp,
    checked: CheckedWrites,
    s: Settings = DEFAULT,
) -> BuildResult:
    """Intermediate models and marts over stored staging tables, then the suites.

    ``checked`` has watched the staging tables that were written as a whole.
    """
    stg = {k: _without_stamps(v) for k, v in staging.items()}
    tables: dict[str, DataFrame] = dict(staging)
    written = {k: True for k in staging}
    trips = trip_models(stg, s)
    for name in ("int_triptypepriority", "int_tripdestinationpriority", "int_tripphasecounts"):
        tables[name] = trips[name]
        written[name] = False
    bio = reservation_passenger_bio(stg["stg_reservation"], stg["stg_passenger"], stg["stg_person"], s)
    tables["int_reservationpassengerbio"] = bio
    written["int_reservationpassengerbio"] = False
    # Later models, the checks and the row counts share one computation of
    # these views in the shared checkpoint folder.
    views = ("int_triptypepriority", "int_tripdestinationpriority", "int_tripphasecounts", "int_reservationpassengerbio")
    stores = [partial(_store, wh, name, trips[name], None, checked) for name in STORED_INTERMEDIATE]
    made = side_by_side(spark, [partial(tables[name].checkpoint, eager=True) for name in views] + stores)
    computed = dict(zip(views, made))
    tables |= zip(STORED_INTERMEDIATE, made[len(views) :])
    written |= dict.fromkeys(STORED_INTERMEDIATE, True)

    rules = CutoffRules.from_rules(read_raw(spark, raw_root, "reconfigured_trips"))
    funnel = reservation_funnel(stg["stg_reservation"], stg["stg_trip"], tables["int_tripproductstep"], rules, s)
    parties = passenger_group(computed["int_reservationpassengerbio"], s)
    dim = dim_trip(
        stg["stg_trip"],
        computed["int_triptypepriority"],
        computed["int_tripdestinationpriority"],
        tables["int_travelstephierarchy"],
        computed["int_tripphasecounts"],
    )
    marts = {"fct_reservation_funnel": funnel, "dim_passengergroup": parties, "dim_trip": dim}
    tables |= zip(marts, side_by_side(spark, [partial(_store, wh, name, df, stamp, checked, s) for name, df in marts.items()]))
    written |= dict.fromkeys(marts, True)

    readable, measured = tables | computed, checked.failures()
    # All suites run as one, so that keys checked by several are counted once.
    declared = [(suite, check) for suite, checks in SUITES.items() for check in checks()]
    suite_of = sorted({check.model: suite for suite, check in declared}.items())
    report = run_suite([check for _, check in declared], readable, measured)
    report = report.withColumn("suite", map_values("model", suite_of, None))
    checks = wh.table("check_results")
    checks.publish(stamp.apply(report))
    stored = checks.read()
    failed = stored.where(~F.col("passed")).select("suite", "model", "check_name").collect()
    if failed:
        names = ", ".join(f"{r.suite}:{r.model}.{r.check_name}" for r in failed)
        log.warning("%d data checks failed (build kept; see check_results): %s", len(failed), names)
    return BuildResult(wh, tables, written, stored, computed)


def build_all(spark: SparkSession, raw_root: str, wh: Warehouse, s: Settings = DEFAULT) -> BuildResult:
    """Full refresh of every staging table, then every downstream model and the checks."""
    assert_conforms(spark, raw_root)
    stamp, checked = RunStamp.new(), _declared_checks()
    side_by_side(
        spark,
        [
            partial(full_refresh, read_raw(spark, raw_root, model.source), model, wh.table(name), stamp, s, checked.on(name))
            for name, model in VERSIONED_MODELS.items()
        ],
    )
    staging = {name: wh.read(name) for name in VERSIONED_MODELS}
    staging.update(rebuild_catalogue(spark, raw_root, wh, stamp, checked))
    return build_downstream(spark, raw_root, wh, staging, stamp, checked, s)


def rebuild_catalogue(
    spark: SparkSession, raw_root: str, wh: Warehouse, stamp: RunStamp, checked: CheckedWrites
) -> dict[str, DataFrame]:
    """Rebuild the five catalogue staging tables in full."""
    stored = side_by_side(
        spark,
        [
            partial(_store, wh, name, model(read_raw(spark, raw_root, source)), stamp, checked)
            for name, (source, model) in CATALOGUE_MODELS.items()
        ],
    )
    return dict(zip(CATALOGUE_MODELS, stored))


def load_versioned(
    spark: SparkSession,
    raw_root: str,
    wh: Warehouse,
    stamp: RunStamp,
    s: Settings = DEFAULT,
    visible_before: datetime | None = None,
) -> dict[str, DataFrame]:
    """Incremental loads of the three versioned staging tables, as one run."""
    side_by_side(
        spark,
        [
            partial(incremental_load, visible_at(read_raw(spark, raw_root, model.source), visible_before), model, wh.table(name), stamp, s)
            for name, model in VERSIONED_MODELS.items()
        ],
    )
    return {name: wh.read(name) for name in VERSIONED_MODELS}


def nightly_refresh(spark: SparkSession, raw_root: str, wh: Warehouse, s: Settings = DEFAULT) -> BuildResult:
    """The scheduled run: incremental staging loads, catalogue rebuild, models, checks."""
    assert_conforms(spark, raw_root)
    stamp, checked = RunStamp.new(), _declared_checks()
    staging = load_versioned(spark, raw_root, wh, stamp, s)
    staging.update(rebuild_catalogue(spark, raw_root, wh, stamp, checked))
    return build_downstream(spark, raw_root, wh, staging, stamp, checked, s)


_BUILD_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
        T.StructField("written", T.BooleanType(), False),
    ]
)


def build_summary(spark: SparkSession, result: BuildResult) -> DataFrame:
    """One row per model: its row count and whether it is stored."""
    tables = result.tables | result.computed
    rows = [(name, tables[name].count(), result.written[name]) for name in MODEL_ORDER]
    return spark.createDataFrame(rows, _BUILD_SCHEMA)
