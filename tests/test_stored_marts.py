"""Jobs on stored marts: funnel updates, reports and the model catalogue."""

from tests.compare import STAMPS, compare, duck
from tests.rows import d, raw, ts
from tourlake import jobs
from tourlake.plans.builds import MODEL_ORDER
from tourlake.plans.funnel_sql import NIGHTLY_REFRESH_SQL
from tourlake.plans.loads import incremental_load
from tourlake.plans.report_book import REPORT_KEYS, as_measures
from tourlake.plans.staging import VERSIONED_MODELS, stg_trip, stg_tripphase
from tourlake.plans.trips import trip_product_steps
from tourlake.plans.updates import COUNTED_BY, booking_counts, update_counts, update_funnel, update_parties
from tourlake.sources.seed import CutoffRules
from tourlake.sources.tables import Buckets, RunStamp, Warehouse


def test_funnel_update_replaces_only_changed_reservations(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    changes = {r.reservationid: r for r in jobs.incremental_reservation_funnel(spark, root, str(tmp_path)).collect()}
    fact = Warehouse(spark, str(tmp_path)).table("fct_reservation_funnel")
    assert fact.versions() == [1, 2]
    missing, extra, _ = compare(fact.read(), root, NIGHTLY_REFRESH_SQL)
    assert not missing and not extra
    before, after = ({r.reservationid: r.asDict() for r in fact.read(v).collect()} for v in (1, 2))

    def values(row):
        return row and {k: v for k, v in row.items() if k not in STAMPS}

    differing = {i for i in before | after if values(before.get(i)) != values(after.get(i))}
    assert set(changes) == differing and differing
    for i, row in changes.items():
        assert row.change == ("inserted" if i not in before else "deleted" if i not in after else "updated")
        assert row.old_finalstage == before.get(i, {}).get("finalstage") and row.new_finalstage == after.get(i, {}).get("finalstage")
    assert all(before[i] == after[i] for i in set(before) - differing)  # stamps included

    lake = jobs.Lake(spark, root)
    again = update_funnel(Warehouse(spark, str(tmp_path)), lake.stg("stg_trip"), lake.product_steps(), lake.rules(), RunStamp.new())
    assert again.isEmpty() and fact.versions() == [1, 2]


def test_reports_are_made_from_the_stored_funnel(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    cells = jobs.nightly_reports(spark, root, str(tmp_path))
    assert "reservation.parquet" not in " ".join(cells.inputFiles())
    rows = {(r.report, r.key1, r.key2, r.measure): r.value for r in cells.collect()}
    assert len(rows) == cells.count() and {k[0] for k in rows} == set(REPORT_KEYS)
    _, expected = duck(
        root,
        f"""SELECT departureyear, count(*), count(*) FILTER (WHERE finalstage = 'Confirmed') FROM ({NIGHTLY_REFRESH_SQL})
        WHERE departuredate BETWEEN DATE '2019-01-01' AND DATE '2024-12-31' GROUP BY departureyear""",
    )
    for year, total, confirmed in expected:
        assert rows["conversion_by_year", str(year), None, "total_reservations"] == total
        assert rows["conversion_by_year", str(year), None, "confirmed"] == confirmed


def test_catalogue_counts_and_names(spark, data_root):
    rows = {(r.model, r.column_name): r for r in jobs.model_catalog(spark, f"{data_root}/sf0.001").collect()}
    assert {m for m, _ in rows} == set(MODEL_ORDER)
    for model in MODEL_ORDER:
        table = spark.sql(f"SELECT * FROM {model}").drop(*STAMPS).toPandas()
        for column in table.columns:
            got = rows[model, column]
            assert (got.row_count, got.null_count, got.distinct_count) == (
                len(table), table[column].isna().sum(), table[column].nunique()), (model, column)


def test_funnel_files_hold_separate_dates(spark, tmp_path):
    from pyspark.sql import functions as F

    table = Warehouse(spark, str(tmp_path)).table("t")
    off = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(off)
    spark.conf.set(off, "false")
    try:
        table.publish(spark.range(0, 1000, 1, 4).withColumn("d", F.col("id") % 50), sort_by=["d", "id"], spread=True)
    finally:
        spark.conf.set(off, before)
    spans = table.read().groupBy(F.input_file_name()).agg(F.min(F.struct("d", "id")).alias("a"), F.max(F.struct("d", "id")).alias("b"))
    spans = sorted((tuple(r.a), tuple(r.b)) for r in spans.collect())
    assert len(spans) > 1 and all(x[1] < y[0] for x, y in zip(spans, spans[1:]))


def test_marts_are_written_by_more_tasks_than_buckets(spark, tmp_path):
    from pyspark.sql import functions as F

    table, written = Warehouse(spark, str(tmp_path)).table("t"), []
    rows = spark.range(1000).selectExpr("id", "int(id % 20) AS y")
    off = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(off)
    spark.conf.set(off, "false")
    try:
        table.publish(rows, buckets=Buckets("id", 2, "y"), watch=lambda df: written.append(df) or df)
        assert written[0].select(F.spark_partition_id()).distinct().count() > 2
    finally:
        spark.conf.set(off, before)
    stored = table.read()
    assert len(stored.inputFiles()) == 40  # one for each bucket of each folder
    assert stored.select("id", "y").exceptAll(rows).isEmpty() and stored.count() == 1000


def test_reports_from_updated_counts_equal_those_of_a_full_refresh(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.01"
    counts = jobs.update_report_counts(spark, root, str(tmp_path / "updated"))
    wh = Warehouse(spark, str(tmp_path / "updated"))
    assert wh.table("report_counts")._complete()[0].kind == "snapshot" and len(wh.table("report_counts").versions()) > 1
    afresh = booking_counts(wh.read("fct_reservation_funnel"), wh.read("dim_passengergroup"))
    assert counts.exceptAll(afresh).isEmpty() and afresh.exceptAll(counts).isEmpty()

    cells = {tuple(r)[:4]: r.value for r in jobs.nightly_reports(spark, root, str(tmp_path / "full")).collect()}
    for name in REPORT_KEYS:
        stored = wh.read(f"report_{name}").drop(*STAMPS)
        assert {tuple(r)[:4]: r.value for r in as_measures(stored, name).collect()} == {k: v for k, v in cells.items() if k[0] == name}

    # Single reports read what is stored: there are no exports in the folder they are given.
    for name in ("conversion_by_year", "cohort_ship_only", "segment_by_group_age", "segment_change_matrix"):
        report = getattr(jobs, name)(spark, "no-exports", warehouse=wh.root)
        assert {tuple(r)[:4]: r.value for r in as_measures(report, name).collect()} == {k: v for k, v in cells.items() if k[0] == name}
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = jobs.segment_base(spark, "no-exports", warehouse=str(tmp_path / "full"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_updates_work_out_only_what_a_load_changed(spark, tmp_path):
    """Made-up bookings: one confirmed later, one whose passenger moves to another, one whose person gets a birth date."""
    at = {"createtime": ts("2024-01-01 08:00:00"), "extractedat": ts("2024-01-02 00:00:00")}
    booking = dict(at, status="Draft", tripid=1, departuredate=d("2024-05-01"), firstundecidedreservationview="PassengerInfo", modifytime=ts("2024-01-01 09:00:00"))
    day2 = {"modifytime": ts("2024-01-03 09:00:00")}
    tables = {
        "reservation": [dict(booking, id=i) for i in range(200)],
        "passenger": [dict(at, id=i, reservationid=i, personid=i) for i in range(200)],
        "person": [dict(at, id=i) for i in range(200)],
        "trip": [dict(id=1, name="A"), dict(id=2, name="B")],
        "tripphase": [dict(id=1, tripid=1, index=0, type="Ship")],
        "reconfigured_trips": [],
    }
    changed = {
        "reservation": [dict(booking, id=5, status="Confirmed", **day2)],
        "passenger": [dict(at, id=7, reservationid=8, personid=7, **day2)],
        "person": [dict(at, id=9, dateofbirth=ts("1950-03-01 00:00:00"), **day2)],
    }
    wh = Warehouse(spark, str(tmp_path))

    def update(rows, **trip_names):
        stamp = RunStamp.new()
        for name, model in VERSIONED_MODELS.items():
            incremental_load(raw(spark, model.source, rows[model.source]), model, wh.table(name), stamp)
        trip = stg_trip(raw(spark, "trip", tables["trip"])).replace(trip_names, subset=["name"])
        steps = trip_product_steps(stg_tripphase(raw(spark, "tripphase", tables["tripphase"])))
        rules = CutoffRules.from_rules(raw(spark, "reconfigured_trips", []))
        return update_funnel(wh, trip, steps, rules, stamp), update_parties(wh, stamp), update_counts(wh, stamp)

    update(tables)
    funnel, parties, counts = update(changed)
    assert [(r.reservationid, r.change) for r in funnel.collect()] == [(5, "updated")]
    assert {r.reservationid: (r.old and r.old.numpassengers, r.new and r.new.numpassengers) for r in parties.collect()} == {7: (1, None), 8: (1, 2), 9: (1, 1)}
    assert wh.table("fct_reservation_funnel").changes(1).count() == 1
    found = {(r.finalstage, r.groupcategory, r.adultagecategory): r.reservations for r in counts.collect()}
    assert found == {
        ("Confirmed", "AdultSolo", None): 1, ("PassengerInfo", None, None): 1, ("PassengerInfo", "AdultCouple", None): 1,
        ("PassengerInfo", "AdultSolo", "Pensioner"): 1, ("PassengerInfo", "AdultSolo", None): 196,
    }
    # A renamed trip changes all its reservations, though none of them was loaded.
    funnel, _, _ = update({name: [] for name in ("reservation", "passenger", "person")}, A="A2")
    assert funnel.count() == 200 and wh.read("fct_reservation_funnel").where("tripname = 'A2'").count() == 200


def test_a_named_table_holds_its_changes(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "it`s")).table("t")
    table.publish(spark.range(50_000).selectExpr("id", "'a' AS t"))  # large enough for the changes to stay beside it
    table.name("default.named_rows")
    assert spark.newSession().table("default.named_rows").count() == 50_000
    table.upsert(spark.createDataFrame([(1, "b", False), (2, "b", True)], "id bigint, t string, _deleted boolean"), "id")
    # A later load has one column more and changes a row again.
    table.upsert(spark.createDataFrame([(1, "c", 5), (60_000, None, 6)], "id bigint, t string, n int"), "id")
    assert len(table.versions()) == 3
    table.name("default.named_rows")
    named = spark.newSession().sql("SELECT * FROM default.named_rows")
    rows = set(map(tuple, named.collect()))
    assert rows == set(map(tuple, table.read().select(named.columns).collect())) and named.count() == len(rows) == 50_000
    assert (1, "c", 5) in rows and (60_000, None, 6) in rows and (0, "a", None) in rows


def test_models_keep_their_names_in_other_sessions(spark, data_root, tmp_path):
    listed = jobs.refresh_model_views(spark, f"{data_root}/sf0.001", str(tmp_path)).collect()
    assert sorted(r.model for r in listed) == sorted(MODEL_ORDER)
    other, wh = spark.newSession(), Warehouse(spark, str(tmp_path))
    for r in listed:
        assert other.sql(f"SELECT * FROM {r.view_name}").count() == r.row_count > 0
    for model in ("fct_reservation_funnel", "stg_person"):
        named, stored = other.table(f"default.{model}"), wh.read(model)
        assert set(map(tuple, named.select(stored.columns).collect())) == set(map(tuple, stored.collect()))


def test_loads_of_separate_tables_run_side_by_side(spark, data_root, tmp_path, monkeypatch):
    from threading import Barrier

    from tourlake.plans import builds

    together = Barrier(len(VERSIONED_MODELS), timeout=60)  # breaks if a load waits for another to end

    def load(*args):
        together.wait()
        return incremental_load(*args)

    monkeypatch.setattr(builds, "incremental_load", load)
    loaded = builds.load_versioned(spark, f"{data_root}/sf0.001", Warehouse(spark, str(tmp_path)), RunStamp.new())
    assert list(loaded) == list(VERSIONED_MODELS) and all(not rows.isEmpty() for rows in loaded.values())
