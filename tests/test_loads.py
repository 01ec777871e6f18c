from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tourlake.operators.incremental import align_columns
from tourlake.plans.loads import full_refresh, incremental_load, visible_at
from tourlake.plans.staging import STG_PASSENGER, STG_RESERVATION
from tourlake.sources.tables import RunStamp, SnapshotTable
from tests.rows import d, raw, ts

BOOKING = dict(status="Draft", tripid=1, departuredate=d("2024-05-01"), createtime=ts("2024-01-01 08:00:00"))


def _res(id_, modify, extracted, **kw):
    return {**BOOKING, "id": id_, "modifytime": ts(modify) if modify else None, "extractedat": ts(extracted), **kw}


def _rows(df):
    return {r.reservationid: r for r in df.drop("loaded_at", "run_id").collect()}


def test_incremental_load_semantics(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/stg_reservation")
    first = raw(spark, "reservation", [
        _res(1, "2024-01-01 10:00:00", "2024-01-01 12:00:00"),
        _res(2, "2024-01-01 09:00:00", "2024-01-01 12:00:00"),
        _res(3, "2024-01-01 09:30:00", "2024-01-01 12:00:00"),
    ])
    incremental_load(first, STG_RESERVATION, table, RunStamp.new())
    later = raw(spark, "reservation", [
        _res(4, "2024-01-01 10:00:00", "2024-01-02 00:00:00"),  # new key at the mark: inserted
        _res(2, "2024-01-01 11:00:00", "2024-01-02 00:00:00", status="Confirmed"),  # existing key: replaced
        _res(5, "2024-01-01 09:00:00", "2024-01-02 00:00:00"),  # new key before the mark: missed
        _res(6, None, "2024-01-02 00:00:00"),  # no change time: missed
        _res(3, "2024-01-01 12:00:00", "2024-01-02 00:00:00", mainreservationid=9),  # became an add-on
    ])
    result = incremental_load(later, STG_RESERVATION, table, RunStamp.new())
    assert result.mark == datetime(2024, 1, 1, 10, 0)
    rows = _rows(table.read())
    assert set(rows) == {1, 2, 3, 4}
    assert rows[2].status == "Confirmed"
    assert rows[3].status == "Draft"  # the old row stays


def test_replay_changes_only_stamps(spark, scratch, data_root):
    source = f"{data_root}/sf0.001"
    table = SnapshotTable(spark, f"{scratch}/stg_passenger")
    rawp = spark.read.parquet(f"{source}/passenger.parquet")
    incremental_load(visible_at(rawp, datetime(2024, 1, 1)), STG_PASSENGER, table, RunStamp.new())
    incremental_load(rawp, STG_PASSENGER, table, RunStamp.new())
    before = table.read()
    incremental_load(rawp, STG_PASSENGER, table, RunStamp.new())
    after = table.read()
    cols = [c for c in before.columns if c not in ("loaded_at", "run_id")]
    assert before.select(cols).exceptAll(after.select(cols)).count() == 0
    assert after.select(cols).exceptAll(before.select(cols)).count() == 0
    assert after.count() == before.count()


def _pax(id_, create, modify, extracted, months=None):
    return dict(id=id_, reservationid=1, createtime=ts(create), modifytime=ts(modify) if modify else None,
                extractedat=ts(extracted), agemonths=months, owncar=True)


def test_two_on_time_batches_equal_one_full_load(spark, scratch):
    first = [
        _pax(1, "2024-01-01 08:00:00", None, "2024-01-01 09:00:00"),
        _pax(2, "2024-01-01 08:00:00", "2024-01-01 10:00:00", "2024-01-01 11:00:00", 30),
        _pax(2, "2024-01-01 08:00:00", "2024-01-01 10:00:00", "2024-01-01 11:00:00", 30),
    ]
    second = [
        _pax(2, "2024-01-01 08:00:00", "2024-01-02 10:00:00", "2024-01-02 11:00:00", 42),
        _pax(3, "2024-01-02 08:00:00", None, "2024-01-02 09:00:00"),
        _pax(1, "2024-01-01 08:00:00", "2024-01-01 10:00:00", "2024-01-02 12:00:00", 7),
    ]
    inc = SnapshotTable(spark, f"{scratch}/inc")
    full = SnapshotTable(spark, f"{scratch}/full")
    incremental_load(raw(spark, "passenger", first), STG_PASSENGER, inc, RunStamp.new())
    incremental_load(raw(spark, "passenger", first + second), STG_PASSENGER, inc, RunStamp.new())
    full_refresh(raw(spark, "passenger", first + second), STG_PASSENGER, full, RunStamp.new())
    cols = [c for c in full.read().columns if c not in ("loaded_at", "run_id")]
    a, b = inc.read().select(cols), full.read().select(cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert {r.passengerid: r.childageyears for r in a.collect()} == {1: 0, 2: 3, 3: None}


def test_align_columns_adds_drops_and_retypes(spark):
    df = spark.createDataFrame([(1, "2", "gone")], "a bigint, b string, c string")
    target = spark.createDataFrame([], "b int, a bigint, new_col date").schema
    out = align_columns(df, target)
    assert out.columns == ["b", "a", "new_col"]
    assert out.first().asDict() == {"b": 2, "a": 1, "new_col": None}


def test_failed_write_is_never_published(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t")
    table.publish(spark.range(3))
    bad = spark.range(10).withColumn("x", F.when(F.col("id") == 7, F.raise_error(F.lit("stop"))).otherwise(F.lit(1)))
    with pytest.raises(Exception):
        table.publish(bad)
    assert table.versions() == [1]
    assert table.read().count() == 3
    assert table.publish(spark.range(5)) == 3
    assert table.read().count() == 5


def test_schema_conformance_flags_missing_and_mistyped_columns(spark, scratch):
    from tourlake.sources.raw import SchemaMismatch, assert_conforms, schema_conformance

    spark.createDataFrame([(1, "x", 3)], "id bigint, tripid string, extra int").write.parquet(f"{scratch}/triptype.parquet")
    rows = {(r.table_name, r.column_name): r for r in schema_conformance(spark, scratch, ["triptype", "trip"]).collect()}
    assert rows[("triptype", "tripid")].found_type == "string" and not rows[("triptype", "tripid")].ok
    assert rows[("triptype", "type")].found_type is None
    assert rows[("triptype", "extra")].expected_type is None
    assert rows[("trip", "id")].found_type is None and not rows[("trip", "id")].ok
    with pytest.raises(SchemaMismatch):
        assert_conforms(spark, scratch, ["triptype"])


@pytest.mark.parametrize("odd_first", [True, False])
@pytest.mark.parametrize(
    ("odd", "column", "found"),
    [
        ("tripid string, type string", "tripid", "string"),
        ("tripid bigint", "type", None),
        ("tripid bigint, type string, more int", "more", "int"),
    ],
)
def test_one_unlike_file_among_others_is_reported(spark, scratch, odd, column, found, odd_first):
    from tourlake.sources.raw import schema_conformance

    schemas = ["tripid bigint, type string", odd]
    for schema in schemas[::-1] if odd_first else schemas:
        spark.createDataFrame([], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/triptype.parquet")
    bad = schema_conformance(spark, scratch, ["triptype"]).where("NOT ok").collect()
    assert [(r.column_name, r.found_type) for r in bad] == [(column, found)]


def test_snapshot_without_marker_is_an_error(spark, scratch):
    conf, key = spark.sparkContext._jsc.hadoopConfiguration(), "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf.set(key, "false")
    try:
        with pytest.raises(RuntimeError, match="_SUCCESS"):
            SnapshotTable(spark, f"{scratch}/t").publish(spark.range(3))
    finally:
        conf.unset(key)


def test_catalogue_extract_and_stream_stop_on_a_mismatch(spark, scratch):
    from tourlake import jobs
    from tourlake.sources.raw import SchemaMismatch

    for name in ("triptype", "reservation"):
        spark.createDataFrame([("1",)], "id string" if name == "reservation" else "tripid string").write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.build_stg_triptype, jobs.incremental_extract_reservation, jobs.stream_stg_reservation):
        with pytest.raises(SchemaMismatch):
            job(spark, scratch)


def test_raw_exports_conform(spark, data_root):
    from tourlake.sources.raw import schema_conformance

    assert schema_conformance(spark, f"{data_root}/sf0.01").where("NOT ok").count() == 0


def test_a_load_writes_only_its_own_rows(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t")
    table.publish(spark.range(10_000).select("id", F.lit("old").alias("state")))
    changed = spark.createDataFrame([(3, "new", False), (10_000, "new", False), (7, None, True)], "id long, state string, _deleted boolean")
    assert table.upsert(changed, "id") == 2
    assert sum(1 for f in table.read().inputFiles() if "changes-00000002" in f) == sum(1 for f in table._latest(table._complete()[1:]).inputFiles())
    rows = dict(table.read().collect())
    assert len(rows) == 10_000 and 7 not in rows and {i for i, state in rows.items() if state == "new"} == {3, 10_000}
    assert table.read(1).count() == 10_000 and dict(table.read(1).collect())[3] == "old"
    assert sorted(r.id for r in table.changes(1).collect()) == [3, 7, 10_000] and table.changes(2).isEmpty() and table.changes(None) is None


def test_changes_are_folded_without_changing_rows(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t")
    table.publish(spark.range(50).select("id", F.lit(0).alias("n")))
    for n in range(1, 6):
        table.upsert(spark.range(n, 50, 7).select("id", F.lit(n).alias("n")), "id")
    assert "folded" in {v.kind for v in table._complete()}
    assert dict(table.read().collect()) == {i: max([n for n in range(1, 6) if i >= n and (i - n) % 7 == 0], default=0) for i in range(50)}
    assert {r.id for r in table.changes(1).collect()} == {i for i in range(50) if any(i >= n and (i - n) % 7 == 0 for n in range(1, 6))}


def test_tables_with_equal_buckets_are_joined_without_a_shuffle(spark, scratch):
    from tourlake.sources.tables import Buckets

    tables = [SnapshotTable(spark, f"{scratch}/{name}") for name in "ab"]
    for table in tables:
        table.publish(spark.range(2_000).select("id", (F.col("id") % 3 + 2019).cast("int").alias("year")), buckets=Buckets("id", 4, "year"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        joined = tables[0].read().join(tables[1].read().select("id"), "id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert joined.count() == 2_000
    assert all("year=2019" in f for f in tables[0].read().where("year = 2019").inputFiles())
