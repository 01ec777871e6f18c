import pytest
from pyspark.sql import functions as F

from tourlake.operators import checks as C
from tourlake.operators.checks import Check, CheckedWrites, failing_rows, reported_failures, run_suite
from tourlake.plans.builds import build_all
from tourlake.plans.suites import SUITES
from tourlake.sources.tables import Buckets, Warehouse


def test_each_check_catches_a_planted_fault(spark):
    df = spark.createDataFrame(
        [(1, "Hotel", 5, 1), (2, "Hotel", None, 1), (2, "Bogus", 20, None), (None, "City", 7, 3)],
        "id bigint, kind string, age int, parent bigint",
    )
    assert C.check_not_null(df, "age").count() == 1
    assert [tuple(r) for r in C.check_unique(df, "id").collect()] == [(2, 2)]
    assert [tuple(r) for r in C.check_unique_combination(df, ["kind", "parent"]).collect()] == [("Hotel", 1, 2)]
    assert [tuple(r) for r in C.check_accepted_values(df, "kind", ["Hotel", "City"]).collect()] == [("Bogus", 1)]
    assert C.check_accepted_range(df, "age", 0, 17).select("age").first().age == 20
    assert C.check_accepted_range(df, "age", F.lit(6), None).count() == 1
    assert [r.parent for r in C.check_relationships(df, "parent", df, "id").collect()] == [3]
    constant = {r.column_name: r.passes for r in C.check_not_constant(df.withColumn("k", F.lit("x")), ["k", "kind"]).collect()}
    assert constant == {"k": False, "kind": True}
    assert {r.column_name: r.passes for r in C.check_at_least_one(df.withColumn("e", F.lit(None).cast("int")), ["e", "age"]).collect()} == {"e": False, "age": True}
    assert C.check_equal_rowcount(df, df.limit(2)).first().passes is False
    assert C.check_expression(df, "age < 10").count() == 1  # NULL age passes


def test_null_passes_and_all_null_is_not_constant(spark):
    df = spark.createDataFrame([(None,), (None,)], "v int")
    assert C.check_accepted_values(df, "v", [1]).count() == 0
    assert C.check_accepted_range(df, "v", 0, 1).count() == 0
    assert C.check_unique(df, "v").count() == 0
    assert C.check_not_constant(df, ["v"]).first().passes is True


def test_suite_reports_each_check(spark):
    parent = spark.createDataFrame([(1,), (2,)], "id bigint")
    child = spark.createDataFrame([(1, 1, "a"), (2, 3, "b"), (3, None, "b")], "id bigint, pid bigint, t string")
    checks = [
        Check("child", "not_null", "pid"),
        Check("child", "relationships", "pid", other="parent", other_column="id"),
        Check("child", "accepted_values", "t", values=("a",)),
        Check("child", "not_null", "pid", where="t = 'a'"),
        Check("child", "not_constant", "t"),
        Check("child", "unique", "id"),
        Check("child", "equal_rowcount", other="parent"),
        Check("child", "expression", expression="id <= 3", name="small_ids"),
    ]
    report = {r.check_name + (r.row_filter or ""): r for r in run_suite(checks, {"child": child, "parent": parent}).collect()}
    assert report["not_null(pid)"].failures == 1
    assert report["not_null(pid)t = 'a'"].failures == 0
    assert report["relationships(pid)"].failures == 1
    assert report["accepted_values(t)"].failures == 2
    assert report["not_constant(t)"].passed
    assert report["unique(id)"].passed and report["small_ids"].passed
    assert report["equal_rowcount(*)"].failures == 1


def test_failing_rows_are_named_with_their_check(spark):
    parent = spark.createDataFrame([(1,), (2,)], "id bigint")
    child = spark.createDataFrame([(1, 1, "a"), (1, 3, None), (3, None, "b"), (4, 2, None), (5, 2, None)], "id bigint, pid bigint, t string")
    checks = [
        Check("child", "not_null", "pid"),
        Check("child", "accepted_values", "t", values=("a",)),
        Check("child", "unique", "id"),
        Check("child", "unique_combination", columns=("pid", "t")),
        Check("child", "relationships", "pid", other="parent", other_column="id"),
        Check("child", "not_constant", "t"),
    ]
    found = {}
    for r in failing_rows(checks, {"child": child, "parent": parent}).collect():
        found.setdefault(r.check_name, []).append(r.failed_row)
    assert found == {
        "not_null(pid)": ['{"id":3,"pid":null,"t":"b"}'],
        "accepted_values(t)": ['{"id":3,"pid":null,"t":"b"}'],
        "unique(id)": ['{"id":1,"pid":1,"t":"a"}', '{"id":1,"pid":3,"t":null}'],
        "unique_combination(pid,t)": ['{"id":4,"pid":2,"t":null}', '{"id":5,"pid":2,"t":null}'],
        "relationships(pid)": ['{"id":1,"pid":3,"t":null}'],
    }


def test_rows_are_looked_up_only_for_checks_that_failed(spark, tmp_path):
    spark.range(100).selectExpr("id % 99 AS id", "id AS pid", "'a' AS t").write.parquet(f"{tmp_path}/child")
    spark.range(98).write.parquet(f"{tmp_path}/parent")
    tables = {name: spark.read.parquet(f"{tmp_path}/{name}") for name in ("child", "parent")}
    checks = [
        Check("child", "unique", "id"),
        Check("child", "relationships", "pid", other="parent", other_column="id"),
        Check("child", "accepted_values", "t", values=("a",)),
        Check("parent", "unique", "id"),
    ]
    failures = reported_failures(checks, run_suite(checks, tables))
    assert list(failures.values()) == [1, 2, 0, 0]
    found = failing_rows(checks, tables, failures)
    assert sorted(found.collect()) == sorted(failing_rows(checks, tables).collect()) and found.count() == 4
    passed = failing_rows(checks[2:], tables, failures)
    assert passed.isEmpty() and not passed.inputFiles()


def test_columns_around_one_key_are_shuffled_once(spark, tmp_path):
    spark.range(10).write.parquet(f"{tmp_path}/t")
    tables = {name: spark.read.parquet(f"{tmp_path}/t") for name in ("parent", "a", "b")}
    checks = [Check(name, "unique", "id") for name in tables]
    checks += [Check(name, "relationships", "id", other="parent", other_column="id") for name in ("a", "b")]
    report = run_suite(checks, tables)
    assert report.where("passed").count() == len(checks)
    assert report._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    ("suite", "model", "schema", "rows", "failures"),
    [
        ("staging", "stg_triptype", "tripid bigint, type string", [(1, "Tour"), (1, "Tour"), (2, "Safari")],
         {"accepted_values(type)": 1, "unique_combination(tripid,type)": 1}),
        ("intermediate", "int_tripphasecounts",
         "tripid bigint, tripnumshipphases int, tripnumhotelphases int, tripnumflightphases int, tripnumbusphases int,"
         " tripnumduringstayservicephases int, tripnumphases int",
         [(1, 1, 0, 2, 0, 0, 3), (2, 1, 0, 0, 0, 0, 2), (3, 0, 0, 3, 0, 0, 3)],
         {"phase_types_add_up": 1, "accepted_range(tripnumflightphases)": 1}),
        ("mart", "fct_reservation_funnel",
         "reservationid bigint, tripid bigint, finalstage string, abandonproductsteptype string, abandonproductstepindex int,"
         " totalproductsteps int, is_confirmed boolean, funnel_progress double",
         [(1, 1, "ProductSelection", None, 0, 3, False, 0.0), (2, 1, "Confirmed", "hotel", None, None, True, 1.0), (3, 1, None, None, None, None, None, None)],
         {"not_null(abandonproductsteptype)": 1, "product_step_only_where_selection_stopped": 1}),
    ],
)
def test_declared_checks_find_a_planted_fault(spark, suite, model, schema, rows, failures):
    checks = [c for c in SUITES[suite]() if c.model == model and c.other is None]
    report = run_suite(checks, {model: spark.createDataFrame(rows, schema)}).where("NOT passed")
    assert {r.check_name: r.failures for r in report.collect()} == failures


@pytest.mark.parametrize("buckets", [None, Buckets("id", 2, "t")])
def test_checks_are_counted_while_a_table_is_written(spark, tmp_path, buckets):
    rows = spark.createDataFrame([(1, 5, "a"), (2, None, "b"), (3, 40, "b"), (3, None, "b")], "id bigint, v int, t string")
    checks = [
        Check("m", "not_null", "v"),
        Check("m", "not_null", "v", where="t = 'a'"),
        Check("m", "accepted_range", "v", min_value=0, max_value=17),
        Check("m", "not_constant", "v", where="id < 3"),
        Check("m", "unique", "id"),
    ]
    written = CheckedWrites(checks + [Check("never_written", "not_null", "v")])
    table = Warehouse(spark, str(tmp_path)).table("m")
    table.publish(rows, sort_by=["id"], buckets=buckets, watch=written.on("m"))
    measured = written.failures()
    assert list(measured.values()) == [2, 0, 1, 1]
    stored = {"m": table.read()}
    assert set(run_suite(checks, stored, measured).collect()) == set(run_suite(checks, stored).collect())
    # Only the repeated key needs the stored table again.
    assert not run_suite(checks[:-1], stored, measured).inputFiles() and run_suite(checks[-1:], stored, measured).inputFiles()


def test_counted_checks_of_an_empty_table_equal_those_of_a_scan(spark, tmp_path):
    checks = [Check("m", "not_null", "v"), Check("m", "at_least_one", "v"), Check("m", "not_constant", "v")]
    written, table = CheckedWrites(checks), Warehouse(spark, str(tmp_path)).table("m")
    table.publish(spark.createDataFrame([], "v int"), watch=written.on("m"))
    stored = {"m": table.read()}
    assert set(run_suite(checks, stored, written.failures()).collect()) == set(run_suite(checks, stored).collect())


def test_a_build_reports_what_its_suites_find_in_the_stored_tables(spark, data_root, tmp_path):
    result = build_all(spark, f"{data_root}/sf0.001", Warehouse(spark, str(tmp_path)))
    columns = ["model", "check_name", "column_name", "row_filter", "failures"]
    reported = result.checks.select(columns)
    for suite in SUITES.values():
        found = run_suite(suite(), result.tables | result.computed).select(columns)
        assert found.exceptAll(reported).isEmpty()
    assert reported.count() == sum(len(suite()) for suite in SUITES.values())
