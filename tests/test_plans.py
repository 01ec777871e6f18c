"""Plan shape: built-in expressions only, no cartesian products, filters reach the scan."""

import pytest

from tourlake import jobs

JOBS = ["conversion_by_year", "segment_change_matrix", "abandonment_by_structure", "check_expression", "build_trip_product_steps"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_or_cartesian_product(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def test_incremental_extract_filter_reaches_parquet(spark, data_root):
    from datetime import datetime

    from tourlake.operators.incremental import changed_since

    rawp = spark.read.parquet(f"{data_root}/sf0.001/passenger.parquet")
    plan = _plan(changed_since(rawp, datetime(2024, 1, 1), "modifytime", "createtime").select("id"))
    assert "PushedFilters" in plan and "modifytime" in plan.split("PushedFilters")[1][:400]


def test_models_read_only_the_booking_columns_they_use(spark, data_root):
    rows = jobs.Lake(spark, f"{data_root}/sf0.001").inputs("stg_reservation")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # else the plan shortens the list of columns
    try:
        schema = _plan(rows).split("ReadSchema: ")[1]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "modifytime" in schema and "creatoruserid" not in schema and "customerpersonid" not in schema


def test_command_line_runs_a_job(spark, data_root, capsys):
    from tourlake.__main__ import _job_names, main

    assert {"build_all_models", "nightly_refresh", "conversion_by_year"} <= set(_job_names())
    main(["check_unique", f"{data_root}/sf0.001"])
    assert "|id " in capsys.readouterr().out
