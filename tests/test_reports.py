from pyspark.sql import functions as F

from tourlake.operators.relational import top_k_with_others
from tourlake.plans import reports as R


def test_step_share_counts_every_row_in_the_total(spark):
    steps = spark.createDataFrame(
        [(2019, "departure", 4), (2019, "room", 1), (2019, "unknown", 2), (2019, None, 3)],
        "departureyear int, abandonproductsteptype string, count bigint",
    )
    got = {r.step: r for r in R.step_share(steps).collect()}
    assert got["departure"].share_pct == 40.0 and got["room"].share_pct == 10.0
    assert got["Progressed"].share_pct == 30.0 and got["Progressed"].step_order == 7
    assert got["ship"].share_pct == 0.0 and "unknown" not in got
    assert {r.year_total for r in got.values()} == {10}


def test_progressed_row_only_when_some_year_has_null_steps(spark):
    steps = spark.createDataFrame(
        [(2019, "departure", 4), (2024, "hotel", 2)], "departureyear int, abandonproductsteptype string, count bigint"
    )
    assert "Progressed" not in {r.step for r in R.step_share(steps).collect()}
    steps = steps.unionByName(spark.createDataFrame([(2024, None, 2)], steps.schema))
    progressed = {r.departureyear: r.share_pct for r in R.step_share(steps).where("step = 'Progressed'").collect()}
    assert progressed == {2019: 0.0, 2024: 50.0}


def test_stage_share_zero_fills_five_stages(spark):
    stages = spark.createDataFrame(
        [(2019, "ProductSelection", 3), (2019, "Odd", 1)], "departureyear int, finalstage string, count bigint"
    )
    got = {r.finalstage: (r.stage_order, r.share_pct) for r in R.abandonment_stage_share(stages).collect()}
    assert got["ProductSelection"] == (1, 75.0) and got["Confirmation"] == (5, 0.0) and "Odd" not in got


def test_change_and_top_k(spark):
    df = spark.createDataFrame(
        [("T", "A", "AdultSolo", 8, 6, 1), ("T", "B", "AdultSolo", 0, 3, 2)],
        "definingtype string, destination string, groupcategory string, res_2019 bigint, res_2024 bigint, confirmed_2024 bigint",
    )
    got = {r.groupcategory: r for r in R.segment_totals(df).collect()}
    assert (got["AdultSolo"].abs_change, got["AdultSolo"].pct_change) == (1, 12.5)
    change = {r.destination_group: r for r in R.segment_destination_change(df).collect()}
    assert (change["A"].abs_change, change["A"].pct_change) == (-2, -25.0)
    assert (change["B"].abs_change, change["B"].pct_change) == (3, None)
    labels = spark.createDataFrame([("A", 9), ("B", 5), ("C", 5)], "label string, m bigint")
    out = {r.label: r.g for r in top_k_with_others(labels, "label", F.col("m"), 2, "Others", "g").collect()}
    assert out == {"A": "A", "B": "B", "C": "Others"}


def test_named_query_binds_parameters(spark):
    from tourlake.sources.tables import named_query, sink_view

    sink_view(spark.createDataFrame([(2019, "A"), (2024, "A"), (2024, "B")], "departureyear int, g string"), "base_for_test")
    out = named_query(spark, "by_g", "SELECT g, count(*) AS n FROM base_for_test WHERE departureyear = :y GROUP BY g", {"y": 2024})
    assert sorted(tuple(r) for r in out.collect()) == [("A", 1), ("B", 1)]
    assert spark.table("by_g").count() == 2


def test_salted_join_equals_plain_join(spark):
    from tourlake.operators.relational import hot_keys, salted_join

    rows = [(i, 7 if i % 3 else (i % 5 or None)) for i in range(300)]
    left = spark.createDataFrame(rows, "rid bigint, k bigint")
    right = spark.createDataFrame([(7, "hot"), (1, "a"), (2, "b"), (9, "unused")], "k bigint, v string")
    hot = hot_keys(left, "k", 0.2)
    assert hot == [7]
    for how in ("inner", "left"):
        salted = salted_join(left, right, "k", hot, 8, spread_by="rid", how=how)
        plain = left.join(right, "k", how)
        assert sorted(salted.columns) == sorted(plain.columns)
        a, b = salted.select(*plain.columns), plain
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
