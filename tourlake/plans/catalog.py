"""Models under names that SQL users can query, with a profile of their columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.plans.builds import MODEL_ORDER, BuildResult
from tourlake.sources.tables import sink_view

STAMPS = ("loaded_at", "run_id")


def profile(df: DataFrame, model: str) -> DataFrame:
    """``model``, ``column_name`` and the column's row, NULL and distinct counts; no rows for an empty table.

    Equal values are counted together before the shuffle, so a value that
    fills most of a column crosses it once per task.
    """
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns]
    values = df.select(F.inline(F.array(*cells))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return values.groupBy(F.lit(model).alias("model"), "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )


def publish_models(spark: SparkSession, result: BuildResult) -> DataFrame:
    """Name every model of a build for SQL in this session and profile its columns.

    Stored models are read from their tables; the others stay views that are
    computed when queried.
    """
    columns, profiles = [], []
    for model in MODEL_ORDER:
        sink_view(result.tables[model], model)
        df = result.computed.get(model, result.tables[model]).drop(*STAMPS)
        kind = "table" if result.written[model] else "view"
        columns += [(model, f.name, kind, f.dataType.simpleString()) for f in df.schema.fields]
        profiles.append(profile(df, model))
    listed = spark.createDataFrame(columns, "model string, column_name string, kind string, data_type string")
    counts = reduce(DataFrame.unionByName, profiles)
    return listed.join(counts, ["model", "column_name"], "left").fillna(0)


def name_models(spark: SparkSession, result: BuildResult, database: str) -> DataFrame:
    """Name every model of a build in a database of the catalog; returns each name with its number of rows.

    Unlike the views of ``publish_models`` the names outlive the session,
    where the catalog does. Models that the build does not store get a stored
    copy of their rows, as such a name can't refer to a plan made in Python.
    """
    counts = []
    for model in MODEL_ORDER:
        table = result.warehouse.table(model if result.written[model] else f"{model}_rows")
        if not result.written[model]:
            table.publish(result.computed.get(model, result.tables[model]))
        view = f"{database}.{model}"
        table.name(view)
        counts.append(f"SELECT '{model}' AS model, '{view}' AS view_name, count(*) AS row_count FROM {view}")
    return spark.sql(" UNION ALL ".join(counts))
