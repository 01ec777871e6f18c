from pyspark.sql import Window
from pyspark.sql import functions as F

from tourlake.plans.loads import full_refresh
from tourlake.plans.staging import STG_RESERVATION
from tourlake.sources.tables import RunStamp, SnapshotTable
from tourlake.streaming import run_staging_stream


def _split_export(spark, data_root, folder, parts):
    """Write the reservation export as ``parts`` files in extraction order, returned per part."""
    rawr = spark.read.parquet(f"{data_root}/sf0.001/reservation.parquet")
    ranked = rawr.withColumn("_part", F.ntile(parts).over(Window.orderBy("extractedat", "id")))
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/part{p}"
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return rawr, paths


def test_stream_matches_full_refresh_across_batches_and_restart(spark, scratch, data_root):
    rawr, parts = _split_export(spark, data_root, f"{scratch}/parts", 4)
    landing = f"{scratch}/landing"
    table = SnapshotTable(spark, f"{scratch}/stg_reservation")
    checkpoint = f"{scratch}/checkpoint"

    def land(path):
        spark.read.parquet(path).write.mode("append").parquet(landing)

    land(parts[0])
    land(parts[1])
    run_staging_stream(spark, landing, STG_RESERVATION, table, checkpoint, max_files_per_trigger=1)
    first_versions = table.versions()
    assert len(first_versions) >= 2
    # Restart from the same checkpoint after more files arrive: no row lost or applied twice.
    land(parts[3])
    land(parts[2])
    streamed = run_staging_stream(spark, landing, STG_RESERVATION, table, checkpoint, max_files_per_trigger=1)

    expected = SnapshotTable(spark, f"{scratch}/full")
    full_refresh(rawr, STG_RESERVATION, expected, RunStamp.new())
    cols = [c for c in streamed.columns if c not in ("loaded_at", "run_id")]
    a, b = streamed.select(cols), expected.read().select(cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_empty_export_publishes_an_empty_table(spark, scratch):
    from tourlake.plans.staging import STG_PERSON
    from tourlake.schemas import RAW_SCHEMAS

    landing = f"{scratch}/landing"
    spark.createDataFrame([], RAW_SCHEMAS["person"]).write.parquet(landing)
    table = SnapshotTable(spark, f"{scratch}/stg_person")
    out = run_staging_stream(spark, landing, STG_PERSON, table, f"{scratch}/checkpoint")
    assert out.count() == 0
    assert "personid" in out.columns and "extraprops" not in out.columns
