"""Shared helpers: documents with row locators, tables stored between steps."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.sources.tables import shared_dir


def workers_can_import(spark: SparkSession) -> None:
    """Let Python workers import this package from where the session found it.

    Enough for local sessions started from any folder. On a cluster the
    package is shipped with ``--py-files``, or installed.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new folder name under the shared checkpoint folder of the session."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """``df`` written to the shared checkpoint folder (or ``path``) and read back.

    The copy cuts the lineage: later steps, and retries after a lost
    executor, start from the files instead of computing ``df`` again. Without
    a ``path`` of its own it is removed when the application ends.
    """
    spark, scratch = df.sparkSession, path is None
    path = path or scratch_path(spark, label)
    df.write.parquet(path)
    if scratch:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to its end."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def on_files(docs: DataFrame) -> DataFrame:
    """``docs`` if it was read from files, else a stored copy of it.

    An operator that reads its input more than once calls this first, so
    that all readings give a row the same locator.
    """
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
        return docs
    except AnalysisException:
        return stored(docs, "documents")


def located(docs: DataFrame) -> DataFrame:
    """``docs`` as columns ``file``, ``row`` (the row's locator) and ``record`` (all its columns).

    The locator names a row by the hash of its file and its place there, so
    repeated rows and repeated ids stay apart, and any task that reads the
    row again gives it the same locator (see ``on_files``). Packing the columns into ``record`` keeps them
    clear of the names an operator adds.
    """
    workers_can_import(docs.sparkSession)
    docs = on_files(docs)
    meta = docs.metadataColumn("_metadata")
    return docs.select(
        F.xxhash64(meta["file_path"]).alias("file"),
        meta["row_index"].alias("row"),
        F.struct(*[docs[c] for c in docs.columns]).alias("record"),
    )


def texts(docs: DataFrame) -> DataFrame:
    """``file``, ``row``, ``doc_id`` and ``text`` of every row, a null text as the empty one."""
    return located(docs).select(
        "file", "row", F.col("record.doc_id").alias("doc_id"), F.coalesce("record.text", F.lit("")).alias("text")
    )


def restored(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The original columns of rows packed by ``located``."""
    return rows.select(*[F.col("record").getField(c).alias(c) for c in columns])
