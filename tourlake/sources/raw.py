"""Raw exports as they land in the lake, one Parquet dataset per table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tourlake.schemas import RAW_SCHEMAS, type_name

#: Parquet footers read at a time when schemas are checked.
FOOTER_READERS = 16


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared schema.

    The declared schema keeps the reader from inferring types file by file;
    filters and projections on the result reach the Parquet scan.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(root, name))


def read_raw_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    return {n: read_raw(spark, root, n) for n in (names or RAW_SCHEMAS)}


_CONFORMANCE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("expected_type", T.StringType(), True),
        T.StructField("found_type", T.StringType(), True),
        T.StructField("ok", T.BooleanType(), False),
    ]
)


def _file_schemas(spark: SparkSession, root: str, name: str) -> list[dict[str, str]]:
    """Column types of every file of an export; empty if the export is missing.

    One file may differ from the rest, and Spark infers a dataset's schema
    from any one of them, so each footer is read on its own.
    """
    try:
        files = spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(root, name)).inputFiles()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []

    def types_of(file: str) -> dict[str, str]:
        return {f.name: type_name(f.dataType) for f in spark.read.parquet(unquote(file)).schema.fields}

    with ThreadPoolExecutor(FOOTER_READERS) as pool:
        return list(pool.map(types_of, files))


def schema_conformance(spark: SparkSession, root: str, names=None) -> DataFrame:
    """Compare the schema of every file of each raw table with its declaration.

    One row per declared column and per undeclared column found in any
    file; ``ok`` is true exactly when all files have the declared type.
    Otherwise ``found_type`` is a type that differs, or NULL if the column is
    only missing. Only Parquet footers are read, never the data.
    """
    rows = []
    for name in names or RAW_SCHEMAS:
        declared = {f.name: type_name(f.dataType) for f in RAW_SCHEMAS[name].fields}
        schemas = _file_schemas(spark, root, name)
        for column, expected in declared.items():
            found = {schema.get(column) for schema in schemas} or {None}
            ok = found == {expected}
            rows.append((name, column, expected, expected if ok else min(found - {None, expected}, default=None), ok))
        for column in sorted(set().union(*schemas) - declared.keys()):
            rows.append((name, column, None, min(schema[column] for schema in schemas if column in schema), False))
    return spark.createDataFrame(rows, _CONFORMANCE_SCHEMA)


class SchemaMismatch(ValueError):
    pass


def assert_conforms(spark: SparkSession, root: str, names=None) -> None:
    """Raise ``SchemaMismatch`` listing every non-conforming column; loads call this first."""
    bad = [r for r in schema_conformance(spark, root, names).where("NOT ok").collect()]
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.column_name} expected {r.expected_type} found {r.found_type}" for r in bad)
        raise SchemaMismatch(f"raw exports do not match their declared schemas: {detail}")


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for an export.

    Exports normally land as a folder of files per table, which is used as
    is. A single file is turned into a glob matching exactly that file
    (the last character in brackets), since the stream source lists a
    folder or a glob, not a plain file.
    """
    from tourlake.sources.tables import _hadoop_fs

    fs, jpath, _ = _hadoop_fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
