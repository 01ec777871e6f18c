"""Reading raw exports and seeds, and storing model tables as snapshots."""

from tourlake.sources.raw import assert_conforms, read_raw, read_raw_tables, schema_conformance
from tourlake.sources.seed import CutoffRules, read_rules_csv, validate_rules
from tourlake.sources.tables import SnapshotTable, Warehouse, named_query, sink_view

__all__ = [
    "CutoffRules",
    "SnapshotTable",
    "Warehouse",
    "assert_conforms",
    "read_raw",
    "read_raw_tables",
    "read_rules_csv",
    "named_query",
    "schema_conformance",
    "sink_view",
    "validate_rules",
]
