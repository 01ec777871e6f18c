"""Each job against its DuckDB reference query over the same tables.

Runs on the sf0.01 tables and, when present, on the small copy with NULLs,
repeated rows and repeated keys.
"""

import os

import pytest

from tests.compare import compare
from tests.oracle_cases import CASES


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_root, name):
    job, sql = CASES[name]
    root = f"{data_root}/sf0.01"
    missing, extra, _ = compare(job(spark, root), root, sql)
    assert not missing and not extra, f"{name}: {sum(missing.values())} rows only in reference, {sum(extra.values())} only in Spark"


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_on_odd_rows(spark, data_root, name):
    root = f"{data_root}/odd"
    if not os.path.isdir(root):
        pytest.skip("no odd-rows data set")
    job, sql = CASES[name]
    missing, extra, _ = compare(job(spark, root), root, sql)
    assert not missing and not extra, f"{name}: {sum(missing.values())} rows only in reference, {sum(extra.values())} only in Spark"
