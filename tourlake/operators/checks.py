"""Data-quality checks over whole tables.

Each check returns its violations as a DataFrame; an empty result passes.
NULL follows the usual rules: a NULL value passes range, value-list and
expression checks, and NULL keys are never reported as repeated or dangling
(a composite key groups NULLs together). ``run_suite`` evaluates a list of
checks and reports failures per check without stopping at the first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_or_col(v) -> Column:
    if isinstance(v, Column):
        return v
    return F.lit(v)


def _filtered(df: DataFrame, where: Column | str | None) -> DataFrame:
    if where is None:
        return df
    return df.where(F.expr(where) if isinstance(where, str) else where)


def check_not_null(df: DataFrame, column: str, where=None) -> DataFrame:
    """Rows where ``column`` is NULL (optionally among rows passing ``where``)."""
    return _filtered(df, where).where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring in more than one row: value, ``n``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` in more than one row, NULLs grouped together: columns, ``n``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence, where=None) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact match), with their row counts ``n``."""
    c = F.col(column)
    bad = _filtered(df, where).where(c.isNotNull() & ~c.isin(*values))
    return bad.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def check_accepted_range(df: DataFrame, column: str, min_value=None, max_value=None, where=None) -> DataFrame:
    """Rows where ``column`` is below ``min_value`` or above ``max_value`` (bounds valid).

    Bounds may be literals or columns; a NULL value or bound passes.
    """
    return _filtered(df, where).where(_range_violation(column, min_value, max_value))


def _range_violation(column: str, min_value, max_value) -> Column:
    c = F.col(column)
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | F.coalesce(c < _lit_or_col(min_value), F.lit(False))
    if max_value is not None:
        cond = cond | F.coalesce(c > _lit_or_col(max_value), F.lit(False))
    return cond


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``field_name`` of ``parent``.

    A left anti join; the parent may be the child itself.
    """
    keys = parent.select(F.col(field_name).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    kids = child.where(F.col(column).isNotNull())
    return kids.join(keys, kids[column] == keys["_parent_key"], "left_anti")


def check_not_constant(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, the number of distinct non-NULL values; it fails on exactly one.

    An all-NULL column passes.
    """
    counted = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in columns])
    stacked = counted.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(T.LongType()).alias("distinct_values")) for c in columns])
        ).alias("r")
    ).select("r.*")
    return stacked.withColumn("passes", F.col("distinct_values") != F.lit(1))


def check_at_least_one(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, its number of non-NULL values; it fails when there are none."""
    counted = df.agg(*[F.count(F.col(c)).alias(c) for c in columns])
    stacked = counted.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null")) for c in columns])).alias("r")
    ).select("r.*")
    return stacked.withColumn("passes", F.col("non_null") > 0)


def check_equal_rowcount(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: both row counts and whether they are equal.

    The two counts are one-row aggregates stacked by a union, then folded
    into one row by a global aggregate.
    """
    counts = a.agg(F.count(F.lit(1)).alias("rows_a"), F.lit(None).cast(T.LongType()).alias("rows_b")).unionByName(
        b.agg(F.lit(None).cast(T.LongType()).alias("rows_a"), F.count(F.lit(1)).alias("rows_b"))
    )
    folded = counts.agg(F.max("rows_a").alias("rows_a"), F.max("rows_b").alias("rows_b"))
    return folded.withColumn("passes", F.col("rows_a") == F.col("rows_b"))


def check_expression(df: DataFrame, predicate: Column | str, where=None) -> DataFrame:
    """Rows where ``predicate`` is false; a NULL predicate passes."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return _filtered(df, where).where(~pred)


# Declarative checks for suites.


@dataclass(frozen=True)
class Check:
    """One declared check of a model.

    ``kind`` is one of not_null, unique, unique_combination,
    accepted_values, accepted_range, relationships, not_constant,
    at_least_one, equal_rowcount, expression. ``where`` restricts the rows
    tested; ``other`` names the parent or compared table.
    """

    model: str
    kind: str
    column: str | None = None
    columns: tuple = ()
    values: tuple = ()
    min_value: object = None
    max_value: object = None
    where: str | None = None
    other: str | None = None
    other_column: str | None = None
    expression: str | None = None
    name: str | None = None

    @property
    def label(self) -> str:
        if self.name:
            return self.name
        target = self.column or ",".join(self.columns) or "*"
        return f"{self.kind}({target})"


_ROW_KINDS = {"not_null", "accepted_values", "accepted_range", "expression"}
# Checks answered by one aggregate over the whole (filtered) table.
_COLUMN_KINDS = {"not_constant", "at_least_one"}
# Checks answered by counting keys.
_KEY_KINDS = {"unique", "relationships"}

# The suite is generated as SQL expression text: a table's checks become one
# ``selectExpr`` call, which keeps plan construction cheap however many
# checks a table declares.


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, (int, float)):
        return repr(v)
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _bound(v) -> str:
    """A range bound: SQL text (a column or typed literal) or a number."""
    return v if isinstance(v, str) else _sql_literal(v)


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _row_failure_sql(check: Check) -> str:
    """SQL true on a row that violates a row-level check; never NULL."""
    if check.kind == "not_null":
        bad = f"{_ident(check.column)} IS NULL"
    elif check.kind == "accepted_values":
        c = _ident(check.column)
        bad = f"{c} IS NOT NULL AND NOT {c} IN ({', '.join(_sql_literal(v) for v in check.values)})"
    elif check.kind == "accepted_range":
        c = _ident(check.column)
        parts = []
        if check.min_value is not None:
            parts.append(f"coalesce({c} < {_bound(check.min_value)}, FALSE)")
        if check.max_value is not None:
            parts.append(f"coalesce({c} > {_bound(check.max_value)}, FALSE)")
        bad = " OR ".join(parts) or "FALSE"
    elif check.kind == "expression":
        bad = f"NOT ({check.expression})"
    else:
        raise ValueError(check.kind)
    if check.where:
        bad = f"({check.where}) AND ({bad})"
    return f"coalesce({bad}, FALSE)"


def _column_failure_sql(check: Check) -> str:
    """SQL aggregate that is 1 when a column-level check fails, else 0."""
    kept = _ident(check.column) if not check.where else f"CASE WHEN {check.where} THEN {_ident(check.column)} END"
    if check.kind == "not_constant":
        # min = max over non-NULL values means exactly one distinct value.
        failed = f"min({kept}) = max({kept}) AND count({kept}) > 0"
    elif check.kind == "at_least_one":
        failed = f"count({kept}) = 0"
    else:
        raise ValueError(check.kind)
    return f"CASE WHEN {failed} THEN 1 ELSE 0 END"


def _labels_sql(check: Check) -> list[str]:
    column = check.column or ",".join(check.columns) or None
    return [
        _sql_literal(check.model),
        _sql_literal(check.label),
        f"CAST({_sql_literal(column)} AS STRING)",
        f"CAST({_sql_literal(check.where)} AS STRING)",
    ]


def _result_sql(check: Check, failures: str) -> list[str]:
    names = ("model", "check_name", "column_name", "row_filter")
    return [f"{v} AS {n}" for v, n in zip(_labels_sql(check), names)] + [f"CAST({failures} AS BIGINT) AS failures"]


def _table_check(check: Check, tables: dict[str, DataFrame]) -> DataFrame:
    df = tables[check.model]
    if check.kind == "unique_combination":
        viol = check_unique_combination(df, list(check.columns))
        return viol.selectExpr(*_result_sql(check, "coalesce(sum(n - 1), 0)"))
    if check.kind == "equal_rowcount":
        viol = check_equal_rowcount(df, tables[check.other])
        return viol.selectExpr(*_result_sql(check, "CASE WHEN passes THEN 0 ELSE abs(rows_a - rows_b) END"))
    raise ValueError(f"unknown check kind {check.kind!r}")


def _key_checks(checks: Sequence[Check], tables: dict[str, DataFrame]) -> list[DataFrame]:
    """Results of unique and relationships checks.

    The columns that refer to one parent key are counted together with it:
    one row per key says how often each column holds it, which answers
    every check among them. Each column is so read and shuffled once, and a
    key shared by many rows (a hot trip or a repeat customer) is counted
    before the shuffle.
    """
    links = [c for c in checks if c.kind == "relationships"]
    parents = {(c.model, c.column): (c.other, c.other_column) for c in links}
    referred = set(parents.values())
    families: dict[tuple, list[Check]] = {}
    for c in checks:
        own = (c.model, c.column)
        parent = (c.other, c.other_column) if c.kind == "relationships" else own if own in referred else parents.get(own, own)
        families.setdefault(parent, []).append(c)
    parts = []
    for parent, family in families.items():
        held = {c: (c.model, c.column, c.where if c.kind == "relationships" else None) for c in family}
        columns = list(dict.fromkeys([(*parent, None), *held.values()]))
        keys = [
            _filtered(tables[model], where).select(F.col(column).alias("key"), F.lit(i).alias("holder")).where("key IS NOT NULL")
            for i, (model, column, where) in enumerate(columns)
        ]
        counts = [F.count_if(F.col("holder") == i).alias(f"n{i}") for i in range(len(columns))]
        per_key = reduce(DataFrame.union, keys).groupBy("key").agg(*counts)
        n = {c: f"n{columns.index(held[c])}" for c in family}
        failed = [f"IF(n0 = 0, {n[c]}, 0)" if c.kind == "relationships" else f"greatest({n[c]} - 1, 0)" for c in family]
        counted = per_key.selectExpr(*[f"coalesce(sum({f}), 0) AS c{i}" for i, f in enumerate(failed)])
        parts.append(counted.selectExpr(_stacked(family, [f"c{i}" for i in range(len(family))])))
    return parts


#: Up to so many failing rows, their keys are sent to every task instead of shuffling the table.
FEW_FAILURES = 1_000_000


def reported_failures(checks: Sequence[Check], report: DataFrame) -> dict[Check, int]:
    """The failures that a report of ``run_suite`` states for each of ``checks``."""
    stated: dict[tuple, int] = {}
    for r in report.select("model", "check_name", "row_filter", "failures").collect():
        name = (r.model, r.check_name, r.row_filter)
        stated[name] = max(stated.get(name, 0), r.failures)
    return {c: stated[c.model, c.label, c.where] for c in checks if (c.model, c.label, c.where) in stated}


def failing_rows(checks: Sequence[Check], tables: dict[str, DataFrame], failures: Mapping[Check, int] | None = None) -> DataFrame:
    """Every row that fails a check, as JSON: model, check_name, column_name, row_filter, failed_row.

    All row-level checks of a table are tested in one pass. A repeated key
    fails with each of its rows, and a missing parent with each child row.
    Checks of whole columns and row counts have no rows to name.

    ``failures`` are counts of the same tables (see ``reported_failures``).
    Tables are then read again only for checks that have failures.
    """
    columns, known = "model, check_name, column_name, row_filter", failures or {}
    none = next(iter(tables.values())).sparkSession.createDataFrame([], ", ".join(f"{c} string" for c in f"{columns}, failed_row".split(", ")))
    parts = [none]
    checks = [c for c in checks if known.get(c) != 0]
    for model in sorted({c.model for c in checks}):
        own, row = [c for c in checks if c.model == model], F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        by_row = [c for c in own if c.kind in _ROW_KINDS]
        if by_row:
            # The plain condition comes first, as labels and JSON cost far more and most rows pass.
            failing = tables[model].where(" OR ".join(_row_failure_sql(c) for c in by_row)).withColumn("_row", row)
            labels = [f"CASE WHEN {_row_failure_sql(c)} THEN struct({', '.join(_labels_sql(c))}) END" for c in by_row]
            failed = F.expr(f"inline(array({', '.join(labels)})) AS ({columns})")
            parts.append(failing.select(failed, F.col("_row").alias("failed_row")).where("model IS NOT NULL"))
        for c in own:
            df, keys = _filtered(tables[model], c.where), list(c.columns) or [c.column]
            if c.kind == "unique":
                bad = check_unique(df, c.column)
            elif c.kind == "unique_combination":
                bad = check_unique_combination(df, keys)
            elif c.kind == "relationships":
                bad = check_relationships(df.select(c.column).distinct(), c.column, tables[c.other], c.other_column)
            else:
                continue
            bad = bad.select(*[F.col(k).alias(f"_{k}") for k in keys])
            if known.get(c, FEW_FAILURES + 1) <= FEW_FAILURES:
                bad = F.broadcast(bad)
            found = df.join(bad, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), "left_semi")
            labels = [F.expr(f"{value} AS {name}") for value, name in zip(_labels_sql(c), columns.split(", "))]
            parts.append(found.select(*labels, row.alias("failed_row")))
    return reduce(DataFrame.unionByName, parts)


def _failures_sql(check: Check) -> str:
    """SQL aggregate that counts a row- or column-level check's failures."""
    return f"count_if({_row_failure_sql(check)})" if check.kind in _ROW_KINDS else _column_failure_sql(check)


class CheckedWrites:
    """Row- and column-level checks answered by the jobs that write the tables.

    ``on(model)`` gives a function that adds the model's checks to the rows
    about to be stored. Apply it last before the write: there Spark counts
    each finished task once, also when an executor is lost.
    """

    def __init__(self, checks: Sequence[Check]):
        self._checks: dict[str, list[Check]] = {}
        for check in checks:
            if check.kind in _ROW_KINDS or check.kind in _COLUMN_KINDS:
                self._checks.setdefault(check.model, []).append(check)
        self._seen: dict[str, Observation] = {}

    def on(self, model: str) -> Callable[[DataFrame], DataFrame]:
        def watched(df: DataFrame) -> DataFrame:
            if model not in self._checks:
                return df
            self._seen[model] = Observation()
            counters = [F.expr(f"{_failures_sql(c)} AS c{i}") for i, c in enumerate(self._checks[model])]
            return df.observe(self._seen[model], *counters)

        return watched

    def failures(self) -> dict[Check, int]:
        """Failures of every check of the tables written so far; call it after the writes."""
        found = {}
        for model, seen in self._seen.items():
            counts = seen.get
            found |= {c: counts[f"c{i}"] for i, c in enumerate(self._checks[model]) if f"c{i}" in counts}
        return found


def _stacked(checks: Sequence[Check], failures: Sequence[str]) -> str:
    """SQL that turns one row with the failures of ``checks`` into a row for each."""
    rows = ", ".join(", ".join(_labels_sql(c) + [f"CAST({n} AS BIGINT)"]) for c, n in zip(checks, failures))
    return f"stack({len(checks)}, {rows}) AS (model, check_name, column_name, row_filter, failures)"


def run_suite(checks: Sequence[Check], tables: dict[str, DataFrame], measured: Mapping[Check, int] | None = None) -> DataFrame:
    """Evaluate ``checks`` over ``tables``; one row per check with its failure count.

    Row-level and column-level checks of one table are evaluated together
    in a single aggregate pass (``count_if``, ``min``, ``max``, ``count``),
    which Spark combines on the map side; so are the key and relationship
    checks around one parent key (see ``_key_checks``). Key combinations and
    row counts are their own aggregates. The results are unioned into one
    report: model, check_name, column_name, row_filter, failures, passed.
    Checks in ``measured`` (see ``CheckedWrites``) are reported as they were
    counted, without reading the table again.
    """
    parts: list[DataFrame] = []
    known = [c for c in checks if c in (measured or {})]
    if known:
        one_row = tables[known[0].model].sparkSession.range(1)
        parts.append(one_row.selectExpr(_stacked(known, [str(measured[c]) for c in known])))
        checks = [c for c in checks if c not in measured]
    parts += _key_checks([c for c in checks if c.kind in _KEY_KINDS], tables)
    by_model: dict[str, list[Check]] = {}
    for check in checks:
        if check.kind in _ROW_KINDS or check.kind in _COLUMN_KINDS:
            by_model.setdefault(check.model, []).append(check)
        elif check.kind not in _KEY_KINDS:
            parts.append(_table_check(check, tables))
    for model, model_checks in by_model.items():
        counted = tables[model].selectExpr(*[f"{_failures_sql(c)} AS c{i}" for i, c in enumerate(model_checks)])
        parts.append(counted.selectExpr(_stacked(model_checks, [f"c{i}" for i in range(len(model_checks))])))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)
