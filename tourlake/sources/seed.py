"""The step-numbering rules: from which departure date a trip's product-step
numbering can be trusted. A NULL trip id is the wildcard rule for trips that
have no rule of their own."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake.schemas import RAW_SCHEMAS


class InvalidRules(ValueError):
    pass


def validate_rules(rules: DataFrame) -> DataFrame:
    """Reject a repeated trip id or a second wildcard; return ``rules`` unchanged.

    Repeated rules would multiply funnel rows, so they are refused up front.
    Only the offending keys (at most ten) reach the driver.
    """
    repeated = (
        rules.groupBy("tripid").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(10).collect()
    )
    if repeated:
        keys = ", ".join("wildcard" if r.tripid is None else str(r.tripid) for r in repeated)
        raise InvalidRules(f"more than one rule for: {keys}")
    return rules


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the rules from a CSV file with a header line ``tripid,stable_since``.

    Types are declared, an empty field is NULL (the wildcard), dates are
    ``YYYY-MM-DD`` and a malformed line fails the read.
    """
    rules = (
        spark.read.schema(RAW_SCHEMAS["reconfigured_trips"])
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    return validate_rules(rules)


@dataclass(frozen=True)
class CutoffRules:
    """Per-trip rules and the wildcard date, ready for the funnel's lookup."""

    own: DataFrame  # tripid, stable_since; one row per trip with a rule
    wildcard: date | None

    @classmethod
    def from_rules(cls, rules: DataFrame) -> "CutoffRules":
        """Validate the rules and read the wildcard date in one small job.

        Only repeated keys (at most ten) and the wildcard row reach the driver.
        """
        grouped = rules.groupBy("tripid").agg(F.count(F.lit(1)).alias("n"), F.max("stable_since").alias("d"))
        flagged = grouped.where((F.col("n") > 1) | F.col("tripid").isNull()).limit(11).collect()
        repeated = [r for r in flagged if r.n > 1]
        if repeated:
            keys = ", ".join("wildcard" if r.tripid is None else str(r.tripid) for r in repeated)
            raise InvalidRules(f"more than one rule for: {keys}")
        wildcard = next((r.d for r in flagged if r.tripid is None), None)
        own = rules.where(F.col("tripid").isNotNull()).select("tripid", "stable_since")
        return cls(own=own, wildcard=wildcard)
