"""Data quality checks on record payloads.

Unlike required-field validation, these checks do not exclude records from the snapshot. They
identify which export started sending suspect values, so that it can be fixed at the source.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    inline,
    isnan,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyport.functions.records import normalize_status
from tallyport.schema import FINAL_STATUSES, OPEN_STATUSES

# Approximate gross weight of a fully loaded lorry.
MAX_WEIGHT_KG = 40_000


def standard_rules() -> dict[str, Column]:
    """Return the default rules as a mapping of rule name to violation condition."""
    status = normalize_status("status")
    weight = col("weight_kg")
    return {
        "UNKNOWN_STATUS": status.isNull()
        | ~status.isin(*OPEN_STATUSES, *FINAL_STATUSES),
        "UNTIDY_STATUS": status != col("status"),
        "IMPLAUSIBLE_WEIGHT": (weight <= 0) | (weight > MAX_WEIGHT_KG) | isnan(weight),
        "DELIVERED_BEFORE_BOOKING": col("delivered_at") < col("created_at"),
        "DELIVERED_WITHOUT_TIME": (status == "DELIVERED") & isnull("delivered_at"),
        "NO_PACKAGES": zeroifnull(array_size("packages.weight_kg")) == 0,
        "REPLACES_ITSELF": col("replaces_shipment_id") == col("shipment_id"),
    }


def summarize_rule_violations(
    records: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return the violation count, rate and an example record id per batch and violated rule.

    All rules are evaluated in a single scan that aggregates to one row per batch. A condition that
    evaluates to null is not a violation.
    """
    rule_aggregates = [
        struct(
            lit(name).alias("rule"),
            count_if(is_violation).alias("violations"),
            F.min(when(is_violation, col("record_id"))).alias("example_record_id"),
        )
        for name, is_violation in (rules or standard_rules()).items()
    ]
    return (
        records.groupBy("batch_id")
        .agg(count("*").alias("row_count"), array(*rule_aggregates).alias("tallies"))
        .select("batch_id", "row_count", inline("tallies"))
        .filter("violations > 0")
        .selectExpr(
            "batch_id",
            "rule",
            "violations",
            "violations / row_count as share",
            "example_record_id",
        )
    )
