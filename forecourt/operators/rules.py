"""Row validation. Invalid rows are tagged with a `reason`, so one pass yields both accepted and rejected rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, coalesce, when


def first_matching_rule(**rules: Column) -> Column:
    """Return the name of the first matching rule. The result can be chained with `.otherwise(...)`."""
    (name, condition), *rest = rules.items()
    return reduce(
        lambda acc, rule: acc.when(rule[1], rule[0]), rest, when(condition, name)
    )


def all_matching_rules(**rules: Column) -> Column:
    """Return the names of all matching rules, in the order given."""
    return array_remove(
        array(
            *[when(condition, name).otherwise("") for name, condition in rules.items()]
        ),
        "",
    )


def validate_rows(df: DataFrame, **rejection_rules: Column) -> DataFrame:
    """Set `reason` to the name of the first matching rejection rule, preserving any existing reason."""
    reason = first_matching_rule(**rejection_rules)
    return df.withColumn(
        "reason", coalesce("reason", reason) if "reason" in df.columns else reason
    )


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows with no rejection `reason`, dropping that column."""
    return df.where("reason IS NULL").drop("reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows that have a rejection `reason`."""
    return df.where("reason IS NOT NULL")
