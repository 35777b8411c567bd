"""Split a table into valid rows and quarantined rows by named rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.functions.rules import Rule, all_pass, passes


def valid_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows for which every rule is TRUE; repeats are kept.

    A filter keeps only TRUE rows, so NULL results already fail; the bare
    conjunction lets Catalyst split it and push each rule to the scan.
    """
    return df.filter(all_pass(rules))


def quarantined_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Distinct rows for which some rule is FALSE or NULL.

    This is ``df EXCEPT DISTINCT valid_rows(df)`` written as the single scan
    Catalyst would rewrite it to: a filter and a distinct, with no join.  Rows
    compare NULL-equal-NULL and NaN-equal-NaN.
    """
    return df.filter(~passes(rules)).distinct()


def rule_failure_counts(df: DataFrame, rules: list[Rule], dataset: str) -> DataFrame:
    """One row per rule with the number of rows failing it, in one pass.

    A row failing several rules counts under each; rules without failures get 0.
    """
    counts = df.agg(*[F.count_if(r.failed()).alias(r.name) for r in rules])
    stacked = ", ".join(f"'{r.name}', `{r.name}`" for r in rules)
    return counts.selectExpr(
        f"'{dataset}' AS dataset",
        f"stack({len(rules)}, {stacked}) AS (rule, failed_rows)")
