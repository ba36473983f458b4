"""Row counts by first matching rule."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def count_by_first_match(
    df: DataFrame, keys: Sequence[str], rules: Mapping[str, str], *leading_aggs: Column
) -> DataFrame:
    """Return `leading_aggs` and one count per rule for each group. A row counts only toward the first rule it matches."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {index}"
        for index, condition in enumerate(rules.values())
    )
    rule_counts = [
        expr(f"count_if(_rule = {index}) AS {name}") for index, name in enumerate(rules)
    ]
    return (
        df.withColumn("_rule", expr(f"CASE {when_clauses} END"))
        .groupBy(*keys)
        .agg(*leading_aggs, *rule_counts)
    )
