"""Species counts and frequencies, and the join that attaches them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightscore.sources.workspace import materialize


def key_counts(df: DataFrame, key: str, out: str = "species_count") -> DataFrame:
    """Rows per distinct ``key`` value (partial aggregation, then one shuffle of keys)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def relative_frequency(
    df: DataFrame,
    key: str,
    count_col: str = "species_count",
    out: str = "species_frequency",
) -> DataFrame:
    """Each key's share of rows: its count over the total of all counts.

    The per-key counts (one row per key, partially aggregated) are written
    once to the shared checkpoint folder; the total is a scalar subquery over
    them, so the input is aggregated once and nothing is collected. With no
    rows the result is empty.
    """
    counts = materialize(key_counts(df, key, count_col))
    total = counts.select(F.sum(count_col)).scalar()
    return counts.withColumn(out, F.col(count_col).cast("double") / total.cast("double"))


def frequency_encode(df: DataFrame, frequencies: DataFrame, key: str, out: str = "species_frequency") -> DataFrame:
    """Left join each row to its key's frequency; the row count is unchanged.

    No broadcast hint: the number of keys is not known in advance, so adaptive
    execution picks a broadcast join from the measured size, and splits a hot
    key's partition when it has to fall back to a shuffle join.
    """
    return df.join(frequencies.select(key, out), on=key, how="left")
