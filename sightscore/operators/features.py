"""Feature rows: season encoding, completeness, and validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightscore.config import FEATURES, LABEL, SEASON_PERIOD_DAYS, SPECIES_KEY
from sightscore.functions import cyclic_pair, day_of_year


def encode_season(df: DataFrame, date_col: str = "observation_date", period: float = SEASON_PERIOD_DAYS) -> DataFrame:
    """Add ``day_of_year``, ``day_sin`` and ``day_cos`` for a date column."""
    doy = day_of_year(date_col)
    s, c = cyclic_pair(doy, period)
    return df.withColumns({"day_of_year": doy, "day_sin": s, "day_cos": c})


def cast_features(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str | None = LABEL,
) -> DataFrame:
    """Cast features to double and the label to int by name (text that does not
    parse becomes null); other columns are kept."""
    casts = {f: F.col(f).try_cast("double") for f in features}
    if label is not None:
        casts[label] = F.col(label).try_cast("double").try_cast("int")
    return df.withColumns(casts)


def complete_rows(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str | None = LABEL,
    key: str | None = SPECIES_KEY,
) -> DataFrame:
    """Rows with none of ``key``, the features and the label null or NaN.

    Infinite values are kept here; :func:`assert_finite` rejects them before a
    model sees them.
    """
    typed = cast_features(df, features, label)
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(F.col(f))
    if label is not None:
        cond = cond & F.col(label).isNotNull()
    if key is not None:
        cond = cond & F.col(key).isNotNull()
    return typed.filter(cond)


def _is_infinite(c: Column) -> Column:
    return c.isin(float("inf"), float("-inf"))


def assert_finite(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Fail the job on the first infinite or NaN feature, without an extra pass.

    The check is an inline ``raise_error`` in the projection that feeds the
    model, so it costs no separate scan.
    """
    checked = {}
    for f in features:
        c = F.col(f)
        checked[f] = F.when(
            _is_infinite(c) | F.isnan(c) | c.isNull(),
            F.raise_error(F.lit(f"feature {f} must be a finite number")),
        ).otherwise(c)
    return df.withColumns(checked)


def assert_binary_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Fail the job when a label is anything but 0 or 1 (inline check)."""
    c = F.col(label)
    return df.withColumn(
        label,
        F.when(c.isin(0, 1), c).otherwise(F.raise_error(F.lit(f"label {label} must be 0 or 1")).cast("int")),
    )


def feature_validation(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: position, rows, infinite values and ``ok`` (none infinite)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(_is_infinite(F.col(f))).alias(f"i{k}") for k, f in enumerate(features)]
    totals = df.agg(*aggs)
    stack = ", ".join(f"'{f}', {k}, i{k}" for k, f in enumerate(features))
    return totals.selectExpr("rows", f"stack({len(features)}, {stack}) as (feature, position, infinite_values)").select(
        "feature",
        F.col("position").cast("int"),
        F.col("rows").cast("long"),
        F.col("infinite_values").cast("long"),
        (F.col("infinite_values") == 0).alias("ok"),
    )


def label_validation(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per distinct label value (null is its own row) and whether it is valid."""
    return (
        df.groupBy(label)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.col(label), "rows", F.coalesce(F.col(label).isin(0, 1), F.lit(False)).alias("valid"))
    )
