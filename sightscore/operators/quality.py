"""Data-quality reports over the raw export.

Each report is one aggregation pass with partial (map-side) aggregation, so a
value or record repeated across a third of the table collapses before the
shuffle instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightscore.functions import strict_date, to_double, trimmed
from sightscore.sources.tables import EXPORT_NEEDED_COLUMNS

NUMERIC_COLUMNS = (
    "all_species_reported",
    "duration_minutes",
    "effort_distance_km",
    "observation_count",
    "latitude",
    "longitude",
    "reviewed",
)
DATE_COLUMNS = ("observation_date",)


def _bad_value(c: str):
    t = trimmed(c)
    if c in NUMERIC_COLUMNS:
        # 'X' is the uncounted marker: not a number, so it counts as bad here.
        return to_double(t).isNull()
    if c in DATE_COLUMNS:
        return strict_date(t).isNull()
    return F.lit(False)


def export_quality_report(raw: DataFrame, columns: Sequence[str] = EXPORT_NEEDED_COLUMNS) -> DataFrame:
    """Per column: all lines, nulls, empty values ('' after trimming spaces) and
    non-empty values that do not parse (numbers and dates; 0 for text)."""
    aggs = [F.count(F.lit(1)).alias("lines")]
    for i, c in enumerate(columns):
        t = trimmed(c)
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & (t == F.lit(""))).alias(f"e{i}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & (t != F.lit("")) & _bad_value(c)).alias(f"b{i}"))
    totals = raw.agg(*aggs)
    stack = ", ".join(f"'{c}', n{i}, e{i}, b{i}" for i, c in enumerate(columns))
    return totals.selectExpr(
        "lines", f"stack({len(columns)}, {stack}) as (column_name, null_values, empty_values, bad_values)"
    ).select(
        "column_name",
        F.col("lines").cast("long"),
        F.col("null_values").cast("long"),
        F.col("empty_values").cast("long"),
        F.col("bad_values").cast("long"),
    )


def duplicate_lines(raw: DataFrame, id_columns: Sequence[str] = ("global_unique_identifier", "last_edited_date")) -> DataFrame:
    """Groups of exactly equal lines (every column equal, null equal to null)
    with more than one line, named by ``id_columns`` and with their ``copies``."""
    # Two hashes stand for the whole line, so that only the ids and these are shuffled; null fields count too.
    line = [F.xxhash64(F.lit(salt), *raw.columns, *(F.col(c).isNull() for c in raw.columns)) for salt in (1, 2)]
    grouped = raw.groupBy(*id_columns, *line).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.filter(F.col("copies") > 1).select(*id_columns, "copies")


def unmatched_keys(raw: DataFrame, known: DataFrame, key: str = "taxon_concept_id") -> DataFrame:
    """Trimmed, non-null key values matching no ``known`` key exactly, with
    the number of lines carrying each.

    Lines are counted per key first (partial aggregation), so only distinct
    keys reach the anti-join.
    """
    counts = (
        raw.select(trimmed(key).alias(key))
        .filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return counts.join(known.select(key), on=key, how="left_anti")


def latest_versions(
    raw: DataFrame,
    key: str | Sequence[str] = "global_unique_identifier",
    version: str = "last_edited_date",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One line per ``key`` (one column or several): the one with the greatest ``version`` (text order).

    ``max_by`` aggregates partially, so a record re-issued many times is
    reduced on the map side instead of being sorted in one task. Lines equal in
    key and version are identical, so which of them wins does not matter.
    """
    cols = list(columns) if columns is not None else list(raw.columns)
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in cols if c not in keys]
    latest = raw.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version)).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in others]).select(*cols)
