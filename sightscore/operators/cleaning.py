"""Cleaning of the raw observation export.

A line is kept when it passes nine steps, checked in order:

1. category is 'species' after trimming (case matters);
2. exotic code is null or empty after trimming (every other code is dropped);
3. observation type is 'Traveling' or 'Stationary' after trimming;
4. the complete-checklist flag, read as a number, is 1;
5. duration in minutes is at most the limit (null is dropped);
6. effort distance is null, unparseable or at most the limit;
7. the trimmed species id is not null;
8. the observation date is a real date written exactly ``yyyy-MM-dd``;
9. count, latitude, longitude and the review flag are neither null nor NaN.

All steps are plain column predicates, so Catalyst merges them into one
filter right above the scan and every report here is one pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightscore.config import MAX_DISTANCE_KM, MAX_DURATION_MINUTES
from sightscore.functions import strict_date, to_count, to_double, to_flag, trimmed
from sightscore.sources.tables import EXPORT_NEEDED_COLUMNS

TEXT_COLUMNS = ("category", "exotic_code", "observation_type", "taxon_concept_id")
DOUBLE_COLUMNS = ("duration_minutes", "effort_distance_km", "latitude", "longitude")
FLAG_COLUMNS = ("all_species_reported", "reviewed")
KEPT_TYPES = ("Traveling", "Stationary")

# (step, name) of the cleaning steps, in the order they are applied.
STEP_NAMES: tuple[tuple[int, str], ...] = (
    (1, "category is species"),
    (2, "no exotic code"),
    (3, "traveling or stationary"),
    (4, "complete checklist"),
    (5, "duration within limit"),
    (6, "distance within limit"),
    (7, "species id present"),
    (8, "valid date"),
    (9, "count, place and label present"),
)


def missing_columns(columns: Sequence[str], needed: Sequence[str] = EXPORT_NEEDED_COLUMNS) -> list[str]:
    """Needed names absent from ``columns``; names match after trimming, case matters."""
    present = {c.strip() for c in columns}
    return [n for n in needed if n not in present]


def require_columns(df: DataFrame, needed: Sequence[str] = EXPORT_NEEDED_COLUMNS) -> None:
    """Raise ``ValueError`` naming every needed column ``df`` lacks (reads no rows)."""
    missing = missing_columns(df.columns, needed)
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def missing_columns_frame(
    spark: SparkSession, df: DataFrame, needed: Sequence[str] = EXPORT_NEEDED_COLUMNS
) -> DataFrame:
    """One row per needed column that ``df`` lacks; built from the schema alone."""
    rows = [(n,) for n in missing_columns(df.columns, needed)]
    return spark.createDataFrame(rows, T.StructType([T.StructField("missing_column", T.StringType())]))


def parse_export(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed view of every export line, without dropping any.

    Text columns are trimmed of spaces; numbers that do not parse, empty text and
    the uncounted marker 'X' become null; flags are truncated to int; the date is
    null unless it is a real date written exactly ``yyyy-MM-dd``. ``keep`` names
    raw columns carried through unchanged in front.
    """
    cols = [F.col(c) for c in keep]
    cols += [trimmed(c).alias(c) for c in ("category", "exotic_code", "observation_type")]
    cols.append(to_flag("all_species_reported").alias("all_species_reported"))
    cols += [to_double(c).alias(c) for c in ("duration_minutes", "effort_distance_km")]
    cols.append(strict_date("observation_date").alias("observation_date"))
    cols.append(trimmed("taxon_concept_id").alias("taxon_concept_id"))
    cols.append(to_count("observation_count").alias("observation_count"))
    cols += [to_double(c).alias(c) for c in ("latitude", "longitude")]
    cols.append(to_flag("reviewed").alias("reviewed"))
    return raw.select(*cols)


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def step_predicates(
    max_duration: float = MAX_DURATION_MINUTES,
    max_distance: float = MAX_DISTANCE_KM,
) -> list[Column]:
    """Predicates of steps 1..9 over the columns of :func:`parse_export`.

    Each is null-safe: a null comparison counts as a failure.
    """
    preds = [
        F.col("category") == F.lit("species"),
        F.col("exotic_code").isNull() | (F.col("exotic_code") == F.lit("")),
        F.col("observation_type").isin(*KEPT_TYPES),
        F.col("all_species_reported") == F.lit(1),
        F.col("duration_minutes") <= F.lit(float(max_duration)),
        F.col("effort_distance_km").isNull() | (F.col("effort_distance_km") <= F.lit(float(max_distance))),
        F.col("taxon_concept_id").isNotNull(),
        F.col("observation_date").isNotNull(),
        _present("observation_count") & _present("latitude") & _present("longitude") & F.col("reviewed").isNotNull(),
    ]
    return [F.coalesce(p, F.lit(False)) for p in preds]


def keep_predicate(**limits) -> Column:
    """Conjunction of all cleaning steps."""
    out = None
    for p in step_predicates(**limits):
        out = p if out is None else (out & p)
    return out


def first_failed_step(**limits) -> Column:
    """Number of the first step a parsed line fails, or null when it passes all."""
    expr = None
    for (step, _), p in zip(STEP_NAMES, step_predicates(**limits)):
        expr = F.when(~p, F.lit(step)) if expr is None else expr.when(~p, F.lit(step))
    return expr.otherwise(F.lit(None).cast("int"))


def clean_export(raw: DataFrame, keep: Sequence[str] = (), **limits) -> DataFrame:
    """Parsed lines that pass every cleaning step; repeated lines stay repeated."""
    return parse_export(raw, keep).filter(keep_predicate(**limits))


def cleaning_funnel(raw: DataFrame, **limits) -> DataFrame:
    """Lines left after each cumulative step (step 0 = all lines), in one pass."""
    parsed = parse_export(raw).select(first_failed_step(**limits).alias("_failed"))
    aggs = [F.count(F.lit(1)).alias("s0")]
    for step, _ in STEP_NAMES:
        aggs.append(F.count_if(F.col("_failed").isNull() | (F.col("_failed") > step)).alias(f"s{step}"))
    totals = parsed.agg(*aggs)
    names = [(0, "all lines")] + list(STEP_NAMES)
    stack = ", ".join(f"{step}, '{name}', s{step}" for step, name in names)
    return totals.selectExpr(f"stack({len(names)}, {stack}) as (step, step_name, rows)").select(
        F.col("step").cast("int"), F.col("step_name"), F.col("rows").cast("long")
    )


def rejected_lines(raw: DataFrame, columns: Sequence[str] | None = None, **limits) -> DataFrame:
    """Lines the cleaning drops, each with ``failed_step`` (the first step it
    fails) and its raw text unchanged. ``columns`` picks and orders the output;
    ``failed_step`` is appended when not named."""
    prefix = "__raw_"
    raw_cols = list(raw.columns)
    carried = raw.select(
        *[F.col(c).alias(prefix + c) for c in raw_cols],
        *[F.col(c) for c in EXPORT_NEEDED_COLUMNS],
    )
    parsed = parse_export(carried, keep=[prefix + c for c in raw_cols])
    out = parsed.withColumn("failed_step", first_failed_step(**limits)).filter(
        F.col("failed_step").isNotNull()
    )
    names = list(columns) if columns is not None else raw_cols
    selected = [
        F.col("failed_step") if n == "failed_step" else F.col(prefix + n).alias(n) for n in names
    ]
    if "failed_step" not in names:
        selected.append(F.col("failed_step"))
    return out.select(*selected)


# --- the cleaning steps as separate operators -----------------------------------
# Each works on parsed columns (see parse_export) and keeps the same rows as the
# corresponding step of keep_predicate.


def select_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The listed columns that ``df`` has, in list order (names match after
    trimming surrounding white space)."""
    by_name = {c.strip(): c for c in df.columns}
    return df.select(*[F.col(by_name[c]).alias(c) for c in columns if c in by_name])


def trim_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove leading and trailing spaces from the given text columns."""
    return df.withColumns({c: trimmed(c) for c in columns})


def filter_category(df: DataFrame, value: str = "species", column: str = "category") -> DataFrame:
    """Rows whose category equals ``value`` (case matters; null is dropped)."""
    return df.filter(F.coalesce(F.col(column) == F.lit(value), F.lit(False)))


def filter_non_exotic(df: DataFrame, allow: Sequence[str] = (), column: str = "exotic_code") -> DataFrame:
    """Rows with no exotic code (null or empty), or one of ``allow``."""
    return df.filter(F.coalesce(F.col(column), F.lit("")).isin("", *allow))


def filter_observation_type(df: DataFrame, types: Sequence[str] = KEPT_TYPES, column: str = "observation_type") -> DataFrame:
    """Rows whose protocol is one of ``types``."""
    return df.filter(F.coalesce(F.col(column).isin(*types), F.lit(False)))


def filter_complete_checklists(df: DataFrame, column: str = "all_species_reported") -> DataFrame:
    """Rows from checklists that report every species seen (flag 1)."""
    return df.filter(F.coalesce(F.col(column) == F.lit(1), F.lit(False)))


def filter_duration(df: DataFrame, max_minutes: float = MAX_DURATION_MINUTES, column: str = "duration_minutes") -> DataFrame:
    """Rows with a duration of at most ``max_minutes``; a missing duration is dropped."""
    return df.filter(F.coalesce(F.col(column) <= F.lit(float(max_minutes)), F.lit(False)))


def filter_distance(df: DataFrame, max_km: float = MAX_DISTANCE_KM, column: str = "effort_distance_km") -> DataFrame:
    """Rows with a distance of at most ``max_km``; a missing distance is kept
    (stationary counts have none)."""
    return df.filter(F.col(column).isNull() | (F.col(column) <= F.lit(float(max_km))))


def filter_has_key(df: DataFrame, key: str = "taxon_concept_id") -> DataFrame:
    """Rows with a species id ('' counts as present)."""
    return df.filter(F.col(key).isNotNull())
