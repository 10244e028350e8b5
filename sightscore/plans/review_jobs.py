"""Review reports over the export: checklist consistency, late edits, and
anomaly rates per observer.

These support reviewers deciding where to look: a checklist whose lines
disagree on shared fields is a data-entry problem rather than an anomalous
sighting; records edited long after the observation change species
frequencies after a feature table was prepared; and an observer whose lines
are flagged far more often than others points at a reporting habit, not at
rare birds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightscore.config import THRESHOLD
from sightscore.functions import strict_date, to_double, trimmed
from sightscore.operators.ordering import exact_median
from sightscore.plans.common import complete_features
from sightscore.plans.forest_jobs import score_export
from sightscore.plans.model_jobs import COMPLETE_FEATURE_ROWS_SQL
from sightscore.sources.tables import read_table

# Fields recorded once per checklist and repeated on each of its lines.
CHECKLIST_FIELDS = (
    "observation_date",
    "time_observations_started",
    "observer_id",
    "locality_id",
    "observation_type",
    "duration_minutes",
    "effort_distance_km",
    "number_observers",
    "all_species_reported",
)
CHECKLIST_KEY = "sampling_event_identifier"
# Fields compared as numbers, so that 10 and 10.0 agree.
NUMERIC_FIELDS = ("duration_minutes", "effort_distance_km", "number_observers", "all_species_reported")

# Edit-delay buckets: (label, first day, last day), last None for open-ended.
EDIT_DELAY_BUCKETS = (
    ("same day", 0, 0),
    ("1 to 7 days", 1, 7),
    ("8 to 30 days", 8, 30),
    ("31 to 365 days", 31, 365),
    ("over a year", 366, None),
)

# --- SQL statements of the same results -------------------------------------



def _field_value_sql(field: str) -> str:
    text = f"nullif(trim({field}), '')"
    return f"coalesce(TRY_CAST({text} AS DOUBLE)::VARCHAR, {text})" if field in NUMERIC_FIELDS else text


def _fields_sql(condition: str) -> str:
    return "concat_ws(',', " + ", ".join(f"CASE WHEN {condition.format(f=f)} THEN '{f}' END" for f in CHECKLIST_FIELDS) + ")"


CHECKLIST_CONSISTENCY_SQL = f"""
WITH c AS (
  SELECT {CHECKLIST_KEY}, count(*) AS lines,
         {", ".join(f"count(DISTINCT {_field_value_sql(f)}) AS n_{f}, count({_field_value_sql(f)}) AS k_{f}" for f in CHECKLIST_FIELDS)}
  FROM sighting_export WHERE {CHECKLIST_KEY} IS NOT NULL GROUP BY {CHECKLIST_KEY}
), f AS (
  SELECT {CHECKLIST_KEY}, lines, {_fields_sql("n_{f} > 1")} AS conflicting_fields,
         {_fields_sql("k_{f} > 0 AND k_{f} < lines")} AS incomplete_fields
  FROM c
)
SELECT * FROM f WHERE conflicting_fields <> '' OR incomplete_fields <> ''
"""


def _delay_case_sql(d: str) -> str:
    parts = []
    for label, lo, hi in EDIT_DELAY_BUCKETS:
        cond = f"{d} >= {lo}" + (f" AND {d} <= {hi}" if hi is not None else "")
        parts.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(parts) + " ELSE 'edited before observed' END"


LATE_EDIT_REPORT_SQL = f"""
WITH d AS (
  SELECT date_diff('day',
           CASE WHEN regexp_full_match(trim(observation_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN TRY_CAST(trim(observation_date) AS DATE) END,
           TRY_CAST(substr(last_edited_date, 1, 10) AS DATE)) AS delay,
         reviewed
  FROM sighting_export
)
SELECT {_delay_case_sql('delay')} AS delay_bucket, count(*) AS lines,
       count(*) FILTER (WHERE trim(reviewed) IN ('1', '1.0')) AS reviewed_lines
FROM d WHERE delay IS NOT NULL GROUP BY 1
"""


# --- jobs --------------------------------------------------------------------


def _field_value(field: str) -> Column:
    text = F.nullif(trimmed(field), F.lit(""))
    return F.coalesce(to_double(text).cast("string"), text) if field in NUMERIC_FIELDS else text


def inconsistent_checklists(raw: DataFrame) -> DataFrame:
    """Checklists whose lines disagree on a checklist-level field.

    ``conflicting_fields`` names the fields with two different values,
    ``incomplete_fields`` those that only some lines have. Values are compared
    without surrounding spaces, and numbers as numbers. One aggregation with
    the smallest, the largest and the number of values per field.
    """
    values = raw.filter(F.col(CHECKLIST_KEY).isNotNull()).select(
        CHECKLIST_KEY, *(_field_value(f).alias(f) for f in CHECKLIST_FIELDS)
    )
    found = values.groupBy(CHECKLIST_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        *(F.struct(F.min(f).alias("low"), F.max(f).alias("high"), F.count(f).alias("n")).alias(f) for f in CHECKLIST_FIELDS),
    )
    conflict = F.concat_ws(",", *(F.when(F.col(f)["low"] != F.col(f)["high"], F.lit(f)) for f in CHECKLIST_FIELDS))
    partly = F.concat_ws(",", *(F.when(F.col(f)["n"].between(1, F.col("lines") - 1), F.lit(f)) for f in CHECKLIST_FIELDS))
    named = found.select(CHECKLIST_KEY, "lines", conflict.alias("conflicting_fields"), partly.alias("incomplete_fields"))
    return named.filter("conflicting_fields != '' or incomplete_fields != ''")


def checklist_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Checklists of the export with conflicting or incomplete checklist-level fields."""
    return inconsistent_checklists(read_table(spark, folder, "sighting_export"))


def late_edit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines per delay between observation and last edit, with how
    many of them were reviewed; lines without a valid date are left out."""
    raw = read_table(spark, folder, "sighting_export")
    delay = F.datediff(F.try_to_date(F.substring("last_edited_date", 1, 10), "yyyy-MM-dd"), strict_date("observation_date"))
    bucket = None
    for label, lo, hi in EDIT_DELAY_BUCKETS:
        cond = (delay >= lo) & (delay <= hi) if hi is not None else (delay >= lo)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    bucket = bucket.otherwise(F.lit("edited before observed"))
    reviewed = F.trim(F.col("reviewed")).try_cast("double") == 1.0
    return (
        raw.filter(delay.isNotNull())
        .groupBy(bucket.alias("delay_bucket"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(reviewed).alias("reviewed_lines"))
    )


def observer_anomaly_rate(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """Per observer: kept lines, lines flagged by a forest fitted on all kept
    lines, the flagged share and the mean score."""
    raw = read_table(spark, folder, "sighting_export")
    scored = score_export(raw, carry=("observer_id",), ranked=False).scored
    s = F.col("anomaly_score")
    return scored.groupBy("observer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(s >= threshold).alias("flagged_lines"),
        (F.count_if(s >= threshold) / F.count(F.lit(1))).alias("flagged_share"),
        F.avg(s).alias("mean_score"),
    )


def scored_export_by_month(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """Per observation month (1 to 12): kept export lines, lines flagged by a
    forest fitted on all kept lines, the flagged share and the mean score --
    to see whether the season features drive the flags."""
    raw = read_table(spark, folder, "sighting_export").withColumn("observed_on", F.col("observation_date"))
    scored = score_export(raw, carry=("observed_on",), ranked=False).scored
    s = F.col("anomaly_score")
    return scored.groupBy(F.month(strict_date("observed_on")).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(s >= threshold).alias("flagged_lines"),
        (F.count_if(s >= threshold) / F.count(F.lit(1))).alias("flagged_share"),
        F.avg(s).alias("mean_score"),
    )


# Robust z-score: (count - median) / (1.4826 x median absolute deviation);
# 1.4826 makes the deviation comparable to a normal standard deviation.
MAD_SCALE = 1.4826
ROBUST_Z_LIMIT = 3.5

SPECIES_COUNT_OUTLIERS_SQL = f"""
WITH c AS ({COMPLETE_FEATURE_ROWS_SQL}),
m AS (SELECT taxon_concept_id, median(observation_count) AS species_median FROM c GROUP BY 1),
d AS (SELECT c.taxon_concept_id, median(abs(c.observation_count - m.species_median)) AS species_mad
      FROM c JOIN m USING (taxon_concept_id) GROUP BY 1),
z AS (SELECT c.row_id, c.taxon_concept_id, c.observation_count, m.species_median, d.species_mad,
             CASE WHEN d.species_mad > 0
                  THEN (c.observation_count - m.species_median) / ({MAD_SCALE} * d.species_mad) END AS robust_z
      FROM c JOIN m USING (taxon_concept_id) JOIN d USING (taxon_concept_id))
SELECT * FROM z WHERE abs(robust_z) > {ROBUST_Z_LIMIT}
"""


def species_count_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Complete feature rows whose count is far from their own species'
    typical count: robust z-score above 3.5 in absolute value (undefined,
    and not reported, when the species' counts have no spread).

    Both medians are exact and computed per species from (species, value)
    counts, so a species holding a large share of the rows is reduced on the
    map side rather than gathered in one task.
    """
    rows = complete_features(spark, folder).select("row_id", "taxon_concept_id", "observation_count")
    key = ["taxon_concept_id"]
    med = exact_median(rows, "observation_count", key, out="species_median")
    dev = rows.join(med, key).withColumn("_dev", F.abs(F.col("observation_count") - F.col("species_median")))
    mad = exact_median(dev, "_dev", key, out="species_mad")
    z = F.when(
        F.col("species_mad") > 0,
        (F.col("observation_count") - F.col("species_median")) / (F.lit(MAD_SCALE) * F.col("species_mad")),
    )
    out = rows.join(med, key).join(mad, key).withColumn("robust_z", z)
    return out.filter(F.abs(F.col("robust_z")) > ROBUST_Z_LIMIT).select(
        "row_id", "taxon_concept_id", "observation_count", "species_median", "species_mad", "robust_z"
    )
