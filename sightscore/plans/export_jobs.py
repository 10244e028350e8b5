"""Named jobs over the raw observation export.

Each job takes a session and the folder holding the tables, and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL
over the tables (as views named after them); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightscore.config import SPECIES_KEY
from sightscore.operators.cleaning import (
    clean_export,
    cleaning_funnel,
    missing_columns_frame,
    parse_export,
    rejected_lines,
)
from sightscore.operators.features import encode_season
from sightscore.operators.frequency import frequency_encode, key_counts, relative_frequency
from sightscore.operators.quality import (
    duplicate_lines,
    export_quality_report,
    latest_versions,
    unmatched_keys,
)
from sightscore.plans.prepare import prepare_observations
from sightscore.sources.delimited import read_raw_tsv, write_tsv
from sightscore.sources.tables import read_table
from sightscore.sources.versions import output_folder
from sightscore.sources.workspace import shared_folder

EXPORT = "sighting_export"
ID_COLS = ("global_unique_identifier", "last_edited_date")


def export_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EXPORT)


# --- SQL statements of the same results -------------------------------------

# Typed view of every export line: trimmed text, lenient numbers, strict dates.
PARSED_EXPORT_SQL = """
SELECT
  global_unique_identifier,
  last_edited_date,
  trim(category) AS category,
  trim(exotic_code) AS exotic_code,
  trim(observation_type) AS observation_type,
  TRY_CAST(TRUNC(TRY_CAST(all_species_reported AS DOUBLE)) AS INTEGER) AS all_species_reported,
  TRY_CAST(duration_minutes AS DOUBLE) AS duration_minutes,
  TRY_CAST(effort_distance_km AS DOUBLE) AS effort_distance_km,
  CASE WHEN regexp_full_match(trim(observation_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(trim(observation_date) AS DATE) END AS observation_date,
  trim(taxon_concept_id) AS taxon_concept_id,
  CASE WHEN trim(observation_count) = 'X' THEN NULL
       ELSE TRY_CAST(trim(observation_count) AS DOUBLE) END AS observation_count,
  TRY_CAST(latitude AS DOUBLE) AS latitude,
  TRY_CAST(longitude AS DOUBLE) AS longitude,
  TRY_CAST(TRUNC(TRY_CAST(reviewed AS DOUBLE)) AS INTEGER) AS reviewed,
  category AS raw_category,
  observation_type AS raw_observation_type,
  observation_date AS raw_observation_date,
  taxon_concept_id AS raw_taxon_concept_id,
  observation_count AS raw_observation_count
FROM sighting_export
"""

# First failed cleaning step of every line (null when kept).
FAILED_STEP_SQL = f"""
SELECT p.*,
  CASE
    WHEN NOT coalesce(category = 'species', false) THEN 1
    WHEN NOT (exotic_code IS NULL OR exotic_code = '') THEN 2
    WHEN NOT coalesce(observation_type IN ('Traveling', 'Stationary'), false) THEN 3
    WHEN NOT coalesce(all_species_reported = 1, false) THEN 4
    WHEN NOT coalesce(duration_minutes <= 300, false) THEN 5
    WHEN NOT (effort_distance_km IS NULL OR effort_distance_km <= 10) THEN 6
    WHEN taxon_concept_id IS NULL THEN 7
    WHEN observation_date IS NULL THEN 8
    WHEN observation_count IS NULL OR (NOT isfinite(observation_count) AND NOT isinf(observation_count))
      OR latitude IS NULL OR (NOT isfinite(latitude) AND NOT isinf(latitude))
      OR longitude IS NULL OR (NOT isfinite(longitude) AND NOT isinf(longitude)) OR reviewed IS NULL THEN 9
  END AS failed_step
FROM ({PARSED_EXPORT_SQL}) p
"""

KEPT_EXPORT_SQL = f"SELECT * FROM ({FAILED_STEP_SQL}) f WHERE failed_step IS NULL"

CHECK_REQUIRED_COLUMNS_SQL = """
SELECT c AS missing_column
FROM unnest(['category', 'exotic_code', 'observation_type', 'all_species_reported', 'duration_minutes',
             'effort_distance_km', 'observation_date', 'taxon_concept_id', 'observation_count',
             'latitude', 'longitude', 'reviewed']) t(c)
WHERE c NOT IN (SELECT trim(column_name) FROM information_schema.columns WHERE table_name = 'sighting_export')
"""

PARSE_EXPORT_VALUES_SQL = f"""
SELECT global_unique_identifier, last_edited_date, category, exotic_code, observation_type,
       all_species_reported, duration_minutes, effort_distance_km, observation_date,
       taxon_concept_id, observation_count, latitude, longitude, reviewed
FROM ({PARSED_EXPORT_SQL}) p
"""

CLEANING_FUNNEL_SQL = f"""
WITH f AS ({FAILED_STEP_SQL}), steps AS (SELECT range AS step FROM range(0, 10))
SELECT CAST(step AS INTEGER) AS step,
       (SELECT count(*) FROM f WHERE failed_step IS NULL OR failed_step > steps.step) AS rows
FROM steps
"""

REJECTED_EXPORT_LINES_SQL = f"""
SELECT global_unique_identifier, last_edited_date, failed_step,
       raw_category AS category, raw_observation_type AS observation_type,
       raw_observation_date AS observation_date, raw_taxon_concept_id AS taxon_concept_id,
       raw_observation_count AS observation_count
FROM ({FAILED_STEP_SQL}) f WHERE failed_step IS NOT NULL
"""

SEASON_ENCODING_SQL = f"""
SELECT global_unique_identifier, last_edited_date, observation_date,
       CAST(dayofyear(observation_date) AS INTEGER) AS day_of_year,
       sin(dayofyear(observation_date) * (2 * pi() / 365.0)) AS day_sin,
       cos(dayofyear(observation_date) * (2 * pi() / 365.0)) AS day_cos
FROM ({PARSED_EXPORT_SQL}) p WHERE observation_date IS NOT NULL
"""

SPECIES_COUNTS_SQL = f"""
SELECT taxon_concept_id, count(*) AS species_count
FROM ({KEPT_EXPORT_SQL}) k GROUP BY taxon_concept_id
"""

SPECIES_FREQUENCY_SQL = f"""
SELECT taxon_concept_id, count(*) AS species_count,
       count(*) / sum(count(*)) OVER () AS species_frequency
FROM ({KEPT_EXPORT_SQL}) k GROUP BY taxon_concept_id
"""

FREQUENCY_ENCODE_JOIN_SQL = f"""
WITH k AS ({KEPT_EXPORT_SQL}),
     fr AS (SELECT taxon_concept_id, count(*) / sum(count(*)) OVER () AS species_frequency
            FROM k GROUP BY taxon_concept_id)
SELECT k.global_unique_identifier, k.taxon_concept_id, fr.species_frequency
FROM k LEFT JOIN fr USING (taxon_concept_id)
"""

PREPARE_OBSERVATIONS_SQL = f"""
WITH k AS ({KEPT_EXPORT_SQL}),
     fr AS (SELECT taxon_concept_id, count(*) / sum(count(*)) OVER () AS species_frequency
            FROM k GROUP BY taxon_concept_id)
SELECT k.global_unique_identifier, k.taxon_concept_id, fr.species_frequency,
       k.observation_count, k.latitude, k.longitude,
       sin(dayofyear(k.observation_date) * (2 * pi() / 365.0)) AS day_sin,
       cos(dayofyear(k.observation_date) * (2 * pi() / 365.0)) AS day_cos,
       k.reviewed
FROM k LEFT JOIN fr USING (taxon_concept_id)
"""


def _quality_sql() -> str:
    numeric = ["all_species_reported", "duration_minutes", "effort_distance_km", "observation_count",
               "latitude", "longitude", "reviewed"]
    parts = []
    for c in ["category", "exotic_code", "observation_type", "all_species_reported", "duration_minutes",
              "effort_distance_km", "observation_date", "taxon_concept_id", "observation_count",
              "latitude", "longitude", "reviewed"]:
        if c in numeric:
            bad = f"TRY_CAST(trim({c}) AS DOUBLE) IS NULL"
        elif c == "observation_date":
            bad = (f"NOT (regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                   f"AND TRY_CAST(trim({c}) AS DATE) IS NOT NULL)")
        else:
            bad = "false"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS lines, count(*) FILTER (WHERE {c} IS NULL) AS null_values, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) = '') AS empty_values, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}) <> '' AND {bad}) AS bad_values "
            f"FROM sighting_export"
        )
    return "\nUNION ALL\n".join(parts)


EXPORT_QUALITY_REPORT_SQL = _quality_sql()

DUPLICATE_EXPORT_LINES_SQL = """
SELECT global_unique_identifier, last_edited_date, count(*) AS copies
FROM sighting_export
GROUP BY
  global_unique_identifier, category, common_name, scientific_name, taxonomic_order,
  taxon_concept_id, observation_count, exotic_code, locality_id, latitude, longitude,
  observation_date, time_observations_started, observer_id, sampling_event_identifier,
  observation_type, duration_minutes, effort_distance_km, number_observers,
  all_species_reported, reviewed, approved, species_comments, last_edited_date
HAVING count(*) > 1
"""

UNMATCHED_TAXON_IDS_SQL = """
SELECT trim(e.taxon_concept_id) AS taxon_concept_id, count(*) AS lines
FROM sighting_export e
WHERE trim(e.taxon_concept_id) IS NOT NULL
  AND trim(e.taxon_concept_id) NOT IN (SELECT taxon_concept_id FROM taxa)
GROUP BY 1
"""

LATEST_RECORD_VERSIONS_SQL = """
SELECT DISTINCT ON (global_unique_identifier)
  global_unique_identifier, category, taxon_concept_id, observation_count, exotic_code,
  observation_type, all_species_reported, duration_minutes, effort_distance_km,
  observation_date, latitude, longitude, reviewed, last_edited_date
FROM sighting_export
ORDER BY global_unique_identifier, last_edited_date DESC
"""

TSV_EXPORT_ROUND_TRIP_SQL = """
SELECT NULLIF(global_unique_identifier, '') AS global_unique_identifier,
       NULLIF(category, '') AS category, NULLIF(taxon_concept_id, '') AS taxon_concept_id,
       NULLIF(observation_count, '') AS observation_count, NULLIF(exotic_code, '') AS exotic_code,
       NULLIF(observation_date, '') AS observation_date, NULLIF(species_comments, '') AS species_comments,
       NULLIF(last_edited_date, '') AS last_edited_date
FROM sighting_export
"""


# --- jobs --------------------------------------------------------------------


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Needed cleaning columns absent from the export (reads the schema only)."""
    return missing_columns_frame(spark, export_table(spark, folder))


def parse_export_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every export line as typed values; malformed text becomes null."""
    return parse_export(export_table(spark, folder), keep=ID_COLS)


def cleaning_funnel_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines surviving each cumulative cleaning step."""
    return cleaning_funnel(export_table(spark, folder))


REJECTED_COLUMNS = (
    "global_unique_identifier",
    "last_edited_date",
    "failed_step",
    "category",
    "observation_type",
    "observation_date",
    "taxon_concept_id",
    "observation_count",
)


def rejected_export_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantined lines with the first step they fail, raw text unchanged.

    Writes the kept lines to ``<out>/clean`` and the quarantined ones, with
    every raw column, beside them in ``<out>/quarantine``; returns the
    quarantine as written.
    """
    raw = export_table(spark, folder)
    base = out or shared_folder(spark, "export-cleaning")
    clean_export(raw, keep=ID_COLS).write.mode("errorifexists").parquet(f"{base}/clean")
    rejected_lines(raw).write.mode("errorifexists").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine").select(*REJECTED_COLUMNS)


def season_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Day of year and its sine and cosine for lines with a valid date."""
    parsed = parse_export(export_table(spark, folder), keep=ID_COLS).filter(F.col("observation_date").isNotNull())
    return encode_season(parsed).select(*ID_COLS, "observation_date", "day_of_year", "day_sin", "day_cos")


def kept_lines(spark: SparkSession, folder: str) -> DataFrame:
    return clean_export(export_table(spark, folder), keep=("global_unique_identifier",))


def species_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines per species id."""
    return key_counts(kept_lines(spark, folder), SPECIES_KEY)


def species_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Each species' share of cleaned lines."""
    return relative_frequency(kept_lines(spark, folder), SPECIES_KEY)


def frequency_encode_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines with their species frequency attached (row count kept)."""
    kept = kept_lines(spark, folder)
    joined = frequency_encode(kept, relative_frequency(kept, SPECIES_KEY), SPECIES_KEY)
    return joined.select("global_unique_identifier", SPECIES_KEY, "species_frequency")


def export_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Null, empty and unparseable values per needed export column."""
    return export_quality_report(export_table(spark, folder))


def duplicate_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly repeated export lines with their number of copies."""
    return duplicate_lines(export_table(spark, folder))


def unmatched_taxon_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Species ids in the export that match no taxonomy entry."""
    return unmatched_keys(export_table(spark, folder), read_table(spark, folder, "taxa"), SPECIES_KEY)


LATEST_COLUMNS = (
    "global_unique_identifier",
    "category",
    "taxon_concept_id",
    "observation_count",
    "exotic_code",
    "observation_type",
    "all_species_reported",
    "duration_minutes",
    "effort_distance_km",
    "observation_date",
    "latitude",
    "longitude",
    "reviewed",
    "last_edited_date",
)


def latest_record_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of each export record (greatest last edit)."""
    return latest_versions(export_table(spark, folder), columns=LATEST_COLUMNS)


def prepare_observations_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Feature rows prepared from the raw export, written as Parquet and returned
    as written; in ``out`` they replace earlier ones."""
    target = output_folder(spark, out, "prepared-observations")
    prepare_observations(export_table(spark, folder)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


ROUND_TRIP_COLUMNS = (
    "global_unique_identifier",
    "category",
    "taxon_concept_id",
    "observation_count",
    "exotic_code",
    "observation_date",
    "species_comments",
    "last_edited_date",
)


def tsv_export_round_trip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the export as tab-separated text with a header, read it back as text.

    Surrounding spaces in values are written as they are (the text writer
    would otherwise trim them); empty values read back as null.
    """
    raw = export_table(spark, folder)
    target = out or shared_folder(spark, "export-tsv")
    write_tsv(raw, target)
    back = read_raw_tsv(spark, target)
    return back.select(*ROUND_TRIP_COLUMNS)
