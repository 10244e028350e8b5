"""Jobs that compare a sighting with others of its own species."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightscore.config import FEATURES, N_TREES, RECORD_ID, SAMPLE_SIZE, SEED, SPECIES_KEY, THRESHOLD
from sightscore.operators.cleaning import parse_export, step_predicates
from sightscore.operators.features import assert_finite
from sightscore.operators.forest import flag
from sightscore.operators.group_forests import score_within_groups
from sightscore.operators.nearest import nearest_other_place
from sightscore.operators.ordering import dense_rank_desc
from sightscore.plans.common import complete_features, spread
from sightscore.plans.export_jobs import FAILED_STEP_SQL
from sightscore.sources.tables import read_table
from sightscore.sources.workspace import materialize

NEAREST_SAME_SPECIES_SQL = """
WITH r AS (SELECT row_id, taxon_concept_id, latitude, longitude FROM sighting_features
           WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
p AS (SELECT DISTINCT taxon_concept_id, latitude, longitude FROM r),
n AS (SELECT a.taxon_concept_id, a.latitude, a.longitude,
             min(2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(a.latitude - b.latitude) / 2), 2)
                 + cos(radians(a.latitude)) * cos(radians(b.latitude))
                   * pow(sin(radians(a.longitude - b.longitude) / 2), 2))))) AS nearest_km
      FROM p a JOIN p b ON a.taxon_concept_id = b.taxon_concept_id
                       AND (a.latitude <> b.latitude OR a.longitude <> b.longitude)
      GROUP BY a.taxon_concept_id, a.latitude, a.longitude)
SELECT r.row_id, r.taxon_concept_id, n.nearest_km FROM r LEFT JOIN n USING (taxon_concept_id, latitude, longitude)
"""

LOCAL_SPECIES_FREQUENCY_SQL = f"""
WITH l AS (
  SELECT global_unique_identifier, taxon_concept_id, sampling_event_identifier AS checklist,
         CAST(floor(latitude) AS INTEGER) AS area_latitude, CAST(floor(longitude) AS INTEGER) AS area_longitude,
         CAST(month(observation_date) AS INTEGER) AS month
  FROM ({FAILED_STEP_SQL.replace("last_edited_date,", "last_edited_date, sampling_event_identifier,")}) f
  WHERE coalesce(failed_step, 9) = 9 AND sampling_event_identifier IS NOT NULL
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
c AS (SELECT area_latitude, area_longitude, month, count(DISTINCT checklist) - 1 AS other_checklists FROM l GROUP BY ALL),
s AS (SELECT area_latitude, area_longitude, month, taxon_concept_id, count(DISTINCT checklist) - 1 AS other_reports
      FROM l GROUP BY ALL)
SELECT global_unique_identifier, taxon_concept_id, area_latitude, area_longitude, month, other_checklists, other_reports,
       other_reports / nullif(other_checklists, 0) AS local_frequency
FROM l JOIN c USING (area_latitude, area_longitude, month) JOIN s USING (area_latitude, area_longitude, month, taxon_concept_id)
"""

# A species' frequency is the same on all of its rows.
WITHIN_SPECIES = tuple(f for f in FEATURES if f != "species_frequency")


def score_within_species(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """Every complete row scored and ranked by a forest of its own species: counts, places and
    seasons that are unusual for that bird. A species seen once has no scores."""
    rows = spread(assert_finite(complete_features(spark, folder)))
    scored = materialize(score_within_groups(rows, SPECIES_KEY, WITHIN_SPECIES, "row_id", N_TREES, SAMPLE_SIZE, SEED))
    ranked = dense_rank_desc(scored.filter("anomaly_score is not null"), "anomaly_score", "species_rank", [SPECIES_KEY])
    alone = scored.filter("anomaly_score is null").withColumn("species_rank", F.lit(None).cast("long"))
    return ranked.unionByName(alone).select(
        "row_id", SPECIES_KEY, F.col("group_rows").alias("species_rows"), "anomaly_score",
        flag("anomaly_score", threshold).alias("is_anomaly"), "species_rank",
    )


def nearest_same_species(spark: SparkSession, folder: str) -> DataFrame:
    """Distance from each sighting to the nearest other place where its species was seen, to find
    birds far outside their known range."""
    rows = read_table(spark, folder, "sighting_features").select("row_id", SPECIES_KEY, "latitude", "longitude")
    return nearest_other_place(rows, SPECIES_KEY).select("row_id", SPECIES_KEY, "nearest_km")


def local_frequency(raw: DataFrame) -> DataFrame:
    """How often other complete checklists of the same one-degree cell and calendar month report each line's species.

    Takes all lines that pass the cleaning but for their count or review flag: a
    bird that wasn't counted was still reported. Lines without a checklist or a
    place on the globe are left out; repeated lines count once and are all returned.
    """
    lines = parse_export(raw, keep=(RECORD_ID, "sampling_event_identifier"))
    for passes in step_predicates()[:-1]:
        lines = lines.filter(passes)
    lines = lines.filter("sampling_event_identifier is not null and latitude between -90 and 90 and longitude between -180 and 180")
    lines = lines.select(
        RECORD_ID, SPECIES_KEY, "sampling_event_identifier",
        F.floor("latitude").cast("int").alias("area_latitude"),
        F.floor("longitude").cast("int").alias("area_longitude"),
        F.month("observation_date").alias("month"),
    )
    area = ["area_latitude", "area_longitude", "month"]
    # The lines themselves don't reach the counts, so a busy area is reduced before the shuffle.
    reports = materialize(lines.select(*area, SPECIES_KEY, "sampling_event_identifier").distinct())
    checklists = reports.select(*area, "sampling_event_identifier").distinct().groupBy(*area)
    checklists = checklists.agg((F.count("*") - 1).alias("other_checklists"))
    same = reports.groupBy(*area, SPECIES_KEY).agg((F.count("*") - 1).alias("other_reports"))
    joined = lines.join(same.join(checklists, area), [*area, SPECIES_KEY])
    share = F.when(F.col("other_checklists") > 0, F.col("other_reports") / F.col("other_checklists"))
    return joined.select(RECORD_ID, SPECIES_KEY, *area, "other_checklists", "other_reports", share.alias("local_frequency"))


def local_species_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How usual each reported species is for its area and month: the criteria by which reviewers flag records."""
    return local_frequency(read_table(spark, folder, "sighting_export"))
