"""Scoring new sightings against what was known before them.

What the past tells is saved: a forest with its parameters, and the share of
each species. New lines are scored from the saved copies, so lines that arrive
later change no earlier score.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightscore.config import EDITED_AT, FEATURES, LABEL, N_TREES, RECORD_ID, SAMPLE_SIZE, SEED, SPECIES_KEY, THRESHOLD
from sightscore.operators.cleaning import clean_export, keep_predicate, parse_export, require_columns
from sightscore.operators.evaluation import roc_auc
from sightscore.operators.features import assert_finite, encode_season
from sightscore.operators.forest import fit_forest, flag, load_saved_forest, save_forest, with_scores
from sightscore.operators.frequency import frequency_encode, relative_frequency
from sightscore.operators.quality import latest_versions
from sightscore.operators.sampling import with_copy_ids
from sightscore.plans.common import spread
from sightscore.sources.tables import read_table
from sightscore.sources.workspace import materialize, shared_folder

HISTORY_ENDS = "2024-01-01"
BACKTEST_YEARS = tuple(range(2016, 2026))
FREQUENCY_TABLE = "species_frequency"


def kept_lines(raw: DataFrame, carry: tuple[str, ...] = (RECORD_ID,)) -> DataFrame:
    """Export lines that pass the cleaning, with their season but without a species frequency."""
    require_columns(raw)
    return encode_season(clean_export(raw, keep=carry))


def learn_history(
    lines: DataFrame, folder: str, n_trees: int = N_TREES, sample_size: int = SAMPLE_SIZE, seed: int = SEED
) -> None:
    """Save the species frequencies of ``lines`` and a forest fitted on them to a new ``folder``.

    ``lines`` are as :func:`kept_lines` returns them; fewer than two are an error.
    """
    spark = lines.sparkSession
    shares = relative_frequency(lines, SPECIES_KEY)
    n = shares.agg(F.sum("species_count")).first()[0] or 0
    shares.select(SPECIES_KEY, "species_frequency").write.parquet(f"{folder}/{FREQUENCY_TABLE}.parquet")
    rows = frequency_encode(lines, read_table(spark, folder, FREQUENCY_TABLE), SPECIES_KEY)
    # Equal lines are numbered, since lines have no key. They are read once, for the samples, so they aren't stored.
    rows = with_copy_ids(assert_finite(rows.select(*FEATURES)), "line_id")
    save_forest(spark, fit_forest(rows, n_trees, sample_size, seed, "line_id", n_rows=n), folder)


def score_with_history(lines: DataFrame, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """``lines`` with the frequency that their species had in the history saved in ``folder`` (0 if it
    was never seen), and their score and flag under its forest."""
    spark = lines.sparkSession
    forest = load_saved_forest(read_table(spark, folder, "forest_models"), read_table(spark, folder, "forest_nodes"), 1)
    rows = frequency_encode(lines, read_table(spark, folder, FREQUENCY_TABLE), SPECIES_KEY).fillna(0.0, ["species_frequency"])
    scored = with_scores(spread(assert_finite(rows, forest.features)), forest)
    return scored.withColumn("is_anomaly", flag("anomaly_score", threshold))


def score_new_observations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Sightings from 2024 on, scored by a forest fitted on all earlier ones and saved to ``out``."""
    history = out or shared_folder(spark, "sighting-history")
    lines = kept_lines(read_table(spark, folder, "sighting_export"))
    learn_history(lines.filter(F.col("observation_date") < HISTORY_ENDS), history)
    return score_with_history(lines.filter(F.col("observation_date") >= HISTORY_ENDS), history).select(
        RECORD_ID, SPECIES_KEY, "observation_date", *FEATURES, "reviewed", "anomaly_score", "is_anomaly"
    )


BACKTEST_SCHEMA = (
    "cutoff date, past_records long, new_records long, reviewed_records long, flagged_records long, reviewed_flagged long, auc double"
)


def _year_ends(years: Sequence[int]) -> list[str]:
    """First days of ``years`` and of the years after them, ascending, as text."""
    return sorted({f"{y}-01-01" for year in years for y in (year, year + 1)})


def record_states(raw: DataFrame, ends: Sequence[str]) -> DataFrame:
    """The states that each record had at the given days, for records that pass the cleaning then.

    A state is the latest of the lines edited between two neighbouring days. It
    is the record's from day number ``since`` on, up to but not including
    ``until`` (null: to the last day); ``is_new`` tells that no earlier line exists.
    """
    require_columns(raw)
    day = sum(F.when(F.col(EDITED_AT) >= end, 1).otherwise(0) for end in ends)
    lines = parse_export(raw.filter(F.col(EDITED_AT) < ends[-1]), keep=(RECORD_ID, EDITED_AT))
    # Of lines that fail, only their place in time is needed.
    values = ("observation_date", SPECIES_KEY, "observation_count", "latitude", "longitude", LABEL)
    passes = keep_predicate()
    lines = lines.select(RECORD_ID, EDITED_AT, day.alias("since"), passes.alias("passes"), *[F.when(passes, F.col(c)).alias(c) for c in values])
    latest = latest_versions(lines, (RECORD_ID, "since")).drop(EDITED_AT)
    record = Window.partitionBy(RECORD_ID).orderBy("since")
    states = latest.withColumns({"until": F.lead("since").over(record), "is_new": F.lag("since").over(record).isNull()})
    return encode_season(states.filter("passes")).drop(RECORD_ID, "passes", "observation_date", "day_of_year")


def backtest(raw: DataFrame, out: str, years: Sequence[int] = BACKTEST_YEARS) -> DataFrame:
    """What the scores of a year's new records would have been at its start, beside their review flags.

    For each year, a forest is fitted on the latest versions of all records
    edited before it, and saved in the new folder ``out``. It scores the records
    that first appear in that year, in the last version of the year. Later edits
    change no earlier row. With fewer than two past records nothing is scored.
    The export is read once; all years take their records from its stored states.
    """
    spark, rows, ends = raw.sparkSession, [], _year_ends(years)
    record_states(raw, ends).write.parquet(f"{out}/states.parquet")
    states = read_table(spark, out, "states")
    for year in years:
        day = ends.index(f"{year}-01-01")
        past = states.filter((F.col("since") <= day) & (F.col("until").isNull() | (F.col("until") > day)))
        new = states.filter(F.col("is_new") & (F.col("since") == day + 1))
        n_past, flags = past.count(), (None, None, None)
        reviewed = F.when(F.col(LABEL) == 1, 1).otherwise(0)
        n_new, n_reviewed = new.agg(F.count("*"), F.coalesce(F.sum(reviewed), F.lit(0))).first()
        if n_past > 1:
            learn_history(past, f"{out}/{year}")
            scored = materialize(score_with_history(new, f"{out}/{year}").select(reviewed.alias(LABEL), "anomaly_score", "is_anomaly"))
            flagged = scored.agg(F.count_if(F.col("is_anomaly") == 1), F.count_if((F.col("is_anomaly") == 1) & (F.col(LABEL) == 1))).first()
            auc = roc_auc(scored, "anomaly_score", LABEL).first()
            flags = (*flagged, auc and auc["auc"])
        rows.append((date(year, 1, 1), n_past, n_new, n_reviewed, *flags))
    return spark.createDataFrame(rows, BACKTEST_SCHEMA)


def yearly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Ten past years replayed: would the forest have flagged what reviewers then examined?"""
    return backtest(read_table(spark, folder, "sighting_export"), shared_folder(spark, "yearly-backtest"))
