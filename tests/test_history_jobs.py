"""Scoring from saved history, samples of lines without ids, and explanations of flags."""

import os

import pytest
from pyspark.sql import functions as F

from sightscore.config import FEATURES
from sightscore.operators.forest import load_saved_forest, with_scores
from sightscore.operators.sampling import with_copy_ids
from sightscore.plans import explain_jobs, history_jobs, keyless_jobs
from sightscore.plans.common import complete_features, saved_forest
from sightscore.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_later_lines_change_no_earlier_score(spark, folder, scratch):
    lines = history_jobs.kept_lines(read_table(spark, folder, "sighting_export"))
    history_jobs.learn_history(lines.filter("observation_date < '2022-01-01'"), f"{scratch}/history")
    columns = ["global_unique_identifier", "species_frequency", "anomaly_score", "is_anomaly"]
    score = lambda rows: sorted(map(tuple, history_jobs.score_with_history(rows, f"{scratch}/history").select(*columns).collect()))
    first, later = lines.filter("year(observation_date) = 2022"), lines.filter("observation_date >= '2022-01-01'")
    some, every = score(first), score(later)
    assert some and set(some) < set(every) and len(every) == later.count()
    # A bird that the history doesn't know.
    unknown = history_jobs.score_with_history(first.limit(3).withColumn("taxon_concept_id", F.lit("txc-new")), f"{scratch}/history")
    assert {r.species_frequency for r in unknown.collect()} == {0.0}
    assert history_jobs.score_with_history(lines.limit(0), f"{scratch}/history").isEmpty()


def test_saved_forest_gives_the_same_scores(spark, folder, scratch):
    from sightscore.operators.forest import fit_forest, save_forest

    rows = complete_features(spark, folder)
    forest = fit_forest(rows, 10, 64)
    save_forest(spark, forest, scratch + "/model", 5)
    again = load_saved_forest(read_table(spark, scratch + "/model", "forest_models"), read_table(spark, scratch + "/model", "forest_nodes"), 5)
    both = with_scores(with_scores(rows, forest), again, "again")
    assert both.filter("anomaly_score != again").isEmpty() and again.features == FEATURES


def test_one_past_line_is_an_error(spark, folder, scratch):
    lines = history_jobs.kept_lines(read_table(spark, folder, "sighting_export"))
    with pytest.raises(ValueError, match="at least 2 rows"):
        history_jobs.learn_history(lines.limit(1), f"{scratch}/history")


def test_copies_are_numbered_the_same_in_any_layout(spark):
    # Made up: one row repeated 30,000 times, beside others and nulls.
    rows = spark.range(30_000).select(F.lit("a").alias("k"), F.lit(1.5).alias("v"))
    rows = rows.unionAll(spark.createDataFrame([("b", 1.0), ("b", None), ("b", None), (None, 2.0)], "k string, v double"))
    ids = with_copy_ids(rows, "id")
    assert ids.count() == rows.count() == ids.select("id").distinct().count()
    assert ids.exceptAll(with_copy_ids(rows.repartition(7), "id")).isEmpty()


def test_lines_without_ids_give_the_same_scores_in_any_layout(spark, folder, scratch):
    raw = read_table(spark, folder, "sighting_export").drop("global_unique_identifier", "last_edited_date")
    raw = raw.unionAll(raw.limit(200)).unionAll(raw.limit(200))
    one = keyless_jobs.clean_sample_and_score(raw, f"{scratch}/one")
    two = keyless_jobs.clean_sample_and_score(raw.repartition(5).orderBy("latitude"), f"{scratch}/two")
    assert one.count() > 10 and one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()
    assert spark.read.parquet(f"{scratch}/one/bins_before").agg(F.sum("rows")).first()[0] > one.count()
    with pytest.raises(ValueError, match="latitude"):
        keyless_jobs.clean_sample_and_score(raw.drop("latitude"), f"{scratch}/none")


def test_typical_rows_keep_their_score(spark, folder):
    forest = saved_forest(spark, folder)
    rows = complete_features(spark, folder)
    medians = {f: rows.select(F.median(f)).first()[0] for f in FEATURES}
    # A row at the medians in one factor: its score stays there, and only there in general.
    typical = rows.withColumns({"latitude": F.lit(medians["latitude"]), "longitude": F.lit(medians["longitude"])})
    found = explain_jobs.explain_flags(with_scores(typical, forest), forest, ["row_id"], threshold=0.0)
    assert found.count() == 4 * rows.count()
    assert found.filter("factor = 'place' and typical_score != anomaly_score").isEmpty()
    one = found.filter("factor = 'season'").orderBy("row_id").first()
    changed = typical.filter(F.col("row_id") == one.row_id).withColumns({f: F.lit(medians[f]) for f in ("day_sin", "day_cos")})
    assert with_scores(changed, forest).first().anomaly_score == one.typical_score
    assert explain_jobs.explain_flags(with_scores(rows, forest), forest, ["row_id"], threshold=1.1).isEmpty()


def test_later_edits_change_no_earlier_year(spark, folder, scratch):
    raw = read_table(spark, folder, "sighting_export")
    row = history_jobs.backtest(raw, f"{scratch}/all", [2020]).collect()
    assert row == history_jobs.backtest(raw.filter("last_edited_date < '2021-01-01'"), f"{scratch}/early", [2020]).collect()
    assert row[0].past_records > row[0].new_records > 0 and row[0].flagged_records >= row[0].reviewed_flagged
    nothing = history_jobs.backtest(raw, f"{scratch}/none", [1990]).first()
    assert nothing.past_records == 0 and nothing.auc is None


def test_years_share_one_reading_of_the_export(spark, folder, scratch):
    raw = read_table(spark, folder, "sighting_export")
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    found = history_jobs.backtest(raw.mapInArrow(count, raw.schema), f"{scratch}/years", [2018, 2021])
    assert found.count() == 2 and seen.value == raw.count()


def test_states_of_records_between_days(spark, folder):
    # Made up: copies of one valid line under other records and edit times.
    raw = read_table(spark, folder, "sighting_export")
    line = raw.join(history_jobs.kept_lines(raw).select("global_unique_identifier"), "global_unique_identifier", "left_semi").limit(1)
    edits = [("a", "2018-05-01", "1"), ("a", "2018-06-01", "2"), ("a", "2020-01-01", "3"), ("b", "2019-12-31 23:59:59", "4"),
             ("c", "2018-01-01", "5"), ("c", "2019-02-01", "bad"), ("c", "2020-02-01", "6"), ("d", "2021-01-01", "7")]
    edits = spark.createDataFrame(edits, "global_unique_identifier string, last_edited_date string, observation_count string")
    lines = line.drop(*edits.columns).crossJoin(edits).select(*raw.columns)
    states = history_jobs.record_states(lines, ["2019-01-01", "2020-01-01", "2021-01-01"])
    found = {r.observation_count: (r.since, r.until, r.is_new) for r in states.collect()}
    assert found == {2: (0, 2, True), 3: (2, None, False), 4: (1, None, True), 5: (0, 1, True), 6: (2, None, False)}
