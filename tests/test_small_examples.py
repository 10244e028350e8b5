"""Small made-up tables with known answers."""

import pytest
from pyspark.sql import functions as F

from sightscore.functions import to_count, to_double, to_flag
from sightscore.operators.quality import duplicate_lines
from sightscore.operators.quantiles import exact_boundaries
from sightscore.plans.grid_jobs import mean_by
from sightscore.plans.prepare import prepare_observations
from sightscore.plans.review_jobs import CHECKLIST_FIELDS, inconsistent_checklists, late_edit_report, species_count_outliers
from sightscore.sources.delimited import write_ordered
from sightscore.sources.tables import read_table


def test_only_decimal_text_is_a_number(spark):
    texts = {"3": 3.0, " 3.5 ": 3.5, "-1": -1.0, "1e3": 1000.0, ".5": 0.5, "3d": None, "5f": None, "0x1p3": None, "": None, "x": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", to_double("t").alias("d"), to_count("t").alias("c"), to_flag("t").alias("f")).collect()
    assert {r.t: r.d for r in rows} == texts
    assert {r.t: r.c for r in rows} == texts
    assert {r.t: r.f for r in rows} == {t: None if v is None else int(v) for t, v in texts.items()}


def test_padded_column_names_are_accepted(spark, data_dir):
    raw = read_table(spark, f"{data_dir}/sf0.001", "sighting_export")
    padded = raw.toDF(*[f" {c} " for c in raw.columns])
    assert prepare_observations(padded).exceptAll(prepare_observations(raw)).count() == 0


@pytest.mark.parametrize("single", [True, False])
def test_ordered_files_keep_order_and_spaces(spark, scratch, single):
    df = spark.range(500).select((F.pmod(F.col("id") * 37, F.lit(500))).alias("k"), F.lit(" a ").alias("v")).repartition(5)
    write_ordered(df, f"{scratch}/out", ["k"], fmt="csv", single_file=single)
    files = sorted(spark.read.text(f"{scratch}/out").select("_metadata.file_path").distinct().toPandas().file_path)
    assert not single or len(files) == 1
    lines = [line for f in files for line in open(f.removeprefix("file:")).read().splitlines() if line != "k,v"]
    assert lines == [f"{k}, a " for k in range(500)]


def test_one_distinct_boundary_is_an_error(spark):
    with pytest.raises(ValueError, match="distinct"):
        exact_boundaries(spark.range(20).select(F.lit(1.5).alias("x")), "x")


def test_means_take_logs_and_fresh_summaries(spark):
    summary = spark.createDataFrame([(25, 0.5), (25, 0.7), (25, 0.7), (50, None)], "n_trees int, auc double")
    assert [tuple(r) for r in mean_by(summary, "n_trees", "auc", "m").collect()] == [(25, pytest.approx(1.9 / 3)), (50, None)]
    log = summary.withColumn("run_id", F.when(F.col("auc") == 0.7, 1).otherwise(2))
    assert mean_by(log.filter("n_trees = 25"), "n_trees", "auc", "m").first().m == pytest.approx(0.6)


def test_only_whole_lines_count_as_duplicates(spark):
    rows = [("a", "1", None, "x"), ("a", "1", None, "x"), ("a", "1", "x", None), ("b", "1", None, None)]
    df = spark.createDataFrame(rows, "global_unique_identifier string, last_edited_date string, p string, q string")
    assert [tuple(r) for r in duplicate_lines(df).collect()] == [("a", "1", 2)]


def test_checklists_with_conflicts_and_gaps(spark):
    def line(key, **fields):
        return (key, *(fields.get(f, "same") for f in CHECKLIST_FIELDS))

    rows = [line("S1"), line("S1"), line("S2", duration_minutes="10"), line("S2", duration_minutes="10.0 ")]
    rows += [line("S3", observer_id="o1"), line("S3", observer_id="o2"), line("S4", locality_id=" "), line("S4")]
    rows += [line("S5", locality_id=None), line("S5", locality_id=""), line(None), line(None, observer_id="o3")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ("sampling_event_identifier", *CHECKLIST_FIELDS)))
    got = {tuple(r) for r in inconsistent_checklists(df).collect()}
    assert got == {("S3", 2, "observer_id", ""), ("S4", 2, "", "locality_id")}


def test_edit_delays(spark, scratch):
    rows = [("2020-01-01", "2020-01-01 08:00:00", "1"), ("2020-01-01", "2020-01-08 08:00:00", "0")]
    rows += [("2020-01-01", "2020-01-09 00:00:00", "1.0"), ("2020-01-01", "2021-06-01 00:00:00", None)]
    rows += [("2020-02-30", "2021-06-01 00:00:00", "1"), ("2020-01-02", "2020-01-01 00:00:00", "1")]
    df = spark.createDataFrame(rows, "observation_date string, last_edited_date string, reviewed string")
    df.write.parquet(f"{scratch}/sighting_export.parquet")
    assert {tuple(r) for r in late_edit_report(spark, scratch).collect()} == {
        ("same day", 1, 1),
        ("1 to 7 days", 1, 0),
        ("8 to 30 days", 1, 1),
        ("over a year", 1, 0),
        ("edited before observed", 1, 1),
    }


def test_counts_far_from_a_species_own(spark, scratch):
    counts = {"a": [1, 2, 3, 4, 100], "b": [100, 101, 102, 103, 104], "c": [5, 5, 5, 5, 900]}
    rows = [(s, float(n)) for s, ns in counts.items() for n in ns]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "row_id long, taxon_concept_id string, observation_count double")
    for c in ("species_frequency", "latitude", "longitude", "day_sin", "day_cos"):
        df = df.withColumn(c, F.lit(0.5))
    df.withColumn("reviewed", F.lit(0)).write.parquet(f"{scratch}/sighting_features.parquet")
    (only,) = species_count_outliers(spark, scratch).collect()
    assert (only.taxon_concept_id, only.observation_count, only.species_median, only.species_mad) == ("a", 100.0, 3.0, 1.0)
    assert only.robust_z == pytest.approx(97 / 1.4826)
