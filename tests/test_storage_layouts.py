"""Results don't depend on how a table is stored, and damaged targets are errors."""

import os

import pytest
from pyspark.sql import functions as F

from sightscore.plans.export_jobs import prepare_observations_job
from sightscore.plans.forest_jobs import prepare_then_sample_job, score_export
from sightscore.plans.sampling_jobs import stratified_sample_job
from sightscore.sources.tables import read_table
from sightscore.streaming import export_streams as streams
from sightscore.sources.versions import read_current

EXPORT = "sighting_export"
JOBS = (
    streams.stream_clean_export,
    streams.stream_quarantine_export,
    streams.stream_species_counts,
    streams.stream_latest_versions,
    streams.upsert_prepared_observations,
)


@pytest.fixture(scope="module")
def one_file(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def part_files(spark, one_file, tmp_path_factory):
    """The same export as a folder of part files, in another order."""
    folder = str(tmp_path_factory.mktemp("parts"))
    export = read_table(spark, one_file, EXPORT)
    export.repartition(3, F.xxhash64("locality_id")).write.parquet(f"{folder}/{EXPORT}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_streams_read_tables_stored_as_folders(spark, one_file, part_files, job):
    expected, got = job(spark, one_file), job(spark, part_files)
    columns = [F.round(c, 12).alias(c) if t == "double" else F.col(c) for c, t in expected.dtypes]
    expected, got = expected.select(columns), got.select(columns)
    assert expected.count() > 0
    assert expected.exceptAll(got).count() == 0 and got.exceptAll(expected).count() == 0


def test_scores_and_samples_ignore_file_layout(spark, one_file, part_files):
    scores = []
    for folder in (one_file, part_files):
        rows = score_export(read_table(spark, folder, EXPORT), ranked=False).scored
        assert "anomaly_rank" not in rows.columns
        scores.append(sorted((r[0], round(r[1], 12)) for r in rows.select("_line_id", "anomaly_score").collect()))
    assert scores[0] == scores[1]
    samples = [prepare_then_sample_job(spark, f).select("global_unique_identifier") for f in (one_file, part_files)]
    assert sorted(samples[0].collect()) == sorted(samples[1].collect())


def test_a_target_that_cannot_be_read_is_an_error(spark, scratch):
    assert read_current(spark, f"{scratch}/never-written") is None
    os.makedirs(f"{scratch}/target/version=1")
    assert read_current(spark, f"{scratch}/target") is None
    # Deliberately not a Parquet file, in a version marked as finished.
    for name, text in (("part-0.parquet", "damaged"), ("_SUCCESS", "")):
        with open(f"{scratch}/target/version=1/{name}", "w") as file:
            file.write(text)
    with pytest.raises(Exception, match="footer"):
        read_current(spark, f"{scratch}/target")


def test_later_output_replaces_earlier(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    jobs = {"": prepare_observations_job, "sample": stratified_sample_job}
    for table, job in jobs.items():
        out = f"{scratch}/{job.__name__}"
        first = job(spark, folder, out=out).count()
        # A later run that didn't finish doesn't count.
        os.makedirs(f"{out}/version=2/{table}")
        assert read_current(spark, out, table).count() == first > 0
        job(spark, folder, out=out)
        assert os.path.exists(f"{out}/version=3") and read_current(spark, out, table).count() == first
