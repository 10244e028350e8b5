"""Streaming jobs over files that arrive in several batches, with restarts."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sightscore.streaming import export_streams
from sightscore.streaming.export_streams import (
    StreamPaths,
    finish,
    start_clean_export,
    start_latest_versions,
    start_prepared_upserts,
    start_quarantine_export,
    read_prepared,
    start_species_counts,
    table_stream,
)
from sightscore.sources.tables import EXPORT_NEEDED_COLUMNS
from sightscore.sources.versions import read_current, versions
from sightscore.streaming.versioned import merge_batch, read_merged

COLUMNS = ["global_unique_identifier", "last_edited_date", *EXPORT_NEEDED_COLUMNS]


def line(gid, edited, **changes):
    """A made-up export line that passes cleaning unless ``changes`` break it."""
    base = {
        "global_unique_identifier": gid,
        "last_edited_date": edited,
        "category": "species",
        "exotic_code": None,
        "observation_type": "Traveling",
        "all_species_reported": "1",
        "duration_minutes": "30",
        "effort_distance_km": "2",
        "observation_date": "2019-06-01",
        "taxon_concept_id": "txc-1",
        "observation_count": "3",
        "latitude": "55.0",
        "longitude": "-120.0",
        "reviewed": "0",
    }
    base.update(changes)
    return base


def drop_file(folder, name, rows):
    table = pa.table({c: pa.array([r[c] for r in rows], type=pa.string()) for c in COLUMNS})
    pq.write_table(table, os.path.join(folder, name))


@pytest.fixture()
def source(scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    return folder


def run(spark, starter, source, paths, **kw):
    finish(starter(table_stream(spark, source, "sighting_export"), paths, **kw))


def test_clean_stream_across_restart(spark, source, scratch):
    paths = StreamPaths(os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    drop_file(source, "sighting_export.parquet", [line("a", "t1"), line("b", "t1", category="spuh")])
    run(spark, start_clean_export, source, paths)
    assert spark.read.parquet(paths.output).count() == 1
    drop_file(source, "sighting_export-2.parquet", [line("c", "t1"), line("c", "t1")])
    run(spark, start_clean_export, source, paths)
    run(spark, start_clean_export, source, paths)
    ids = sorted(r[0] for r in spark.read.parquet(paths.output).select("global_unique_identifier").collect())
    assert ids == ["a", "c", "c"]


def test_quarantine_stream(spark, source, scratch):
    paths = StreamPaths(os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    drop_file(source, "sighting_export.parquet", [line("a", "t1", exotic_code="N"), line("b", "t1")])
    run(spark, start_quarantine_export, source, paths)
    rows = spark.read.parquet(paths.output).collect()
    assert [(r["global_unique_identifier"], r["failed_step"]) for r in rows] == [("a", 2)]


def test_species_counts_not_double_counted(spark, source, scratch):
    paths = StreamPaths(os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    drop_file(source, "sighting_export.parquet", [line("a", "t1"), line("b", "t1", taxon_concept_id="txc-2")])
    run(spark, start_species_counts, source, paths)
    drop_file(source, "sighting_export-2.parquet", [line("c", "t1")])
    run(spark, start_species_counts, source, paths)
    run(spark, start_species_counts, source, paths)
    got = {r["taxon_concept_id"]: r["species_count"] for r in read_current(spark, paths.output).collect()}
    assert got == {"txc-1": 2, "txc-2": 1}


def test_latest_versions_upsert(spark, source, scratch):
    paths = StreamPaths(os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    drop_file(source, "sighting_export.parquet", [line("a", "2020-01-01", observation_count="1"), line("b", "2020-05-01")])
    run(spark, start_latest_versions, source, paths)
    drop_file(
        source,
        "sighting_export-2.parquet",
        [line("a", "2021-01-01", observation_count="9"), line("b", "2019-01-01", observation_count="7")],
    )
    run(spark, start_latest_versions, source, paths)
    got = {r["global_unique_identifier"]: r["observation_count"] for r in read_merged(spark, paths.output, "global_unique_identifier", "last_edited_date").collect()}
    assert got == {"a": "9", "b": "3"}


def test_prepared_upserts_drop_records_failing_cleaning(spark, source, scratch):
    paths = StreamPaths(os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    drop_file(source, "sighting_export.parquet", [line("a", "2020-01-01"), line("b", "2020-01-01")])
    run(spark, start_prepared_upserts, source, paths)
    drop_file(source, "sighting_export-2.parquet", [line("b", "2021-01-01", category="Species")])
    run(spark, start_prepared_upserts, source, paths)
    rows = read_prepared(spark, paths).collect()
    assert [r["global_unique_identifier"] for r in rows] == ["a"]
    assert rows[0]["species_frequency"] == 1.0
    drop_file(source, "sighting_export-3.parquet", [line("a", "2022-01-01", reviewed=None)])
    run(spark, start_prepared_upserts, source, paths)
    assert read_prepared(spark, paths).count() == 0


def test_small_batches_write_little_and_repeats_change_nothing(spark, scratch):
    rows = lambda ids, edited, n: spark.createDataFrame([(i, edited, n) for i in ids], "k string, edited string, n int")
    read = lambda: {r.k: r.n for r in read_merged(spark, scratch, "k", "edited").collect()}
    merge = lambda number, batch: merge_batch(batch, scratch, number, "k", "edited")
    merge(0, rows(map(str, range(100)), "2020", 0))
    for number in range(1, 4):
        merge(number, rows(["3", "4", f"new{number}"], f"202{number}", number))
    assert versions(spark, f"{scratch}/merged") == [0] and versions(spark, f"{scratch}/changes") == [0, 1, 2, 3]
    want = {str(i): 0 for i in range(100)} | {"3": 3, "4": 3, "new1": 1, "new2": 2, "new3": 3}
    assert read() == want
    merge(3, rows(["3", "4", "new3"], "2023", 3))
    merge(4, rows(["3"], "2019", 9))
    assert read() == want
    # Large changes are merged, and what came before the last merged table goes.
    merge(5, rows(map(str, range(80)), "2025", 5))
    merge(6, rows(map(str, range(80)), "2026", 6))
    assert versions(spark, f"{scratch}/merged") == [5, 6] and versions(spark, f"{scratch}/changes") == [5, 6]
    assert read() == want | {str(i): 6 for i in range(80)}


def test_flag_stream_across_restart(spark, data_dir, scratch):
    import numpy as np

    from sightscore.operators.forest import with_scores
    from sightscore.plans.common import saved_forest
    from sightscore.streaming.feature_streams import start_flag_features

    forest = saved_forest(spark, os.path.join(data_dir, "sf0.001"))
    source = os.path.join(scratch, "features")
    os.makedirs(source)
    rng = np.random.default_rng(9)

    def features_file(name, first_id, n):
        # Made-up feature rows: typical values plus a few extreme counts.
        count = rng.integers(1, 20, n).astype(float)
        count[:3] = 30000.0
        cols = {
            "row_id": pa.array(np.arange(first_id, first_id + n), type=pa.int64()),
            "taxon_concept_id": pa.array(["txc-1"] * n),
            "species_frequency": pa.array(rng.uniform(0.001, 0.1, n)),
            "observation_count": pa.array(count),
            "latitude": pa.array(rng.uniform(48.5, 60.0, n)),
            "longitude": pa.array(rng.uniform(-139.0, -114.5, n)),
            "day_sin": pa.array(np.sin(rng.uniform(0, 6.28, n))),
            "day_cos": pa.array(np.cos(rng.uniform(0, 6.28, n))),
            "reviewed": pa.array(rng.integers(0, 2, n).astype(np.int32)),
        }
        pq.write_table(pa.table(cols), os.path.join(source, name))

    paths = StreamPaths(os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    features_file("sighting_features.parquet", 0, 200)
    finish(start_flag_features(table_stream(spark, source, "sighting_features"), forest, paths))
    features_file("sighting_features-2.parquet", 1000, 200)
    finish(start_flag_features(table_stream(spark, source, "sighting_features"), forest, paths))
    finish(start_flag_features(table_stream(spark, source, "sighting_features"), forest, paths))
    got = sorted(r["row_id"] for r in spark.read.parquet(paths.output).collect())
    batch = with_scores(spark.read.parquet(source), forest).filter("anomaly_score >= 0.6")
    expected = sorted(r["row_id"] for r in batch.collect())
    assert got == expected and len(got) == len(set(got)) and len(got) > 0


def test_latest_versions_are_merged_without_unused_columns(spark, scratch):
    columns = export_streams.LATEST_STREAM_COLUMNS
    rows = [("a", "t", "1", "0", "2020", "note"), ("a", "t", "2", "0", "2021", "note"), ("b", "t", "X", None, "2020", None)]
    spark.createDataFrame(rows, [*columns, "comment"]).write.parquet(f"{scratch}/sighting_export.parquet")
    latest = export_streams.stream_latest_versions(spark, scratch)
    assert sorted(tuple(r) for r in latest.collect()) == [("a", "t", "2", "0", "2021"), ("b", "t", "X", None, "2020")]
    assert spark.read.parquet(*latest.inputFiles()).columns == list(columns)
