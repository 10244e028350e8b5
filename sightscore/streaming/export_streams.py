"""Streaming jobs over the raw observation export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sightscore.config import EDITED_AT, RECORD_ID, SPECIES_KEY
from sightscore.operators.cleaning import clean_export, first_failed_step, keep_predicate, parse_export
from sightscore.operators.features import encode_season
from sightscore.operators.frequency import frequency_encode, key_counts, relative_frequency
from sightscore.plans.export_jobs import (
    KEPT_EXPORT_SQL,
    LATEST_RECORD_VERSIONS_SQL,
    PREPARE_OBSERVATIONS_SQL,
    REJECTED_EXPORT_LINES_SQL,
    SPECIES_COUNTS_SQL,
)
from sightscore.plans.prepare import PREPARED_COLUMNS
from sightscore.sources.tables import FEATURE_SCHEMA, is_folder, read_table, table_path
from sightscore.sources.versions import read_current, write_version
from sightscore.sources.workspace import shared_folder
from sightscore.streaming.versioned import merge_batch, read_merged

EXPORT = "sighting_export"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its output and its progress."""

    output: str
    checkpoint: str

    @staticmethod
    def fresh(spark: SparkSession, purpose: str) -> "StreamPaths":
        base = shared_folder(spark, purpose)
        return StreamPaths(f"{base}/output", f"{base}/checkpoint")


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the Parquet files of table ``name`` in ``folder``, with the
    table's schema taken from the files already there.

    A table stored as a folder ``<name>.parquet`` is streamed from that folder;
    otherwise files named ``<name>*.parquet`` are taken as they appear.
    """
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, table_path(folder, name)):
        return reader.parquet(table_path(folder, name))
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def _append(df: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(paths.output)


def finish(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input; re-raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


CLEAN_STREAM_COLUMNS = (
    "global_unique_identifier",
    "taxon_concept_id",
    "observation_date",
    "observation_count",
    "latitude",
    "longitude",
    "reviewed",
)


def start_clean_export(stream: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Append every kept line, with parsed values, to a Parquet table. The file
    sink's commit log makes each micro-batch land exactly once."""
    kept = clean_export(stream, keep=("global_unique_identifier",)).select(*CLEAN_STREAM_COLUMNS)
    return _append(kept, paths, available_now)


def start_quarantine_export(stream: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Append every dropped line with the first cleaning step it fails."""
    parsed = parse_export(stream, keep=("global_unique_identifier", "last_edited_date"))
    rejected = parsed.select(
        "global_unique_identifier", "last_edited_date", first_failed_step().alias("failed_step")
    ).filter(F.col("failed_step").isNotNull())
    return _append(rejected, paths, available_now)


def start_species_counts(stream: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Running count of kept lines per species. The counts live in the
    checkpointed state store; every batch writes the (small) result table as
    a new version, and a replayed batch rewrites only its own version. Read
    the current counts with :func:`read_current`."""
    counts = key_counts(clean_export(stream), "taxon_concept_id")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Version k of the (small) result; a replayed batch rewrites only it.
        write_version(batch, paths.output, batch_id)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _start_merging(rows: DataFrame, paths: StreamPaths, key: str, edited: str, available_now: bool) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            merge_batch(batch, paths.output, batch_id, key, edited)

    writer = rows.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_latest_versions(
    stream: DataFrame, paths: StreamPaths, key: str = RECORD_ID, version: str = EDITED_AT, available_now: bool = True
) -> StreamingQuery:
    """Keep the latest version of each record; read it with :func:`read_merged`."""
    return _start_merging(stream, paths, key, version, available_now)


def start_prepared_upserts(stream: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Keep prepared feature rows current as export batches arrive.

    The target holds the parsed latest version of every record and whether it
    passes the cleaning, so a version that doesn't pass takes the record out.
    Species frequencies depend on the whole table and are joined on when it is
    read, see :func:`read_prepared`; a batch touches no rows but its own.
    """
    parsed = encode_season(parse_export(stream, keep=(RECORD_ID, EDITED_AT))).withColumn("kept", keep_predicate())
    columns = [c for c in PREPARED_COLUMNS if c != "species_frequency"]
    return _start_merging(parsed.select(RECORD_ID, EDITED_AT, "kept", *columns), paths, RECORD_ID, EDITED_AT, available_now)


# --- jobs: stream the whole table, then return the sink ---------------------------


def stream_clean_export(spark: SparkSession, folder: str) -> DataFrame:
    """Kept export lines as appended by the cleaning stream."""
    paths = StreamPaths.fresh(spark, "stream-clean-export")
    finish(start_clean_export(table_stream(spark, folder, EXPORT), paths))
    return spark.read.parquet(paths.output)


def stream_quarantine_export(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped export lines as appended by the quarantine stream."""
    paths = StreamPaths.fresh(spark, "stream-quarantine-export")
    finish(start_quarantine_export(table_stream(spark, folder, EXPORT), paths))
    return spark.read.parquet(paths.output)


def stream_species_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-species counts as kept by the counting stream."""
    paths = StreamPaths.fresh(spark, "stream-species-counts")
    finish(start_species_counts(table_stream(spark, folder, EXPORT), paths))
    counts = read_current(spark, paths.output)
    return counts if counts is not None else spark.createDataFrame([], "taxon_concept_id string, species_count bigint")


LATEST_STREAM_COLUMNS = (
    "global_unique_identifier",
    "taxon_concept_id",
    "observation_count",
    "reviewed",
    "last_edited_date",
)


def stream_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of every export record, as upserted by the stream."""
    paths = StreamPaths.fresh(spark, "stream-latest-versions")
    # Only the columns that are returned go through the merge's sorts.
    finish(start_latest_versions(table_stream(spark, folder, EXPORT).select(*LATEST_STREAM_COLUMNS), paths))
    latest = read_merged(spark, paths.output, RECORD_ID, EDITED_AT)
    if latest is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in LATEST_STREAM_COLUMNS))
    return latest.select(*LATEST_STREAM_COLUMNS)


def upsert_prepared_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared feature rows of the latest version of every export record."""
    paths = StreamPaths.fresh(spark, "upsert-prepared")
    finish(start_prepared_upserts(table_stream(spark, folder, EXPORT), paths))
    return read_prepared(spark, paths)


def read_prepared(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The current feature rows of a prepared-upsert stream, with each species' share of them."""
    rows = read_merged(spark, paths.output, RECORD_ID, EDITED_AT)
    if rows is None:
        return spark.createDataFrame([], T.StructType([T.StructField(RECORD_ID, T.StringType()), *FEATURE_SCHEMA.fields]))
    kept = rows.filter("kept")
    return frequency_encode(kept, relative_frequency(kept, SPECIES_KEY), SPECIES_KEY).select(RECORD_ID, *PREPARED_COLUMNS)


# --- SQL statements of the same final results -----------------------------------

STREAM_CLEAN_EXPORT_SQL = (
    "SELECT global_unique_identifier, taxon_concept_id, observation_date, observation_count, "
    f"latitude, longitude, reviewed FROM ({KEPT_EXPORT_SQL}) k"
)
STREAM_QUARANTINE_EXPORT_SQL = (
    f"SELECT global_unique_identifier, last_edited_date, failed_step FROM ({REJECTED_EXPORT_LINES_SQL}) r"
)
STREAM_SPECIES_COUNTS_SQL = SPECIES_COUNTS_SQL
STREAM_LATEST_VERSIONS_SQL = (
    "SELECT global_unique_identifier, taxon_concept_id, observation_count, reviewed, last_edited_date "
    f"FROM ({LATEST_RECORD_VERSIONS_SQL}) l"
)
# Preparation applied to the latest version of every record.
UPSERT_PREPARED_OBSERVATIONS_SQL = PREPARE_OBSERVATIONS_SQL.replace(
    "FROM sighting_export", f"FROM ({LATEST_RECORD_VERSIONS_SQL}) latest"
)
