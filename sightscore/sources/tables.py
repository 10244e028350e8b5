"""Named Parquet tables and the fixed schemas of the workload."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The twelve export columns the cleaning job reads.
EXPORT_NEEDED_COLUMNS: tuple[str, ...] = (
    "category",
    "exotic_code",
    "observation_type",
    "all_species_reported",
    "duration_minutes",
    "effort_distance_km",
    "observation_date",
    "taxon_concept_id",
    "observation_count",
    "latitude",
    "longitude",
    "reviewed",
)

# Processed observation rows as the sampling and scoring jobs receive them.
FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("taxon_concept_id", T.StringType()),
        T.StructField("species_frequency", T.DoubleType()),
        T.StructField("observation_count", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("day_sin", T.DoubleType()),
        T.StructField("day_cos", T.DoubleType()),
        T.StructField("reviewed", T.IntegerType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters push into the scan."""
    return spark.read.parquet(table_path(folder, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any file system that Spark reads."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(location) and files.getFileStatus(location).isDirectory()
