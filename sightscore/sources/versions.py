"""Tables that are replaced or updated by writing new versions beside the old ones.

A version is a folder ``version=<n>``. It counts once Spark has marked it as
finished, so readers see the earlier one until then, and a job that fails or is
repeated leaves no half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightscore.sources.workspace import shared_folder

# Folders written by this process, the only ones that it deletes.
_written: set[str] = set()


def _location(spark: SparkSession, path: str):
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def versions(spark: SparkSession, folder: str, table: str | None = "") -> list[int]:
    """Numbers of the versions in ``folder`` whose ``table`` is finished, ascending; with None, of all."""
    files, location = _location(spark, folder)
    if not files.exists(location):
        return []
    names = [status.getPath().getName() for status in files.listStatus(location)]
    numbers = sorted(int(n.removeprefix("version=")) for n in names if n.startswith("version="))
    if table is None:
        return numbers
    finished = lambda n: files.exists(_location(spark, f"{version_path(folder, n)}/{table}/_SUCCESS")[1])
    return [n for n in numbers if finished(n)]


def version_path(folder: str, number: int) -> str:
    return f"{folder}/version={number}"


def write_version(df: DataFrame, folder: str, number: int) -> None:
    """Write ``df`` as version ``number``; the same version written again replaces itself only."""
    df.write.mode("overwrite").parquet(version_path(folder, number))
    _written.add(version_path(folder, number))


def retire(spark: SparkSession, folder: str, before: int) -> None:
    """Delete the versions below ``before`` that this process has written."""
    for number in versions(spark, folder, None):
        path = version_path(folder, number)
        if number < before and path in _written:
            files, location = _location(spark, path)
            files.delete(location, True)
            _written.discard(path)


def output_folder(spark: SparkSession, out: str | None, purpose: str) -> str:
    """Where a job writes its tables: a new version in ``out``, which replaces the earlier ones for
    :func:`read_current`, or a new shared folder."""
    if out is None:
        return shared_folder(spark, purpose)
    return version_path(out, max(versions(spark, out, None), default=0) + 1)


def read_current(spark: SparkSession, folder: str, table: str = "") -> DataFrame | None:
    """The latest finished version of ``table`` in ``folder``, or None."""
    found = versions(spark, folder, table)
    return spark.read.parquet(f"{version_path(folder, found[-1])}/{table}") if found else None
