"""A keyed table that takes batches of changes, without a table format.

Each batch writes only its own rows, as a version of ``changes``. Readers take
the latest row of every key from the merged table and the changes after it.
When these have grown to a part of the merged table, both are merged into a new
version of it, so each row is rewritten a few times however many batches come,
and a small batch stays small. A batch that is repeated after a failure writes
the same versions again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sightscore.operators.quality import latest_versions
from sightscore.sources.versions import retire, version_path, versions, write_version

# Share of the merged table that changes may reach before they are merged into it.
REBUILD_SHARE = 0.5


def _parts(spark: SparkSession, path: str, before: int | None) -> tuple[int | None, DataFrame | None, list[DataFrame]]:
    """The merged table and its version, and the changes after it; of batches below ``before`` if given."""
    early = lambda numbers: [n for n in numbers if before is None or n < before]
    read = lambda kind, n: spark.read.parquet(version_path(f"{path}/{kind}", n))
    merged = max(early(versions(spark, f"{path}/merged")), default=None)
    later = [n for n in early(versions(spark, f"{path}/changes")) if merged is None or n > merged]
    return merged, None if merged is None else read("merged", merged), [read("changes", n) for n in later]


def read_merged(spark: SparkSession, path: str, key: str, edited: str) -> DataFrame | None:
    """The row with the latest ``edited`` of every ``key``, or None if there has been no batch."""
    _, merged, changes = _parts(spark, path, None)
    tables = [t for t in (merged, *changes) if t is not None]
    if not tables:
        return None
    return merged if not changes else latest_versions(reduce(DataFrame.unionByName, tables), key, edited)


def merge_batch(batch: DataFrame, path: str, number: int, key: str, edited: str) -> None:
    """Add batch ``number`` to the table in ``path``: its rows replace those of equal ``key`` with an
    earlier ``edited``; exact repeats change nothing."""
    spark = batch.sparkSession
    write_version(latest_versions(batch, key, edited), f"{path}/changes", number)
    base, merged, changes = _parts(spark, path, number)
    changes.append(spark.read.parquet(version_path(f"{path}/changes", number)))
    # Row counts come from the files' footers.
    if merged is not None and sum(c.count() for c in changes) <= REBUILD_SHARE * merged.count():
        return
    tables = changes if merged is None else [merged, *changes]
    write_version(latest_versions(reduce(DataFrame.unionByName, tables), key, edited), f"{path}/merged", number)
    if base is not None:
        # Those before the last merged table are kept until the next one, for readers that have begun.
        retire(spark, f"{path}/merged", base)
        retire(spark, f"{path}/changes", base)
