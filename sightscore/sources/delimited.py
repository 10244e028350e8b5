"""Delimited text: raw tab-separated exports in, CSV / TSV tables out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_headers(df: DataFrame, rename: dict[str, str] | None = None) -> DataFrame:
    """Strip surrounding white space from column names, then apply ``rename``."""
    names = [c.strip() for c in df.columns]
    if rename:
        names = [rename.get(n, n) for n in names]
    return df.toDF(*names)


def read_raw_tsv(
    spark: SparkSession,
    path: str,
    quote: str | None = None,
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Read a tab-separated export with a header; every column is nullable text.

    Empty fields read as null and short lines are padded with nulls. With the
    default quoting a field that opens a quote without closing it swallows the
    rest of its line; pass ``quote=""`` to read such lines intact.
    """
    reader = spark.read.option("sep", "\t").option("header", True).option("inferSchema", False)
    if quote is not None:
        reader = reader.option("quote", quote)
    return normalize_headers(reader.csv(path), rename)


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    sep: str = ",",
) -> DataFrame:
    """Read CSV with a header.

    Without a schema the types are inferred (an extra pass over the file). With
    one, every column is read as text and the schema's columns are cast by name;
    text that does not parse becomes null, and columns outside the schema are
    dropped.
    """
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is None:
        return normalize_headers(reader.option("inferSchema", True).csv(path))
    raw = normalize_headers(reader.option("inferSchema", False).csv(path))
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return raw.select(*[_cast_text(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def _cast_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        # Through double, so '1.0' reads as 1.
        return c.try_cast("double").try_cast(dtype)
    return c.try_cast(dtype)


def write_csv(df: DataFrame, path: str, single_file: bool = False, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write ``df`` as delimited text with a header.

    Values are written as they are, surrounding spaces included (Spark's text
    writer would trim them). Files are written in parallel; ``single_file``
    funnels the rows through one task and is meant only for small report
    tables.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode(mode)
        .option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as tab-separated text with a header and default quoting."""
    write_csv(df, path, sep="\t", mode=mode)


def write_ordered(
    df: DataFrame,
    path: str,
    order_by: Sequence[str | Column],
    fmt: str = "parquet",
    single_file: bool = False,
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` sorted by ``order_by``.

    The global sort range-partitions the rows, and part files are numbered in
    key order, so reading the files in name order gives the rows in order.
    ``single_file`` sorts in one task and is meant only for small tables.
    """
    out = df.coalesce(1).sortWithinPartitions(*order_by) if single_file else df.orderBy(*order_by)
    if fmt == "csv":
        write_csv(out, path, mode=mode)
    else:
        out.write.mode(mode).format(fmt).save(path)
