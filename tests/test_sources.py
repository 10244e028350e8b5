"""Delimited text round trips."""

import os

from pyspark.sql import types as T

from sightscore.sources.delimited import read_raw_tsv, read_typed_csv, write_csv, write_tsv


def test_tsv_round_trip_keeps_values(spark, scratch):
    # Made-up values with padding, quotes, separators and non-ASCII text.
    rows = [
        ("id-1", " species ", "Grüße, \"quoted\" text", ""),
        ("id-2", "spuh", None, "a;b"),
        ("id-3", "  ", "émigré", "x"),
    ]
    df = spark.createDataFrame(rows, "gid string, category string, comment string, other string")
    path = os.path.join(scratch, "tsv")
    write_tsv(df, path)
    back = {r["gid"]: r for r in read_raw_tsv(spark, path).collect()}
    assert back["id-1"]["category"] == " species "
    assert back["id-1"]["comment"] == "Grüße, \"quoted\" text"
    assert back["id-1"]["other"] is None
    assert back["id-2"]["comment"] is None
    assert back["id-3"]["category"] == "  " and back["id-3"]["comment"] == "émigré"


def test_typed_csv_read_casts_by_name(spark, scratch):
    df = spark.createDataFrame([(" 1.0", "2.5", "x"), ("abc", "", "y")], "a string, b string, c string")
    path = os.path.join(scratch, "csv")
    write_csv(df, path)
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.DoubleType())])
    got = read_typed_csv(spark, path, schema).orderBy("b").collect()
    assert [(r["a"], r["b"]) for r in got] == [(None, None), (1, 2.5)]
