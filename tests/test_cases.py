"""Cases of close records against a comparison of all pairs."""

import os
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from sightscore.operators.cases import with_cases
from sightscore.operators.components import smallest_connected
from sightscore.plans import case_jobs

SCHEMA = "id string, kind string, day date, latitude double, longitude double"


def plain_cases(rows, km, days):
    """The smallest id connected with each row, by comparing every pair."""
    root = {r[0]: r[0] for r in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    def fits(r):
        return r[1] and r[2] and None not in r[3:] and abs(r[3]) <= 90 and abs(r[4]) <= 180

    usable = [r for r in rows if fits(r)]
    lat, lon = np.radians([r[3] for r in usable]), np.radians([r[4] for r in usable])
    for i, r in enumerate(usable):
        h = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        for j in np.flatnonzero(2 * 6371.0 * np.arcsin(np.sqrt(np.minimum(1, h))) <= km):
            if j < i and usable[j][1] == r[1] and abs((usable[j][2] - r[2]).days) <= days:
                a, b = sorted((top(r[0]), top(usable[j][0])))
                root[b] = a
    return {i: top(i) for i in root}


def test_cases_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    start = date(1970, 1, 1) - timedelta(days=40)
    rows = []

    def add(kind, day, lat, lon):
        rows.append((f"r{rng.integers(10**9):09d}-{len(rows)}", kind, start + timedelta(days=int(day)), float(lat), float(lon)))

    # Made up: scattered places, chains, poles, the date line, and one spot with many reports.
    for lat, lon, day in rng.uniform([50, 10, 0], [51.2, 12, 90], (700, 3)):
        add("scattered", day, lat, lon)
    for k in range(40):
        add("chain", 7 * k, 48 + 0.0899 * k, 8)
        add("gaps", 8 * k, 48, 8)
        add("far", 3, 48 + 0.09 * k, 8)
    for lon in range(-180, 181, 30):
        add("pole", 5, 89.96, lon)
        add("pole", 5, -89.99, lon)
    for lat, lon in ((10, 179.98), (10, -179.98), (10, 179.0), (0.0, 0.0), (-0.0, -0.0)):
        add("line", 20, lat, lon)
    for day in rng.integers(0, 60, 300):
        add("spot", day * 3, 50.5, 10.5)
    # Two crowds about as far apart as the limit.
    for lat, lon in rng.uniform(0, 0.002, (200, 2)):
        add("crowds", 1, 40 + lat, 5 + lon)
        add("crowds", 9 if lat > 0.001 else 8, 40.0909 + lat, 5 + lon)
    for kind in ("", None):
        rows += [(f"none{kind}{i}", kind, start, 50.0, 10.0) for i in range(2)]
    rows += [("z1", "odd", start, None, 1.0), ("z2", "odd", start, 91.0, 1.0), ("z3", "odd", start, 1.0, 181.0), ("z4", "odd", None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = {r.id: r.case_id for r in with_cases(df, "kind", "id", "day", 10.0, 7).collect()}
    assert found == plain_cases(rows, 10.0, 7)
    assert with_cases(df.limit(0), "kind", "id", "day", 10.0, 7).isEmpty()


def test_smallest_connected(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 7), (5, 900), (900, 3), (3, 5), (900, 901), (1, 2), (2, 1)]
    found = {tuple(r) for r in smallest_connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(i, 100) for i in range(101, 161)} | {(5, 3), (900, 3), (901, 3), (2, 1)}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_review_cases(spark, data_dir, scratch, name):
    cases = case_jobs.review_cases(spark, os.path.join(data_dir, name), f"{scratch}/cases").collect()
    members = spark.read.parquet(f"{scratch}/cases")
    rows = [tuple(r) for r in members.select("global_unique_identifier", "taxon_concept_id", "observation_date", "latitude", "longitude").collect()]
    assert {r.global_unique_identifier: r.case_id for r in members.collect()} == plain_cases(rows, 10.0, 7)
    assert rows and sum(c.records for c in cases) == len(rows) == len({r[0] for r in rows})
    assert all(c.observers <= c.records and c.reviewed_records <= c.records and c.first_date <= c.last_date for c in cases)
    assert members.filter(F.col("anomaly_score") < 0.6).isEmpty()
