"""Cleaning rules on small made-up export lines with known outcomes."""

import pytest
from pyspark.sql import functions as F

from sightscore.operators.cleaning import (
    clean_export,
    cleaning_funnel,
    first_failed_step,
    missing_columns,
    parse_export,
    rejected_lines,
    require_columns,
)
from sightscore.plans.prepare import prepare_observations
from sightscore.sources.tables import EXPORT_NEEDED_COLUMNS

COLUMNS = ["global_unique_identifier", "last_edited_date", *EXPORT_NEEDED_COLUMNS]

# A made-up valid line; each case below changes one field.
VALID = {
    "global_unique_identifier": "URN:TEST:1",
    "last_edited_date": "2020-01-02 00:00:00",
    "category": "species",
    "exotic_code": None,
    "observation_type": "Traveling",
    "all_species_reported": "1",
    "duration_minutes": "30",
    "effort_distance_km": "2.5",
    "observation_date": "2019-06-01",
    "taxon_concept_id": "txc-0001",
    "observation_count": "3",
    "latitude": "55.1",
    "longitude": "-120.2",
    "reviewed": "0",
}

CASES = [
    ("category", " species ", True),
    ("category", "Species", False),
    ("exotic_code", " ", True),
    ("exotic_code", "N", False),
    ("all_species_reported", "1.0", True),
    ("all_species_reported", "0", False),
    ("duration_minutes", "300", True),
    ("duration_minutes", "-5", True),
    ("duration_minutes", "300.1", False),
    ("duration_minutes", None, False),
    ("effort_distance_km", "10", True),
    ("effort_distance_km", None, True),
    ("effort_distance_km", "abc", True),
    ("effort_distance_km", "10.01", False),
    ("observation_count", "0", True),
    ("observation_count", "X", False),
    ("observation_count", "x", False),
    ("observation_count", "", False),
    ("observation_count", "NaN", False),
    ("observation_count", "inf", True),
    ("observation_date", "2001-02-30", False),
    ("observation_date", "2001-2-3", False),
    ("observation_date", "2001-02-03 10:00", False),
    ("observation_date", "2000-12-31", True),
    ("taxon_concept_id", " ", True),
    ("taxon_concept_id", None, False),
    ("reviewed", None, False),
    ("reviewed", "2", True),
    ("observation_type", "Stationary ", True),
    ("observation_type", "traveling", False),
]


def frame(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in rows], ", ".join(f"{c} string" for c in COLUMNS))


@pytest.mark.parametrize("column,value,kept", CASES)
def test_one_change(spark, column, value, kept):
    row = dict(VALID, **{column: value})
    assert clean_export(frame(spark, [row])).count() == (1 if kept else 0)


def test_all_cases_in_one_frame_and_failed_steps(spark):
    rows = []
    for i, (column, value, _) in enumerate(CASES):
        rows.append(dict(VALID, **{column: value, "global_unique_identifier": f"id-{i}"}))
    df = frame(spark, rows)
    kept = {r[0] for r in clean_export(df, keep=("global_unique_identifier",)).select("global_unique_identifier").collect()}
    expected = {f"id-{i}" for i, (_, _, k) in enumerate(CASES) if k}
    assert kept == expected
    rejected = {r["global_unique_identifier"]: r["failed_step"] for r in rejected_lines(df).collect()}
    assert set(rejected) == {f"id-{i}" for i, (_, _, k) in enumerate(CASES) if not k}
    assert rejected["id-1"] == 1 and rejected["id-3"] == 2 and rejected["id-5"] == 4
    assert rejected["id-8"] == 5 and rejected["id-13"] == 6 and rejected["id-25"] == 7
    assert rejected["id-20"] == 8 and rejected["id-15"] == 9 and rejected["id-29"] == 3


def test_parse_values(spark):
    row = dict(VALID, all_species_reported="1.0", observation_count=" X ", reviewed="2", taxon_concept_id="   ")
    p = parse_export(frame(spark, [row])).first()
    assert p["all_species_reported"] == 1
    assert p["observation_count"] is None
    assert p["reviewed"] == 2
    assert p["taxon_concept_id"] == ""
    nan = parse_export(frame(spark, [dict(VALID, observation_count="NaN")])).first()["observation_count"]
    assert nan != nan


def test_exact_copies_both_kept(spark):
    df = frame(spark, [VALID, VALID])
    assert clean_export(df).count() == 2


def test_funnel_counts_are_cumulative(spark):
    rows = [dict(VALID, **{c: v, "global_unique_identifier": f"id-{i}"}) for i, (c, v, _) in enumerate(CASES)]
    funnel = {r["step"]: r["rows"] for r in cleaning_funnel(frame(spark, rows)).collect()}
    assert funnel[0] == len(rows)
    assert all(funnel[i] >= funnel[i + 1] for i in range(9))
    assert funnel[9] == sum(1 for _, _, k in CASES if k)


def test_missing_columns_named(spark):
    df = frame(spark, [VALID]).drop("reviewed", "latitude").withColumnRenamed("category", " category ")
    assert missing_columns(df.columns) == ["latitude", "reviewed"]
    with pytest.raises(ValueError, match="latitude, reviewed"):
        require_columns(df)
    with pytest.raises(ValueError):
        prepare_observations(df)


def test_season_of_leap_day_366_equals_day_1(spark):
    rows = [dict(VALID, observation_date="2000-12-31"), dict(VALID, observation_date="2001-01-01")]
    out = prepare_observations(frame(spark, rows)).collect()
    assert out[0]["day_sin"] == pytest.approx(out[1]["day_sin"], abs=1e-12)
    assert out[0]["day_cos"] == pytest.approx(out[1]["day_cos"], abs=1e-12)


def test_frequency_is_share_of_kept_lines(spark):
    rows = [dict(VALID, taxon_concept_id="a")] * 3 + [dict(VALID, taxon_concept_id="b"), dict(VALID, category="spuh")]
    out = prepare_observations(frame(spark, rows)).groupBy("taxon_concept_id").agg(F.first("species_frequency")).collect()
    assert {r[0]: r[1] for r in out} == {"a": 0.75, "b": 0.25}


def test_blank_species_id_kept_as_empty(spark):
    rows = [dict(VALID, taxon_concept_id=" "), dict(VALID)]
    out = prepare_observations(frame(spark, rows)).collect()
    assert sorted(r["taxon_concept_id"] for r in out) == ["", "txc-0001"]
    assert all(r["species_frequency"] == 0.5 for r in out)


def test_first_failed_step_null_for_kept(spark):
    p = parse_export(frame(spark, [VALID])).select(first_failed_step().alias("s")).first()
    assert p["s"] is None


def test_filters_one_by_one_equal_the_cleaning(spark):
    from sightscore.operators import cleaning as c

    rows = [dict(VALID, **{col: v, "global_unique_identifier": f"id-{i}"}) for i, (col, v, _) in enumerate(CASES)]
    parsed = parse_export(frame(spark, rows), keep=("global_unique_identifier",))
    staged = parsed
    for step in (
        c.filter_category,
        c.filter_non_exotic,
        c.filter_observation_type,
        c.filter_complete_checklists,
        c.filter_duration,
        c.filter_distance,
        c.filter_has_key,
    ):
        staged = step(staged)
    staged = staged.filter(F.col("observation_date").isNotNull()).dropna(
        subset=["observation_count", "latitude", "longitude", "reviewed"]
    )
    one_by_one = sorted(r[0] for r in staged.select("global_unique_identifier").collect())
    together = sorted(r[0] for r in clean_export(frame(spark, rows), keep=("global_unique_identifier",))
                      .select("global_unique_identifier").collect())
    assert one_by_one == together


def test_select_present_and_trim(spark):
    from sightscore.operators.cleaning import select_present, trim_strings

    df = frame(spark, [dict(VALID, category=" species ")]).withColumnRenamed("latitude", " latitude ")
    out = select_present(df, ["latitude", "missing", "category"])
    assert out.columns == ["latitude", "category"]
    assert trim_strings(out, ["category"]).first()["category"] == "species"
