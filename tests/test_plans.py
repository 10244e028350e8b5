"""Physical-plan checks: pruned scans, partial aggregation, vectorised UDFs,
and no single-partition exchange on paths that carry every row."""

import io
import os
from contextlib import redirect_stdout

import pytest

from sightscore.config import DEFAULT_MODEL_ID
from sightscore.operators.cleaning import clean_export
from sightscore.plans import export_jobs as J
from sightscore.plans.common import scored_features


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scoring_is_vectorised_and_never_single_partition(spark, folder):
    text = plan(scored_features(spark, folder, DEFAULT_MODEL_ID))
    assert "ArrowEvalPython" in text
    assert "BatchEvalPython" not in text
    assert "SinglePartition" not in text


def test_cleaning_prunes_the_scan(spark, folder):
    text = plan(clean_export(J.export_table(spark, folder)))
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read_schema and all("species_comments" not in line for line in read_schema)
    assert "SinglePartition" not in text
    assert "PushedFilters" in text


def test_counts_aggregate_partially(spark, folder):
    text = plan(J.species_counts(spark, folder))
    assert text.count("HashAggregate") >= 2
    assert "SinglePartition" not in text
