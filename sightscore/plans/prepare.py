"""Preparation job: raw observation export to model-ready feature rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightscore.config import SPECIES_KEY
from sightscore.operators.cleaning import clean_export, require_columns
from sightscore.operators.features import encode_season
from sightscore.operators.frequency import frequency_encode, relative_frequency
from sightscore.sources.delimited import normalize_headers

PREPARED_COLUMNS = (
    "taxon_concept_id",
    "species_frequency",
    "observation_count",
    "latitude",
    "longitude",
    "day_sin",
    "day_cos",
    "reviewed",
)


def prepare_observations(
    raw: DataFrame,
    carry: Sequence[str] = ("global_unique_identifier",),
    **limits,
) -> DataFrame:
    """Turn raw export lines into feature rows, as one lazy plan.

    Cleans (see :mod:`sightscore.operators.cleaning`), encodes the season from
    the observation date, and attaches each species' share of the kept lines.
    An all-blank species id is kept as '' and counted like any other id.
    Repeated lines stay repeated; ``carry`` names raw columns passed through in
    front. White space around column names is ignored. Fails at once, naming every needed column the export lacks.
    """
    raw = normalize_headers(raw)
    require_columns(raw)
    kept = clean_export(raw, keep=carry, **limits)
    frequencies = relative_frequency(kept, SPECIES_KEY)
    rows = frequency_encode(encode_season(kept), frequencies, SPECIES_KEY)
    return rows.select(*carry, *[F.col(c) for c in PREPARED_COLUMNS])
