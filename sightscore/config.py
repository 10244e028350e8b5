"""Default parameters of the anomaly-detection workload."""

from __future__ import annotations

# The six model features, in the order the forest uses them.
FEATURES: tuple[str, ...] = (
    "species_frequency",
    "observation_count",
    "latitude",
    "longitude",
    "day_sin",
    "day_cos",
)
SPECIES_KEY = "taxon_concept_id"
LABEL = "reviewed"
ROW_ID = "row_id"
RECORD_ID = "global_unique_identifier"
EDITED_AT = "last_edited_date"

# Forest and reporting defaults.
N_TREES = 100
SAMPLE_SIZE = 256
SEED = 42
TOP_K = 100
THRESHOLD = 0.60
PREVIEW_ROWS = 10
HISTOGRAM_BINS = 40

# Hyperparameter grid: tree counts and the powers of two from 2 to 4096.
TREE_GRID: tuple[int, ...] = (25, 50, 100, 200)
SAMPLE_GRID: tuple[int, ...] = tuple(2**k for k in range(1, 13))

# Sampling defaults.
SAMPLE_FRACTION = 0.05
FREQUENCY_BINS = 8
QUANTILE_RELATIVE_ERROR = 0.001

# Cleaning limits (inclusive) and the season period in days.
MAX_DURATION_MINUTES = 300.0
MAX_DISTANCE_KM = 10.0
DATE_FORMAT = "yyyy-MM-dd"
SEASON_PERIOD_DAYS = 365.0

# Saved model scored by the reporting queries.
DEFAULT_MODEL_ID = 101
