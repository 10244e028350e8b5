"""Jobs that tell which features make a sighting anomalous."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightscore.config import FEATURES, LABEL, N_TREES, SAMPLE_SIZE, SEED, SPECIES_KEY, THRESHOLD
from sightscore.operators.evaluation import roc_auc
from sightscore.operators.forest import Forest, fit_forest, with_scores
from sightscore.operators.ordering import exact_median
from sightscore.plans.common import complete_features, saved_forest, scored_features, spread
from sightscore.plans.forest_jobs import experiment_input
from sightscore.sources.workspace import materialize

# What a reviewer would call the features.
FACTORS: dict[str, tuple[str, ...]] = {
    "species": ("species_frequency",),
    "count": ("observation_count",),
    "place": ("latitude", "longitude"),
    "season": ("day_sin", "day_cos"),
}


def explain_flags(
    scored: DataFrame, forest: Forest, carry: Sequence[str], threshold: float = THRESHOLD, factors: Mapping[str, Sequence[str]] = FACTORS
) -> DataFrame:
    """For every row that reaches the threshold and every factor, the score it would have with the
    factor's features at their medians over all rows.

    ``scored`` is a written table with the forest's features and ``anomaly_score``.
    All changed copies of the flagged rows go through the forest in one pass.
    """
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in forest.features]))
    medians = exact_median(scored.select(values.alias("one")).select("one.*"), "value", ["feature"])
    typical = {r["feature"]: r["median"] for r in medians.collect()}
    copies = [
        F.struct(
            F.lit(name).alias("factor"),
            *[(F.lit(typical.get(f)).cast("double") if f in changed else F.col(f)).alias(f) for f in forest.features],
        )
        for name, changed in factors.items()
    ]
    flagged = scored.filter(F.col("anomaly_score") >= threshold)
    rows = flagged.select(*carry, "anomaly_score", F.explode(F.array(*copies)).alias("copy")).select(*carry, "anomaly_score", "copy.*")
    return with_scores(spread(rows), forest, "typical_score").select(*carry, "factor", "anomaly_score", "typical_score")


def explain_flagged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """How the score of every row that the saved model flags changes when its species, count, place
    or season is made typical, to tell reviewers why it was flagged."""
    scored = materialize(scored_features(spark, folder))
    return explain_flags(scored, saved_forest(spark, folder), ["row_id", SPECIES_KEY])


def feature_ablation(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """AUC and flags of forests fitted without species, count, place or season, beside one with all features."""
    rows = experiment_input(complete_features(spark, folder))
    n = rows.count()
    scored = rows.select("row_id", LABEL, *FEATURES)
    used = {"none": FEATURES} | {name: tuple(f for f in FEATURES if f not in left_out) for name, left_out in FACTORS.items()}
    for name, features in used.items():
        forest = fit_forest(rows, N_TREES, SAMPLE_SIZE, SEED, "row_id", features, n)
        scored = with_scores(scored, forest, f"without_{name}", features)
    columns = [
        F.struct(F.lit(name).alias("left_out"), F.lit(len(features)).alias("features"), F.col(f"without_{name}").alias("score"))
        for name, features in used.items()
    ]
    one = F.explode(F.array(*columns)).alias("one")
    scores = materialize(scored.select(LABEL, F.col("without_none").alias("with_all"), one).select(LABEL, "with_all", "one.*"))
    here, all_in = F.col("score") >= threshold, F.col("with_all") >= threshold
    flags = scores.groupBy("left_out", "features").agg(
        F.count_if(here).alias("flagged_rows"), F.count_if(here & all_in).alias("flagged_in_both")
    )
    # Five rows.
    auc = materialize(roc_auc(scores, "score", LABEL, ["left_out"]).select("left_out", "auc"))
    whole = auc.filter("left_out = 'none'").select("auc").scalar()
    return flags.join(auc, "left_out").select(
        "left_out", "features", "auc", (F.col("auc") - whole).alias("auc_change"), "flagged_rows", "flagged_in_both"
    )
