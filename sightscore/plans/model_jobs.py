"""Named jobs that apply saved isolation forests to the feature rows.

Scores come from routing each complete feature row through every tree of a
saved model (model 101 unless stated). Where a job needs the scores more than
once, they are written once to the shared checkpoint folder instead of being
recomputed. The ``*_SQL`` constants state the results in plain SQL; their
tree walk is a recursive query, an independent check of the vectorised
router.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightscore.config import DEFAULT_MODEL_ID, FEATURES, THRESHOLD, TOP_K, PREVIEW_ROWS, HISTOGRAM_BINS
from sightscore.functions.pathlength import EULER_GAMMA, EXACT_HARMONICS, score_from_mean_path
from sightscore.operators.evaluation import histogram, roc_auc, score_summary, threshold_sweep
from sightscore.operators.forest import MAX_BROADCAST_NODES, flag, mean_path_columns, release, with_leaf_path_lengths
from sightscore.operators.forest import tree_path_lengths as route_per_tree
from sightscore.operators.features import assert_finite
from sightscore.operators.ordering import dense_rank_desc, ranks_within, top_rows
from sightscore.operators.quantiles import exact_boundaries, label_bins
from sightscore.plans.common import complete_features, saved_forest, scored_features, spread
from sightscore.sources.delimited import write_ordered
from sightscore.sources.tables import read_table
from sightscore.sources.versions import output_folder
from sightscore.sources.workspace import materialize, shared_folder

# --- SQL statements of the same results -------------------------------------

_HARMONICS = ", ".join(map(repr, EXACT_HARMONICS))


def c_sql(n: str) -> str:
    """c(n) as a SQL expression over an integer expression ``n``."""
    return (
        f"(CASE WHEN ({n}) <= 1 THEN 0.0::DOUBLE ELSE 2.0::DOUBLE * "
        f"(CASE WHEN ({n}) - 1 <= 10 THEN list_extract([{_HARMONICS}], (({n}) - 1)::INTEGER) "
        f"ELSE ln((({n}) - 1)::DOUBLE) + {EULER_GAMMA!r} END) "
        f"- 2.0::DOUBLE * (({n}) - 1)::DOUBLE / ({n})::DOUBLE END)"
    )


COMPLETE_FEATURE_ROWS_SQL = """
SELECT row_id, taxon_concept_id, species_frequency, observation_count, latitude, longitude,
       day_sin, day_cos, reviewed
FROM sighting_features
WHERE taxon_concept_id IS NOT NULL
  AND species_frequency IS NOT NULL AND NOT (NOT isfinite(species_frequency) AND NOT isinf(species_frequency))
  AND observation_count IS NOT NULL AND NOT (NOT isfinite(observation_count) AND NOT isinf(observation_count))
  AND latitude IS NOT NULL AND NOT (NOT isfinite(latitude) AND NOT isinf(latitude))
  AND longitude IS NOT NULL AND NOT (NOT isfinite(longitude) AND NOT isinf(longitude))
  AND day_sin IS NOT NULL AND NOT (NOT isfinite(day_sin) AND NOT isinf(day_sin))
  AND day_cos IS NOT NULL AND NOT (NOT isfinite(day_cos) AND NOT isinf(day_cos))
  AND reviewed IS NOT NULL
"""


def scored_model_sql(model_id: int = DEFAULT_MODEL_ID) -> str:
    """CTEs ``c`` (complete rows), ``leaf`` (row, tree, leaf, path length),
    ``mean`` and ``scored`` for one saved model; ends with ``scored``."""
    return f"""
WITH RECURSIVE
c AS ({COMPLETE_FEATURE_ROWS_SQL}),
n AS (SELECT tree_id, node_id, depth, size, split_feature, split_value
      FROM forest_nodes WHERE model_id = {model_id}),
walk(row_id, tree_id, node_id) AS (
  SELECT c.row_id, t.tree_id, CAST(1 AS BIGINT) FROM c CROSS JOIN (SELECT DISTINCT tree_id FROM n) t
  UNION ALL
  SELECT w.row_id, w.tree_id,
         CASE WHEN list_extract([c.species_frequency, c.observation_count, c.latitude, c.longitude,
                                 c.day_sin, c.day_cos], n.split_feature + 1) < n.split_value
              THEN 2 * w.node_id ELSE 2 * w.node_id + 1 END
  FROM walk w JOIN n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN c ON c.row_id = w.row_id
  WHERE n.split_feature IS NOT NULL
),
leaf AS (
  SELECT w.row_id, w.tree_id, w.node_id AS leaf_node_id, n.depth + {c_sql('n.size')} AS path_length
  FROM walk w JOIN n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.split_feature IS NULL
),
mean AS (SELECT row_id, avg(path_length) AS mean_path_length FROM leaf GROUP BY row_id),
psi AS (SELECT {c_sql('effective_sample_size')} AS c_psi FROM forest_models WHERE model_id = {model_id}),
scored AS (
  SELECT c.*, pow(2.0, -(mean.mean_path_length / psi.c_psi)) AS anomaly_score,
         round(pow(2.0, -(mean.mean_path_length / psi.c_psi)), 12) AS score_key
  FROM c JOIN mean USING (row_id) CROSS JOIN psi
)"""


LEAF_PATH_LENGTHS_SQL = f"""
SELECT model_id, tree_id, node_id, depth, size, depth + {c_sql('size')} AS path_length
FROM forest_nodes WHERE split_feature IS NULL
"""

TREE_PATH_LENGTHS_SQL = scored_model_sql() + "\nSELECT row_id, tree_id, leaf_node_id, path_length FROM leaf"
MEAN_PATH_LENGTH_SQL = scored_model_sql() + "\nSELECT row_id, mean_path_length FROM mean"
SAVED_FOREST_SCORES_SQL = scored_model_sql() + """
SELECT row_id, taxon_concept_id, species_frequency, observation_count, latitude, longitude,
       day_sin, day_cos, reviewed, anomaly_score FROM scored"""
FLAG_ANOMALIES_SQL = scored_model_sql() + f"""
SELECT row_id, anomaly_score, CAST(anomaly_score >= {THRESHOLD} AS INTEGER) AS is_anomaly FROM scored"""
ANOMALY_RANK_SQL = scored_model_sql() + """
SELECT row_id, anomaly_score, dense_rank() OVER (ORDER BY score_key DESC) AS anomaly_rank FROM scored"""
SCORE_SUMMARY_SQL = scored_model_sql() + """
SELECT count(*) AS rows, avg(anomaly_score) AS score_mean, stddev_pop(anomaly_score) AS score_std,
       min(anomaly_score) AS score_min, median(anomaly_score) AS score_median,
       max(anomaly_score) AS score_max FROM scored"""
ROC_AUC_SQL = scored_model_sql() + """,
g AS (SELECT score_key, sum(reviewed) AS pos, sum(1 - reviewed) AS neg FROM scored GROUP BY score_key),
r AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
          AS neg_below FROM g)
SELECT sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos::DOUBLE * (neg_below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS auc
FROM r"""
THRESHOLD_SWEEP_SQL = scored_model_sql() + """,
t AS (SELECT unnest([0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8]) AS threshold)
SELECT t.threshold, count(s.row_id) AS flagged, count(s.row_id) FILTER (WHERE s.reviewed = 1) AS true_flags,
       CASE WHEN count(s.row_id) > 0
            THEN (count(s.row_id) FILTER (WHERE s.reviewed = 1))::DOUBLE / count(s.row_id) END AS precision,
       CASE WHEN (SELECT count(*) FROM scored WHERE reviewed = 1) > 0
            THEN (count(s.row_id) FILTER (WHERE s.reviewed = 1))::DOUBLE
                 / (SELECT count(*) FROM scored WHERE reviewed = 1) END AS recall
FROM t LEFT JOIN scored s ON s.anomaly_score >= t.threshold
GROUP BY t.threshold"""
_TOP_SQL = """,
ranked AS (SELECT *, dense_rank() OVER (ORDER BY score_key DESC) AS anomaly_rank FROM scored),
top AS (SELECT * FROM ranked ORDER BY score_key DESC, row_id LIMIT {k})"""
TOP_ANOMALIES_SQL = scored_model_sql() + _TOP_SQL.format(k=TOP_K) + f"""
SELECT row_id, taxon_concept_id, species_frequency, observation_count, latitude, longitude, day_sin, day_cos,
       reviewed, anomaly_score, CAST(anomaly_score >= {THRESHOLD} AS INTEGER) AS is_anomaly, anomaly_rank
FROM top"""
TOP_ANOMALY_LOCATIONS_SQL = scored_model_sql() + _TOP_SQL.format(k=TOP_K) + """
SELECT row_id, longitude, latitude, anomaly_score FROM top"""
TOP_TEN_PREVIEW_SQL = scored_model_sql() + _TOP_SQL.format(k=PREVIEW_ROWS) + f"""
SELECT row_id, taxon_concept_id, anomaly_score, CAST(anomaly_score >= {THRESHOLD} AS INTEGER) AS is_anomaly,
       latitude, longitude, reviewed FROM top"""
NAMED_TOP_ANOMALIES_SQL = scored_model_sql() + _TOP_SQL.format(k=TOP_K) + """
SELECT top.row_id, top.taxon_concept_id, taxa.common_name, taxa.scientific_name, top.observation_count,
       top.anomaly_score, top.anomaly_rank
FROM top LEFT JOIN taxa ON taxa.taxon_concept_id = top.taxon_concept_id"""
REVIEWED_IN_TOP_K_SQL = scored_model_sql() + _TOP_SQL.format(k=TOP_K) + f"""
SELECT count(*) AS k, count(*) FILTER (WHERE reviewed = 1) AS reviewed_rows,
       count(*) FILTER (WHERE anomaly_score >= {THRESHOLD}) AS flagged_rows, max(anomaly_rank) AS last_rank
FROM top"""
WRITE_RANKED_SCORES_SQL = scored_model_sql() + f"""
SELECT row_id, taxon_concept_id, species_frequency, observation_count, latitude, longitude, day_sin, day_cos,
       reviewed, anomaly_score, CAST(anomaly_score >= {THRESHOLD} AS INTEGER) AS is_anomaly,
       dense_rank() OVER (ORDER BY score_key DESC) AS anomaly_rank
FROM scored"""
SCORE_BY_SPECIES_SQL = scored_model_sql() + f"""
SELECT taxon_concept_id, count(*) AS rows, avg(anomaly_score) AS mean_score, max(anomaly_score) AS max_score,
       count(*) FILTER (WHERE anomaly_score >= {THRESHOLD}) AS flagged_rows,
       count(*) FILTER (WHERE reviewed = 1) AS reviewed_rows
FROM scored GROUP BY taxon_concept_id"""
SCORE_HISTOGRAM_SQL = scored_model_sql() + """,
rng AS (SELECT CASE WHEN min(anomaly_score) = max(anomaly_score) THEN min(anomaly_score) - 0.5
                    ELSE min(anomaly_score) END AS lo,
               CASE WHEN min(anomaly_score) = max(anomaly_score) THEN max(anomaly_score) + 0.5
                    ELSE max(anomaly_score) END AS hi FROM scored),
edges AS (SELECT b AS bin, lo + (b - 1) * ((hi - lo) / 40.0) AS lower,
                 CASE WHEN b = 40 THEN hi ELSE lo + b * ((hi - lo) / 40.0) END AS upper
          FROM rng, range(1, 41) r(b))
SELECT CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper,
       count(s.row_id) AS count
FROM edges e LEFT JOIN scored s
  ON s.anomaly_score >= e.lower AND (s.anomaly_score < e.upper OR (e.bin = 40 AND s.anomaly_score <= e.upper))
GROUP BY e.bin, e.lower, e.upper"""


def _modelsscored_model_sql() -> str:
    """All saved models: per-model complete-row scores as CTE ``ms``."""
    return f"""
WITH RECURSIVE
c AS ({COMPLETE_FEATURE_ROWS_SQL}),
n AS (SELECT model_id, tree_id, node_id, depth, size, split_feature, split_value FROM forest_nodes),
walk(model_id, row_id, tree_id, node_id) AS (
  SELECT t.model_id, c.row_id, t.tree_id, CAST(1 AS BIGINT)
  FROM c CROSS JOIN (SELECT DISTINCT model_id, tree_id FROM n) t
  UNION ALL
  SELECT w.model_id, w.row_id, w.tree_id,
         CASE WHEN list_extract([c.species_frequency, c.observation_count, c.latitude, c.longitude,
                                 c.day_sin, c.day_cos], n.split_feature + 1) < n.split_value
              THEN 2 * w.node_id ELSE 2 * w.node_id + 1 END
  FROM walk w JOIN n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN c ON c.row_id = w.row_id
  WHERE n.split_feature IS NOT NULL
),
leaf AS (
  SELECT w.model_id, w.row_id, n.depth + {c_sql('n.size')} AS path_length
  FROM walk w JOIN n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.node_id = w.node_id
  WHERE n.split_feature IS NULL
),
mean AS (SELECT model_id, row_id, avg(path_length) AS m FROM leaf GROUP BY model_id, row_id),
ms AS (
  SELECT mean.model_id, mean.row_id, c.reviewed,
         CASE WHEN {c_sql('fm.effective_sample_size')} > 0
              THEN pow(2.0, -(mean.m / {c_sql('fm.effective_sample_size')})) ELSE 0.0 END AS s,
         round(CASE WHEN {c_sql('fm.effective_sample_size')} > 0
              THEN pow(2.0, -(mean.m / {c_sql('fm.effective_sample_size')})) ELSE 0.0 END, 12) AS k
  FROM mean JOIN c USING (row_id) JOIN forest_models fm USING (model_id)
)"""


AUC_PER_MODEL_SQL = _modelsscored_model_sql() + """,
g AS (SELECT model_id, k, sum(reviewed) AS pos, sum(1 - reviewed) AS neg FROM ms GROUP BY model_id, k),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_id ORDER BY k
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM g),
a AS (SELECT model_id, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
        THEN sum(pos::DOUBLE * (neg_below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS auc
      FROM r GROUP BY model_id)
SELECT fm.model_id, fm.n_trees, fm.effective_sample_size, a.auc
FROM forest_models fm LEFT JOIN a USING (model_id)"""
SCORE_SUMMARY_PER_MODEL_SQL = _modelsscored_model_sql() + f"""
SELECT model_id, count(*) AS rows, avg(s) AS score_mean, stddev_pop(s) AS score_std, min(s) AS score_min,
       median(s) AS score_median, max(s) AS score_max,
       count(*) FILTER (WHERE s >= {THRESHOLD}) AS flagged_rows
FROM ms GROUP BY model_id"""

def _bin_case(v: str, bins: int = 8) -> str:
    parts = [f"WHEN {v} >= b[1] AND {v} <= b[2] THEN 'Q1'"]
    parts += [f"WHEN {v} > b[{i}] AND {v} <= b[{i + 1}] THEN 'Q{i}'" for i in range(2, bins + 1)]
    return "CASE " + " ".join(parts) + f" ELSE 'Q{bins}' END"


# Exact octile boundaries of species_frequency over the complete rows.
EXACT_BOUNDARIES_SQL = f"""
SELECT p.position::INTEGER AS position,
       (SELECT min(v) FROM (SELECT species_frequency AS v,
                                   sum(count(*)) OVER (ORDER BY species_frequency) AS le
                            FROM ({COMPLETE_FEATURE_ROWS_SQL}) c GROUP BY species_frequency) cum
        WHERE cum.le * 8 >= p.position * (SELECT count(*) FROM ({COMPLETE_FEATURE_ROWS_SQL}) c2)) AS boundary
FROM range(0, 9) p(position)
"""

REVIEWED_SHARE_BY_BIN_SQL = scored_model_sql() + f""",
bounds AS (SELECT list(boundary ORDER BY position) AS b FROM ({EXACT_BOUNDARIES_SQL}) x),
binned AS (SELECT s.*, {_bin_case('s.species_frequency')} AS freq_bin FROM scored s, bounds)
SELECT freq_bin, count(*) AS rows, avg(CASE WHEN reviewed = 1 THEN 1.0 ELSE 0.0 END) AS reviewed_share,
       avg(anomaly_score) AS mean_score
FROM binned GROUP BY freq_bin"""


FOREST_STRUCTURE_SUMMARY_SQL = """
WITH n AS (SELECT * FROM forest_nodes),
kids AS (SELECT model_id, tree_id, node_id // 2 AS parent, count(*) AS k FROM n WHERE node_id > 1
         GROUP BY ALL),
bad_children AS (
  SELECT DISTINCT n.model_id FROM n LEFT JOIN kids
    ON kids.model_id = n.model_id AND kids.tree_id = n.tree_id AND kids.parent = n.node_id
  WHERE n.split_feature IS NOT NULL AND coalesce(kids.k, 0) < 2
  UNION
  SELECT DISTINCT a.model_id FROM n a LEFT JOIN n p
    ON p.model_id = a.model_id AND p.tree_id = a.tree_id AND p.node_id = a.node_id // 2
  WHERE a.node_id > 1 AND p.node_id IS NULL),
leaf_sums AS (SELECT model_id, tree_id, sum(size) AS s FROM n WHERE split_feature IS NULL GROUP BY ALL),
bad_sizes AS (SELECT DISTINCT l.model_id FROM leaf_sums l JOIN forest_models m USING (model_id)
              WHERE l.s <> m.effective_sample_size),
agg AS (SELECT model_id, count(DISTINCT tree_id) AS trees, count(*) AS nodes,
               count(*) FILTER (WHERE split_feature IS NULL) AS leaves,
               max(depth) FILTER (WHERE split_feature IS NULL) AS max_depth
        FROM n GROUP BY model_id)
SELECT m.model_id, coalesce(agg.trees, 0) AS trees, coalesce(agg.nodes, 0) AS nodes,
       coalesce(agg.leaves, 0) AS leaves, agg.max_depth,
       m.model_id NOT IN (SELECT model_id FROM bad_sizes) AS sizes_ok,
       m.model_id NOT IN (SELECT model_id FROM bad_children) AS children_ok,
       coalesce(agg.max_depth <= m.height_limit, true) AS depth_ok
FROM forest_models m LEFT JOIN agg USING (model_id)"""


# --- jobs --------------------------------------------------------------------


def leaf_path_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Every leaf of every saved forest with its path length depth + c(size)."""
    nodes = read_table(spark, folder, "forest_nodes")
    leaves = with_leaf_path_lengths(nodes).filter(F.col("split_feature").isNull())
    return leaves.select("model_id", "tree_id", "node_id", "depth", "size", "path_length")


def tree_path_lengths(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Leaf and path length of every complete row in every tree of a saved forest."""
    forest = saved_forest(spark, folder, model_id)
    rows = spread(assert_finite(complete_features(spark, folder), forest.features))
    return route_per_tree(rows, forest, "row_id", forest.features)


def mean_path_length(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Each complete row's path length averaged over a saved forest's trees."""
    forest = saved_forest(spark, folder, model_id)
    rows = spread(assert_finite(complete_features(spark, folder), forest.features))
    mean = mean_path_columns(spark, forest, features=forest.features)[0]
    return rows.select("row_id", mean.alias("mean_path_length"))


def saved_forest_scores(spark: SparkSession, folder: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Complete rows with their anomaly score under a saved forest."""
    return scored_features(spark, folder, model_id)


def flag_anomalies(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """Score and 0/1 flag (score >= threshold) of every complete row."""
    scored = scored_features(spark, folder)
    return scored.select("row_id", "anomaly_score", flag("anomaly_score", threshold).alias("is_anomaly"))


def ranked_scores(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """Scored, flagged and densely ranked complete rows (scores written once)."""
    scored = materialize(scored_features(spark, folder))
    ranked = dense_rank_desc(scored, "anomaly_score")
    return ranked.withColumn("is_anomaly", flag("anomaly_score", threshold)).select(
        "row_id", "taxon_concept_id", *FEATURES, "reviewed", "anomaly_score", "is_anomaly", "anomaly_rank"
    )


def anomaly_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank of every complete row by descending score."""
    return ranked_scores(spark, folder).select("row_id", "anomaly_score", "anomaly_rank")


def score_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, population deviation, min, exact median and max of the scores."""
    return score_summary(materialize(scored_features(spark, folder).select("anomaly_score")), "anomaly_score")


def score_histogram(spark: SparkSession, folder: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of the scores over their observed range."""
    return histogram(materialize(scored_features(spark, folder).select("anomaly_score")), "anomaly_score", bins)


def roc_auc_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of the scores against the review label."""
    return roc_auc(scored_features(spark, folder), "anomaly_score", "reviewed")


def _model_batches(models: DataFrame) -> Iterator[list[int]]:
    """Ids of the saved models in batches that fit in one broadcast; a larger model is a batch of its own."""
    # Trees of psi rows have at most 2 psi - 1 nodes each.
    size = F.col("n_trees").cast("long") * (2 * F.col("effective_sample_size") - 1)
    batch, nodes = [], 0
    for model in models.select("model_id", size.alias("nodes")).orderBy("model_id").toLocalIterator():
        if batch and nodes + model["nodes"] > MAX_BROADCAST_NODES:
            yield batch
            batch, nodes = [], 0
        batch.append(model["model_id"])
        nodes += model["nodes"]
    if batch:
        yield batch


def report_per_model(spark: SparkSession, folder: str, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``report`` of every saved forest's scores (``model_id``, ``reviewed``, ``anomaly_score``).

    Models are applied in batches of bounded size, each in one pass over the
    rows, and freed before the next is loaded. Only the reports are kept.
    """
    rows = materialize(spread(assert_finite(complete_features(spark, folder))))
    done = [report(rows.limit(0).select(F.lit(0).cast("long").alias("model_id"), "reviewed", F.lit(0.0).alias("anomaly_score")))]
    for batch in _model_batches(read_table(spark, folder, "forest_models")):
        forests = {model: saved_forest(spark, folder, model) for model in batch}
        scores = [
            F.struct(
                F.lit(model).cast("long").alias("model_id"),
                score_from_mean_path(mean_path_columns(spark, forest)[0], forest.sample_size).alias("anomaly_score"),
            )
            for model, forest in forests.items()
        ]
        scored = rows.select("reviewed", F.explode(F.array(*scores)).alias("one"))
        done.append(materialize(report(materialize(scored.select("one.model_id", "reviewed", "one.anomaly_score")))))
        for forest in forests.values():
            release(forest)
    return reduce(DataFrame.unionAll, done[1:] or done)


def auc_per_model(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of every saved forest's scores."""
    auc = report_per_model(spark, folder, lambda scores: roc_auc(scores, "anomaly_score", "reviewed", by=["model_id"]))
    models = read_table(spark, folder, "forest_models").select("model_id", "n_trees", "effective_sample_size")
    return models.join(auc.select("model_id", "auc"), "model_id", "left")


def score_summary_per_model(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """Score statistics and flagged rows of every saved forest."""

    def summary(scores: DataFrame) -> DataFrame:
        flagged = scores.groupBy("model_id").agg(F.count_if(F.col("anomaly_score") >= threshold).alias("flagged_rows"))
        return score_summary(scores, "anomaly_score", by=["model_id"]).join(flagged, "model_id")

    return report_per_model(spark, folder, summary)


THRESHOLDS = tuple(round(0.50 + 0.05 * i, 2) for i in range(7))


def threshold_sweep_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flag counts, precision and recall for thresholds 0.50 to 0.80."""
    return threshold_sweep(scored_features(spark, folder), "anomaly_score", "reviewed", THRESHOLDS)


def top_scored(spark: SparkSession, folder: str, k: int = TOP_K, threshold: float = THRESHOLD) -> DataFrame:
    """The k highest-scoring complete rows (ties at the cut by smaller row_id),
    with flag and dense rank; the rank equals the rank over all rows."""
    scored = scored_features(spark, folder)
    top = top_rows(scored, k, [F.col("anomaly_score").desc(), F.col("row_id").asc()])
    return ranks_within(top, "anomaly_score").withColumn("is_anomaly", flag("anomaly_score", threshold))


def top_anomalies(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The 100 most anomalous complete rows, written as one CSV in rank order
    (then row_id) and returned."""
    top = materialize(
        top_scored(spark, folder).select(
            "row_id", "taxon_concept_id", *FEATURES, "reviewed", "anomaly_score", "is_anomaly", "anomaly_rank"
        )
    )
    write_ordered(top, out or shared_folder(spark, "top-anomalies"), ["anomaly_rank", "row_id"], fmt="csv", single_file=True)
    return top


def top_anomaly_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Longitude and latitude of the 100 most anomalous rows, for mapping."""
    return top_scored(spark, folder).select("row_id", "longitude", "latitude", "anomaly_score")


def top_ten_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-row preview of the most anomalous rows."""
    return top_scored(spark, folder, PREVIEW_ROWS).select(
        "row_id", "taxon_concept_id", "anomaly_score", "is_anomaly", "latitude", "longitude", "reviewed"
    )


def named_top_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most anomalous rows with species names (null when unmatched)."""
    top = top_scored(spark, folder)
    taxa = read_table(spark, folder, "taxa").select("taxon_concept_id", "common_name", "scientific_name")
    return top.join(taxa, "taxon_concept_id", "left").select(
        "row_id", "taxon_concept_id", "common_name", "scientific_name", "observation_count",
        "anomaly_score", "anomaly_rank",
    )


def reviewed_in_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the 100 most anomalous rows were reviewed or flagged."""
    top = top_scored(spark, folder)
    return top.agg(
        F.count(F.lit(1)).alias("k"),
        F.count_if(F.col("reviewed") == 1).alias("reviewed_rows"),
        F.count_if(F.col("is_anomaly") == 1).alias("flagged_rows"),
        F.max("anomaly_rank").alias("last_rank"),
    )


def write_ranked_scores(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the scored, flagged and ranked rows in rank order (then row_id),
    replacing earlier output, and return the table as written."""
    target = output_folder(spark, out, "ranked-scores")
    write_ordered(ranked_scores(spark, folder), target, ["anomaly_rank", "row_id"])
    return spark.read.parquet(target)


def score_by_species(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """Per species: rows, mean and max score, flagged and reviewed rows."""
    scored = scored_features(spark, folder)
    s = F.col("anomaly_score")
    return scored.groupBy("taxon_concept_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(s).alias("mean_score"),
        F.max(s).alias("max_score"),
        F.count_if(s >= threshold).alias("flagged_rows"),
        F.count_if(F.col("reviewed") == 1).alias("reviewed_rows"),
    )


def reviewed_share_by_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Share of reviewed rows and mean score per exact species-frequency octile."""
    scored = scored_features(spark, folder)
    bounds = exact_boundaries(complete_features(spark, folder), "species_frequency", 8)
    binned = label_bins(scored, "species_frequency", bounds, "freq_bin")
    return binned.groupBy("freq_bin").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_if(F.col("reviewed") == 1) / F.count(F.lit(1))).alias("reviewed_share"),
        F.avg("anomaly_score").alias("mean_score"),
    )


def forest_structure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Structural checks of every saved forest (tree count, nodes, leaves,
    depth, leaf sizes summing to psi, complete child links)."""
    models = read_table(spark, folder, "forest_models")
    nodes = read_table(spark, folder, "forest_nodes")
    key = ["model_id", "tree_id"]
    kids = (
        nodes.filter(F.col("node_id") > 1)
        .groupBy(*key, (F.col("node_id") / 2).cast("long").alias("node_id"))
        .agg(F.count(F.lit(1)).alias("_kids"))
    )
    bad_children = (
        nodes.filter(F.col("split_feature").isNotNull())
        .join(kids, [*key, "node_id"], "left")
        .filter(F.coalesce(F.col("_kids"), F.lit(0)) < 2)
        .select("model_id")
    )
    parents = nodes.select(*key, "node_id")
    orphans = (
        nodes.filter(F.col("node_id") > 1)
        .select(*key, (F.col("node_id") / 2).cast("long").alias("node_id"))
        .join(parents, [*key, "node_id"], "left_anti")
        .select("model_id")
    )
    leaf_sums = (
        nodes.filter(F.col("split_feature").isNull())
        .groupBy(*key)
        .agg(F.sum("size").alias("_leaf_rows"))
        .join(models.select("model_id", "effective_sample_size"), "model_id")
        .filter(F.col("_leaf_rows") != F.col("effective_sample_size"))
        .select("model_id")
    )
    agg = nodes.groupBy("model_id").agg(
        F.countDistinct("tree_id").alias("trees"),
        F.count(F.lit(1)).alias("nodes"),
        F.count_if(F.col("split_feature").isNull()).alias("leaves"),
        F.max(F.when(F.col("split_feature").isNull(), F.col("depth"))).alias("max_depth"),
    )
    bad_c = bad_children.union(orphans).distinct().withColumn("_bad_children", F.lit(True))
    bad_s = leaf_sums.distinct().withColumn("_bad_sizes", F.lit(True))
    out = (
        models.select("model_id", "height_limit")
        .join(agg, "model_id", "left")
        .join(bad_c, "model_id", "left")
        .join(bad_s, "model_id", "left")
    )
    return out.select(
        "model_id",
        F.coalesce("trees", F.lit(0)).cast("long").alias("trees"),
        F.coalesce("nodes", F.lit(0)).cast("long").alias("nodes"),
        F.coalesce("leaves", F.lit(0)).cast("long").alias("leaves"),
        F.col("max_depth").cast("int"),
        F.col("_bad_sizes").isNull().alias("sizes_ok"),
        F.col("_bad_children").isNull().alias("children_ok"),
        F.coalesce(F.col("max_depth") <= F.col("height_limit"), F.lit(True)).alias("depth_ok"),
    )
