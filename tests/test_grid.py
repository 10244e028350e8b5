"""Grid-run log summaries on a made-up log."""

import pytest

from sightscore.plans import grid_jobs


@pytest.fixture()
def log(spark):
    rows = [
        (1, 1, 2, 0.5, 1.0),
        (2, 1, 4, 0.6, 2.0),
        (3, 2, 2, 0.5, 3.0),
        (4, 2, 4, 0.8, 6.0),
        (4, 2, 4, 0.8, 6.0),  # the same run logged twice
        (5, 2, 8, None, None),  # a failed run
    ]
    return spark.createDataFrame(rows, "run_id long, n_trees int, sample_size int, auc double, total_time_sec double")


def test_means_by_sample_size_and_trees(log):
    auc = {r[0]: r[1] for r in grid_jobs.mean_by(log, "sample_size", "auc", "m").collect()}
    assert auc[2] == pytest.approx(0.5) and auc[4] == pytest.approx(0.7) and auc[8] is None
    t = {r[0]: r[1] for r in grid_jobs.mean_by(log, "sample_size", "total_time_sec", "m").collect()}
    assert t[2] == pytest.approx(2.0) and t[4] == pytest.approx(4.0)
    auc_t = {r[0]: r[1] for r in grid_jobs.mean_by(log, "n_trees", "auc", "m").collect()}
    assert auc_t == pytest.approx({1: 0.55, 2: 0.65})
    t_t = {r[0]: r[1] for r in grid_jobs.mean_by(log, "n_trees", "total_time_sec", "m").collect()}
    assert t_t == pytest.approx({1: 1.5, 2: 4.5})


def test_union_keeps_repeats(log):
    out = grid_jobs.union_logs([log, log])
    assert out.count() == 2 * log.count()
