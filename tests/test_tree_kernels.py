import numpy as np
import pandas as pd

from sightscore.operators import tree_kernels


def plain_leaf(nodes, row):
    """Follow one row down one tree, node by node."""
    node = 1
    while not np.isnan(nodes.loc[node, "split_feature"]):
        feature, value = int(nodes.loc[node, "split_feature"]), nodes.loc[node, "split_value"]
        node = 2 * node + int(not row[feature] < value)
    return node


def test_rows_reach_the_leaf_that_single_steps_lead_to():
    """Trees of no, few and more levels than are looked up at once, with values equal to thresholds."""
    rng = np.random.default_rng(5)
    X = rng.integers(0, 60, (400, 3)).astype(float)
    parts = []
    for tree, (size, height) in enumerate([(1, 1), (3, 2), (64, 6), (300, 9), (300, 12)]):
        grown = pd.DataFrame(tree_kernels.grow_tree(X[:size], height, 1, size, tree))
        grown["split_feature"] = grown["split_feature"].where(grown["split_feature"] >= 0)
        grown["split_value"] = np.ceil(grown["split_value"])
        parts.append(grown.assign(path_length=grown["depth"].astype(float)))
    nodes = pd.concat(parts)
    forest = tree_kernels.compile_forest(nodes, 20)
    got, paths = tree_kernels.tree_paths(forest, X)
    for tree, part in nodes.groupby("tree_id"):
        assert got[:, tree].tolist() == [plain_leaf(part.set_index("node_id"), row) for row in X]
    sums = tree_kernels.prefix_path_sums(forest, X, [2, 5])
    assert (sums == np.stack([paths[:, :2].sum(axis=1), paths.sum(axis=1)], axis=1) * 2**20).all()
