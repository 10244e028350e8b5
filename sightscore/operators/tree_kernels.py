"""Vectorised tree routing, run inside Spark tasks on Arrow batches.

A forest is compiled into flat arrays: one slot per node, trees one after
another, nodes of a tree in ``node_id`` order. Because the children of node n
are 2n and 2n+1, the right child always sits in the slot after the left one,
so moving a whole batch one level down a tree is two gathers and an add. Leaves
point to themselves with a threshold above all others, so rows that reach a
leaf early stay there.

Path lengths are summed in fixed point (int64), which is exact and does not
depend on the order of the trees: rows whose trees give the same multiset of
path lengths get bit-identical means, so equal scores tie exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

# A compiled forest is a plain dict of numpy arrays (so it unpickles on any
# worker without this package installed):
#   feature    split feature per slot (0 on leaves)
#   threshold  split value per slot (+inf on leaves)
#   left       slot of the left child (itself on leaves)
#   path       leaf path length (0 on internal nodes)
#   path_fixed the same in fixed point
#   node_id    original node id per slot
#   roots      slot of each tree's root, in tree order
#   tree_ids   tree id per root
#   depth      deepest leaf (int)
#   scale      fixed-point scale, 2**bits (float)
CompiledForest = dict

# Levels of a tree that are looked up at once, and the places in which they can end: one bit each.
TOP_LEVELS = 6
TOP_WAYS = 1 << TOP_LEVELS
# Bits for the place of a threshold and for a slot, where a node is one number; the feature has the rest.
PLACE_BITS = SLOT_BITS = 25


def fixed_point_bits(n_trees: int, max_path: float) -> int:
    """Bits of fraction so that a sum over all trees fits in a signed 62-bit range."""
    room = 62.0 - math.log2(max(1.0, n_trees * (max_path + 1.0)))
    return int(max(0, min(52, math.floor(room))))


def compile_forest(nodes: pd.DataFrame, bits: int) -> CompiledForest:
    """Flat arrays for a node table with columns tree_id, node_id, depth,
    split_feature, split_value, path_length (leaves have null split_feature)."""
    nodes = nodes.sort_values(["tree_id", "node_id"], kind="stable").reset_index(drop=True)
    tree = nodes["tree_id"].to_numpy(dtype=np.int64)
    nid = nodes["node_id"].to_numpy(dtype=np.int64)
    is_leaf = nodes["split_feature"].isna().to_numpy()
    keys = (tree << 32) | nid
    slot = np.arange(len(nodes), dtype=np.int64)
    left_keys = (tree << 32) | (2 * nid)
    pos = np.searchsorted(keys, left_keys)
    pos_c = np.minimum(pos, len(keys) - 1)
    found_left = (pos < len(keys)) & (keys[pos_c] == left_keys)
    pos_r = np.minimum(pos_c + 1, len(keys) - 1)
    found_right = found_left & (pos_c + 1 < len(keys)) & (keys[pos_r] == left_keys + 1)
    if np.any(~is_leaf & ~found_right):
        raise ValueError("every internal node needs both children")
    left = np.where(is_leaf, slot, pos_c)
    feature = np.where(is_leaf, 0, nodes["split_feature"].fillna(0).to_numpy()).astype(np.int64)
    # "Strictly below a null split value" is never true, so such a node sends
    # every row right: a threshold of -inf does the same.
    threshold = np.where(
        is_leaf, np.inf, nodes["split_value"].astype("float64").fillna(-np.inf).to_numpy(dtype=np.float64)
    )
    path = np.where(is_leaf, nodes["path_length"].fillna(0.0).to_numpy(dtype=np.float64), 0.0)
    scale = float(2**bits)
    path_fixed = np.rint(path * scale).astype(np.int64)
    root_mask = nid == 1
    if root_mask.sum() != len(np.unique(tree)):
        raise ValueError("every tree needs a root node 1")
    depth = int(nodes.loc[is_leaf, "depth"].max()) if is_leaf.any() else 0
    return {
        "feature": feature,
        "threshold": threshold,
        "left": left.astype(np.int64),
        "path": path,
        "path_fixed": path_fixed,
        "node_id": nid,
        "roots": slot[root_mask],
        "tree_ids": tree[root_mask],
        "depth": depth,
        "scale": scale,
    }


def _packed_nodes(cf: CompiledForest, width: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The sorted thresholds of each feature, and per node one number that holds its
    feature, the place of its threshold among them, and its left child, in this order."""
    inner = cf["left"] != np.arange(cf["left"].size)
    place = np.full(inner.size, (1 << PLACE_BITS) - 1, dtype=np.int64)
    thresholds = []
    for f in range(width):
        of_feature = inner & (cf["feature"] == f)
        values, places = np.unique(cf["threshold"][of_feature], return_inverse=True)
        place[of_feature] = places + 1
        thresholds.append(values)
    return thresholds, (((cf["feature"] << PLACE_BITS) | place) << SLOT_BITS) | cf["left"]


def _top_nodes(cf: CompiledForest, packed: np.ndarray, width: int) -> tuple[list[np.ndarray], list, np.ndarray]:
    """The top TOP_LEVELS levels of each tree, as masks over the places in which they can end.

    A full tree of these levels has TOP_WAYS ends, one bit each. A node whose right side a
    row takes excludes the ends on its left; the lowest end left is the row's.
    Returns, per feature, the threshold places that occur in the top levels; per tree and
    feature, the ends left between the places that its nodes have, and how many places
    lie between; and per tree the slot at each end.
    """
    ends = np.repeat(cf["roots"][:, None], TOP_WAYS, axis=1)
    for level in reversed(range(TOP_LEVELS)):
        right = (np.arange(TOP_WAYS) >> level) & 1
        below = cf["left"][ends]
        ends = np.where(below == ends, ends, below + right)
    top = np.flatnonzero((cf["left"] != np.arange(packed.size)) & (cf["node_id"] < TOP_WAYS))
    place = (packed[top] >> SLOT_BITS) & ((1 << PLACE_BITS) - 1)
    node, feature = cf["node_id"][top], cf["feature"][top]
    depth = np.frexp(node.astype(np.float64))[1] - 1
    span = TOP_WAYS >> depth
    first = ((node - (1 << depth)) * span).astype(np.uint64)
    mask = ~(((np.uint64(1) << (span // 2).astype(np.uint64)) - np.uint64(1)) << first)
    places = [np.unique(place[feature == f]) for f in range(width)]
    tree = np.searchsorted(cf["roots"], top, side="right") - 1
    trees = [[] for _ in cf["roots"]]
    for f in range(width):
        of_feature = np.flatnonzero(feature == f)
        of_feature = of_feature[np.lexsort((place[of_feature], tree[of_feature]))]
        at = np.searchsorted(places[f], place[of_feature]) + 1
        cuts = np.searchsorted(tree[of_feature], np.arange(len(trees) + 1))
        for t, nodes in enumerate(trees):
            if cuts[t] < cuts[t + 1]:
                part = slice(cuts[t], cuts[t + 1])
                left = np.bitwise_and.accumulate(np.append(~np.uint64(0), mask[of_feature[part]]))
                nodes.append((f, left, np.diff(at[part], prepend=0, append=places[f].size + 1)))
    return places, trees, ends


def _leaves(cf: CompiledForest, X: np.ndarray):
    """Yield the slot of the leaf that each row reaches, tree by tree; the array is reused.

    Features are replaced by their places among the forest's thresholds, once
    for all trees. The top levels of a tree are then looked up at once, per
    feature; below them, rows move down one level at a time.
    """
    rows, width = X.shape
    if "packed" not in cf:
        cf["thresholds"], cf["packed"] = _packed_nodes(cf, width)
        cf["top_places"], cf["top"], cf["ends"] = _top_nodes(cf, cf["packed"], width)
    packed, low = cf["packed"], (1 << SLOT_BITS) - 1
    values = np.empty((rows, width), dtype=np.int64)
    top_values = []
    for f in range(width):
        place = np.searchsorted(cf["thresholds"][f], X[:, f], side="right")
        place[np.isnan(X[:, f])] = 0
        values[:, f] = (((f << PLACE_BITS) | place) << SLOT_BITS) | low
        reached = np.searchsorted(cf["top_places"][f], np.arange(cf["thresholds"][f].size + 1), side="right")
        top_values.append(reached[place])
    values = values.ravel()
    base = np.arange(rows, dtype=np.int64) * width
    slot, node, at = (np.empty(rows, dtype=np.int64) for _ in range(3))
    left, mask = (np.empty(rows, dtype=np.uint64) for _ in range(2))
    right = np.empty(rows, dtype=bool)
    depths = np.frexp(np.maximum.reduceat(cf["node_id"], cf["roots"]).astype(np.float64))[1] - 1
    for nodes, ends, depth in zip(cf["top"], cf["ends"], depths):
        if not nodes:
            slot.fill(ends[0])
            yield slot
            continue
        for i, (f, masks, places) in enumerate(nodes):
            np.repeat(masks, places).take(top_values[f], out=mask if i else left, mode="clip")
            if i:
                np.bitwise_and(left, mask, out=left)
        # The number of zeros below the lowest bit that is set.
        np.subtract(left, np.uint64(1), out=mask)
        np.invert(left, out=left)
        np.bitwise_and(left, mask, out=left)
        np.bitwise_count(left, out=at)
        ends.take(at, out=slot, mode="clip")
        for _ in range(TOP_LEVELS, depth):
            packed.take(slot, out=node, mode="clip")
            np.right_shift(node, PLACE_BITS + SLOT_BITS, out=at)
            np.add(at, base, out=at)
            values.take(at, out=slot, mode="clip")
            np.greater_equal(slot, node, out=right)
            np.bitwise_and(node, low, out=node)
            np.add(node, right, out=slot)
        yield slot


def leaf_slots(cf: CompiledForest, X: np.ndarray) -> np.ndarray:
    """Slot of the leaf each row reaches in each tree, shape (rows, trees)."""
    out = np.empty((X.shape[0], cf["roots"].shape[0]), dtype=np.int64)
    for t, slots in enumerate(_leaves(cf, X)):
        out[:, t] = slots
    return out


def prefix_path_sums(cf: CompiledForest, X: np.ndarray, cuts: list[int]) -> np.ndarray:
    """Fixed-point path-length sums over the first ``c`` trees of this forest
    for each ``c`` in ``cuts``, shape (rows, len(cuts)). Trees are routed one
    at a time over the whole batch, so memory stays at a few arrays of batch
    length."""
    out = np.zeros((X.shape[0], len(cuts)), dtype=np.int64)
    running = np.zeros(X.shape[0], dtype=np.int64)
    path = np.empty(X.shape[0], dtype=np.int64)
    for t, slots in enumerate(_leaves(cf, X)):
        cf["path_fixed"].take(slots, out=path, mode="clip")
        running += path
        for j, c in enumerate(cuts):
            if c == t + 1:
                out[:, j] = running
    return out


def tree_paths(cf: CompiledForest, X: np.ndarray):
    """Per (row, tree): leaf node id and path length (float), shapes (rows, trees)."""
    idx = leaf_slots(cf, X)
    return cf["node_id"][idx], cf["path"][idx]


# --- growing one tree ------------------------------------------------------------

_U64 = np.uint64
_GOLDEN = _U64(0x9E3779B97F4A7C15)
_M1 = _U64(0xBF58476D1CE4E5B9)
_M2 = _U64(0x94D049BB133111EB)


def _mix(z: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: a bijective 64-bit hash, applied element-wise."""
    with np.errstate(over="ignore"):
        z = z + _GOLDEN
        z = (z ^ (z >> _U64(30))) * _M1
        z = (z ^ (z >> _U64(27))) * _M2
        return z ^ (z >> _U64(31))


def hashed_uniform(keys: list) -> np.ndarray:
    """Uniform doubles in [0, 1) from hashing the key parts in order; parts are
    integers or integer arrays (broadcast together)."""
    h = np.zeros(np.broadcast(*[np.asarray(k) for k in keys]).shape, dtype=np.uint64)
    for k in keys:
        h = _mix(h ^ np.asarray(k).astype(np.int64).astype(np.uint64))
    return (h >> _U64(11)).astype(np.float64) * (1.0 / 9007199254740992.0)


FEATURE_DRAW = 1
VALUE_DRAW = 2


def grow_tree(X: np.ndarray, height: int, seed: int, forest: int, tree: int | np.ndarray) -> dict:
    """Grow isolation trees from the samples ``X`` (rows x features), level by
    level, and return their nodes as column arrays. ``tree`` is the id of the
    tree, or of the tree that each row belongs to.

    At each level every open node gets its size and per-feature min and max.
    It becomes a leaf when the depth reached ``height``, it holds at most one
    row, no feature has max > min, or the split leaves its left side empty.
    Otherwise a feature is drawn uniformly among those with max > min and a
    value uniformly in [min, max); rows strictly below go to 2n, the rest to
    2n+1. Draws are hashed from (seed, forest, tree, node), so the tree does
    not depend on row order and a forest of fewer trees is a prefix of a
    larger one.
    """
    rows, width = X.shape
    # Tree and node in one number; a tree has fewer than 2^32 nodes.
    node = (np.broadcast_to(np.asarray(tree, dtype=np.int64), rows) << 32) + 1
    open_rows = np.arange(rows)
    out = {k: [] for k in ("tree_id", "node_id", "depth", "size", "split_feature", "split_value")}
    for depth in range(height + 1):
        if open_rows.size == 0:
            break
        ids = node[open_rows]
        order = np.argsort(ids, kind="stable")
        members = open_rows[order]
        uniq, start, counts = np.unique(ids[order], return_index=True, return_counts=True)
        sub = X[members]
        lo = np.minimum.reduceat(sub, start, axis=0)
        hi = np.maximum.reduceat(sub, start, axis=0)
        cand = hi > lo
        n_cand = cand.sum(axis=1)
        of_tree, node_id = uniq >> 32, uniq & 0xFFFFFFFF
        u_feature = hashed_uniform([seed, forest, of_tree, node_id, FEATURE_DRAW])
        u_value = hashed_uniform([seed, forest, of_tree, node_id, VALUE_DRAW])
        kth = np.floor(u_feature * n_cand).astype(np.int64)
        feat = np.argmax(np.cumsum(cand, axis=1) > kth[:, None], axis=1)
        pick = np.arange(uniq.size)
        lo_k, hi_k = lo[pick, feat], hi[pick, feat]
        split = lo_k + u_value * (hi_k - lo_k)
        internal = (depth < height) & (counts > 1) & (n_cand > 0) & (split > lo_k)
        out["tree_id"].append(of_tree)
        out["node_id"].append(node_id)
        out["depth"].append(np.full(uniq.size, depth, dtype=np.int32))
        out["size"].append(counts.astype(np.int32))
        out["split_feature"].append(np.where(internal, feat, -1))
        out["split_value"].append(np.where(internal, split, np.nan))
        slot = np.repeat(np.arange(uniq.size), counts)
        moving = internal[slot]
        go_right = X[members, feat[slot]] >= split[slot]
        below = node[members] + (node[members] & 0xFFFFFFFF) + go_right
        node[members] = np.where(moving, below, node[members])
        open_rows = members[moving]
    return {k: np.concatenate(v) for k, v in out.items()}
