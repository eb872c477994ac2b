"""Brute-force reference implementations of the library's computations, in plain Python."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq


def read(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_key(row) -> tuple:
    return row["epk_id"], row["report_dt"]


def is_present(value) -> bool:
    return value is not None and value == value


def usable(
    rows: list[dict], is_valid=lambda label: label in (0, 1)
) -> dict[tuple, dict]:
    """Return deduplicated rows by key, excluding null keys, conflicting keys and invalid labels."""
    versions_by_key = defaultdict(dict)
    for row in rows:
        versions_by_key[get_key(row)][repr(row)] = row
    unique_rows = {
        key: [*versions.values()][0]
        for key, versions in versions_by_key.items()
        if len(versions) == 1
    }
    return {
        key: row
        for key, row in unique_rows.items()
        if None not in key and is_valid(row["target"])
    }


def tile_sizes(n_rows: int, n_tiles: int = 5) -> Counter:
    return Counter(1 + position % n_tiles for position in range(n_rows))


def assign_folds(rows: dict[tuple, dict]) -> dict[tuple, int]:
    """Assign stratified folds by splitting each class, sorted by key, into five contiguous runs."""
    fold_by_key = {}
    for label in (0, 1):
        keys = sorted(key for key, row in rows.items() if row["target"] == label)
        fold_by_key.update(zip(keys, sorted(tile_sizes(len(keys)).elements())))
    return fold_by_key


def roc_area(pairs: list[tuple[int, float]]) -> float | None:
    """Compute ROC AUC from (target, score) tuples.

    This is the fraction of correctly ranked positive-negative pairs, with ties counting as half.
    """
    positive, negative = (
        np.array([s for t, s in pairs if t == label]) for label in (1, 0)
    )
    if not positive.size or not negative.size:
        return None
    return float(np.mean((1 + np.sign(positive[:, None] - negative)) / 2))


def pr_area(pairs: list[tuple[int, float]]) -> float | None:
    if not (n_positive := sum(target for target, _ in pairs)):
        return None
    points = []
    for threshold in sorted({score for _, score in pairs}, reverse=True):
        selected_labels = [target for target, score in pairs if score >= threshold]
        points.append(
            (
                sum(selected_labels) / n_positive,
                sum(selected_labels) / len(selected_labels),
            )
        )
    points.insert(0, (0, points[0][1]))
    return sum(
        (r1 - r0) * (p0 + p1) / 2 for (r0, p0), (r1, p1) in zip(points, points[1:])
    )


def predict_tree_probabilities(
    x, y, weights, x_test, min_samples_leaf, rng
) -> np.ndarray:
    """Recursively fit an unpruned Gini tree and return each test row's class-1 probability."""
    best_split, n_tried = None, 0
    for feature in rng.permutation(x.shape[1]) if 0 < y.sum() < y.size else []:
        if n_tried >= math.isqrt(x.shape[1]):
            break
        order = np.argsort(x[:, feature])
        values = x[order, feature]
        n_tried += values[0] < values[-1]
        left_total = np.cumsum(weights[order])
        left_pos = np.cumsum((weights * y)[order])
        for split in np.flatnonzero(np.diff(values)):
            if min_samples_leaf <= split + 1 <= y.size - min_samples_leaf:
                right_total = left_total[-1] - left_total[split]
                right_pos = left_pos[-1] - left_pos[split]
                gini = left_pos[split] * (
                    1 - left_pos[split] / left_total[split]
                ) + right_pos * (1 - right_pos / right_total)
                if best_split is None or gini < best_split[0]:
                    best_split = gini, feature, (values[split] + values[split + 1]) / 2
    probabilities = np.full(len(x_test), np.average(y, weights=weights))
    if best_split:
        _, feature, threshold = best_split
        for compare in (np.less_equal, np.greater):
            train_mask = compare(x[:, feature], threshold)
            test_mask = compare(x_test[:, feature], threshold)
            probabilities[test_mask] = predict_tree_probabilities(
                x[train_mask],
                y[train_mask],
                weights[train_mask],
                x_test[test_mask],
                min_samples_leaf,
                rng,
            )
    return probabilities


def cross_validated_f1(
    rows: dict[tuple, dict], features: list[str], n_trees: int = 40
) -> float:
    """Return the five-fold mean F1 of a class-balanced random forest, preprocessing per fold."""
    rng = np.random.default_rng(0)
    fold_by_key = assign_folds(rows)
    scores = []
    y = np.array([row["target"] for row in rows.values()])
    for fold in range(1, 6):
        is_test = np.array([fold_by_key[key] == fold for key in rows])
        x = np.column_stack(
            [
                _preprocess_feature(name, [row[name] for row in rows.values()], is_test)
                for name in features
            ]
        )
        class_weights = 1 / np.bincount(y[~is_test])
        votes = 0
        for _ in range(n_trees):
            sample_counts = np.bincount(
                rng.choice(np.flatnonzero(~is_test), (~is_test).sum())
            )
            in_bag = np.flatnonzero(sample_counts)
            votes += predict_tree_probabilities(
                x[in_bag],
                y[in_bag],
                sample_counts[in_bag] * class_weights[y[in_bag]],
                x[is_test],
                5,
                rng,
            )
        y_pred = votes > n_trees / 2
        scores.append(2 * y[is_test][y_pred].sum() / (y_pred.sum() + y[is_test].sum()))
    return float(np.mean(scores))


def _preprocess_feature(name: str, values: list, is_test: np.ndarray) -> list[float]:
    train_values = [
        value
        for value, held_out in zip(values, is_test)
        if is_present(value) and not held_out
    ]
    if isinstance(train_values[0], str):
        codes = {None: -2} | {
            value: code for code, value in enumerate(sorted(set(train_values)))
        }
        return [codes.get(value, -1) for value in values]
    fill_value = (
        -1 if "_nflag" in name else 0 if "_qty" in name else np.median(train_values)
    )
    return [float(value if is_present(value) else fill_value) for value in values]
