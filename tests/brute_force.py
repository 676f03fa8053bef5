"""Brute-force reference implementations used to verify the library's results."""

import math

import numpy as np

from tillwatch.schema import TRANSACTION_COLUMNS


def deduplicate_rows(rows):
    """Keep the first row per transaction id, sorting by all transaction columns with nulls last."""
    rows_by_id = {}
    for row in sorted(
        rows,
        key=lambda row: [
            (row[name] is None, row[name]) for name in TRANSACTION_COLUMNS
        ],
    ):
        rows_by_id.setdefault(row["transaction_id"], row)
    return list(rows_by_id.values())


def feature_matrix(rows, columns):
    """Return `columns` as a float matrix, filling nulls with 0."""
    return np.array([[row[name] or 0 for name in columns] for row in rows], dtype=float)


def standardise(values):
    stddevs = values.std(axis=0)
    return (values - values.mean(axis=0)) / np.where(stddevs > 0, stddevs, 1)


def pairwise_auc(labels, scores):
    """Compute the ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def balanced_weights(labels):
    return len(labels) / (2 * np.bincount(labels)[labels])


def logistic_objective(features, labels, coefs):
    """Return the class-balanced log loss plus the L2 penalty. The last element of `coefs` is the intercept."""
    margins = features @ coefs[:-1] + coefs[-1]
    return (
        balanced_weights(labels) @ (np.logaddexp(0, margins) - labels * margins)
        + coefs[:-1] @ coefs[:-1] / 2
    )


def logistic_probabilities(features, coefs):
    return (1 + np.tanh((features @ coefs[:-1] + coefs[-1]) / 2)) / 2


def fit_logistic_newton(features, labels):
    """Return the coefficients that minimize `logistic_objective`, using damped Newton steps."""
    design = np.column_stack([features, np.ones(len(features))])
    weights = balanced_weights(labels)
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    coefs = np.zeros(design.shape[1])
    for _ in range(100):
        probabilities = logistic_probabilities(features, coefs)
        gradient = design.T @ (weights * (probabilities - labels)) + penalty @ coefs
        hessian = (
            design.T * (weights * probabilities * (1 - probabilities))
        ) @ design + penalty
        coefs -= np.linalg.solve(hessian, gradient) / 2
    return coefs


def group_nodes_by_tree(nodes):
    """Group the rows of a node table into one dict per tree, keyed by node id."""
    trees = {}
    for node in nodes:
        trees.setdefault(node["tree_id"], {})[node["node_id"]] = node
    return list(trees.values())


def decision_path(tree, row):
    """Return the nodes that `row` visits from root to leaf."""
    path = [tree[0]]
    while (node := path[-1])["feature"] is not None:
        path.append(
            tree[
                (
                    node["left_id"]
                    if row[node["feature"]] <= node["threshold"]
                    else node["right_id"]
                )
            ]
        )
    return path


def average_path_length(n_rows):
    return (
        {1: 0, 2: 1}.get(n_rows)
        if n_rows < 3
        else 2 * (math.log(n_rows - 1) + 0.5772156649) - 2 * (n_rows - 1) / n_rows
    )


def isolation_scores(features, seed):
    """Return raw anomaly scores from an independently trained isolation forest."""
    rng = np.random.default_rng(seed)
    path_lengths = np.zeros(len(features))

    def grow_tree(sample, row_indices, depth):
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == 8 or len(splittable_features) == 0:
            path_lengths[row_indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(splittable_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for op in (np.less_equal, np.greater):
            grow_tree(
                sample[op(sample[:, feature], threshold)],
                row_indices[op(features[row_indices, feature], threshold)],
                depth + 1,
            )

    for _ in range(100):
        grow_tree(rng.choice(features, 256, replace=False), np.arange(len(features)), 0)
    return -(2 ** (-path_lengths / 100 / average_path_length(256)))


def squared_distances(points, centroids):
    return np.square(points[:, None] - np.asarray(centroids)).sum(axis=2)


def lloyd_kmeans(points, centroids):
    """Run Lloyd's algorithm to convergence and return the centroids and cluster assignments."""
    centroids = np.array(centroids, dtype=float)
    assignments = None
    while not np.array_equal(
        assignments, assignments := squared_distances(points, centroids).argmin(axis=1)
    ):
        for cluster in set(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
    return centroids, assignments


def min_inertia(points, k, n_init=40):
    """Return the lowest inertia (sum of squared errors) across `n_init` k-means++ initializations."""
    rng, inertias = np.random.default_rng(k), []
    for _ in range(n_init):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            min_sq_distances = squared_distances(points, centroids).min(axis=1)
            centroids.append(
                rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
            )
        inertias.append(
            squared_distances(points, lloyd_kmeans(points, centroids)[0])
            .min(axis=1)
            .sum()
        )
    return min(inertias)


def silhouette_score(points, centroids):
    """Compute the mean silhouette coefficient from all pairwise Euclidean distances."""
    assignments = squared_distances(points, centroids).argmin(axis=1)
    scores = []
    sizes = np.bincount(assignments)
    for point, label in zip(points, assignments):
        distance_sums = np.bincount(assignments, np.linalg.norm(points - point, axis=1))
        inter_distance = min(
            distance_sums[cluster] / sizes[cluster]
            for cluster in np.flatnonzero(sizes)
            if cluster != label
        )
        intra_distance = distance_sums[label] / max(sizes[label] - 1, 1)
        scores.append(
            (inter_distance - intra_distance) / max(intra_distance, inter_distance)
            if sizes[label] > 1
            else 0
        )
    return np.mean(scores)
