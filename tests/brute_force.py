"""Brute-force reference implementations of the metrics and models, used to verify the distributed versions."""

import math
from fractions import Fraction

import numpy as np


def sigmoid(margins):
    return 1 / (1 + np.exp(-margins))


def log_losses(labels, scores):
    return -np.log(np.where(np.asarray(labels) == 1, scores, 1 - np.asarray(scores)))


def roc_auc(labels, scores):
    """Compute ROC AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2


def best_single_feature_auc(labels, features):
    aucs = [
        roc_auc(labels[np.isfinite(column)], column[np.isfinite(column)])
        for column in features.T
    ]
    return max(max(auc, 1 - auc) for auc in aucs)


def youden_j(labels, scores, threshold):
    labels, predictions = np.asarray(labels), np.asarray(scores) >= threshold
    positive_rates = [
        Fraction(int(predictions[labels == label].sum()), int((labels == label).sum()))
        for label in (0, 1)
    ]
    return positive_rates[1] - positive_rates[0]


def optimal_threshold(labels, scores):
    return max(
        [math.inf, *scores],
        key=lambda threshold: (youden_j(labels, scores, threshold), threshold),
    )


def decision_metrics(labels, predictions):
    labels = np.asarray(labels)
    predictions = np.asarray(predictions)
    true_positives = (labels * predictions).sum()
    return {
        "accuracy": (labels == predictions).mean(),
        "precision": true_positives / max(predictions.sum(), 1),
        "recall": true_positives / max(labels.sum(), 1),
        "f1": 2 * true_positives / max(labels.sum() + predictions.sum(), 1),
    }


def logistic_fit(features, labels, c=1e-4, positive_weight=7.0):
    """Fit logistic regression with a fixed Hessian bound. Return the coefficients (intercept last) and objective."""
    design = np.column_stack([features, np.ones(len(labels))])
    weights = c * np.where(labels == 1, positive_weight, 1.0)
    inverse_hessian_bound = np.linalg.inv(
        np.eye(design.shape[1]) + (design.T * weights) @ design / 4
    )
    coefficients = np.zeros(design.shape[1])
    for _ in range(1500):
        coefficients -= inverse_hessian_bound @ (
            coefficients
            + design.T @ (weights * (sigmoid(design @ coefficients) - labels))
        )
    losses = np.logaddexp(0, (1 - 2 * labels) * (design @ coefficients))
    return coefficients, coefficients @ coefficients / 2 + weights @ losses


def discriminant_fit(features, labels, priors):
    groups = [features[labels == label] for label in (0, 1)]
    means = [group.mean(axis=0) for group in groups]
    pooled_covariance = sum((len(group) - 1) * np.cov(group.T) for group in groups) / (
        len(labels) - 2
    )
    weights = np.linalg.solve(pooled_covariance, means[1] - means[0])
    return np.append(
        weights, math.log(priors[1] / priors[0]) - (means[0] + means[1]) @ weights / 2
    )


def linear_scores(features, coefficients):
    return sigmoid(features @ coefficients[:-1] + coefficients[-1])


def compute_node_masks(nodes, feature_names, features):
    """Map each (tree_no, node_no) in a node table to a boolean mask of the rows that reach it."""
    node_masks = {}
    for node in sorted(nodes, key=lambda node: (node.tree_no, node.node_no)):
        mask = node_masks.setdefault(
            (node.tree_no, node.node_no), np.ones(len(features), bool)
        )
        if node.feature_name is not None:
            values = features[:, list(feature_names).index(node.feature_name)]
            goes_left = np.where(
                np.isfinite(values), values <= node.cut, node.missing_left
            )
            node_masks[node.tree_no, 2 * node.node_no] = mask & goes_left
            node_masks[node.tree_no, 2 * node.node_no + 1] = mask & ~goes_left
    return node_masks


def leaf_sums(nodes, feature_names, features):
    node_masks = compute_node_masks(nodes, feature_names, features)
    return sum(
        node_masks[node.tree_no, node.node_no] * node.leaf_value
        for node in nodes
        if node.feature_name is None
    )


def boosted_margins(features, labels, settings, samples):
    """Compute training margins with exact greedy second-order boosting on each tree's `samples` (rows, columns).

    Splits that are equivalent on the sampled rows may differ on the rest. Ties are broken by sending missing
    values left, then by taking the first threshold.
    """
    class_counts = np.bincount(labels)
    weights = (
        class_counts.max() if settings.weighting == "ratio" else class_counts.mean()
    ) / class_counts[labels]
    margins = np.zeros(len(labels))

    def compute_structure_score(mask):
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + settings.l2)

    def grow_tree(mask, depth):
        left_masks = [
            mask & np.where(np.isnan(column), missing_left, column <= threshold)
            for missing_left in (True, False)
            for column in features.T[sampled_columns]
            for threshold in [-np.inf, *np.unique(column[~np.isnan(column)])]
        ]
        min_weight = settings.min_child_weight
        valid_splits = [
            left
            for left in left_masks
            if min(hessians[left].sum(), hessians[mask & ~left].sum()) >= min_weight
        ]
        gains = [
            compute_structure_score(left)
            + compute_structure_score(mask & ~left)
            - compute_structure_score(mask)
            for left in valid_splits
        ]
        if depth < settings.depth and max(gains, default=0) > settings.min_split_gain:
            left = valid_splits[np.argmax(np.round(gains, 9))]
            return grow_tree(left, depth + 1) + grow_tree(mask & ~left, depth + 1)
        return mask * -gradients[mask].sum() / (hessians[mask].sum() + settings.l2)

    for is_sampled, sampled_columns in samples:
        scores = sigmoid(margins)
        gradients, hessians = is_sampled * weights * (
            scores - labels
        ), is_sampled * weights * scores * (1 - scores)
        margins = margins + settings.learning_rate * grow_tree(
            np.ones(len(labels), bool), 0
        )
    return margins
