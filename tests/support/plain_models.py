"""In-memory reference implementations of k-means, DBSCAN and logistic regression on dense matrices."""

import numpy as np


def squared_distances(vectors, centroids):
    return (
        np.einsum("ij,ij->i", vectors, vectors)[:, None]
        - 2 * (vectors @ centroids.T)
        + np.square(centroids).sum(axis=1)
    )


def group_means(vectors, labels):
    cluster_ids = np.unique(labels)
    membership = labels == cluster_ids[:, None]
    return cluster_ids, membership @ vectors / membership.sum(axis=1)[:, None]


def run_lloyd(vectors, labels):
    """Run Lloyd's algorithm from ``labels`` to convergence and return the final labels and cost."""
    while True:
        cluster_ids, centroids = group_means(vectors, labels)
        distances = squared_distances(vectors, centroids)
        new_labels = cluster_ids[
            (distances <= distances.min(axis=1)[:, None] + 1e-12).argmax(axis=1)
        ]
        if (new_labels == labels).all():
            return labels, distances.min(axis=1).sum()
        labels = new_labels


def init_kmeans_plus_plus(vectors, k, rng):
    centroids = vectors[[rng.integers(len(vectors))]]
    while (
        len(centroids) < k
        and (
            distances := squared_distances(vectors, centroids)
            .min(axis=1)
            .round(12)
            .clip(0)
        ).any()
    ):
        centroids = np.vstack(
            [
                centroids,
                vectors[rng.choice(len(vectors), p=distances / distances.sum())],
            ]
        )
    return centroids


def best_cost(vectors, k):
    rng = np.random.default_rng(7)
    inits = (init_kmeans_plus_plus(vectors, k, rng) for _ in range(10))
    return min(
        run_lloyd(vectors, squared_distances(vectors, centroids).argmin(axis=1))[1]
        for centroids in inits
    )


def dbscan(unit_vectors, radius, min_points):
    """Cluster unit vectors by cosine distance and return their labels (-1 for noise) and a core point mask."""
    distances = 1 - unit_vectors @ unit_vectors.T
    is_core = (distances <= radius).sum(axis=1) >= min_points
    core_neighbours = (distances <= radius) & is_core
    labels = np.arange(len(unit_vectors))
    for core in np.flatnonzero(is_core):
        labels[np.isin(labels, labels[core_neighbours[core]])] = labels[core]
    nearest = [
        labels[np.where(mask, row, 9).argmin()] if mask.any() else -1
        for mask, row in zip(core_neighbours, distances)
    ]
    return np.array(nearest), is_core


class Logistic:
    """L2-regularized logistic regression, fitted with damped Newton steps.

    Minimizes the summed log loss plus half the sum of squared weights, excluding intercepts.
    """

    def __init__(self, inputs, labels):
        self.classes, class_indices = np.unique(labels, return_inverse=True)
        self.inputs, self.truth = (
            np.c_[inputs, np.ones(len(inputs))],
            np.eye(len(self.classes))[class_indices],
        )
        self.weights = np.zeros((len(self.classes), self.inputs.shape[1]))
        for _ in range(200):
            step = self._newton_step()
            candidates = [self.weights - step / 2**halvings for halvings in range(20)]
            if (
                self.objective(best := min(candidates, key=self.objective))
                > self.objective(self.weights) - 1e-9
            ):
                break
            self.weights = best

    def objective(self, weights):
        logits = self.inputs @ weights.T
        loss = np.logaddexp.reduce(logits, axis=1).sum() - (logits * self.truth).sum()
        return loss + np.square(weights[:, :-1]).sum() / 2

    def probabilities(self, inputs):
        logits = np.c_[inputs, np.ones(len(inputs))] @ self.weights.T
        return np.exp(logits - np.logaddexp.reduce(logits, axis=1)[:, None])

    def _newton_step(self):
        trainable = slice(1 if len(self.classes) == 2 else 0, None)
        probs = self.probabilities(self.inputs[:, :-1])[:, trainable]
        ridge = np.tile(np.r_[np.ones(self.inputs.shape[1] - 1), 0], probs.shape[1])
        gradient = (
            (probs - self.truth[:, trainable]).T @ self.inputs
        ).ravel() + ridge * self.weights[trainable].ravel()
        hessian_blocks = [
            [
                (self.inputs.T * (p_i * ((i == j) - p_j))) @ self.inputs
                for j, p_j in enumerate(probs.T)
            ]
            for i, p_i in enumerate(probs.T)
        ]
        step = np.zeros_like(self.weights)
        step[trainable] = np.linalg.solve(
            np.block(hessian_blocks) + np.diag(ridge + 1e-6), gradient
        ).reshape(step[trainable].shape)
        return step
