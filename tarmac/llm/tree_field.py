"""Tree-structured conditional random field (CRF): exact sum-product inference and training."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Forest:
    """A set of trees stored as one parent array (-1 for roots) and processed level by level."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        by_depth = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )
        self.roots = by_depth[0]
        # Per level: its nodes, the start offset of each sibling group, and each group's parent.
        self.levels = []
        for nodes in by_depth[1:]:
            nodes = nodes[np.argsort(parents[nodes], kind="stable")]
            group_starts = np.flatnonzero(np.diff(parents[nodes], prepend=-1))
            self.levels.append((nodes, group_starts, parents[nodes[group_starts]]))

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(float)
        for nodes, group_starts, group_parents in reversed(self.levels):
            sums[group_parents] += np.add.reduceat(sums[nodes], group_starts)
        return sums

    def inherited(self, flags: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are flagged or have a flagged ancestor."""
        flags = flags.copy()
        for nodes, _, _ in self.levels:
            flags[nodes] |= flags[self.parents[nodes]]
        return flags


class Beliefs(NamedTuple):
    """Node marginals, expected parent-child state pair counts, and the log partition function."""

    marginals: np.ndarray
    pair_counts: np.ndarray
    log_partition: float


class TreeCrf(NamedTuple):
    """Log potentials: `node_weights[feature, state]`, `pair_weights[parent_state, child_state]`."""

    node_weights: np.ndarray
    pair_weights: np.ndarray

    def infer(self, forest: Forest, features: np.ndarray) -> Beliefs:
        """Run belief propagation: an upward pass from leaves to roots, then a downward pass."""
        pair_potentials = np.exp(self.pair_weights)
        upward = features @ self.node_weights
        messages = np.empty_like(upward)
        log_partition = 0.0
        for nodes, group_starts, group_parents in reversed(forest.levels):
            upward[nodes], log_normaliser = _normalise_log_probs(upward[nodes])
            messages[nodes] = upward[nodes] @ pair_potentials.T
            upward[group_parents] += np.add.reduceat(
                np.log(messages[nodes]), group_starts
            )
            log_partition += log_normaliser

        marginals = np.empty_like(upward)
        pair_counts = np.zeros_like(pair_potentials)
        marginals[forest.roots], log_normaliser = _normalise_log_probs(
            upward[forest.roots]
        )
        for nodes, _, _ in forest.levels:
            downward = marginals[forest.parents[nodes]] / messages[nodes]
            marginals[nodes] = upward[nodes] * (downward @ pair_potentials)
            pair_counts += pair_potentials * (downward.T @ upward[nodes])
        return Beliefs(marginals, pair_counts, log_partition + log_normaliser)


def fit_tree_crf(
    forest: Forest,
    features: np.ndarray,
    labels: np.ndarray,
    states: int,
    l2_penalty: float = 0.1,
) -> TreeCrf:
    """Fit a CRF by maximising the labels' log likelihood minus `l2_penalty / 2 * ||weights||^2`."""
    one_hot = np.eye(states)[labels]
    children = np.flatnonzero(forest.parents >= 0)
    pair_counts = one_hot[forest.parents[children]].T @ one_hot[children]
    observed = np.vstack([features.T @ one_hot, pair_counts])

    def compute_loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
        beliefs = TreeCrf(weights[:-states], weights[-states:]).infer(forest, features)
        expected = np.vstack([features.T @ beliefs.marginals, beliefs.pair_counts])
        loss = beliefs.log_partition + np.vdot(
            weights, l2_penalty / 2 * weights - observed
        )
        return loss, expected - observed + l2_penalty * weights

    weights = _minimise_lbfgs(compute_loss_and_grad, np.zeros_like(observed))
    return TreeCrf(weights[:-states], weights[-states:])


def _normalise_log_probs(logits: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the row-wise softmax of `logits` and the sum of the rows' log normalisers."""
    row_max = logits.max(axis=1, keepdims=True)
    scaled = np.exp(logits - row_max)
    totals = scaled.sum(axis=1, keepdims=True)
    return scaled / totals, float((row_max + np.log(totals)).sum())


def _minimise_lbfgs(
    objective: Callable, x: np.ndarray, max_iter: int = 120
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search."""
    history: deque = deque(maxlen=20)
    loss, grad = objective(x)
    for _ in range(max_iter):
        if np.abs(grad).max() < 1e-2:
            break
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            direction *= np.vdot(*history[-1]) / np.vdot(history[-1][1], history[-1][1])
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
            ) * step

        direction /= max(1.0, np.abs(direction).max())
        while (trial := objective(x + direction))[0] > loss + 1e-4 * np.vdot(
            grad, direction
        ):
            direction /= 2
        history.append((direction, trial[1] - grad))
        x, (loss, grad) = x + direction, trial
    return x
