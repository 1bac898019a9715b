"""Sparse matrix products over the max-plus semiring, and Viterbi decoding of a matrix chain."""

import math
from collections.abc import Hashable, Sequence

# Maps entry state -> exit state -> best score. Missing entries represent negative infinity.
Matrix = dict[Hashable, dict[Hashable, float]]


def max_plus_product(left: Matrix, right: Matrix) -> Matrix:
    """Return the max-plus product of two matrices. The operation is associative."""
    result: Matrix = {}
    for entry_state, left_row in left.items():
        row = result[entry_state] = {}
        for mid_state, left_score in left_row.items():
            for exit_state, right_score in right.get(mid_state, {}).items():
                row[exit_state] = max(
                    row.get(exit_state, -math.inf), left_score + right_score
                )
    return result


def find_boundary_states(matrices: Sequence[Matrix], start: Hashable) -> list:
    """Return the best path's state before each matrix and after the last one.

    Uses a scan over a balanced tree: the up-sweep multiplies adjacent matrices, and the down-sweep
    recovers each product's intermediate state from its entry and exit states. Ties go to the
    greater state.
    """
    if len(matrices) == 1:
        exit_scores = matrices[0][start]
        return [start, max(exit_scores, key=lambda state: (exit_scores[state], state))]
    pairs = list(zip(matrices[::2], matrices[1::2]))
    unpaired = matrices[2 * len(pairs) :]
    outer_states = find_boundary_states(
        [*(max_plus_product(*pair) for pair in pairs), *unpaired], start
    )
    states = [start]
    for (left, right), entry_state, exit_state in zip(
        pairs, outer_states, outer_states[1:]
    ):
        candidates = (
            (
                left_score + right.get(mid_state, {}).get(exit_state, -math.inf),
                mid_state,
            )
            for mid_state, left_score in left[entry_state].items()
        )
        states += [max(candidates)[1], exit_state]
    return states + outer_states[len(pairs) + 1 :]
