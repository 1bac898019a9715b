"""Best-path search over a SentencePiece lattice, vectorized across a batch of texts.

Both model types are max-plus path problems. In a unigram model, a path's weight is the sum of its
pieces' scores. In a BPE model, a transition has weight 0 if its two pieces would not be merged, and
minus infinity otherwise. Exactly one path then has a finite weight, and it matches the result of
BPE merging (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from tarmac.llm.batches import to_code_points, lengths_to_offsets

_NUM_CODE_POINTS = 0x110000

# SentencePiece scores an out-of-vocabulary character as the minimum score minus this penalty.
_UNKNOWN_PENALTY = 10


class BestPaths(NamedTuple):
    """The best path ending at each character of the concatenated texts.

    No piece spans the start of a *run*, so `score` restarts there. `last` is the last piece's id.
    """

    score: np.ndarray
    last: np.ndarray
    starts_run: np.ndarray
    offsets: np.ndarray


class Lattice:
    """A model's pieces indexed by text. Out-of-vocabulary characters map to `unknown_id`."""

    def __init__(
        self, ids: dict[str, int], scores: np.ndarray, unknown_id: int, is_bpe: bool
    ):
        self._merges = _BpeMerges(ids, scores) if is_bpe else None
        self.ids = self._merges.reachable if is_bpe else ids
        self.unknown_id = unknown_id
        self.longest = max(map(len, self.ids))
        self.lengths = np.ones(len(scores), np.int64)
        self.lengths[list(self.ids.values())] = [len(piece) for piece in self.ids]
        self.weights = np.zeros(len(scores)) if is_bpe else scores.astype(float)
        if not is_bpe:
            self.weights[unknown_id] = (
                scores[list(ids.values())].min() - _UNKNOWN_PENALTY
            )

        # Build a trie in which a node's id is the index of its incoming edge; the root is -1.
        edges: dict[int, int] = {}
        terminals = {}
        for piece, piece_id in self.ids.items():
            node = -1
            for character in piece:
                node = edges.setdefault(
                    node * _NUM_CODE_POINTS + ord(character), len(edges)
                )
            terminals[node] = piece_id
        self._edges = pd.Index(list(edges))
        self._piece_at = np.array(
            [terminals.get(node, -1) for node in range(len(edges) + 1)]
        )

    def segment(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids on the best paths and the position of each one's last character."""
        paths = self.forward(texts)
        is_piece_end = np.zeros(len(paths.last), bool)
        ends = np.flatnonzero(paths.starts_run[1:])
        while len(ends):
            is_piece_end[ends] = True
            starts = ends + 1 - self.lengths[paths.last[ends]]
            ends = starts[~paths.starts_run[starts]] - 1
        return paths.last[is_piece_end], np.flatnonzero(is_piece_end)

    def forward(
        self,
        texts: list[str],
        first_len: np.ndarray | None = None,
        stop: np.ndarray | None = None,
    ) -> BestPaths:
        """Run the Viterbi forward pass over all runs of all texts at once.

        Optionally, each text's paths must start with a piece of `first_len` characters (0 for any
        length), and no piece may start at or after position `stop`.
        """
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        offsets = lengths_to_offsets(sizes)
        text_ids = np.repeat(np.arange(len(texts)), sizes)
        start, piece = self._matches(
            to_code_points("".join(texts)), offsets[1:][text_ids]
        )
        length = self.lengths[piece]
        positions = np.arange(offsets[-1] + 1)
        max_end = positions.copy()
        np.maximum.at(max_end, start + 1, start + length)
        starts_run = np.maximum.accumulate(max_end) == positions
        if first_len is not None:
            text_id = text_ids[start]
            pos = start - offsets[text_ids[start]]
            is_valid_first = (first_len[text_id] == 0) | (first_len[text_id] == length)
            is_valid = (pos < stop[text_id]) & ((pos > 0) | is_valid_first)
            start = start[is_valid]
            piece = piece[is_valid]
            length = length[is_valid]

        depth = (positions - np.maximum.accumulate(positions * starts_run))[start]
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        start, piece, end = start[order], piece[order], (start + length - 1)[order]

        score = np.full(offsets[-1], -np.inf)
        last = np.full(offsets[-1], self.unknown_id)
        for low, high in pairwise(lengths_to_offsets(np.bincount(depth)).tolist()):
            prev_ends = start[low:high] - 1
            pieces = piece[low:high]
            ends = end[low:high]
            new_score = self.weights[pieces] + (score[prev_ends] if low else 0)
            better = np.flatnonzero(new_score > score[ends])
            if self._merges and low:
                better = better[
                    self._merges.stay_apart(last[prev_ends[better]], pieces[better])
                ]
            score[ends[better]], last[ends[better]] = new_score[better], pieces[better]
        return BestPaths(score, last, starts_run, offsets)

    def _matches(
        self, chars: np.ndarray, text_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of every piece match, traversing the trie from each position."""
        start = np.arange(len(chars))
        node = self._edges.get_indexer(chars.astype(np.int64) - _NUM_CODE_POINTS)
        char_pieces = self._piece_at[node]
        starts = [start]
        pieces = [np.where(char_pieces < 0, self.unknown_id, char_pieces)]
        for length in range(1, self.longest):
            active = np.flatnonzero((node >= 0) & (start + length < text_ends[start]))
            start = start[active]
            node = self._edges.get_indexer(
                node[active] * _NUM_CODE_POINTS + chars[start + length]
            )
            matched = np.flatnonzero(self._piece_at[node] >= 0)
            starts.append(start[matched])
            pieces.append(self._piece_at[node[matched]])
        return np.concatenate(starts), np.concatenate(pieces)


class _BpeMerges:
    """Each piece's BPE merge sequence, used to check whether adjacent pieces remain unmerged."""

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        self._size = len(scores)
        self._steps = max(map(len, ids))
        merge_scores = {
            ids[piece[:split]] * self._size + ids[piece[split:]]: scores[piece_id]
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._joins = pd.Index(list(merge_scores), dtype=np.int64)
        self._join_score = np.array([*merge_scores.values(), -np.inf], np.float32)

        # For each piece and merge step, store the outermost symbols and the next merge's score.
        self._leftmost = np.repeat(np.arange(self._size, dtype=np.int32), self._steps)
        self._rightmost = self._leftmost.copy()
        self._next_score = np.full(self._size * self._steps, -np.inf, np.float32)
        score_by_piece = {
            piece: float(scores[piece_id]) for piece, piece_id in ids.items()
        }
        self.reachable = {}
        for piece, piece_id in ids.items():
            symbols, step = list(piece), piece_id * self._steps
            while len(symbols) > 1:
                pair_scores = [
                    score_by_piece.get(a + b, -np.inf) for a, b in pairwise(symbols)
                ]
                if (best_score := max(pair_scores)) == -np.inf:
                    break
                self._leftmost[step], self._rightmost[step] = (
                    ids[symbols[0]],
                    ids[symbols[-1]],
                )
                self._next_score[step] = best_score
                pos = pair_scores.index(best_score)
                step = step + 1
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            else:
                self.reachable[piece] = piece_id

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Flag pairs with no cross-boundary merge by replaying merges, best and leftmost first."""
        pair_indices, pairs = pd.factorize(left * self._size + right)
        a, b = (pieces * self._steps for pieces in np.divmod(pairs, self._size))
        is_unmerged = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        while len(pending):
            boundary_key = self._rightmost[a] * np.int64(self._size) + self._leftmost[b]
            boundary_score = self._join_score[self._joins.get_indexer(boundary_key)]
            left_score = self._next_score[a]
            right_score = self._next_score[b]
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_unmerged[pending[is_merged]] = False
            active = np.flatnonzero(
                ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            )
            left_first = (left_score >= right_score)[active]
            a = a[active] + left_first
            b = b[active] + ~left_first
            pending = pending[active]
        return is_unmerged[pair_indices]
