"""Track the top-k dot products per query while a task scores a block of items."""

import numpy as np
import pyarrow as pa

from playrank.functions.vectors import top_k_per_row, to_list_array

# Lower than any real score but higher than negative infinity, which marks excluded items.
MIN_SCORE = -np.finfo(np.float64).max
# Prune the candidate buffer once it exceeds this multiple of the final result size.
BUFFER_FACTOR = 4


class TopKScores:
    """Accumulate the top ``k`` (column, score) pairs per query, breaking ties by lowest column index.

    ``floor`` holds each query's minimum qualifying score, which increases as better candidates are added.
    """

    def __init__(self, floor: np.ndarray, k: int) -> None:
        self.floor = floor.copy()
        self.k = k
        self._column_at_floor = np.full(len(floor), np.iinfo(np.int64).max)
        self._found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._backlog = 0

    def offer(self, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray) -> None:
        """Add candidates from a ``scores`` matrix with query indices ``rows`` and item indices ``columns``."""
        is_floor_unset = self.floor[rows] == MIN_SCORE
        if len(columns) > self.k and is_floor_unset.any():
            self.floor[rows[is_floor_unset]] = np.maximum(
                np.partition(scores[is_floor_unset], -self.k)[:, -self.k], MIN_SCORE
            )
        row_idx, col_idx = np.divmod(
            np.flatnonzero(scores >= self.floor[rows, None]), len(columns)
        )
        rows = rows[row_idx]
        columns = columns[col_idx]
        scores = scores[row_idx, col_idx]
        is_candidate = (scores > self.floor[rows]) | (
            columns < self._column_at_floor[rows]
        )
        self._found.append(
            (rows[is_candidate], columns[is_candidate], scores[is_candidate])
        )
        self._backlog += np.count_nonzero(is_candidate)
        if self._backlog > BUFFER_FACTOR * self.k * len(self.floor):
            self.settle()

    def settle(self) -> np.ndarray:
        """Prune to the top ``k`` candidates, update the score thresholds, and return the candidate count per query."""
        rows, columns, scores = (np.concatenate(chunks) for chunks in zip(*self._found))
        top_idx = top_k_per_row(rows, columns, scores, self.k)
        self._found, self._backlog = [
            (rows[top_idx], columns[top_idx], scores[top_idx])
        ], len(top_idx)
        lengths = np.bincount(rows[top_idx], minlength=len(self.floor))
        is_full = lengths == self.k
        kth_idx = top_idx[np.cumsum(lengths)[is_full] - 1]
        self.floor[is_full], self._column_at_floor[is_full] = (
            scores[kth_idx],
            columns[kth_idx],
        )
        return lengths

    def as_lists(self, item_ids: pa.Array) -> dict[str, pa.ListArray]:
        """Return the ``recommendations`` and ``scores`` list columns, sorted by descending score."""
        lengths = self.settle()
        _, columns, scores = self._found[0]
        return {
            "recommendations": to_list_array(item_ids.take(columns), lengths),
            "scores": to_list_array(scores, lengths),
        }
