"""A small NumPy network that predicts a word from its left and right context.

Context embeddings are projected into a hidden layer with one matrix per position; the target word
is masked. The output is a hierarchical softmax: the word id is predicted digit by digit, each digit
conditioned on the previous ones, giving an exact softmax over the vocabulary at the cost of three
small ones. The biases come from corpus unigram probabilities, so the weights only learn the effect
of context.
"""

from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np

DIGITS = 3
MIN_BRANCHES = 32
BOUNDARY_ID = 0
# Additive smoothing, so that ids unseen in the corpus get a nonzero probability.
UNSEEN_PSEUDOCOUNT = 0.5
CONTEXT_RADIUS = 2
CONTEXT_OFFSETS = [
    offset for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1) if offset
]
EMBEDDING, HIDDEN = 16, 32
BATCH_SIZE = 1024
# Few enough rows for BLAS libraries to multiply without packing them first.
TILE_SIZE = 256
LOG2_E = np.float32(np.log2(np.e))
MAX_LOGIT_BITS = 30 * LOG2_E
# Up to this many table rows, a matrix product is cheaper than a scatter update.
SMALL_TABLE_ROWS = 64
# Learning rates: per example for embedding rows, and per batch for the shared matrices.
ROW_RATE, MATRIX_RATE = 0.3, 0.3


def init_weights(seed: int, branches: int = MIN_BRANCHES) -> np.ndarray:
    """Return random weights with a zeroed output layer, equivalent to the unigram model."""
    n_weights = sum(np.prod(shape) for shape in _layer_shapes(branches))
    weights = np.random.default_rng(seed).normal(0, 0.25, n_weights).astype(np.float32)
    _unpack_weights(weights, branches)[-1][:] = 0
    return weights


def pad_with_boundary_ids(
    ids: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each document with ``CONTEXT_RADIUS`` boundary ids on both sides.

    Return the padded stream and the positions of the original ids in it.
    """
    positions = np.arange(len(ids)) + CONTEXT_RADIUS * (doc_indices + 1)
    stream = np.full(
        positions.max(initial=CONTEXT_RADIUS - 1) + 1 + CONTEXT_RADIUS, BOUNDARY_ID
    )
    stream[positions] = ids
    return stream, positions


def _level_offsets(branches: int) -> list[int]:
    """Return the first node index of each level of the softmax tree, numbered breadth-first."""
    return [(branches**level - 1) // (branches - 1) for level in range(DIGITS + 1)]


def _layer_shapes(branches: int) -> list[tuple[int, ...]]:
    return [
        (branches**DIGITS, EMBEDDING),
        (len(CONTEXT_OFFSETS), EMBEDDING, HIDDEN),
        (_level_offsets(branches)[-1], HIDDEN),
        (DIGITS, HIDDEN, branches),
    ]


def _unpack_weights(weights: np.ndarray, branches: int) -> list[np.ndarray]:
    shapes = _layer_shapes(branches)
    ends = np.cumsum([np.prod(shape) for shape in shapes])
    return [
        part.reshape(shape) for part, shape in zip(np.split(weights, ends[:-1]), shapes)
    ]


def get_branching_factor(vocab_size: int) -> int:
    """Return the smallest branching factor, at least ``MIN_BRANCHES``, that fits the vocabulary."""
    return next(
        branches for branches in count(MIN_BRANCHES) if branches**DIGITS >= vocab_size
    )


class WindowNetwork:
    """Masked word model that updates the flat ``weights`` vector in place.

    ``counts`` holds the frequency of each id.
    """

    def __init__(self, weights: np.ndarray, counts: np.ndarray):
        self._branches = branches = get_branching_factor(len(counts))
        # Precompute each id's path through the tree: its node and branch digit at every level.
        ids = np.arange(len(counts), dtype=np.int32)
        steps = [
            np.divmod(ids // branches**exponent, branches)
            for exponent in reversed(range(DIGITS))
        ]
        self._paths = [
            (offset + prefix, digit)
            for offset, (prefix, digit) in zip(_level_offsets(branches), steps)
        ]
        self._row_starts = np.arange(BATCH_SIZE) * branches
        self._ones = np.ones(branches, np.float32)
        self._words, self._positions, self._nodes, self._outputs = _unpack_weights(
            weights, branches
        )
        unigram_probs = (counts + UNSEEN_PSEUDOCOUNT) / (
            counts + UNSEEN_PSEUDOCOUNT
        ).sum()
        branch_probs = np.concatenate(
            [
                unigram_probs.reshape(branches**level, branches, -1).sum(axis=2)
                for level in range(DIGITS)
            ]
        )
        node_probs = branch_probs.sum(axis=1, keepdims=True)
        self._unigram = (branch_probs / node_probs).astype(np.float32)

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """Return log P(id | left and right context) at each position of a padded stream."""
        log_probs = np.zeros(len(stream))
        for start, window in _iter_batches(stream):
            targets = window[CONTEXT_RADIUS:-CONTEXT_RADIUS]
            context = self._context(self._neighbours(window))
            batch_log_probs = log_probs[
                start + CONTEXT_RADIUS : start + CONTEXT_RADIUS + len(targets)
            ]
            for level in range(DIGITS):
                _, target_indices, _, scores, score_sums = self._predict(
                    context, targets, level
                )
                batch_log_probs += np.log(scores.take(target_indices)) - np.log(
                    score_sums
                )
        return log_probs

    def learn(self, stream: np.ndarray) -> None:
        """Run one pass of stochastic gradient descent over a padded stream."""
        for _, window in _iter_batches(stream):
            targets = window[CONTEXT_RADIUS:-CONTEXT_RADIUS]
            neighbours = self._neighbours(window)
            context = self._context(neighbours)
            is_word = targets != BOUNDARY_ID
            context_grad = np.zeros_like(context)
            for level in range(DIGITS):
                nodes, target_indices, hidden, logit_grad, score_sums = self._predict(
                    context, targets, level
                )
                logit_grad *= _broadcast_row_values(is_word / score_sums, logit_grad)
                logit_grad.ravel()[target_indices] -= is_word
                hidden_grad = _tiled_matmul(logit_grad, self._outputs[level].T.copy())
                self._outputs[level] -= (
                    MATRIX_RATE
                    / BATCH_SIZE
                    * _tiled_transpose_matmul(hidden, logit_grad)
                )
                hidden_grad *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
                context_grad += hidden_grad
                _apply_sparse_gradients(self._nodes, nodes, hidden_grad)

            word_grad = np.zeros((len(window), EMBEDDING), np.float32)
            for offset, embeddings, matrix in zip(
                CONTEXT_OFFSETS, neighbours, self._positions
            ):
                word_grad[CONTEXT_RADIUS + offset :][: len(targets)] += (
                    context_grad @ matrix.T.copy()
                )
                matrix -= MATRIX_RATE / BATCH_SIZE * (embeddings.T @ context_grad)
            _apply_sparse_gradients(self._words, window, word_grad)

    def _neighbours(self, window: np.ndarray) -> list[np.ndarray]:
        embeddings = self._words.take(window, axis=0)
        n_targets = len(window) - 2 * CONTEXT_RADIUS
        return [
            embeddings[CONTEXT_RADIUS + offset :][:n_targets]
            for offset in CONTEXT_OFFSETS
        ]

    def _context(self, neighbours: list[np.ndarray]) -> np.ndarray:
        context = neighbours[0] @ self._positions[0]
        for embeddings, matrix in zip(neighbours[1:], self._positions[1:]):
            context += embeddings @ matrix
        return context

    def _predict(self, context: np.ndarray, targets: np.ndarray, level: int) -> tuple:
        """Run the forward pass for one level of the tree.

        Return the node indices, the targets' flat indices into the scores, the hidden activations,
        the unnormalised scores and their row sums.
        """
        nodes, digit = (
            lookup.take(targets).astype(np.intp) for lookup in self._paths[level]
        )
        hidden = self._nodes.take(nodes, axis=0)
        np.tanh(np.add(hidden, context, out=hidden), out=hidden)
        base2_weights = self._outputs[level] * LOG2_E
        scores = _tiled_matmul(hidden, base2_weights)
        # Activations lie in [-1, 1], so the weights bound the logits. Clip only if needed.
        if np.abs(base2_weights).sum(axis=0).max() > MAX_LOGIT_BITS:
            scores.clip(-MAX_LOGIT_BITS, MAX_LOGIT_BITS, out=scores)
        np.exp2(scores, out=scores)
        scores *= self._unigram.take(nodes, axis=0)
        return (
            nodes,
            self._row_starts[: len(targets)] + digit,
            hidden,
            scores,
            scores @ self._ones,
        )


def _iter_batches(stream: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    for start in range(0, len(stream) - 2 * CONTEXT_RADIUS, BATCH_SIZE):
        yield start, stream[start : start + BATCH_SIZE + 2 * CONTEXT_RADIUS]


def _split_into_tiles(matrix: np.ndarray) -> np.ndarray:
    return matrix.reshape(
        -1, len(matrix) if len(matrix) % TILE_SIZE else TILE_SIZE, matrix.shape[1]
    )


def _tiled_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` tile by tile."""
    return (_split_into_tiles(left) @ right).reshape(len(left), -1)


def _tiled_transpose_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left.T @ right`` tile by tile."""
    return (_split_into_tiles(left).transpose(0, 2, 1) @ _split_into_tiles(right)).sum(
        axis=0
    )


def _broadcast_row_values(values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Repeat one value per row to the shape of ``matrix``; NumPy broadcasts short rows slowly."""
    return values.repeat(matrix.shape[1]).reshape(matrix.shape)


@cache
def _column_indices(width: int) -> np.ndarray:
    return np.tile(np.arange(width), (BATCH_SIZE + 2 * CONTEXT_RADIUS, 1))


def _count_row_occurrences(row_indices: np.ndarray, n_rows: int) -> np.ndarray:
    """Count each row index's occurrences, binning by batch position to avoid a table-sized count."""
    position_by_row = np.empty(n_rows, np.int32)
    position_by_row[row_indices] = np.arange(len(row_indices))
    positions = position_by_row.take(row_indices)
    return np.bincount(positions).take(positions)


def _apply_sparse_gradients(
    table: np.ndarray, row_indices: np.ndarray, grads: np.ndarray
) -> None:
    """Apply an SGD step to the given rows, with a lower learning rate for rows a batch uses often.

    May overwrite ``grads``.
    """
    rates = ROW_RATE / (
        1 + _count_row_occurrences(row_indices, len(table)).astype(np.float32) / 8
    )
    start = row_indices.min()
    end = row_indices.max() + 1
    if end - start == 1:
        table[start] -= rates @ grads
    elif end - start <= SMALL_TABLE_ROWS:
        rate_matrix = np.zeros((len(row_indices), end - start), np.float32)
        rate_matrix[np.arange(len(row_indices)), row_indices - start] = rates
        table[start:end] -= _tiled_transpose_matmul(rate_matrix, grads)
    else:
        grads *= _broadcast_row_values(rates, grads)
        # View float32 pairs as complex64 to halve the number of scatter updates.
        table_pairs = table.view(np.complex64)
        updates = grads.view(np.complex64)
        flat_indices = _broadcast_row_values(row_indices * updates.shape[1], updates)
        flat_indices += _column_indices(updates.shape[1])[: len(row_indices)]
        np.subtract.at(table_pairs.ravel(), flat_indices.ravel(), updates.ravel())
