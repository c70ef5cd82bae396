"""A small causal self-attention language model in NumPy, with manual backpropagation.

The model has one masked attention block and a feed-forward layer, both with residual connections (Vaswani et al.,
2017). An ALiBi-style distance decay replaces position embeddings (Press, Smith and Lewis, 2022). The softmax is
factorized, making it cheap but still exact over the full vocabulary: tokens are assigned to a square grid, and a
token's logit is its unigram log probability plus a row term and a column term (after Li, Qin, Yang and Liu, 2016).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Attention scores are clipped to this magnitude to prevent overflow in exp.
_SCORE_LIMIT = 20.0
# Output logits are clipped to this floor, relative to the maximum, to avoid slow subnormal arithmetic.
_LOGIT_FLOOR = -30.0
_DECAY_PER_TOKEN = 0.25
# Above this many multiplications OpenBLAS repacks the operands, which costs about as much as a skinny matmul itself.
_SMALL_MATMUL_LIMIT = 1_000_000
_ROWS_PER_PRODUCT, _TERMS_PER_SUM = 1024, 448
# Number of positions whose activations are held in memory at once during scoring.
_POSITIONS_PER_BLOCK = 4128
_HEAP_BYTES = 24 << 20


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. Tokens outside the `embedded` most frequent share the last quarter of the embedding table."""

    window: int = 16
    width: int = 16
    hidden: int = 32
    grid: int = 16
    embedded: int = 2048

    def __post_init__(self) -> None:
        if self.width % 2 or self.grid % 2:
            raise ValueError("the width and the grid must be even")

    def shapes(self) -> dict[str, tuple[int, int]]:
        return {
            "embedding": (self.embedded, self.width),
            "query_key": (self.width, self.width),
            "value": (self.width, self.width),
            "expand": (self.width, self.hidden),
            "contract": (self.hidden, self.width),
            "output": (2 * self.grid, self.width),
        }

    def initial_weights(self, seed: int = 0) -> np.ndarray:
        """Return the initial weights as a flat vector. The output layer starts at zero, giving a unigram model."""
        rng = np.random.default_rng(seed)
        scales = {"embedding": 0.3, "output": 0.0}
        parts = [
            rng.normal(0, scales.get(name, 0.1), shape).ravel()
            for name, shape in self.shapes().items()
        ]
        return np.concatenate(parts).astype(np.float32)

    def unpack(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat weight or gradient vector into named matrix views."""
        end_offsets = np.cumsum(
            [rows * columns for rows, columns in self.shapes().values()]
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(
                self.shapes().items(), np.split(vector, end_offsets)
            )
        }


class Vocabulary(NamedTuple):
    """Lookup tables derived from token counts: unigram log probability, embedding index, and grid row and column."""

    log_share: np.ndarray
    embedding: np.ndarray
    row: np.ndarray
    column: np.ndarray
    cell_shares: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, is_word_start: np.ndarray, architecture: Architecture
    ) -> Vocabulary:
        """Assign word-initial tokens to the upper rows and others to the lower. Frequent tokens get distinct cells."""
        unigram_probs = (counts + 0.1) / (counts + 0.1).sum()
        ids_by_frequency = np.argsort(-counts, kind="stable")
        rank = np.argsort(ids_by_frequency)
        n_shared = max(architecture.embedded // 4, 1)
        embedding = np.where(
            rank < architecture.embedded,
            rank,
            architecture.embedded - 1 - rank % n_shared,
        )
        row = np.empty_like(rank)
        column = np.empty_like(rank)
        half_grid = architecture.grid // 2
        for row_offset, mask in [(0, is_word_start), (half_grid, ~is_word_start)]:
            token_ids = ids_by_frequency[mask[ids_by_frequency]]
            cycle, column[token_ids] = np.divmod(
                np.arange(len(token_ids)), architecture.grid
            )
            row[token_ids] = row_offset + (column[token_ids] + cycle) % half_grid
        cell_probs = np.bincount(
            row * architecture.grid + column, unigram_probs, architecture.grid**2
        ).reshape(architecture.grid, architecture.grid)
        return cls(np.log(unigram_probs), embedding, row, column, cell_probs)


class AttentionModel:
    """Attention model initialized from `weights`. Inputs and targets are token id arrays with one row per window."""

    def __init__(
        self, architecture: Architecture, vocabulary: Vocabulary, weights: np.ndarray
    ) -> None:
        self.sizes = architecture
        self.vocabulary = vocabulary
        self.weights = weights.copy()
        self._gradient = np.empty_like(weights)
        self._matrices, self._gradients = architecture.unpack(
            self.weights
        ), architecture.unpack(self._gradient)
        self._pair_places = np.arange(
            architecture.embedded * architecture.width // 2
        ).reshape(architecture.embedded, -1)
        self._cells = vocabulary.cell_shares.astype(weights.dtype)
        distance = np.subtract.outer(
            np.arange(architecture.window), np.arange(architecture.window)
        )
        self._causal_mask = np.tril(
            np.exp(-_DECAY_PER_TOKEN * np.abs(distance))
        ).astype(weights.dtype)
        self._row_sums = np.ones(
            (architecture.window, architecture.window), weights.dtype
        )
        self._block_masks: dict[int, np.ndarray] = {}
        _raise_malloc_trim_threshold()

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each target's natural log probability. `targets` may cover only the last positions of each window."""
        log_probs = self.vocabulary.log_share.take(targets)
        block_size = _windows_per_block(targets.shape[1])
        for start in range(0, len(targets), block_size):
            block = slice(start, start + block_size)
            log_probs[block] += self._log_gains(inputs[block], targets[block])
        return log_probs

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the weight gradient of the negative log-likelihood, summed over the targets in `loss_mask`."""
        matrices, grads = self._matrices, self._gradients
        (
            embedding_ids,
            embeddings,
            keys,
            queries,
            clipped_indices,
            attention,
            context,
            attn_out,
            hidden,
            state,
        ) = self._encode(inputs)
        d_logits, row_totals, normalizer = self._softmax(self._logits(state))

        rows, columns = _split_logits(d_logits)
        loss_weight = loss_mask.ravel().astype(d_logits.dtype)
        scale = loss_weight / normalizer
        columns *= _blocked_matmul(rows.T, self._cells, order="F").T
        columns *= scale
        np.multiply(row_totals, scale, out=rows)
        for target_indices in self._places(targets):
            np.subtract.at(d_logits.ravel(), target_indices, loss_weight)

        # Reuse activation buffers for gradients once they are no longer needed, since they are still in the CPU cache.
        grads["output"][:] = _blocked_transpose_matmul(d_logits.T, state)
        d_state = _blocked_matmul(d_logits.T, matrices["output"], out=state)
        grads["contract"][:] = _blocked_transpose_matmul(hidden, d_state)
        relu_mask = hidden > 0
        d_hidden = _blocked_matmul(d_state, matrices["contract"].T, out=hidden)
        d_hidden *= relu_mask
        grads["expand"][:] = _blocked_transpose_matmul(attn_out, d_hidden)
        buffer = attn_out.reshape(embeddings.shape)
        d_state += _blocked_matmul(
            d_hidden, matrices["expand"].T, out=_flatten_windows(buffer)
        )
        grads["value"][:] = _blocked_transpose_matmul(context, d_state)
        d_context = _blocked_matmul(d_state, matrices["value"].T, out=context).reshape(
            embeddings.shape
        )

        d_scores = d_context @ keys
        d_scores -= self._summed(d_scores * attention)
        d_scores *= attention
        d_scores.put(clipped_indices, 0)
        d_queries = _flatten_windows(
            np.matmul(d_scores, embeddings, out=keys.reshape(embeddings.shape))
        )
        grads["query_key"][:] = _blocked_transpose_matmul(
            _flatten_windows(embeddings), d_queries
        )
        d_state += _blocked_matmul(
            d_queries, matrices["query_key"].T, out=_flatten_windows(buffer)
        )
        d_state += _flatten_windows(
            np.matmul(attention.swapaxes(1, 2), d_context, out=buffer)
        )
        d_state += _flatten_windows(
            np.matmul(d_scores.swapaxes(1, 2), queries, out=buffer)
        )
        # Scatter-add cost is per element, so view each pair of features as one complex number.
        pair_dtype = np.result_type(d_state, np.complex64)
        pair_indices = self._pair_places.take(embedding_ids, axis=0).ravel()
        grads["embedding"].fill(0)
        np.add.at(
            grads["embedding"].view(pair_dtype).ravel(),
            pair_indices,
            d_state.view(pair_dtype).ravel(),
        )
        return self._gradient.copy()

    def _log_gains(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log ratio of each target's model probability to its unigram probability."""
        logits = self._logits(self._last_states(inputs, targets.shape[1]))
        row_indices, column_indices = self._places(targets)
        target_logits = logits.take(row_indices) + logits.take(column_indices)
        return (target_logits - np.log(self._softmax(logits)[-1])).reshape(
            targets.shape
        )

    def _last_states(self, inputs: np.ndarray, n_positions: int) -> np.ndarray:
        """Compute the same states as `_encode` for the last `n_positions` of each window, for inference only.

        Uses a column-major layout, which makes sums over keys and transposed matmuls cheap.
        """
        matrices, n_windows = self._matrices, len(inputs)
        embeddings = matrices["embedding"].take(
            self.vocabulary.embedding.take(inputs), axis=0
        )
        state = (
            embeddings[:, -n_positions:]
            .transpose(2, 0, 1)
            .copy()
            .reshape(self.sizes.width, -1)
            .T
        )
        buffer = _blocked_matmul(state, matrices["query_key"], order="F")
        attention = np.empty((len(state), self.sizes.window), state.dtype, "F")
        np.matmul(
            embeddings,
            _transpose_windows(buffer, n_windows),
            out=_transpose_windows(attention, n_windows),
        )
        np.exp(
            attention.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=attention), out=attention
        )
        if n_positions not in self._block_masks:
            self._block_masks[n_positions] = np.tile(
                self._causal_mask[-n_positions:].T.copy(),
                _windows_per_block(n_positions),
            ).T
        attention *= self._block_masks[n_positions][: len(state)]
        attention /= attention.sum(axis=1, keepdims=True)
        np.matmul(
            embeddings.swapaxes(1, 2),
            _transpose_windows(attention, n_windows),
            out=_transpose_windows(buffer, n_windows),
        )
        del embeddings, attention
        state += _blocked_matmul(buffer, matrices["value"], order="F")
        state += _blocked_matmul(
            _relu_inplace(_blocked_matmul(state, matrices["expand"], order="F")),
            matrices["contract"],
            out=buffer,
        )
        return state

    def _encode(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass and return the intermediate activations and final state for every position.

        With a single head, the query and key projections fuse into one matrix, and the value projection can be
        applied after the attention-weighted sum.
        """
        matrices = self._matrices
        embedding_ids = self.vocabulary.embedding.take(inputs)
        embeddings = matrices["embedding"].take(embedding_ids, axis=0)
        # Batched small matmuls are much faster on a transposed copy than on a transposed view.
        flat_embeddings = _flatten_windows(embeddings)
        keys = embeddings.swapaxes(1, 2).copy()
        queries = _blocked_matmul(flat_embeddings, matrices["query_key"]).reshape(
            embeddings.shape
        )
        scores = queries @ keys
        clipped_indices = np.flatnonzero(
            (scores >= _SCORE_LIMIT) | (scores <= -_SCORE_LIMIT)
        )
        scores.put(
            clipped_indices, np.copysign(_SCORE_LIMIT, scores.take(clipped_indices))
        )
        attention = np.exp(scores, out=scores)
        attention *= self._causal_mask
        attention /= self._summed(attention)
        context = _flatten_windows(attention @ embeddings)
        attn_out = _blocked_matmul(context, matrices["value"])
        attn_out += flat_embeddings
        hidden = _relu_inplace(_blocked_matmul(attn_out, matrices["expand"]))
        state = _blocked_matmul(hidden, matrices["contract"])
        state += attn_out
        return (
            embedding_ids,
            embeddings,
            keys,
            queries,
            clipped_indices,
            attention,
            context,
            attn_out,
            hidden,
            state,
        )

    def _logits(self, state: np.ndarray) -> np.ndarray:
        """Return row logits stacked above column logits, one column per state, with each half's maximum subtracted."""
        logits = _blocked_matmul(state, self._matrices["output"].T, order="F").T
        for half in _split_logits(logits):
            half -= half.max(axis=0)
        return logits

    def _softmax(self, logits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Exponentiate `logits` in place and return them with each grid row's total weight and the normalizer."""
        if logits.min() < _LOGIT_FLOOR:
            logits.clip(_LOGIT_FLOOR, 0, out=logits)
        exp_logits = np.exp(logits, out=logits)
        rows, columns = _split_logits(exp_logits)
        row_totals = _blocked_matmul(columns.T, self._cells.T, order="F").T
        row_totals *= rows
        return exp_logits, row_totals, row_totals.sum(axis=0)

    def _places(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each target's row logit and column logit in the flattened logits."""
        targets, position = targets.ravel(), np.arange(targets.size)
        row = self.vocabulary.row.take(targets)
        column = self.vocabulary.column.take(targets) + self.sizes.grid
        return row * len(targets) + position, column * len(targets) + position

    def _summed(self, scores: np.ndarray) -> np.ndarray:
        """Sum over the key axis and repeat the result for every key. A matmul is much faster than `sum` here."""
        return _blocked_matmul(_flatten_windows(scores), self._row_sums).reshape(
            scores.shape
        )


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates `weights` in place."""

    def __init__(self, weights: np.ndarray, rate: float) -> None:
        self._weights = weights
        self._rate = rate
        self._steps = 0
        self._mean, self._square, *self._spare = np.zeros(
            (4, *weights.shape), weights.dtype
        )

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        buffer1, buffer2 = self._spare
        # Add an epsilon so the moments of unused embeddings do not decay into slow subnormal numbers.
        np.square(np.add(gradient, 1e-12, out=buffer1), out=buffer2)
        for moment, delta, one_minus_beta in [
            (self._mean, buffer1, 0.1),
            (self._square, buffer2, 0.01),
        ]:
            delta -= moment
            delta *= one_minus_beta
            moment += delta
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        update = np.multiply(self._mean, step_size, out=buffer1)
        denominator = np.sqrt(self._square, out=buffer2)
        denominator += 1e-4
        update /= denominator
        self._weights -= update


def _blocked_matmul(
    left: np.ndarray, right: np.ndarray, out: np.ndarray | None = None, order: str = "C"
) -> np.ndarray:
    """Compute `left @ right` in row blocks, writing to `out` or to a new array with memory layout `order`."""
    if out is None:
        out = np.empty((len(left), right.shape[1]), left.dtype, order)
    right = np.ascontiguousarray(right)
    tail_start = len(left) - len(left) % _ROWS_PER_PRODUCT
    if tail_start:
        batch_shape = tail_start // _ROWS_PER_PRODUCT, _ROWS_PER_PRODUCT, -1
        np.matmul(
            left[:tail_start].reshape(batch_shape),
            right,
            out=out[:tail_start].reshape(batch_shape),
        )
    if tail_start < len(left):
        np.matmul(left[tail_start:], right, out=out[tail_start:])
    return out


def _blocked_transpose_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left.T @ right` in blocks. The last two are about equal in size, as in OpenBLAS, so rounding matches."""
    n_full_blocks = (len(left) - 1) // _TERMS_PER_SUM - 1
    if n_full_blocks < 1 or left.size * right.shape[1] <= _SMALL_MATMUL_LIMIT:
        return left.T @ right
    tail_start = n_full_blocks * _TERMS_PER_SUM
    tail_mid = tail_start + (len(left) - tail_start + 31) // 32 * 16
    batch_shape = n_full_blocks, _TERMS_PER_SUM, -1
    total = (
        left[:tail_start].reshape(batch_shape).swapaxes(1, 2)
        @ right[:tail_start].reshape(batch_shape)
    ).sum(axis=0)
    return (
        total
        + left[tail_start:tail_mid].T @ right[tail_start:tail_mid]
        + left[tail_mid:].T @ right[tail_mid:]
    )


def _raise_malloc_trim_threshold() -> None:
    """Allocate and free a large block to avoid per-step page faults: glibc retains up to twice the largest freed block."""
    np.empty(_HEAP_BYTES, np.uint8)


def _relu_inplace(values: np.ndarray) -> np.ndarray:
    """Apply ReLU in place to a contiguous array. Comparing against a row of zeros is faster than against a scalar."""
    wide_view = values.ravel("K").reshape(-1, len(values))
    np.maximum(wide_view, np.zeros(len(values), values.dtype), out=wide_view)
    return values


def _windows_per_block(n_positions: int) -> int:
    return max(_POSITIONS_PER_BLOCK // n_positions, 1)


def _transpose_windows(rows: np.ndarray, n_windows: int) -> np.ndarray:
    """Return a view of `rows` with shape (windows, features, positions)."""
    return rows.reshape(n_windows, -1, rows.shape[1]).swapaxes(1, 2)


def _split_logits(logits: np.ndarray) -> np.ndarray:
    return logits.reshape(2, -1, logits.shape[1])


def _flatten_windows(windows: np.ndarray) -> np.ndarray:
    return windows.reshape(-1, windows.shape[-1])
