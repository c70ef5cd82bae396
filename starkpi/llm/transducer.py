"""Vectorized execution of a deterministic counting transducer over chunks of text.

Transitions are compiled lazily and cached in a hash table, and all chunks advance through it in lockstep.
Each chunk yields a map from entry state to exit state and count, and a prefix scan composes the maps
(Mytkowicz, Musuvathi and Schulte, ASPLOS 2014). A very long text or word therefore takes no more
sequential steps than a short one.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

import numpy as np

CHUNK_SIZE = 128

# Number of preceding symbols used to predict a chunk's entry state. A misprediction only affects performance.
_LOOK_BACK = 16
_SYMBOL_BITS = 21
_COUNT_BITS = 16
_EMPTY_SLOT = -1
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Transducer:
    """A state machine over code points, defined by `start_state` and `step(state, symbol) -> (state, count)`.

    To bound memory use, the transition cache is cleared once it exceeds `max_transitions` entries.
    """

    def __init__(
        self,
        start_state: Hashable,
        step: Callable[[Hashable, int], tuple[Hashable, int]],
        max_transitions: int = 1 << 20,
    ) -> None:
        self._start = start_state
        self._step = step
        self._max_transitions = max_transitions
        self._forget()

    def running_counts(self, chunks: np.ndarray) -> np.ndarray:
        """Return the cumulative count at the end of each row of `chunks`, treating the rows as one stream."""
        if self._compiled > self._max_transitions:
            self._forget()
        exit_states, counts = self._state_maps(np.ascontiguousarray(chunks.T))
        return prefix_scan(exit_states, counts)[1][:, 0]

    def _state_maps(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each chunk's state map, covering every possible exit state of the previous chunk.

        Entry states are indexed from 0 within each chunk, and exit states use the next chunk's indices.
        """
        num_chunks = columns.shape[1]
        predicted_states, _ = self._run(
            np.zeros(num_chunks, np.int64), columns[-_LOOK_BACK:]
        )
        entry_states = np.concatenate([[0], predicted_states])[:, None]
        chunk_ids, results = np.arange(num_chunks), []
        while len(chunk_ids):
            state, count = self._run(
                entry_states[chunk_ids, -1],
                columns if len(chunk_ids) == num_chunks else columns[:, chunk_ids],
            )
            matches = entry_states[chunk_ids + 1] == state[:, None]
            is_new = ~matches.any(axis=1)
            results.append(
                (
                    chunk_ids,
                    np.where(is_new, entry_states.shape[1], matches.argmax(axis=1)),
                    count,
                )
            )
            entry_states = np.pad(
                entry_states, ((0, 0), (0, 1)), constant_values=_EMPTY_SLOT
            )
            entry_states[chunk_ids[is_new] + 1, -1] = state[is_new]
            chunk_ids = chunk_ids[is_new & (chunk_ids + 1 < num_chunks)] + 1
        exit_states, counts = np.zeros((2, num_chunks, entry_states.shape[1]), np.int64)
        for entry_index, (chunk_ids, exit_indices, count) in enumerate(results):
            exit_states[chunk_ids, entry_index], counts[chunk_ids, entry_index] = (
                exit_indices,
                count,
            )
        return exit_states, counts

    def _run(
        self, state: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        total = np.zeros(len(state), np.int64)
        for symbols in columns:
            keys = state << _SYMBOL_BITS | symbols
            slots, missing = self._find(keys)
            if len(missing):
                self._compile(np.unique(keys[missing]))
                slots, _ = self._find(keys)
            transitions = self._moves.take(slots)
            state = transitions >> _COUNT_BITS
            total += transitions & ((1 << _COUNT_BITS) - 1)
        return state, total

    def _compile(self, keys: np.ndarray) -> None:
        transitions = np.empty_like(keys)
        for index, key in enumerate(keys.tolist()):
            source_id, symbol = divmod(key, 1 << _SYMBOL_BITS)
            target_state, count = self._step(self._states[source_id], symbol)
            target_id = self._numbers.setdefault(target_state, len(self._states))
            if target_id == len(self._states):
                self._states.append(target_state)
            transitions[index] = target_id << _COUNT_BITS | count
        self._compiled += len(keys)
        if 2 * self._compiled > len(self._keys):
            occupied = self._keys != _EMPTY_SLOT
            keys = np.concatenate([self._keys[occupied], keys])
            transitions = np.concatenate([self._moves[occupied], transitions])
            self._keys, self._moves = np.full(
                (2, 1 << (2 * self._compiled).bit_length()), _EMPTY_SLOT
            )
        while len(keys):
            slots, _ = self._find(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._moves[slots[inserted]] = transitions[inserted]
            keys = keys[~inserted]
            transitions = transitions[~inserted]

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's matching or first free slot by linear probing, and the indices of missing keys."""
        slot_mask = len(self._keys) - 1
        slots = (
            keys.view(np.uint64) * _GOLDEN_RATIO
            >> np.uint64(64 - slot_mask.bit_length())
        ).view(np.int64)
        probing = initial_misses = np.flatnonzero(self._keys.take(slots) != keys)
        while len(probing):
            stored_keys = self._keys[slots[probing]]
            probing = probing[
                (stored_keys != keys[probing]) & (stored_keys != _EMPTY_SLOT)
            ]
            slots[probing] = (slots[probing] + 1) & slot_mask
        return slots, initial_misses[self._keys[slots[initial_misses]] == _EMPTY_SLOT]

    def _forget(self) -> None:
        self._states, self._numbers, self._compiled = [self._start], {self._start: 0}, 0
        self._keys, self._moves = np.full((2, 2), _EMPTY_SLOT)


def prefix_scan(
    exit_states: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose each row's state map with all preceding maps in O(log n) steps (Hillis-Steele scan)."""
    exit_states = exit_states.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(exit_states):
        previous_exits = exit_states[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], previous_exits, axis=1
        )
        exit_states[stride:] = np.take_along_axis(
            exit_states[stride:], previous_exits, axis=1
        )
        stride *= 2
    return exit_states, counts
