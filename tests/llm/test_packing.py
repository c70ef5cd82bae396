from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from starkpi.llm.packing import SEQUENCE_COSTS, pack_best_fit, pack_sequences
from tests.llm.corpora import table
from tests.support import assert_same_rows

pytestmark = pytest.mark.side_by_side

LENGTHS_SCHEMA = "doc_id long, n_tokens long"


def pack_sizes(sizes, costs):
    return [
        (bin_.capacity, [sizes[item] for item in bin_.items])
        for bin_ in pack_best_fit(sizes, costs)
    ]


def test_selects_bin_with_least_remaining_capacity():
    assert pack_sizes([12, 9, 9, 2], {20: 1}) == [(20, [12]), (20, [9, 9, 2])]


def test_new_bin_uses_capacity_with_lowest_cost_per_token():
    assert pack_sizes([4, 4, 4, 4], {4: 5, 8: 8}) == [(8, [4, 4]), (8, [4, 4])]
    assert pack_sizes([4, 4], {4: 3, 8: 8}) == [(4, [4]), (4, [4])]
    assert pack_sizes([4, 4, 4], {4: 5, 8: 8}) == [(8, [4, 4]), (4, [4])]


def test_bin_shrinks_to_smallest_sufficient_capacity():
    assert pack_sizes([5, 3, 3, 3], {8: 9, 10: 10}) == [(8, [5, 3]), (8, [3, 3])]


def test_packs_each_token_once_regardless_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (n, 700 if n % 3 == 0 else int(rng.lognormvariate(6.5, 1.2)) + 1)
        for n in range(3000)
    ]
    lengths_df = table(spark, rows, LENGTHS_SCHEMA)
    chunks = pack_sequences(lengths_df, pieces_per_shard=500).collect()
    assert_same_rows(
        pack_sequences(lengths_df.repartition(5), pieces_per_shard=500), chunks
    )

    sequence_spans = defaultdict(list)
    doc_spans = defaultdict(list)
    for chunk in chunks:
        sequence_key = chunk.sequence_id, chunk.sequence_tokens, chunk.capacity
        sequence_spans[sequence_key].append((chunk.sequence_offset, chunk.n_tokens))
        doc_spans[chunk.doc_id].append((chunk.token_start, chunk.n_tokens))
    span_groups = [
        (total, spans) for (_, total, _), spans in sequence_spans.items()
    ] + [(n, doc_spans[i]) for i, n in rows]
    for total, spans in span_groups:
        starts, sizes = zip(*sorted(spans))
        assert [*starts, total] == [0, *accumulate(sizes)]
    assert all(
        capacity == min(c for c in SEQUENCE_COSTS if c >= total)
        for _, total, capacity in sequence_spans
    )
    assert all(
        len(doc_spans[doc_id]) == 1
        for doc_id, length in rows
        if length <= max(SEQUENCE_COSTS)
    )
    assert sum(length for _, length in rows) > 0.98 * sum(
        capacity for _, _, capacity in sequence_spans
    )


def test_handles_null_nonpositive_oversized_and_duplicate_lengths(spark):
    rows = [(0, None), (1, 0), (2, -5), (3, 25), (4, 20), (5, 2), (5, 2)]
    chunks = pack_sequences(
        table(spark, rows, LENGTHS_SCHEMA), {5: 6, 10: 10}
    ).collect()
    assert Counter(
        (chunk.doc_id, chunk.n_tokens, chunk.sequence_tokens) for chunk in chunks
    ) == {
        (0, 0, None): 1,
        (1, 0, None): 1,
        (2, 0, None): 1,
        (3, 10, 10): 2,
        (3, 5, 9): 1,
        (4, 10, 10): 2,
        (5, 2, 9): 2,
    }


def test_empty_table(spark):
    assert pack_sequences(table(spark, [], LENGTHS_SCHEMA)).collect() == []


def test_rejects_empty_sequence_costs(spark):
    with pytest.raises(ValueError, match="positive"):
        pack_sequences(table(spark, [], LENGTHS_SCHEMA), {})
