import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendlens.llm.bin_completion import best_fit_decreasing, complete_bins, lower_bound
from spendlens.llm.packing import chunk_documents, assemble_sequences, pack_pieces
from spendlens.llm.queries import TOKENIZER_FILE, packed_pieces, build_packing_plan
from spendlens.llm.tokens import pack_ids, vocabulary_path
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, data_dir, read_rows


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def search(item_idx: int, free_space: tuple[int, ...]) -> int:
        if item_idx == len(lengths):
            return len(free_space)
        next_states = [(*free_space, capacity - lengths[item_idx])] + [
            (
                *free_space[:bin_idx],
                remaining - lengths[item_idx],
                *free_space[bin_idx + 1 :],
            )
            for bin_idx, remaining in enumerate(free_space)
            if remaining >= lengths[item_idx]
        ]
        return min(search(item_idx + 1, tuple(sorted(state))) for state in next_states)

    return search(0, ())


def expected_pieces(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_idx, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            pieces.append(
                (doc_id, piece_idx, start, len(chunk), zlib.crc32(pack_ids(chunk)))
            )
    return pieces


def count_sequences(rows: list, capacity: int) -> int:
    """Count sequences, asserting that each is contiguous from offset 0 and within capacity."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 23) | st.integers(5, 12), max_size=11), st.integers(23, 24)
)
def test_bin_completion_finds_optimal_packing(lengths, capacity):
    bins = complete_bins(Counter(lengths), capacity, 10**6)
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert all(sum(bin_items) <= capacity for bin_items in bins)
    assert (
        lower_bound(Counter(lengths), capacity)
        <= len(bins)
        == optimal_bin_count(lengths, capacity)
    )


def test_bin_completion_beats_best_fit_and_falls_back_when_budget_is_exhausted():
    counts = Counter({51: 60, 27: 60, 26: 60, 23: 120})
    assert (
        len(best_fit_decreasing(counts, 100))
        == len(complete_bins(counts, 100, 0))
        == 110
    )
    assert 90 < len(complete_bins(counts, 100, 60)) < 110
    assert len(complete_bins(counts, 100, 10**5)) == 90


def test_edge_case_document_pieces_match_reference_tokenizer(spark):
    rows = [*edge_case_rows(), (1, "a " * 2047), (2, "a " * 2048), (3, "a " * 4095)]
    packed = build_packing_plan(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_same_rows([tuple(row[:5]) for row in packed], expected_pieces(rows))
    assert count_sequences(packed, 2048)


def test_sample_document_packing_reaches_lower_bound(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(data_dir("sf0.01"), "documents")
    ]
    packed = packed_pieces(spark, data_dir("sf0.01")).collect()
    assert_same_rows([tuple(row[:5]) for row in packed], expected_pieces(rows))
    assert count_sequences(packed, 2048) == lower_bound(
        Counter(row.length for row in packed), 2048
    )


def test_duplicate_rows_are_balanced_across_shards_with_low_overhead(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 100), "old") for _ in range(2000)] + [(25, "old")] * 1000
    pieces = spark.createDataFrame(rows, "length bigint, offset string")
    packed = pack_pieces(pieces, 100, shard_pieces=500).collect()
    assert sorted(row.length for row in packed) == sorted(length for length, _ in rows)
    assert max(Counter(row.sequence_id % 6 for row in packed).values()) < 600
    assert count_sequences(packed, 100) < 1.03 * sum(length for length, _ in rows) / 100


def test_assembled_sequences_contain_piece_token_ids(spark):
    docs = documents(spark, [(n, "word " * n) for n in range(30)])
    packed = pack_pieces(chunk_documents(docs, vocabulary_path(TOKENIZER_FILE), 16), 16)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for row in packed.collect():
        sequence = sequences[row.sequence_id]
        assert (
            sequence.token_ids[4 * row.offset : 4 * (row.offset + row.length)]
            == row.token_ids
        )
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


@pytest.mark.parametrize("length", [0, 2049, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces do not have a length"):
        pack_pieces(spark.createDataFrame([(length,)], "length bigint"))
