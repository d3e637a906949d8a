"""Tests that sequence packing is valid, space-efficient and lossless."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from barflow.llm import packing, queries
from barflow.llm.evolution import Island
from barflow.sources.folders import materialise_to_scratch
from tests.builders import make_df, sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

FAST_SEARCH = packing.SearchConfig(islands=1, epochs=1)


def validate_and_count_sequences(placements: list[tuple], capacity: int) -> int:
    """Assert that (sequence, offset, length) triples are contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_triplet_lengths(num_bins: int) -> np.ndarray:
    """Generate triplets of lengths that exactly fill ``num_bins`` bins of size 1000, a hard case for best fit."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(251, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


def test_crossover_assigns_every_item_within_bin_capacity():
    island = Island(make_triplet_lengths(30), 1000, np.random.default_rng(0))
    solution = island.founder(0)
    donor = island.founder(0.3)
    for _ in range(50):
        solution = island.cross(solution, donor)
        bin_loads = island.fills(solution)
        assert (
            bin_loads.sum() == 30_000
            and 0 < bin_loads.min()
            and bin_loads.max() <= 1000
        )


def test_genetic_search_outperforms_best_fit_decreasing(spark):
    lengths = make_triplet_lengths(40)
    greedy_bin_count = (
        Island(lengths, 1000, np.random.default_rng(0)).founder(0).max() + 1
    )
    packed_df = packing.pack_sequences(
        make_df(spark, [(length,) for length in lengths.tolist()], "length int"), 1000
    )
    assert (
        validate_and_count_sequences(
            collect_sorted(packed_df, "sequence_id", "offset", "length"), 1000
        )
        <= 42
        < greedy_bin_count
    )


def test_distributes_identical_rows_across_shards(spark):
    packed_df = packing.pack_sequences(
        spark.range(3000).selectExpr("25 AS length"),
        100,
        packing.SearchConfig(300, islands=2, epochs=2),
    )
    placements = collect_sorted(packed_df, "sequence_id", "offset", "length")
    rows_per_shard = Counter(sequence_id >> 32 for sequence_id, _, _ in placements)
    assert len(placements) == 3000 and max(rows_per_shard.values()) < 400
    assert validate_and_count_sequences(placements, 100) < 750 + len(rows_per_shard)


def test_handles_edge_case_lengths_and_conflicting_columns(spark):
    pieces_df = with_conflicting_columns(
        make_df(spark, [(None,), (-3,), (0,), (4,), (6,), (99,)], "tokens bigint")
    )
    packed_df = materialise_to_scratch(
        packing.pack_sequences(pieces_df, 10, FAST_SEARCH, length_col="tokens"), "test"
    )
    assert (
        validate_and_count_sequences(
            collect_sorted(
                packed_df, "sequence_id", "offset", "least(greatest(tokens, 0), 10)"
            ),
            10,
        )
        == 2
    )
    assert packed_df.count() == 6
    assert_conflicting_columns_preserved(packed_df, "sequence_id", "offset")


def test_sequences_preserve_all_tokens_of_edge_case_rows(
    odd_docs, no_docs, library_ids
):
    actual = []
    for _, ids, pieces in packing.assemble_sequences(
        packing.pack_sequences(packing.tokenize_and_split(odd_docs), search=FAST_SEARCH)
    ).collect():
        ids = np.frombuffer(ids, "<u4").tolist()
        assert len(ids) == sum(piece.length for piece in pieces) <= 4096
        actual += [
            (doc_id, piece_index, ids[offset : offset + length])
            for offset, length, doc_id, piece_index in pieces
        ]
    tokenized_docs = [
        (doc_id, [*library_ids(text), 1]) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, start // 4096, ids[start : start + 4096])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 4096)
    )
    assert queries.build_packing_manifest(no_docs).collect() == []


def test_decodes_invalid_utf8_as_replacement_character(spark, library_ids):
    # The corrupted text is synthetic.
    [(ids,)] = collect_sorted(
        packing.tokenize_and_split(
            spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
        ),
        "ids",
    )
    assert np.frombuffer(ids, "<u4").tolist() == [
        *library_ids("a\N{REPLACEMENT CHARACTER}b"),
        1,
    ]


def test_search_config_rejects_population_below_two():
    with pytest.raises(ValueError, match="two parents"):
        packing.SearchConfig(population=1)


def test_packed_pieces_query_is_complete_and_near_optimal(
    spark, data_dir, texts_by_id, library_ids
):
    expected = []
    for doc_id, text in texts_by_id.items():
        ids = np.array([*library_ids(text), 1], "<u4")
        for piece_index, piece in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    4096 * piece_index,
                    len(piece),
                    zlib.crc32(piece.tobytes()),
                )
            )
    rows = collect_sorted(queries.packed_pieces(spark, data_dir))
    assert [row[:5] for row in rows] == sorted(expected)
    min_sequences = -(-sum(row[3] for row in rows) // 4096)
    assert (
        validate_and_count_sequences([(*row[5:], row[3]) for row in rows], 4096)
        <= min_sequences + 1
    )
