"""Tests for the compiled tokenizer against the ``tokenizers`` library."""

import json
import random
import sys
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barflow.llm import queries
from barflow.llm.token_counts import count_tokens
from barflow.llm.tokenizer import CompiledTokenizer, default_tokenizer_path
from barflow.llm.transducer import Merges, Transducer, scan_maps
from tests.builders import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    generate_text,
)
from tests.physical import count_shuffles

FRAGMENTS = [
    *"'''strevmld  a1!<|>",
    "'re",
    "'LL",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
]
FRAGMENTS += [
    *"İΣßé²٣中😀한\x00\x1c\x85\xa0\n",
    *map(chr, [0x301, 0x323, 0x338, 0x1112, 0x1161, 0x2003, 0x212B]),
]


@pytest.fixture(scope="module")
def tokenizer():
    return CompiledTokenizer()


def assert_same_ids(tokenizer, transducer, texts, library_ids):
    symbols = tokenizer.spell(pa.array(texts, pa.string()))
    ids, offsets = transducer.encode(*symbols)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        library_ids(text) for text in texts
    ]
    assert transducer.count(*symbols).tolist() == offsets.tolist()


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=40).map(
            "".join
        ),
        max_size=8,
    )
)
def test_token_ids_match_library_for_arbitrary_text(tokenizer, library_ids, texts):
    assert_same_ids(tokenizer, tokenizer.transducer, texts, library_ids)


def test_token_ids_match_library_across_unicode_range(tokenizer, library_ids):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 17),
        *range(0xE000, sys.maxunicode + 1, 97),
    ]
    assert_same_ids(
        tokenizer,
        tokenizer.transducer,
        [f"a{chr(code_point)}b {chr(code_point)}" for code_point in code_points],
        library_ids,
    )


def test_handles_multi_chunk_words_with_mispredicted_states(tokenizer, library_ids):
    texts = [
        "a" * 5001,
        "x" + "ab" * 3000,
        "-" * 4099,
        "b" + "!" * 3000,
        "😀" * 777,
        "ha" * 2000 + "h",
    ]
    texts += ["b" + "o" * 1_200_000, "xyz" * 50_000]
    assert_same_ids(tokenizer, tokenizer.transducer, texts, library_ids)


def test_clearing_full_transition_table_preserves_results(tokenizer, library_ids):
    texts = [
        generate_text(random.Random(3), 2000),
        generate_text(random.Random(4), 2000).replace(" ", "").replace(".", ""),
    ]
    assert_same_ids(
        tokenizer, Transducer(tokenizer.merges(), slot_bits=10), texts, library_ids
    )


def test_scan_maps_visits_only_reachable_entries():
    # Three maps, with the entries (0), (1, 3) and (2, 4).
    visited, offsets = scan_maps(
        np.array([3, 2, -1, 4, -1]), np.array([5, 100, 100, 7, 2]), 3
    )
    assert (visited.tolist(), offsets.tolist()) == ([0, 3, 4], [0, 5, 12, 14])


def test_rejects_unsupported_tokenizers(tmp_path):
    config = json.loads(Path(default_tokenizer_path()).read_text("utf-8"))
    (tmp_path / "other.json").write_text(json.dumps(config | {"normalizer": None}))
    with pytest.raises(ValueError, match="can be compiled"):
        CompiledTokenizer(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="earlier ones"):
        Merges([0, 1], [1], [(2, 1, 3), (0, 0, 2)])


def test_handles_edge_case_rows(odd_docs, no_docs, library_ids):
    counts_df = count_tokens(odd_docs)
    assert collect_sorted(counts_df, "doc_id", "n_bytes", "n_tokens") == sort_rows(
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert_conflicting_columns_preserved(counts_df, "n_bytes", "n_tokens")
    assert count_tokens(no_docs).collect() == []


def test_token_counts_query_matches_library_without_shuffle(
    spark, data_dir, texts_by_id, library_ids
):
    result_df = queries.token_counts(spark, data_dir)
    expected_counts = {
        doc_id: len(library_ids(text)) for doc_id, text in texts_by_id.items()
    }
    assert collect_sorted(result_df) == sorted(
        (doc_id, len(texts_by_id[doc_id].encode()), n, n > 2048)
        for doc_id, n in expected_counts.items()
    )
    assert count_shuffles(result_df) == 0
