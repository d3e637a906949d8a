"""Tests for the pipeline stages on a synthetic corpus with low-quality text, duplicates and edge-case rows."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from barflow.llm import queries
from barflow.sources.datasets import dataset_path
from barflow.sources.folders import materialise_to_scratch
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.settings import list_scratch_folders

CLEAN = range(100, 300)
JUNK = range(300, 360)
EXACT_COPIES = range(400, 430)
NEAR_COPIES = range(500, 503)


def write_tables(spark, input_dir, rows, labels) -> str:
    with_conflicting_columns(make_documents_df(spark, rows)).write.parquet(
        dataset_path(input_dir, "documents")
    )
    make_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        dataset_path(input_dir, "labels")
    )
    return str(input_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> list:
    rng = random.Random(11)
    duplicate_text = generate_text(rng, 100)
    base_text = generate_text(rng, 20_000)
    texts = {doc_id: generate_text(rng, 100) for doc_id in CLEAN}
    texts |= {
        doc_id: generate_text(rng, 100).upper().replace(" ", "!! ") for doc_id in JUNK
    }
    texts |= dict.fromkeys(EXACT_COPIES, duplicate_text) | {
        doc_id: f"{base_text} {doc_id}" for doc_id in NEAR_COPIES
    }
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, text, "aab"[doc_id % 3]) for doc_id, text in texts.items()),
    ]
    labels_df = make_df(
        spark,
        [(doc_id, int(doc_id in CLEAN)) for doc_id in (*CLEAN, *JUNK)],
        "doc_id bigint, quality int",
    )
    # Flip the test fold's labels so that any label leakage shows up in the results.
    labels_df = labels_df.withColumn(
        "quality",
        labels_df.quality.bitwiseXOR(queries.QUALITY_TEST_FOLD.holds().cast("int")),
    )
    input_dir = write_tables(
        spark, tmp_path_factory.mktemp("corpus"), rows, collect_sorted(labels_df)
    )
    stage_dfs = [queries.read_table(spark, input_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialise_to_scratch(stage(spark, stage_dfs[-1], input_dir), name)
        )
    return stage_dfs


def test_each_stage_processes_previous_stage_output(results):
    _, filtered, exact_deduped, near_deduped, mixed, _ = (
        Counter(doc_id for (doc_id,) in collect_sorted(df, "doc_id")) for df in results
    )
    assert {doc_id for doc_id in filtered if doc_id and doc_id >= 100} == {
        *CLEAN,
        *EXACT_COPIES,
        *NEAR_COPIES,
    }
    assert not filtered.keys() & {1, 2, 3} and filtered[6] == 2
    assert filtered - exact_deduped == Counter([*EXACT_COPIES[:-1], 6, 6])
    assert exact_deduped - near_deduped == Counter(NEAR_COPIES[1:])
    assert (
        mixed.keys() < near_deduped.keys()
        and max(mixed[doc_id] for doc_id in CLEAN) == 3
    )
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_sorted(results[-1].filter("piece = 0"), "doc_id")
        )
        == mixed
    )


def test_intermediate_stages_preserve_document_schema(results):
    for df in results[1:-1]:
        assert df.dtypes == results[0].dtypes
        assert_conflicting_columns_preserved(df)


def test_cli_writes_sequences_containing_all_document_tokens(
    spark, tmp_path, library_ids
):
    rng = random.Random(12)
    rows = [
        (doc_id, generate_text(rng, 6000 if doc_id == 0 else 200), "a")
        for doc_id in range(30)
    ]
    output_path = str(tmp_path / "sequences")
    scratch_before = list_scratch_folders(spark)
    corpus_pipeline.main(
        [write_tables(spark, tmp_path, rows, []), output_path, "--sequences"]
    )
    assert list_scratch_folders(spark) == scratch_before

    pieces = {}
    for sequence in spark.read.parquet(output_path).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert (
            len(ids)
            == sum(piece.length for piece in sequence.pieces)
            <= queries.SEQUENCE_TOKENS
        )
        pieces |= {
            (piece.doc_id, piece.piece): ids[piece.offset :][: piece.length]
            for piece in sequence.pieces
        }
    restored = defaultdict(list)
    for (doc_id, _), ids in sorted(pieces.items()):
        restored[doc_id] += ids
    assert restored == {doc_id: [*library_ids(text), 1] for doc_id, text, _ in rows}


def test_cli_rejects_existing_output_before_reading_input(spark, tmp_path):
    with pytest.raises(SystemExit):
        corpus_pipeline.main([str(tmp_path / "absent"), str(tmp_path)])


def test_resumes_interrupted_run_and_restarts_for_different_input(
    spark, tmp_path, monkeypatch
):
    calls = []

    def make_filter_stage(excluded_id: int):
        def stage(spark, docs, sf_dir):
            calls.append(excluded_id)
            if calls == [0, 1]:
                raise InterruptedError
            return docs.filter(docs.doc_id != excluded_id)

        return f"without_{excluded_id}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(0), make_filter_stage(1)]
    )
    work_dir = str(tmp_path / "work")
    first_input, second_input = (
        write_tables(
            spark,
            tmp_path / str(size),
            [(doc_id, "text", "a") for doc_id in range(size)],
            [],
        )
        for size in (3, 4)
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, first_input, work_dir)
    assert collect_sorted(
        corpus_pipeline.run(spark, first_input, work_dir), "doc_id"
    ) == [(2,)]
    assert calls == [0, 1, 1]
    assert collect_sorted(
        corpus_pipeline.run(spark, second_input, work_dir), "doc_id"
    ) == [(2,), (3,)]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
