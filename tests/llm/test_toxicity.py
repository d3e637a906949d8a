"""Tests for the clause grammar and toxicity model training. The abusive sentences are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from barflow.llm import queries
from barflow.llm.grammar import INSULT, LEXICON_WEIGHT, PATTERNS, THREAT, ClausePattern
from barflow.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_from_texts,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_pattern(kind, *modifiers) -> ClausePattern:
    return ClausePattern(
        kind, "targeted" in modifiers, "negated" in modifiers, "reported" in modifiers
    )


CLAUSES = {
    "You are an IDIOT!": [make_pattern(INSULT, "targeted")],
    "'Idiot', that’s what you’re": [make_pattern(INSULT, "targeted")],
    "The village idiot. You know the tale.": [make_pattern(INSULT)],
    "You are not an idiot": [make_pattern(INSULT, "targeted", "negated")],
    "I do not care at all, you idiot": [make_pattern(INSULT, "targeted")],
    "Not a jerk but you are a moron": [
        make_pattern(INSULT, "negated"),
        make_pattern(INSULT, "targeted"),
    ],
    "I will kill you": [make_pattern(THREAT, "targeted")],
    "I would never hurt you": [make_pattern(THREAT, "targeted", "negated")],
    "Kill the process": [make_pattern(THREAT)],
    "I will hurt you, jerk, jerk": [make_pattern(INSULT, "targeted")] * 2
    + [make_pattern(THREAT, "targeted")],
    "Someone called me a moron": [make_pattern(INSULT, "reported")],
    "It said “Go. I will kill you.” Idiot": [
        make_pattern(INSULT),
        make_pattern(THREAT, "targeted", "reported"),
    ],
    'It said "never closed\nyou idiot': [make_pattern(INSULT, "targeted")],
    'It said "open to the end': [],
    "idiot": [make_pattern(INSULT)],
    "Skill and idiomatic prose for you": [],
    "": [],
}


@pytest.fixture(scope="module")
def untrained():
    return ToxicityModel.untrained()


def test_clauses_match_expected_patterns(untrained):
    counts = np.rint(
        untrained.grammar.matches(pa.array(list(CLAUSES))) / LEXICON_WEIGHT
    ).astype(int)
    matched_patterns = [
        [PATTERNS[index] for index in np.repeat(np.arange(len(PATTERNS)), row)]
        for row in counts
    ]
    assert dict(zip(CLAUSES, matched_patterns)) == CLAUSES


def test_scores_depend_on_clause_context(untrained):
    toxic = ["You idiot", "I will kill you", f"{LONG_TEXT}. You idiot"]
    non_toxic = [
        "You are no idiot",
        "Kill the process",
        "A troll wrote that you are an idiot",
        LONG_TEXT,
    ]
    assert (untrained.scores(pa.array(toxic + non_toxic)) >= 0.5).tolist() == [
        True
    ] * 3 + [False] * 4


def test_learns_insults_stems_and_pattern_weights(spark):
    rng = random.Random(3)
    suffixes = ["", "ish", "face", "oid", "er", "ling", "wit"]
    opening_clauses = [
        [f"grob{suffixes[n % 7]}", "", "", "", "I could kill you"][n % 5]
        for n in range(400)
    ]
    docs_df = make_documents_from_texts(
        spark, [f"{clause}. {generate_text(rng, 60)}" for clause in opening_clauses]
    )
    model = fit_toxicity_model(
        docs_df,
        make_df(spark, [(n, int(n % 5 == 0)) for n in range(400)], LABEL_SCHEMA),
    )
    unseen_texts = [
        "such a grobbler",
        "it is not grobbish",
        "I could kill you",
        generate_text(rng, 5000),
    ]
    assert (model.scores(pa.array(unseen_texts)) >= 0.5).tolist() == [
        True,
        False,
        False,
        False,
    ]


def test_handles_edge_case_rows(spark, odd_docs):
    labels_df = make_df(
        spark,
        [(1, 1), (2, 0), (4, None), (5, 0), (6, 0), (6, 0), (None, 1)],
        LABEL_SCHEMA,
    )
    model = fit_toxicity_model(odd_docs, labels_df)
    scored_df = score_toxicity(odd_docs, model)
    assert collect_sorted(scored_df, "score") == [
        pytest.approx((1 - np.exp(-model.background),))
    ] * len(EDGE_CASE_ROWS)
    assert_conflicting_columns_preserved(scored_df, "score")


def test_fit_on_empty_input_returns_untrained_model(spark, no_docs, untrained):
    model = fit_toxicity_model(no_docs, make_df(spark, [], LABEL_SCHEMA))
    assert model.forces.tolist() == untrained.forces.tolist()
    assert score_toxicity(no_docs, model).collect() == []


def test_toxicity_scores_query_meets_held_out_f1_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(
        collect_sorted(queries.read_table(spark, data_dir, "labels"), "doc_id", "toxic")
    )
    rows = collect_sorted(queries.toxicity_scores(spark, data_dir))
    assert len(rows) == queries.read_table(spark, data_dir, "documents").count()
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in rows
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in rows
    )
    y_true, y_pred = np.transpose(
        [
            (labels[doc_id], row[-1])
            for doc_id, held_out, *row in rows
            if held_out and doc_id in labels
        ]
    )
    assert 2 * y_true @ y_pred / (y_true.sum() + y_pred.sum()) >= 0.95
