"""Toxicity scoring with a weighted finite-state grammar that matches clauses rather than single words.

A matched clause contributes the weight of its insults or threats times its pattern weight: 1 for direct, targeted
abuse, and less when it is negated, reported or untargeted. Contributions are summed over the text, and a total of
``w`` gives a toxicity probability of ``1 - exp(-w)``. Additional insults and the pattern weights are learned from labels.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, explode, expr

from barflow.llm.batches import share, make_text_udf
from barflow.llm.frames import text_or_empty
from barflow.llm.grammar import (
    ENGLISH_LEXICON,
    INSULT,
    PATTERNS,
    THREAT,
    Grammar,
    to_prefix_stems,
    tokenize_with_punctuation,
)
from barflow.llm.training import sample_labelled_docs
from barflow.sources.folders import materialise, temporary_folder

# Prior pattern weights, keyed by kind and whether the clause has a target, then multipliers for negation and reported speech.
_PRIOR_PATTERN_WEIGHTS = {
    (INSULT, True): 1.0,
    (INSULT, False): 0.25,
    (THREAT, True): 1.0,
    (THREAT, False): 0.01,
}
_NEGATED, _REPORTED = 0.07, 0.15
_PRIOR_BACKGROUND = 0.01
# Prior strength: equivalent to labelled matches with this total weight.
_PRIOR_WEIGHT = 4
_EM_ITERATIONS = 200

# Expected precision of an insult as a predictor of a toxic label. A term needs a log-likelihood ratio of at least
# _LEAST_EVIDENCE over the base rate, and a stem must exceed every longer term it covers by _STEM_MARGIN.
_INSULT_PRECISION = 0.98
_LEAST_EVIDENCE, _STEM_MARGIN = 4, 20
# Smoothing for term weights: a pseudocount of clean texts, and a multiplier for each observed clean text.
_DOUBT, _DOUBT_PER_CLEAN_TEXT = 12, 3
_STEM_LENGTHS = (4, 5, 6)
_TERMS_PER_EXAMPLE = 6
_MAX_TERM_LENGTH = 64


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar with pattern weights (``forces``, in ``grammar.PATTERNS`` order) and a baseline weight (``background``)."""

    grammar: Grammar
    forces: np.ndarray
    background: float

    @classmethod
    def untrained(cls, grammar: Grammar | None = None) -> "ToxicityModel":
        """Build a model with the prior pattern weights, for use without labels. Defaults to the English grammar."""
        pattern_weights = [
            _PRIOR_PATTERN_WEIGHTS[kind, targeted]
            * _NEGATED**negated
            * _REPORTED**reported
            for kind, targeted, negated, reported in PATTERNS
        ]
        return cls(
            grammar or Grammar.of(ENGLISH_LEXICON, {}),
            np.array(pattern_weights),
            _PRIOR_BACKGROUND,
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        return -np.expm1(-self.background - self.grammar.matches(texts) @ self.forces)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add or overwrite ``score``, the probability that the text is toxic. Requires no shuffle.

    Every clause is scored, and harmless clauses never dilute an abusive one. Null or empty text scores the same as
    text with no matches. Duplicate rows are preserved, and empty input returns an empty DataFrame.
    """
    broadcast_model = share(docs.sparkSession, model)
    score_udf = make_text_udf(
        lambda texts: pa.array(broadcast_model.value.scores(texts)), "double"
    )
    return docs.withColumn("score", score_udf(text_or_empty(text_col)))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    lexicon: Mapping[int, Sequence[str]] = ENGLISH_LEXICON,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Learn pattern weights and insults not in ``lexicon`` from at most ``max_examples`` labelled documents.

    ``max_examples`` also bounds the data collected and broadcast: six short terms and one row of weights per example.
    Null labels are ignored, and examples are deduplicated by id. Returns the untrained model if there are no examples.
    """
    with temporary_folder(docs.sparkSession, "toxicity") as temp_dir:
        sample = sample_labelled_docs(
            docs, labels, label_col, max_examples, id_col, text_col
        )
        examples = materialise(sample, temp_dir / "examples")
        candidates = materialise(_find_candidate_terms(examples), temp_dir / "suspects")
        return _fit_pattern_weights(
            examples,
            ToxicityModel.untrained(
                Grammar.of(lexicon, _select_insult_terms(examples, candidates))
            ),
        )


def _find_candidate_terms(examples: DataFrame) -> DataFrame:
    """Return the words and stems associated with toxic labels, with ``evidence`` (log-likelihood ratio) and ``weight``."""
    n_examples, n_toxic = examples.selectExpr("count(*)", "count_if(label)").first()
    base_rate = min((n_toxic + 1) / (n_examples + 2), _INSULT_PRECISION)
    toxic_llr = math.log(_INSULT_PRECISION / base_rate)
    clean_llr = math.log((1 - base_rate) / (1 - _INSULT_PRECISION))
    return (
        _extract_terms(examples)
        .groupBy("term")
        .agg(expr("count_if(label) AS toxic"), expr("count_if(NOT label) AS clean"))
        .selectExpr(
            "term",
            f"toxic * {toxic_llr}D - clean * {clean_llr}D AS evidence",
            f"log1p(toxic / ({_DOUBT} + {_DOUBT_PER_CLEAN_TEXT} * clean)) AS weight",
        )
        .filter(f"evidence >= {_LEAST_EVIDENCE} AND length(term) <= {_MAX_TERM_LENGTH}")
    )


def _select_insult_terms(
    examples: DataFrame, candidates: DataFrame
) -> dict[str, float]:
    """Return the weights of the candidate terms that are not explained away by other candidates.

    Long or heavily duplicated toxic texts create spurious correlations for many harmless words. A term is therefore
    selected only if, in some toxic text, it ranks among the top few and has at least a quarter of the top term's evidence.
    """
    covered_evidence = (
        candidates.selectExpr("*", f"explode(array{_STEM_LENGTHS}) AS letters")
        .filter("letters <= length(term) - 2 * int(endswith(term, '*'))")
        .groupBy(expr("left(term, letters) || '*' AS term"))
        .agg(F.max("evidence").alias("rival"))
    )
    eligible_terms = candidates.join(covered_evidence, "term", "left").filter(
        f"NOT endswith(term, '*') OR evidence >= coalesce(rival, 0) + {_STEM_MARGIN}"
    )
    evidence_window = "(PARTITION BY doc_id ORDER BY evidence DESC, term)"
    ranked = (
        _extract_terms(examples.filter("label"))
        .join(eligible_terms, "term")
        .selectExpr(
            "term",
            "weight",
            f"row_number() OVER {evidence_window} <= {_TERMS_PER_EXAMPLE} AS leads",
            f"4 * evidence >= first(evidence) OVER {evidence_window} AS competes",
        )
    )
    return dict(
        sorted(
            ranked.filter("leads AND competes")
            .select("term", "weight")
            .distinct()
            .collect()
        )
    )


def _extract_terms(examples: DataFrame) -> DataFrame:
    """Return one row per distinct word or stem in each example."""

    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        words = tokenize_with_punctuation(texts)
        encoded_words = words.values.dictionary_encode()
        forms = [
            encoded_words.dictionary,
            *(
                to_prefix_stems(encoded_words.dictionary, length)
                for length in _STEM_LENGTHS
            ),
        ]
        terms = pa.concat_arrays(forms).dictionary_encode()
        term_ids = terms.indices.to_numpy().reshape(len(forms), -1)[
            :, encoded_words.indices.to_numpy()
        ]
        pairs = np.sort(
            np.repeat(np.arange(len(texts)), words.counts) << 32 | term_ids, axis=None
        )
        doc_indices, term_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 2**32)
        offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, terms.dictionary.take(term_ids))

    terms = make_text_udf(extract_distinct_terms, "array<string>")(examples["text"])
    return examples.select("doc_id", "label", explode(terms).alias("term"))


def _fit_pattern_weights(examples: DataFrame, prior: ToxicityModel) -> ToxicityModel:
    """Fit the pattern weights by expectation maximisation.

    Responsibility for each toxic label is split among the text's pattern matches and the background.
    """

    def compute_match_weights(texts: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            len(PATTERNS) * np.arange(len(texts) + 1),
            prior.grammar.matches(texts).ravel(),
        )

    matches = make_text_udf(compute_match_weights, "array<double>")(
        examples["text"]
    ).alias("matches")
    match_stats = (
        examples.select(matches, "label")
        .groupBy("matches")
        .agg(count("*"), count_if("label"))
    )
    # Treat the background as an extra pattern that every text matches with weight 1.
    match_stats = np.array(
        sorted(
            [*features, 1, n_texts, n_toxic]
            for features, n_texts, n_toxic in match_stats.collect()
        )
    )
    if not len(match_stats):
        return prior
    features = match_stats[:, :-2]
    n_texts = match_stats[:, -2]
    n_toxic = match_stats[:, -1]
    pattern_weights = prior_means = np.append(prior.forces, prior.background)
    for _ in range(_EM_ITERATIONS):
        expected_counts = pattern_weights * (
            n_toxic / -np.expm1(-features @ pattern_weights) @ features
        )
        # Cap at 1: learned insult weights are overconfident on their training examples, so no pattern may amplify them.
        pattern_weights = np.minimum(
            (expected_counts + _PRIOR_WEIGHT * prior_means)
            / (n_texts @ features + _PRIOR_WEIGHT),
            1,
        )
    return ToxicityModel(
        prior.grammar, pattern_weights[:-1], float(pattern_weights[-1])
    )
