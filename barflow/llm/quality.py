"""Document quality classifier: a small calibrated neural network over pooled random-indexing word vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from barflow.llm.batches import share, make_text_udf
from barflow.llm.frames import text_or_empty
from barflow.llm.network import Network, fit_network
from barflow.llm.training import sample_labelled_docs
from barflow.llm.word_vectors import RandomIndex, WordVectors, learn_word_vectors


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. The ``RandomIndex`` determines its size (5 MB by default)."""

    vectors: WordVectors
    network: Network

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = self.vectors.pool(texts)
        return self.network.probabilities(features) * features.any(axis=1)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    index: RandomIndex = RandomIndex(),
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train word vectors on all of ``docs`` and the network on at most ``max_examples`` labelled documents.

    Only the examples' pooled vectors are collected to the driver (0.5 KB each). Null labels are ignored, and
    examples are deduplicated by id. With fewer than two classes, every text containing words is scored with the
    smoothed positive rate, which is 0.75 for empty input.
    """
    vectors = learn_word_vectors(docs, index, text_col)
    broadcast_vectors = share(docs.sparkSession, vectors)
    n_features = vectors.pooled_size

    def pool(texts: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            n_features * np.arange(len(texts) + 1),
            broadcast_vectors.value.pool(texts).ravel(),
        )

    sample = sample_labelled_docs(
        docs, labels, label_col, max_examples, id_col, text_col
    )
    pooled = sample.select(
        "doc_id",
        "label",
        make_text_udf(pool, "array<float>")(sample["text"]).alias("features"),
    )
    examples = pooled.toArrow().sort_by("doc_id")
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
    )
    has_words = features.any(axis=1)
    return QualityModel(
        vectors,
        fit_network(
            features[has_words],
            examples["label"].to_numpy()[has_words],
            seed=index.seed,
        ),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add or overwrite ``score``, the probability that the text is high quality. Requires no shuffle.

    The score depends only on the row's full text. Null, empty or whitespace-only text scores 0.
    Duplicate rows are preserved, and empty input returns an empty DataFrame.
    """
    return docs.withColumn("score", _build_score_column(docs, model, text_col))


def keep_good(
    docs: DataFrame, model: QualityModel, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Filter to rows that ``score_quality`` scores at or above ``threshold``, leaving their columns unchanged."""
    return docs.filter(_build_score_column(docs, model, text_col) >= threshold)


def _build_score_column(docs: DataFrame, model: QualityModel, text_col: str) -> Column:
    broadcast_model = share(docs.sparkSession, model)
    return make_text_udf(
        lambda texts: pa.array(broadcast_model.value.scores(texts)), "double"
    )(text_or_empty(text_col))
