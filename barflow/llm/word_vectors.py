"""Word vectors by random indexing (Sahlgren, "An introduction to random indexing", 2005).

Every word has a fixed sparse random index vector, and its context vector is the sum of its neighbours' index
vectors over the whole corpus. Words are hashed into a fixed number of buckets (cells), so model size does not
depend on the vocabulary. Each word maps to two buckets, one for its spelling and one for its shape (case, length,
punctuation). The shape bucket lets rare words share context with all words of the same shape.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barflow.llm.batches import Words, hash_strings, slices, utf8_bytes
from barflow.llm.frames import text_or_empty

_WORD_BATCH_SIZE = 8192


@dataclass(frozen=True)
class RandomIndex:
    """Hash buckets for words, and their ternary index vectors."""

    spelling_cells: int = 2**15
    form_cells: int = 4093
    dimensions: int = 32
    nonzeros: int = 4
    seed: int = 0

    @property
    def cells(self) -> int:
        return self.spelling_cells + self.form_cells

    def index_vectors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and signs of each bucket's nonzero components."""
        rng = np.random.default_rng(self.seed)
        indices = rng.random((self.cells, self.dimensions)).argsort(axis=1)[
            :, : self.nonzeros
        ]
        return np.ascontiguousarray(indices), rng.choice([-1, 1], indices.shape)

    def cells_of(self, words: pa.Array) -> np.ndarray:
        """Return one row per word with its spelling bucket and its shape bucket."""
        encoded = words.dictionary_encode()
        data, offsets = utf8_bytes(encoded.dictionary)
        first, last = offsets[:-1], offsets[1:] - 1
        classes = _byte_classes()
        word_shape = np.minimum(last - first, 12) // 2
        for pos in (first, np.maximum(last - 1, first), last):
            word_shape = word_shape << 8 | classes[data[pos]]
        spelling_buckets = (
            hash_strings(encoded.dictionary, self.seed) % self.spelling_cells
        ).astype(np.int64)
        buckets = np.column_stack(
            [spelling_buckets, self.spelling_cells + word_shape % self.form_cells]
        )
        return buckets.take(encoded.indices.to_numpy(), axis=0)


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one unit vector per bucket. A word's vector concatenates those of its two buckets."""

    index: RandomIndex
    table: np.ndarray

    @property
    def pooled_size(self) -> int:
        return 4 * self.index.dimensions

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean word vector and the mean element-wise product of adjacent word vectors.

        The products capture patterns that a bag of words misses, such as repeated words. A text with no words
        gets a zero vector.
        """
        words = Words.of(texts)
        buckets = self.index.cells_of(words.values)
        sums = np.zeros((len(texts), 2, 2 * self.index.dimensions))
        for row, (start, end) in enumerate(pairwise(words.offsets.tolist())):
            for batch_start in range(start, end, _WORD_BATCH_SIZE):
                batch_with_overlap = buckets[
                    batch_start : min(batch_start + _WORD_BATCH_SIZE + 1, end)
                ]
                vectors = self.table.take(batch_with_overlap, axis=0).reshape(
                    len(batch_with_overlap), -1
                )
                sums[row, 0] += np.einsum("ij->j", vectors[:_WORD_BATCH_SIZE])
                sums[row, 1] += np.einsum("ij,ij->j", vectors[1:], vectors[:-1])
        denominators = np.maximum(words.counts[:, None] - [0, 1], 1)
        return (
            (sums / denominators[:, :, None])
            .reshape(len(texts), self.pooled_size)
            .astype(np.float32)
        )


def learn_word_vectors(
    docs: DataFrame, index: RandomIndex = RandomIndex(), text_col: str = "text"
) -> WordVectors:
    """Train word vectors on every word of every row; no labels are needed.

    Each task pre-aggregates into a local table and Spark sums the tables, so both a task's shuffle output and the
    result have at most ``index.cells`` rows. The sums are integers, so they do not depend on partitioning.
    """
    component_cols = [f"component_{dim}" for dim in range(index.dimensions)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indices, signs = index.index_vectors()
        # Rotate the index vector to distinguish the next word from the previous one.
        rotated = (indices + 1) % index.dimensions
        sums = np.zeros((index.cells, index.dimensions), np.int64)
        for words in (
            Words.of(texts) for batch in batches for texts in slices(batch.column(0))
        ):
            buckets = index.cells_of(words.values)
            bigram_starts = np.delete(
                np.arange(len(buckets)), words.offsets[1:][words.counts > 0] - 1
            )
            left = buckets.take(bigram_starts, axis=0).ravel()
            right = buckets.take(bigram_starts + 1, axis=0).ravel()
            for bucket, neighbour, component_indices in (
                (right, left, indices),
                (left, right, rotated),
            ):
                targets = (
                    component_indices.take(neighbour, axis=0)
                    + index.dimensions * bucket[:, None]
                )
                np.add.at(
                    sums.ravel(), targets.ravel(), signs.take(neighbour, axis=0).ravel()
                )
        nonzero_buckets = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_buckets, *sums[nonzero_buckets].T], ["cell", *component_cols]
        )

    schema = ", ".join(f"{name} long" for name in ["cell", *component_cols])
    totals = (
        docs.select(text_or_empty(text_col))
        .mapInArrow(sum_contexts, schema)
        .groupBy("cell")
        .sum(*component_cols)
    )
    bucket, *sums = (values.to_numpy() for values in totals.toArrow().columns)
    contexts, index_vectors = np.zeros((2, index.cells, index.dimensions), np.float32)
    for dim, component in enumerate(sums):
        contexts[bucket, dim] = component
    # Remove the common component: every word co-occurs with the most frequent words, so it carries no signal.
    common_direction = _l2_normalise(contexts.sum(axis=0))
    contexts -= np.outer(contexts @ common_direction, common_direction)
    np.put_along_axis(index_vectors, *index.index_vectors(), axis=1)
    return WordVectors(
        index, _l2_normalise(_l2_normalise(contexts) + _l2_normalise(index_vectors))
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)


def _byte_classes() -> np.ndarray:
    """Map bytes to classes: lowercase, uppercase, digit or non-ASCII. Every other byte is its own class."""
    classes = np.minimum(np.arange(256), 128)
    for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        classes[list(chars.encode())] = ord(chars[0])
    return classes
