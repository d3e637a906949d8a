"""Document fingerprinting with FracMinHash sketches (Irber et al., 2022).

A sketch keeps every shingle hash below a fixed fraction of the hash range. Its size therefore grows with the text,
and all sketches sample the same shingles. This allows containment queries across very different sizes, such as a
paragraph within a book, and makes the sketch of a collection the union of its documents' sketches.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    array_union,
    coalesce,
    explode,
    lower,
    lpad,
    sort_array,
    transform,
    try_divide,
)

from barflow.llm.batches import Words, make_text_udf
from barflow.llm.frames import column, text_or_empty


@dataclass(frozen=True)
class Sketcher:
    """Samples one in ``scale`` distinct shingles. Only sketches built with the same settings are comparable."""

    shingle_words: int = 5
    scale: int = 8
    seed: int = 42

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.scale < 1:
            raise ValueError(f"{self} needs a positive shingle length and scale")

    @property
    def highest_hash(self) -> int:
        return (2**63 - 1) // self.scale

    def sketch(self, text: Column) -> Column:
        """Return the sampled 63-bit hashes of the full text's lowercased word shingles, sorted and deduplicated.

        Text shorter than ``shingle_words`` is a single shingle. The sketch is empty for null or empty text, and may
        be empty for short text.
        """
        return make_text_udf(self._sketches, "array<long>")(text)

    def rescale(self, sketch: Column) -> Column:
        """Downsample a sketch to this scale. It must have been built with a smaller scale and otherwise equal settings."""
        return F.filter(sketch, lambda value: value <= self.highest_hash)

    def distinct_shingles(self, sketch: Column) -> Column:
        """Return an unbiased estimate of the number of distinct shingles in the sketched text."""
        return array_size(sketch).cast("long") * self.scale

    def _sketches(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = Words.of(pc.utf8_lower(texts)).shingle_hashes(
            self.shingle_words, self.seed
        )
        hashes = (hashes >> 1).astype(np.int64)
        sampled_indices = np.flatnonzero(hashes <= self.highest_hash)
        doc_indices = np.searchsorted(offsets, sampled_indices, side="right") - 1
        hashes = hashes[
            sampled_indices[np.lexsort((hashes[sampled_indices], doc_indices))]
        ]
        is_distinct = (np.diff(hashes, prepend=-1) != 0) | (
            np.diff(doc_indices, prepend=-1) != 0
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(doc_indices[is_distinct], np.arange(len(offsets))),
            hashes[is_distinct],
        )


def with_sketches(
    docs: DataFrame, sketcher: Sketcher = Sketcher(), text_col: str = "text"
) -> DataFrame:
    """Add or overwrite the ``sketch`` column with each text's sketch. Requires no shuffle.

    Identical texts have identical sketches, and null is treated as empty text. Duplicate rows are preserved, and
    empty input returns an empty DataFrame.
    """
    return docs.withColumn("sketch", sketcher.sketch(text_or_empty(text_col)))


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` shingles that also occur in ``reference``, regardless of text sizes.

    An empty sketch carries no information, so it counts as contained only in another empty sketch.
    """
    intersection_size = array_size(array_intersect(query, reference))
    return coalesce(
        try_divide(intersection_size, array_size(query)),
        (query == reference).cast("double"),
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Returns 1 for two empty sketches."""
    return estimate_containment(array_union(left, right), array_intersect(left, right))


def merge_sketches(left: Column, right: Column) -> Column:
    """Return the sketch of the union of two texts' shingle sets."""
    return sort_array(array_union(left, right))


def merge_sketches_by_group(
    sketches: DataFrame, by: Sequence[str], sketch_col: str = "sketch"
) -> DataFrame:
    """Merge each group's sketches into one row per ``hash``, since a whole source's sketch would not fit in one value."""
    return sketches.select(
        *map(column, by), explode(column(sketch_col)).alias("hash")
    ).distinct()


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string of 16 lowercase hex digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )
