"""Sampling of labelled documents for classifier training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    crc32,
    shiftrightunsigned,
    xxhash64,
)

from barflow.llm.frames import column, text_or_empty
from barflow.operators.skew import first_per_group


@dataclass(frozen=True)
class Fold:
    """A hash-based fold: documents where the CRC-32 of the id, as a string, modulo ``folds`` is ``remainder``."""

    remainder: int
    folds: int

    def holds(self, id_col: str = "doc_id") -> Column:
        return crc32(column(id_col).cast("string")) % self.folds == self.remainder


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``doc_id``, full ``text`` and boolean ``label`` by hashing the id.

    Null ids and labels are ignored. Duplicate ids yield one example, with the highest label and the first text
    in sort order.
    """
    valid_labels = (
        labels.select(column(id_col), column(label_col).cast("boolean"))
        .toDF("doc_id", "label")
        .dropna()
    )
    # Pre-filter hashes well above the cutoff so the final sort stays small regardless of input size.
    sample_fraction = (2 * max_examples + 100) / max(
        valid_labels.agg(approx_count_distinct("doc_id")).first()[0], 1
    )
    uniform_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    sampled = (
        valid_labels.filter(uniform_hash < sample_fraction)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled = sampled.orderBy(uniform_hash, "doc_id").limit(max_examples)
    texts = docs.select(column(id_col), text_or_empty(text_col)).toDF("doc_id", "text")
    return first_per_group(texts.join(broadcast(sampled), "doc_id"), ["doc_id"], "text")
