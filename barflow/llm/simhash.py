"""Near-duplicate detection with SimHash (Charikar, 2002), exact for the chosen Hamming distance.

Fingerprints are deduplicated first. By the pigeonhole principle, any two within ``radius`` must match on one of
``radius + 1`` bit blocks, so each block serves as a bucket key. Oversized buckets are split recursively on their
remaining bits rather than truncated. Fingerprints within a bucket are compared using bit slicing, each task emits
only a spanning forest of the edges it finds, and the forests are merged into connected components across the cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

from barflow.llm.batches import Words, make_text_udf
from barflow.llm.bit_slices import find_pairs_within_radius
from barflow.llm.components import connected_components, union_components
from barflow.llm.frames import column, text_or_empty
from barflow.operators.skew import (
    first_per_group,
    salted_join_groups,
    aggregate_salt_mask,
    repartition_hot_groups,
)
from barflow.sources.folders import materialise_to_scratch

# A bucket is keyed by a mask of the bits in which its fingerprints may still differ, and the value of all other bits.
_BUCKET_KEY = ["free_bits", "fixed_value"]


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Fingerprints match when their Hamming distance is at most ``radius``.

    ``bucket_size`` bounds the work per task and does not affect results.
    """

    shingle_words: int = 3
    radius: int = 2
    seed: int = 42
    bucket_size: int = 16_384

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.bucket_size < 1 or not 0 <= self.radius < 64:
            raise ValueError(f"{self} needs positive sizes and a radius from 0 to 63")

    def fingerprint(self, text: Column) -> Column:
        """Compute a 64-bit fingerprint from the bits set in more than half of the text's XXH64 shingle hashes.

        Words are split on ASCII whitespace, only A-Z are lowercased, and repeated shingles count each time.
        Text shorter than ``shingle_words`` is a single shingle; null text or text without words has fingerprint zero.
        """
        return make_text_udf(self._fingerprints, "long")(text)

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = Words.of(pc.ascii_lower(texts)).shingle_hashes(
            self.shingle_words, self.seed
        )
        shingle_counts = np.diff(offsets)
        histogram_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
        byte_to_bits = np.arange(256)[:, None] >> np.arange(8) & 1
        bit_counts = [
            np.bincount(histogram_offsets + byte, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ byte_to_bits
            for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
        ]
        return pa.array(
            np.packbits(
                2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
            ).view("<i8")
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Texts are never truncated. Null and empty texts share fingerprint zero and are matched normally, as are rows
    with a null or duplicate id. ``component_id`` is null only if every id in the component is null. Other columns
    are dropped, and empty input returns an empty DataFrame.
    """
    hashed_docs = docs.select(
        column(id_col), simhash.fingerprint(text_or_empty(text_col))
    ).toDF("doc_id", "fingerprint")
    hashed_docs = materialise_to_scratch(hashed_docs, "fingerprints")
    clusters = materialise_to_scratch(
        _cluster_fingerprints(hashed_docs, simhash), "fingerprint-classes"
    )
    component_ids = clusters.groupBy("root").agg(
        F.min("first_id").alias("component_id"),
        aggregate_salt_mask("fingerprint").alias("salts"),
    )
    assignments = salted_join_groups(clusters, component_ids, ["root"], "fingerprint")
    assignments = assignments.selectExpr(
        "fingerprint", "component_id", "member_salts AS salts"
    )
    return salted_join_groups(
        hashed_docs, assignments, ["fingerprint"], "doc_id"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per ``find_near_duplicate_groups`` component: the one with the smallest id.

    Null ids sort last. Ties between equal ids are broken by hashes of the text and of the whole row.
    """
    doc_id = column(id_col)
    text = text_or_empty(text_col)
    # Use a scalar join key rather than a struct so the join can reuse the window's shuffle of the texts.
    key = unhex(sha2(concat(to_json(array(doc_id)), text), 256)).alias("key")
    sort_key = struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), key)
    hashed_docs = materialise_to_scratch(
        docs.select(sort_key, simhash.fingerprint(text)).toDF("doc_id", "fingerprint"),
        "fingerprints",
    )
    retained_keys = (
        _cluster_fingerprints(hashed_docs, simhash)
        .groupBy("root")
        .agg(F.min("first_id")["key"].alias("key"))
        .drop("root")
    )
    deduplicated = first_per_group(
        docs.select(key, struct("*").alias("row")), ["key"], "xxhash64(string(row))"
    )
    return deduplicated.join(retained_keys, "key", "left_semi").select("row.*")


def find_spanning_edges(
    fingerprints: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return spanning edges (``one``, ``other``) between distinct fingerprints.

    They yield the same connected components as the full set of pairs within the radius.
    """

    def build_spanning_forest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for values, bucket_ends in _rebatch_by_bucket(batches):
            roots = indices = np.arange(len(values))
            for src, dst in find_pairs_within_radius(
                values.view(np.uint64), bucket_ends, simhash.radius
            ):
                roots = union_components(roots.copy(), src, dst)
            has_parent = roots != indices
            yield pa.record_batch(
                [values[has_parent], values[roots[has_parent]]], ["one", "other"]
            )

    buckets = repartition_hot_groups(
        assign_buckets(fingerprints, simhash), *_BUCKET_KEY
    ).select(*_BUCKET_KEY, "fingerprint")
    return buckets.sortWithinPartitions(*buckets.columns).mapInArrow(
        build_spanning_forest, "one long, other long"
    )


def _cluster_fingerprints(hashed_docs: DataFrame, simhash: SimHash) -> DataFrame:
    """Return each distinct fingerprint with its ``first_id``, its rows' salt mask and its component's ``root``."""
    distinct = hashed_docs.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"),
        aggregate_salt_mask("doc_id").alias("member_salts"),
    )
    distinct = materialise_to_scratch(distinct, "distinct-fingerprints")
    roots = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), simhash)
    ).toDF("fingerprint", "root")
    return distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def assign_buckets(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Bucket fingerprints so that every pair within the radius shares a bucket, splitting oversized buckets."""
    bucketed, masks, completed = (
        fingerprints.withColumn("free_bits", lit(-1).cast("long")),
        [-1],
        [],
    )
    while True:
        map_entries = ", ".join(
            f"{mask}L, array({', '.join(_split_bit_mask(mask, simhash.radius))})"
            for mask in masks
        )
        bucketed = bucketed.selectExpr(
            "fingerprint", f"explode(map({map_entries})[free_bits]) AS free_bits"
        )
        bucketed = bucketed.withColumn("fixed_value", expr("fingerprint & ~free_bits"))
        bucket_sizes = bucketed.groupBy(_BUCKET_KEY).count()
        oversized = bucket_sizes.filter(
            f"count > {simhash.bucket_size} AND bit_count(free_bits) > {simhash.radius}"
        )
        oversized = materialise_to_scratch(oversized, "crowded-buckets")
        # Safe to collect: the number of masks is bounded by the radius and the split depth.
        masks = [
            row.free_bits for row in oversized.select("free_bits").distinct().collect()
        ]
        if not masks:
            return reduce(DataFrame.unionByName, completed, bucketed)
        completed.append(bucketed.join(oversized, _BUCKET_KEY, "left_anti"))
        bucketed = materialise_to_scratch(
            bucketed.join(oversized, _BUCKET_KEY, "left_semi").distinct(),
            "crowded-fingerprints",
        )


def _split_bit_mask(free_bits: int, radius: int) -> list[str]:
    """Split a mask into ``radius + 1`` interleaved blocks and return the mask left by fixing each, as SQL literals."""
    bits = [
        -(2**63) if position == 63 else 2**position
        for position in range(64)
        if free_bits >> position & 1
    ]
    return [
        f"{free_bits - sum(bits[block :: radius + 1])}L" for block in range(radius + 1)
    ]


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Realign sorted batches to bucket boundaries. Yields fingerprints and the end offset of each one's bucket."""
    pending = np.zeros((0, 3), np.int64)
    for batch in batches:
        rows = np.vstack(
            [pending, np.column_stack([values.to_numpy() for values in batch.columns])]
        )
        starts = np.r_[
            0, np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
        ]
        yield rows[: starts[-1], 2].copy(), np.repeat(starts[1:], np.diff(starts))
        pending = rows[starts[-1] :]
    yield pending[:, 2].copy(), np.full(len(pending), len(pending))
