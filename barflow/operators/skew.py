"""Utilities for handling data skew, where a group may be too large for a single task."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, expr, pmod, xxhash64

from barflow.sources.folders import materialise_to_scratch

# Row count above which a group is considered hot. One task processes this many rows in about a second.
HOT_GROUP_ROWS = 250_000
# One salt per bit of a group's 64-bit salt mask.
_SALTS = 64
_SAMPLES_PER_BLOCK = 8
# Small groups alone push a bucket over the hot threshold only when each shuffle task holds this many times that threshold.
_BUCKETS_PER_TASK = 64

Transform = Callable[[DataFrame], DataFrame]


def first_per_group(df: DataFrame, group_cols: Sequence[str], order: str) -> DataFrame:
    """Return the first row of each group by ``order``, with all its columns.

    Spark rewrites the rank filter as a window group limit applied before the shuffle, so each task shuffles
    at most one row per group, regardless of group size.
    """
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order}) AS _rank",
    )
    return ranked.filter("_rank = 1").drop("_rank")


def repartition_hot_groups(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition the shards of hot groups using an explicit partition count.

    These rows compress well, so Spark would otherwise coalesce their partitions again.
    """
    return df.repartition(_get_shuffle_partitions(df), *partition_cols)


def _get_shuffle_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        2 * spark.sparkContext.defaultParallelism,
    )


def search_sorted(value: str, boundaries: Sequence[int]) -> Column:
    """Count the ascending ``boundaries`` below ``value`` using binary search. Returns 0 for null."""
    array_sql = f"CAST(split('{','.join(map(str, boundaries or [2**63 - 1]))}', ',') AS ARRAY<BIGINT>)"
    steps = ", ".join(
        str(2**power) for power in range(len(boundaries).bit_length(), -1, -1)
    )
    search_sql = f"aggregate(array({steps}), 0, (at, step) -> if(get({array_sql}, at + step - 1) < {value}, at + step, at))"
    # A nullable join key would add a null filter to one side of a join, preventing shuffle reuse between the sides.
    return expr(f"coalesce({search_sql}, 0)")


def assign_range_block(df: DataFrame, order_col: str) -> Column:
    """Return each row's range block index on ``order_col``, for order-dependent processing.

    Ordered processing runs within each block and then over one summary row per block. Block boundaries are
    sampled quantiles, so each block holds about sqrt(n) rows regardless of the distribution. This bounds both
    steps and the data collected to the driver: a trillion rows become a million blocks of a million rows.
    Triggers two narrow jobs.
    """
    sample_interval = max(math.isqrt(df.count()) // _SAMPLES_PER_BLOCK, 1)
    sample = df.filter(f"pmod(xxhash64({order_col}), {sample_interval}) = 0")
    quantiles = f"filter(sort_array(collect_set({order_col})), (_, place) -> place % {_SAMPLES_PER_BLOCK} = 0)"
    return search_sorted(order_col, sample.selectExpr(quantiles).first()[0])


def apply_by_group_size(
    df: DataFrame,
    group_cols: Sequence[str],
    hot_threshold: int | None,
    ordinary: Transform,
    hot: Transform,
    pooled: bool = False,
) -> DataFrame:
    """Apply ``hot`` to groups with more than ``hot_threshold`` rows, and the cheaper ``ordinary`` to the rest.

    A job over the key columns counts rows by key hash. It is skipped only when ``hot_threshold`` is ``None``,
    meaning the caller knows that group sizes are bounded.

    When most groups are tiny, that job shuffles nearly one count per row. With ``pooled``, rows are first counted
    by hash bucket, and per-group counts are computed only if a bucket is large enough to contain a hot group.
    """

    def find_hot_keys(key_expr: Column) -> DataFrame:
        return (
            df.groupBy(key_expr.alias("_hot_key"))
            .count()
            .filter(f"count > {int(hot_threshold)}")
            .drop("count")
        )

    if hot_threshold is None:
        return ordinary(df)
    key_hash = xxhash64(*group_cols)
    bucket = (
        pmod(key_hash, _BUCKETS_PER_TASK * _get_shuffle_partitions(df))
        if pooled
        else key_hash
    )
    if find_hot_keys(bucket).isEmpty():
        return ordinary(df)
    hot_keys = materialise_to_scratch(find_hot_keys(key_hash), "hot-groups")
    if pooled and hot_keys.isEmpty():
        return ordinary(df)
    ordinary_df, hot_df = (
        df.join(hot_keys, key_hash == col("_hot_key"), how)
        for how in ("left_anti", "left_semi")
    )
    return ordinary(ordinary_df).unionByName(hot(hot_df))


def self_join_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    row_id: str,
    tile_rows: int,
    select_pairs: Transform,
) -> DataFrame:
    """Self-join ``df`` on ``group_cols`` as ``a`` and ``b``, then filter and project with ``select_pairs``.

    The cost is quadratic in group size, which adaptive query execution (AQE) cannot detect. Groups larger than
    ``tile_rows`` are therefore split into shards of about that size, and each pair of shards gets its own join key.
    """

    def join_pairs(
        left: DataFrame, right: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        return select_pairs(
            left.alias("a").join(right.alias("b").hint("merge"), list(join_keys))
        )

    def join_tiled(hot_df: DataFrame) -> DataFrame:
        shard_counts = hot_df.groupBy(*group_cols).agg(
            ceil(count("*") / tile_rows).alias("_parts")
        )
        with_counts = hot_df.join(shard_counts, list(group_cols))
        tile_keys = [*group_cols, "_part_a", "_part_b"]
        shard_expr = f"pmod(xxhash64({row_id}), _parts)"
        all_shards_expr = "explode(sequence(0, _parts - 1))"
        left = with_counts.selectExpr(
            *hot_df.columns, f"{shard_expr} AS _part_a", f"{all_shards_expr} AS _part_b"
        )
        right = with_counts.selectExpr(
            *hot_df.columns, f"{all_shards_expr} AS _part_a", f"{shard_expr} AS _part_b"
        )
        return join_pairs(
            repartition_hot_groups(left, *tile_keys),
            repartition_hot_groups(right, *tile_keys),
            tile_keys,
        )

    return apply_by_group_size(
        df,
        group_cols,
        tile_rows,
        lambda ordinary_df: join_pairs(ordinary_df, ordinary_df, group_cols),
        join_tiled,
    )


def aggregate_salt_mask(row_id: str) -> Column:
    """Aggregate a group's salts into a bitmask for :func:`salted_join_groups`. Merge masks with ``bit_or``."""
    return expr(f"bit_or(shiftleft(1L, {_salt(row_id)}))")


def salted_join_groups(
    df: DataFrame, groups: DataFrame, join_keys: Sequence[str], row_id: str
) -> DataFrame:
    """Join each row of ``df`` to its single matching row in ``groups``, salting ``join_keys`` to handle skew.

    ``groups`` must have a ``salts`` column from ``aggregate_salt_mask(row_id)``. Each group row is replicated once
    per salt in use, so hot groups are spread across tasks and single-row groups incur no extra copies.
    """
    replicated = groups.selectExpr("*", f"explode(sequence(0, {_SALTS - 1})) AS _salt")
    replicated = replicated.filter("getbit(salts, _salt) = 1").drop("salts")
    return (
        df.selectExpr("*", f"{_salt(row_id)} AS _salt")
        .join(replicated, [*join_keys, "_salt"])
        .drop("_salt")
    )


def _salt(row_id: str) -> str:
    return f"pmod(hash({row_id}), {_SALTS})"


def join_with_hot_key_salting(
    requests: DataFrame,
    lookup: DataFrame,
    join_key: str,
    request_id: str,
    rows_per_task: int,
) -> DataFrame:
    """Inner join ``requests`` to ``lookup`` on ``join_key``, salting only the hot keys.

    AQE cannot detect this skew because a hot key's input is small and only its output is large. An initial
    job therefore finds the keys with more than ``rows_per_task`` requests. Those requests are hashed across
    as many shards as needed, and the key's ``lookup`` rows are replicated to each shard. All other keys are
    joined unsalted, which preserves any existing partitioning of ``lookup``.
    """
    counts = requests.filter(f"{join_key} IS NOT NULL").groupBy(join_key).count()
    hot_keys = counts.selectExpr(
        join_key, f"ceil(count / {int(rows_per_task)}) AS _shards"
    ).filter("_shards > 1")
    if hot_keys.isEmpty():
        return requests.join(lookup, join_key)

    hot_keys = materialise_to_scratch(hot_keys, "hot-keys")
    salted = requests.join(hot_keys, join_key).selectExpr(
        "* EXCEPT (_shards)", f"pmod(hash({request_id}), _shards) AS _shard"
    )
    replicated = lookup.join(hot_keys, join_key).selectExpr(
        "* EXCEPT (_shards)", "explode(sequence(0, _shards - 1)) AS _shard"
    )
    hot_joined = repartition_hot_groups(salted, join_key, "_shard").join(
        repartition_hot_groups(replicated, join_key, "_shard").hint("merge"),
        [join_key, "_shard"],
    )
    return (
        requests.join(hot_keys, join_key, "left_anti")
        .join(lookup, join_key)
        .unionByName(hot_joined.drop("_shard"))
    )
