"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998).

A source's sampling rate is its target divided by its size. Every document gets the integer part of that rate as
copies, and the fractional parts use dependent rounding. Each pivotal step randomly transfers mass between two
documents until one has all or none of an extra copy, preserving the total word count and both expected values.
The undecided document advances to the next step. Steps run as a tree reduction over small groups, so a source of
any size is distributed across the cluster.

One document remains undecided at the root, and it tends to be the longest. Long documents are therefore sampled
first, and the short ones absorb their rounding error. The last short document is rounded to the nearest whole copy.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_size,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from barflow.llm.frames import column, text_or_empty
from barflow.sources.folders import materialise_to_scratch

# Per-source weights: a DataFrame with ``source`` and ``weight`` columns, or a mapping.
Weights = DataFrame | Mapping[str | None, float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_QUOTA_COLUMNS = ["source", "source_size", "target", "whole_copies"]


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``share`` times the corpus word count, with at most ``max_copies`` of any document.

    A document counts as long if rounding it could miss its source's target by more than the relative ``tolerance``.
    """

    share: float = 1.0
    max_copies: int = 3
    seed: int = 0
    fan_in: int = 64
    tolerance: float = 0.01

    def __post_init__(self) -> None:
        if (
            min(self.share, self.tolerance) < 0
            or self.max_copies < 1
            or self.fan_in < 2
        ):
            raise ValueError(
                f"{self} needs shares of at least 0, at least one copy and a fan-in of at least 2"
            )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    config: MixConfig = MixConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each document.

    Sizes are word counts, split on ASCII whitespace. Targets are proportional to weight, and any amount a source
    cannot supply within ``max_copies`` is redistributed to the others. The number of words sampled from a source
    depends only on the rows and the seed. It deviates from the target by at most half a document, and by at most
    ``tolerance`` if the source's short documents total at least the size of its longest.

    Null or empty text has size 0 and no copies. Null is a valid source, and sources without a positive weight are
    not sampled. Rows with the same id (including null) and source form one document of their combined size. Other
    columns are dropped, and empty input gives empty output.
    """
    word_counts = docs.select(
        column(id_col),
        column(source_col),
        regexp_count(text_or_empty(text_col), lit(_WORD_PATTERN)),
    )
    doc_sizes = (
        word_counts.toDF("doc_id", "source", "size")
        .groupBy("doc_id", "source")
        .agg(F.sum("size").alias("size"))
    )
    doc_sizes = materialise_to_scratch(doc_sizes, "document-sizes")
    quotas, max_leaves = _compute_quotas(doc_sizes, weights, config)
    docs_with_quotas = doc_sizes.join(quotas, expr("source <=> quota_source"))
    is_long = col("size") > 2 * config.tolerance * col("target")

    long_docs = materialise_to_scratch(
        _run_tree_pivotal_sampling(
            docs_with_quotas.filter(is_long), max_leaves, config
        ),
        "long-documents",
    )
    last_long_docs = materialise_to_scratch(
        _round_last_long_document(
            long_docs.filter("is_last"), docs_with_quotas.filter(~is_long)
        ),
        "settled-documents",
    )
    adjusted_fractions = last_long_docs.selectExpr(
        "source AS settled_source", "fraction_left"
    )
    short_docs = docs_with_quotas.filter(~is_long).join(
        adjusted_fractions, expr("source <=> settled_source"), "left"
    )
    short_docs = _run_tree_pivotal_sampling(
        short_docs.withColumn("fraction", coalesce("fraction_left", "fraction")),
        max_leaves,
        config,
    )

    rounded_docs = (
        long_docs.filter("NOT is_last")
        .unionByName(last_long_docs.drop("fraction_left"))
        .unionByName(short_docs)
    )
    copies_expr = "IF(size = 0, 0, whole_copies + int(2 * mass > size)) AS copies"
    return rounded_docs.selectExpr(
        "doc_id", "source", "size", "source_size", "target", copies_expr
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    config: MixConfig = MixConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the mixed corpus, repeating each unmodified row by its copy count from ``plan_mix``."""
    plan = plan_mix(docs, weights, config, id_col, text_col, source_col).filter(
        "copies > 0"
    )
    plan = plan.selectExpr("struct(doc_id, source) AS document", "copies")
    join_key = struct(
        column(id_col).alias("doc_id"), column(source_col).alias("source")
    )
    sampled_docs = docs.select(
        join_key.alias("document"), struct("*").alias("row")
    ).join(plan, "document")
    return sampled_docs.selectExpr("row", "explode(sequence(1, copies))").select(
        "row.*"
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last.

    Sources are ranked within range partitions and offset by partition counts, so this scales to any number of them.
    """
    sorted_sources = (
        docs.select(column(source_col).alias("source"))
        .distinct()
        .orderBy(asc_nulls_last("source"))
    )
    sources = materialise_to_scratch(
        sorted_sources.withColumn("part", spark_partition_id()), "sources"
    )
    partition_offsets = (
        sources.groupBy("part")
        .count()
        .selectExpr("part", "sum(count) OVER (ORDER BY part) - count AS before")
    )
    rank = expr(
        "before + row_number() OVER (PARTITION BY part ORDER BY source NULLS LAST) - 1"
    )
    weight = lit([float(weight) for weight in cycle])[(rank % len(cycle)).cast("int")]
    return sources.join(partition_offsets, "part").select(
        "source", weight.alias("weight")
    )


def _compute_quotas(
    doc_sizes: DataFrame, weights: Weights, config: MixConfig
) -> tuple[DataFrame, int]:
    """Return each source's target and sampling rate, and the maximum leaf count of any source's reduction tree."""
    if isinstance(weights, Mapping):
        names = lit(list(weights)).cast("array<string>")
        values = lit(list(weights.values())).cast("array<double>")
        weights = (
            doc_sizes.sparkSession.range(1)
            .select(inline(arrays_zip(names, values)))
            .toDF("source", "weight")
        )
    # Cast to decimal so that the sum does not depend on aggregation order.
    weights = weights.selectExpr(
        "source", "CAST(greatest(weight, 0) AS decimal(28,12)) AS weight"
    )
    sources = (
        doc_sizes.unionByName(weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            expr("coalesce(sum(weight), 0) AS weight"),
            expr(f"ceil(count(size) / {config.fan_in}) AS leaves"),
        )
    )
    sources = materialise_to_scratch(sources.filter("leaves > 0"), "source-sizes")
    total_words, max_leaves = sources.selectExpr(
        "coalesce(sum(source_size), 0)", "coalesce(max(leaves), 1)"
    ).first()

    capacity = col("source_size") * config.max_copies
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= capacity
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, col("weight")))
        ).first()
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (
                    config.share * total_words - (capped_words or 0)
                )
                / float(uncapped_weight)
            )
            <= words_per_weight
        ):
            break
        words_per_weight = next_words_per_weight

    rate_expr = "coalesce(try_divide(target, source_size), 0)"
    quotas = sources.withColumn(
        "target", least(col("weight") * words_per_weight, capacity.cast("double"))
    ).selectExpr(
        "source AS quota_source",
        "source_size",
        "target",
        "leaves",
        f"int({rate_expr}) AS whole_copies",
        f"{rate_expr} % 1 AS fraction",
    )
    return quotas, max_leaves


def _run_tree_pivotal_sampling(
    docs: DataFrame, num_leaves: int, config: MixConfig
) -> DataFrame:
    """Round each document's ``mass`` (in words) to 0 or its size, except one per source flagged ``is_last``."""
    key = xxhash64("doc_id", "source", lit(config.seed))
    mass = col("fraction") * col("size")
    undecided = docs.select(
        *_QUOTA_COLUMNS,
        pmod(key, col("leaves")).alias("node"),
        struct(key.alias("key"), "doc_id", "size", mass.alias("mass")).alias("entrant"),
    )
    decided = []
    outcome = _run_pivotal_sampling(col("entrants"))
    while num_leaves:
        nodes = undecided.groupBy(*_QUOTA_COLUMNS, "node").agg(
            sort_array(collect_list("entrant")).alias("entrants")
        )
        nodes = nodes.withColumn("outcome", outcome)
        decided.append(
            nodes.selectExpr(
                *_QUOTA_COLUMNS, "inline(outcome.decided)", "false AS is_last"
            )
        )
        undecided = nodes.selectExpr(
            *_QUOTA_COLUMNS,
            f"node DIV {config.fan_in} AS node",
            "outcome.undecided AS entrant",
        )
        num_leaves = 0 if num_leaves == 1 else -(-num_leaves // config.fan_in)
    return reduce(
        DataFrame.unionByName,
        decided,
        undecided.selectExpr(*_QUOTA_COLUMNS, "entrant.*", "true AS is_last"),
    )


def _round_last_long_document(
    last_long_docs: DataFrame, short_docs: DataFrame
) -> DataFrame:
    """Round each source's last long document and compute the ``fraction_left`` that preserves the source's word count.

    The document is sampled at its inclusion probability if the short documents can compensate for either outcome.
    Otherwise it is rounded in the direction that minimises the deviation from the target.
    """
    short_totals = (
        short_docs.groupBy("source", "fraction")
        .sum("size")
        .toDF("pool_source", "fraction", "pool")
    )
    size = col("size")
    short_words = zeroifnull("pool")
    total_mass = col("mass") + short_words * zeroifnull("fraction")
    excess = greatest(size - total_mass, lit(0))
    shortfall = greatest(total_mass - short_words, lit(0))
    is_sampled = when(
        excess == shortfall, _draw(col("key")) * size < col("mass")
    ).otherwise(excess < shortfall)
    mass = size * is_sampled.cast("double")
    fraction_left = least(
        greatest(try_divide(total_mass - mass, short_words), lit(0)), lit(1)
    )
    joined = last_long_docs.join(short_totals, expr("source <=> pool_source"), "left")
    return joined.withColumns({"mass": mass, "fraction_left": fraction_left}).drop(
        *short_totals.columns
    )


def _run_pivotal_sampling(candidates: Column) -> Column:
    """Apply pivotal steps in order, leaving one candidate ``undecided`` and the rest ``decided`` (full or no mass)."""
    initial_state = _build_sampling_state(candidates[0], F.slice(candidates, 1, 0))
    return aggregate(
        F.slice(candidates, 2, array_size(candidates)),
        initial_state,
        _apply_pivotal_step,
    )


def _apply_pivotal_step(state: Column, candidate: Column) -> Column:
    pivot = state["undecided"]
    total_mass = pivot["mass"] + candidate["mass"]

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        decided_with_recipient = array_append(
            state["decided"],
            recipient.withField("mass", recipient["size"].cast("double")),
        )
        decided_with_donor = array_append(
            state["decided"], donor.withField("mass", lit(0.0))
        )
        overflow_state = _build_sampling_state(
            donor.withField("mass", total_mass - recipient["size"]),
            decided_with_recipient,
        )
        return when(total_mass >= recipient["size"], overflow_state).otherwise(
            _build_sampling_state(
                recipient.withField("mass", total_mass), decided_with_donor
            )
        )

    max_gain = least(pivot["size"] - pivot["mass"], candidate["mass"])
    max_loss = least(pivot["mass"], candidate["size"] - candidate["mass"])
    # This probability makes the pivot's expected gain equal its expected loss.
    pivot_gains_mass = (
        _draw(pivot["key"], candidate["key"]) * (max_gain + max_loss) < max_loss
    )
    return when(pivot_gains_mass, transfer_mass(pivot, candidate)).otherwise(
        transfer_mass(candidate, pivot)
    )


def _draw(*keys: Column) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53


def _build_sampling_state(undecided: Column, decided: Column) -> Column:
    return struct(undecided.alias("undecided"), decided.alias("decided"))
