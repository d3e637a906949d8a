"""Pack tokenized documents into as few fixed-length training sequences as possible.

``tokenize_and_split`` tokenizes documents into pieces, ``pack_sequences`` assigns each piece a sequence and offset,
and ``assemble_sequences`` builds the sequences.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from barflow.llm.batches import share, slices
from barflow.llm.evolution import Island
from barflow.llm.frames import column, text_or_empty
from barflow.llm.tokenizer import CompiledTokenizer
from barflow.operators.skew import first_per_group, repartition_hot_groups
from barflow.sources.folders import materialise_to_scratch

_BYTES_PER_ID = 4
_POPULATION_SCHEMA = (
    "shard long, island int, lengths array<int>, bins array<int>, fitness double"
)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the island-model genetic algorithm used by ``pack_sequences``.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, which bounds task memory at any corpus size
    and costs less than one extra sequence per shard. Each shard is packed by ``islands`` separate populations. In
    each of the ``epochs``, an island produces ``children`` offspring, then migrates its best packing to the next island.
    """

    shard_pieces: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 5
    children: int = 25
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(
                self.shard_pieces,
                self.islands,
                self.epochs,
                self.population - 1,
                self.children,
                self.seed + 1,
            )
            < 1
        ):
            raise ValueError(
                f"{self} needs positive sizes, two parents and a seed that is not negative"
            )


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = 4096,
    separator_id: int = 1,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row, append ``separator_id``, and split the result only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and
    ``ids`` (little-endian uint32). Null or empty text yields only the separator. Each row is treated as a separate
    document, even if its id is null or duplicated. Other columns are dropped.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer = share(docs.sparkSession, CompiledTokenizer(tokenizer_path))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Token ids take more memory than the source text, so yield each slice before reading the next.
        for texts in chain.from_iterable(map(slices, batches)):
            ids, offsets = tokenizer.value.encode(texts)
            ids = np.insert(ids, offsets[1:], separator_id).astype("<u4")
            offsets = (_BYTES_PER_ID * (offsets + np.arange(len(offsets)))).astype(
                np.int32
            )
            yield pa.Array.from_buffers(
                pa.binary(),
                len(texts),
                [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
            )

    text = make_valid_utf8(text_or_empty(text_col))
    encoded = docs.select(column(id_col), arrow_udf(encode, "binary")(text)).toDF(
        "doc_id", "ids"
    )
    n_tokens = f"length(ids) DIV {_BYTES_PER_ID}"
    capacity = int(capacity)
    return encoded.selectExpr(
        "*", f"posexplode(sequence(0L, {n_tokens} - 1, {capacity})) AS (piece, start)"
    ).selectExpr(
        "doc_id",
        "piece",
        "start",
        f"least({capacity}, {n_tokens} - start) AS length",
        f"substring(ids, int({_BYTES_PER_ID} * start + 1), {_BYTES_PER_ID * capacity}) AS ids",
    )


def pack_sequences(
    pieces: DataFrame,
    capacity: int = 4096,
    search: SearchConfig = SearchConfig(),
    length_col: str = "length",
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within that sequence, overwriting those columns if present.

    Pieces in a sequence are contiguous from offset 0 and total at most ``capacity``. No shard uses more sequences
    than best-fit decreasing would. The search uses only lengths; other columns are joined back once.

    Duplicate rows are packed separately. A null or negative length counts as zero, and a length over ``capacity``
    fills a sequence. Empty input returns an empty DataFrame.
    """
    payload_cols = [
        column(name) for name in pieces.drop("sequence_id", "offset").columns
    ]
    length = least(greatest(column(length_col), lit(0)), lit(capacity)).cast("int")
    indexed = pieces.select(
        monotonically_increasing_id(), length, struct(*payload_cols)
    ).toDF("item", "length", "piece")
    indexed = materialise_to_scratch(indexed, "pieces")
    shard = pmod(
        xxhash64("item"), lit(indexed.count() // search.shard_pieces + 1)
    ).alias("shard")
    shards = indexed.groupBy(shard).agg(
        expr("sort_array(collect_list(struct(item, length))) AS items")
    )

    packings = _search_best_packings(
        shards.selectExpr("shard", "items.length AS lengths"), capacity, search
    )
    assignments = (
        shards.join(packings.hint("merge"), "shard")
        .selectExpr(
            "shard",
            "inline(arrays_zip(items.item, items.length, bins)) AS (item, length, bin)",
        )
        .selectExpr(
            "item",
            "shiftleft(shard, 32) + bin AS sequence_id",
            "sum(length) OVER (PARTITION BY shard, bin ORDER BY item) - length AS `offset`",
        )
    )
    return indexed.join(assignments.hint("merge"), "item").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one row per training sequence: ``sequence_id``, token ``ids`` and ``pieces`` for attention masking."""
    members = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(members.alias("members"))
        .select(
            "sequence_id",
            expr(
                "aggregate(members.ids, X'', (ids, more) -> concat(ids, more)) AS ids"
            ),
            transform("members", lambda member: member.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def _search_best_packings(
    shards: DataFrame, capacity: int, search: SearchConfig
) -> DataFrame:
    """Return the best ``bins`` found per shard. Each island is a group of rows; migration is the shuffle between epochs."""
    population = shards.selectExpr(
        "shard",
        f"explode(sequence(0, {search.islands - 1})) AS island",
        "lengths",
        "CAST(NULL AS array<int>) AS bins",
    )
    for epoch in range(search.epochs):
        islands = repartition_hot_groups(population, "shard", "island").groupBy(
            "shard", "island"
        )
        population = islands.applyInPandas(
            _make_epoch_function(epoch, capacity, search), _POPULATION_SCHEMA
        )
    return first_per_group(
        population.drop("lengths"), ["shard"], "fitness DESC, bins"
    ).select("shard", "bins")


def _make_epoch_function(
    epoch: int, capacity: int, search: SearchConfig
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return a function that evolves one island for one epoch.

    The function is seeded and independent of row order, so task retries are deterministic.
    """

    def evolve_island(population: pd.DataFrame) -> pd.DataFrame:
        shard, island_id, lengths = population.iloc[0][["shard", "island", "lengths"]]
        island = Island(
            lengths.astype(np.int64),
            capacity,
            np.random.default_rng([search.seed, shard, island_id, epoch]),
        )
        initial_packings = sorted(population["bins"].dropna(), key=np.ndarray.tobytes)
        survivors = island.evolve(initial_packings, search.population, search.children)
        assignments = [
            ((island_id + 1) % search.islands, survivors[0]),
            *((island_id, bins) for bins in survivors),
        ]
        rows = [
            (shard, target_id, lengths, bins.astype(np.int32), island.fitness(bins))
            for target_id, bins in assignments
        ]
        return pd.DataFrame(
            rows, columns=["shard", "island", "lengths", "bins", "fitness"]
        )

    return evolve_island
