"""Helpers for running NumPy and Arrow code over a text column in batches of bounded byte size."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from xxhash import xxh64_intdigest

SLICE_BYTES = 2**20
_SHINGLE_BATCH_SIZE = 2**16


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to batches of complete texts.

    Nulls become empty strings, and invalid UTF-8 bytes become the replacement character.
    """

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([batch_fn(batch) for batch in slices(texts)])

    udf = arrow_udf(apply_in_batches, return_type)
    return lambda text: udf(make_valid_utf8(text.cast("string")))


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices, each at most ``SLICE_BYTES`` plus its first text. Nulls become empty strings."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    for start, stop in pairwise([0, *split_indices, len(texts)]):
        yield texts[start:stop].fill_null("")


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object from this package. Each Python worker deserialises it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(model))


@dataclass
class _PickleByValueWrapper:
    """Serialise with cloudpickle. Broadcasts use plain pickle, which needs the class installed on the executors."""

    model: object

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.model),)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. The words of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split each text on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        return cls(
            tokens.values.filter(pa.array(non_empty)),
            sizes_to_offsets(non_empty)[tokens.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def shingle_hashes(self, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the XXH64 hash of each shingle of ``length`` space-joined words, and each text's shingle offsets.

        A text with fewer words yields a single shingle, and a text with no words yields none.
        """
        counts = np.maximum(self.counts - length + 1, self.counts > 0)
        shingle_starts = concat_ranges(self.offsets[:-1], counts)
        text_ends = np.repeat(self.offsets[1:], counts)
        hashes = np.empty(len(shingle_starts), np.uint64)
        separator = pa.scalar(" ", self.values.type)
        for start in range(0, len(shingle_starts), _SHINGLE_BATCH_SIZE):
            batch = slice(start, start + _SHINGLE_BATCH_SIZE)
            word_indices = (shingle_starts[batch] + offset for offset in range(length))
            words = (
                self.values.take(pa.array(indices, mask=indices >= text_ends[batch]))
                for indices in word_indices
            )
            hashes[batch] = hash_strings(
                pc.binary_join_element_wise(*words, separator, null_handling="skip"),
                seed,
            )
        return hashes, sizes_to_offsets(counts)


def hash_strings(strings: pa.Array, seed: int) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum the rows between consecutive offsets, which must span ``values``. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], axis=0, dtype=dtype
    )
    return sums
