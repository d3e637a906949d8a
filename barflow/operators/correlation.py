"""Search for symbols with highly correlated returns, using locality-sensitive hashing (LSH) to avoid a cross join.

Correlation is the cosine of the angle between two centred series, and a random hyperplane separates them with
probability angle / pi (Charikar, 2002). Symbols on the same side of every hyperplane in a band are candidates.
A longer signature filters out nearly all false positives inside the join, and the rest are verified exactly.
Hot LSH buckets, such as those caused by a market-wide data error, are compared in tiles across the cluster.
"""

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, map_keys, map_values

from barflow.operators.quality import build_trading_calendar
from barflow.operators.skew import self_join_within_groups
from barflow.sources.folders import materialise_to_scratch

# This module runs on executors. Pickle it by value so it does not have to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SIGNATURE_WORDS = 4
_BITS_PER_WORD = 63
# Probability that two unrelated symbols agree on a bit, given their common exposure to the market.
_TYPICAL_AGREEMENT = 0.6
_CELLS_PER_BATCH = 2**21


@dataclass(frozen=True)
class _Bands:
    """LSH banding scheme: ``count`` bands of ``bits`` hyperplanes each, for series of length ``days``."""

    count: int
    bits: int
    days: int

    @classmethod
    def for_market(
        cls,
        num_symbols: int,
        num_days: int,
        bit_match_prob: float,
        false_negative_rate: float,
    ) -> "_Bands":
        """Size the bands for about one false positive per symbol, with enough to meet ``false_negative_rate``."""
        bits = min(
            math.ceil(-math.log(num_symbols + 2) / math.log(_TYPICAL_AGREEMENT)),
            _BITS_PER_WORD,
        )
        return cls(
            math.ceil(-math.log(false_negative_rate) / bit_match_prob**bits),
            bits,
            num_days,
        )

    def codes(self, days: pa.Array, returns: pa.Array) -> pa.Array:
        """Return each series' signature words, followed by its hash code for each band."""
        widths = [_BITS_PER_WORD] * _SIGNATURE_WORDS + [self.bits] * self.count
        codes = np.zeros((len(days), len(widths)), np.int64)
        batch_size = _CELLS_PER_BATCH // self.days + 1
        for start in range(0, len(days), batch_size):
            batch = slice(start, start + batch_size)
            series = np.zeros((len(days[batch]), self.days))
            rows = np.repeat(np.arange(len(series)), days[batch].value_lengths())
            series[rows, days[batch].flatten().to_numpy()] = (
                returns[batch].flatten().to_numpy()
            )
            series -= series.mean(axis=1, keepdims=True)
            for band, width in enumerate(widths):
                sign_bits = (
                    series @ np.random.default_rng(band).normal(size=(self.days, width))
                    > 0
                )
                codes[batch, band] = sign_bits @ (1 << np.arange(width))
        return pa.ListArray.from_arrays(
            len(widths) * np.arange(len(codes) + 1), codes.ravel()
        )


def correlated_pairs(
    bars: DataFrame,
    threshold: float = 0.9,
    min_returns: int = 60,
    false_negative_rate: float = 1e-3,
    tile_size: int = 2048,
) -> DataFrame:
    """Return the symbol pairs whose ``daily_return`` has a Pearson ``correlation`` of at least ``threshold``.

    ``bars`` must have one row per symbol and day, and is scanned more than once. Each series covers every date in
    ``bars``, with missing returns filled with 0. Constant series and those with fewer than ``min_returns`` returns
    are excluded. Reported correlations are exact, and ``shared_days`` counts the days on which both have a return.

    A pair at the threshold is missed with probability ``false_negative_rate``, and more correlated pairs less often.
    Lower thresholds cost more. Each join tile compares at most about ``tile_size`` symbols per side; this setting
    does not affect the result.
    """
    if not (0 < threshold <= 1 and 0 < false_negative_rate < 1 and tile_size > 0):
        raise ValueError(
            "the threshold must lie in (0, 1], the chance of a miss in (0, 1), and a tile hold a symbol"
        )
    calendar = materialise_to_scratch(build_trading_calendar(bars), "calendar")
    num_days = max(calendar.count(), 1)
    series = materialise_to_scratch(
        _build_return_series(bars.join(calendar, "date"), num_days, min_returns),
        "return-series",
    )
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    bands = _Bands.for_market(
        series.count(), num_days, bit_match_prob, false_negative_rate
    )
    pairs = _find_candidate_pairs(series, bands, bit_match_prob, tile_size)
    for side in "ab":
        pairs = pairs.join(
            series.toDF(*(f"{name}_{side}" for name in series.columns)),
            f"symbol_{side}",
        )
    products = "array_compact(map_values(map_zip_with(returns_a, returns_b, (day, a, b) -> a * b))) AS products"
    centred_dot_product = f"aggregate(products, 0D, (total, product) -> total + product) - total_a * total_b / {num_days}"
    correlation = (
        f"least(({centred_dot_product}) / (spread_a * spread_b), 1) AS correlation"
    )
    # Use a generator to block predicate pushdown, which would compute the correlation twice.
    metrics_expr = (
        f"inline(array(struct({correlation}, bigint(size(products)) AS shared_days)))"
    )
    scored_pairs = pairs.selectExpr("*", products).selectExpr(
        "symbol_a", "symbol_b", metrics_expr
    )
    return scored_pairs.filter(col("correlation") >= threshold)


def _build_return_series(bars: DataFrame, num_days: int, min_returns: int) -> DataFrame:
    """Build each eligible symbol's ``returns`` by day, their ``total`` and their centred L2 norm, ``spread``."""
    returns = bars.filter("daily_return IS NOT NULL").selectExpr(
        "symbol", "day_number", "double(daily_return) AS value"
    )
    series = returns.groupBy("symbol").agg(
        expr(
            "map_from_entries(sort_array(collect_list(struct(day_number, value)))) AS returns"
        ),
        expr("sum(value) AS total"),
        expr(
            f"sqrt(count(*) * (var_pop(value) + pow(avg(value), 2) * (1 - count(*) / {num_days}))) AS spread"
        ),
    )
    return series.filter(f"size(returns) >= {int(min_returns)} AND spread > 0")


def _find_candidate_pairs(
    series: DataFrame, bands: _Bands, bit_match_prob: float, tile_size: int
) -> DataFrame:
    def encode(days: pa.Array, returns: pa.Array) -> pa.Array:
        return bands.codes(days, returns)

    codes = arrow_udf(encode, "array<long>")(map_keys("returns"), map_values("returns"))
    banded = materialise_to_scratch(
        series.select("symbol", codes.alias("codes")), "codes"
    ).selectExpr(
        "symbol",
        *(f"codes[{word}] AS word_{word}" for word in range(_SIGNATURE_WORDS)),
        f"posexplode(slice(codes, {_SIGNATURE_WORDS + 1}, {bands.count})) AS (band, code)",
    )
    hamming_distance = " + ".join(
        f"bit_count(a.word_{word} ^ b.word_{word})" for word in range(_SIGNATURE_WORDS)
    )
    expected = _SIGNATURE_WORDS * _BITS_PER_WORD * (1 - bit_match_prob)
    # Allow six standard deviations, so false negatives here are negligible compared with those from banding.
    distance_filter = f"{hamming_distance} <= {math.ceil(expected + 6 * math.sqrt(expected * bit_match_prob)) + 2}"

    def filter_candidates(joined: DataFrame) -> DataFrame:
        pairs = joined.filter(f"a.symbol < b.symbol AND {distance_filter}")
        return pairs.selectExpr("a.symbol AS symbol_a", "b.symbol AS symbol_b")

    return self_join_within_groups(
        banded, ["band", "code"], "symbol", tile_size, filter_candidates
    ).distinct()
