"""Quote service client that fetches daily series on the executors, one request per symbol."""

import json
import re
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
import warnings
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from itertools import count, islice

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from barflow.schemas import RESPONSES, SERIES_KEY

# Pickle this module by value so that executors can run it without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESPONSES_PER_BATCH = 256
_REDACTED_KEY = "[API key]"
_JSON_TOKEN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[][{}]|[^][{}",:\s]+')


@dataclass(frozen=True)
class Request:
    """A GET request. ``tags`` holds the other columns of the symbol's row, which a transport can use for routing."""

    url: str
    params: Mapping[str, str] = field(repr=False)
    timeout: float
    tags: Mapping[str, object]


# Sends a request and returns the status code and body. Raises if no response is received.
Transport = Callable[[Request], tuple[int, str | None]]


def http_get(request: Request) -> tuple[int, str]:
    """Send a GET request (the default transport). HTTP error statuses are returned rather than raised."""
    url = (
        request.url
        + ("&" if "?" in request.url else "?")
        + urllib.parse.urlencode(request.params)
    )
    try:
        response = urllib.request.urlopen(url, timeout=request.timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )


@dataclass(frozen=True)
class QuoteService:
    """Quote service client with endpoint, concurrency and rate limit settings.

    At most ``connections`` requests run concurrently, by default one per core, and each connection waits
    ``pause`` seconds after a request.
    """

    url: str
    api_key: str = field(repr=False)
    transport: Transport = http_get
    interval: str = "5min"
    timeout: float = 30.0
    connections: int | None = None
    pause: float = 0.0

    def daily_series(
        self, symbol: str, tags: Mapping[str, object]
    ) -> tuple[int | None, str | None]:
        """Fetch a symbol's daily series and return the status code and body, both ``None`` on a transport error."""
        # The service's query parameters.
        params = {
            "function": "TIME_SERIES_DAILY",
            "symbol": symbol,
            "interval": self.interval,
            "apikey": self.api_key,
        }
        try:
            status_code, body = self.transport(
                Request(self.url, params, self.timeout, tags)
            )
        except Exception as error:
            # Omit the error message: network errors often include the URL, which contains the API key.
            warnings.warn(
                f"requests to the quote service fail with {type(error).__name__}",
                RuntimeWarning,
                2,
            )
            return None, None
        return status_code, self._without_key(body)

    def _without_key(self, body: str | None) -> str | None:
        """Redact the API key, which quota notices and error pages may echo.

        Matches inside the series data are coincidental and left unchanged.
        """
        key_variants = {
            self.api_key,
            urllib.parse.quote_plus(self.api_key),
            self.api_key.replace("/", "\\/"),
        }
        key_pattern = re.compile(
            "|".join(map(re.escape, sorted(key_variants, key=len, reverse=True)))
        )
        if (
            not body
            or not self.api_key
            or not (key_pattern.search(body) or "\\" in body)
        ):
            return body
        try:
            json.loads(body, parse_int=str)
        except (ValueError, RecursionError):
            return key_pattern.sub(_REDACTED_KEY, body)
        return _redact_key_outside_series(body, key_pattern)


def _redact_key_outside_series(body: str, key_pattern: re.Pattern) -> str:
    """Redact ``key_pattern`` in strings and numbers outside the top-level series object, keeping the JSON valid."""
    depth, in_series, last_scalar = 0, False, None

    def redact_token(match: re.Match) -> str:
        nonlocal depth, in_series, last_scalar
        token = match[0]
        if token in ("{", "[", "]", "}"):
            depth += 1 if token in "{[" else -1
            in_series = depth > 1 and (
                in_series or (depth, token, last_scalar) == (2, "{", SERIES_KEY)
            )
            last_scalar = None
        elif not in_series:
            last_scalar = json.loads(token) if token.startswith('"') else token
            if last_scalar != SERIES_KEY and key_pattern.search(last_scalar):
                return json.dumps(
                    key_pattern.sub(_REDACTED_KEY, last_scalar),
                    ensure_ascii=token.isascii(),
                )
        return token

    return _JSON_TOKEN.sub(redact_token, body)


def fetch(symbols: DataFrame, service: QuoteService, first_seq: int = 0) -> DataFrame:
    """Fetch one response per row of ``symbols``. ``arrival_seq`` counts from ``first_seq`` and may have gaps.

    Every action on the result resends the requests, so write it to the landing zone before using it.
    """
    num_connections = (
        service.connections or symbols.sparkSession.sparkContext.defaultParallelism
    )
    arrow_schema = to_arrow_schema(RESPONSES)

    def fetch_response(arrival_seq: int, row: dict) -> dict:
        symbol = row.pop("symbol")
        fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
        response = service.daily_series(symbol, row)
        if service.pause:
            time.sleep(service.pause)
        return dict(
            zip(arrow_schema.names, (arrival_seq, symbol, fetched_at, *response))
        )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrival_seqs = count(
            first_seq + TaskContext.get().partitionId(), num_connections
        )
        responses = map(
            fetch_response,
            arrival_seqs,
            (row for batch in batches for row in batch.to_pylist()),
        )
        while response_batch := list(islice(responses, _RESPONSES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(response_batch, arrow_schema)

    # Repartition by a hash of the symbol. Using the symbol itself would look redundant with an earlier shuffle
    # and be optimised away, and Spark would then coalesce the small partitions, leaving a single connection.
    return symbols.repartition(num_connections, xxhash64("symbol")).mapInArrow(
        fetch_partition, RESPONSES
    )
