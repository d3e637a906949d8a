"""Tests for fetching and landing responses using stub transports (no network). The URL and API key are fake."""

import io
import os
import urllib.error
import urllib.request
import urllib.response
import uuid
from datetime import datetime
from email import message_from_string

import pytest
from pyspark import TaskContext

from barflow import schemas
from barflow.plans.loading import fetch_and_land
from barflow.sources.folders import Folder
from barflow.sources.landing import Landing
from barflow.sources.quote_service import QuoteService
from tests.builders import make_df, make_response, collect_sorted
from tests.physical import stages_run
from tests.settings import list_scratch_folders

URL = "https://quotes.invalid/query"
API_KEY = "made/up+key"


def make_recording_service(log_folder: str) -> QuoteService:
    """Build a service that logs each request to its own file, since the transport runs in worker processes."""

    def transport(request):
        symbol = request.params["symbol"]
        key = request.params["apikey"]
        with open(
            os.path.join(log_folder, uuid.uuid4().hex), "w", encoding="utf-8"
        ) as log:
            log.write(symbol)
        if symbol == "DOWN":
            raise OSError(f"cannot reach {request.url}?apikey={key}")
        if symbol == "QUOTA":
            return 429, f"key {key} is used up"
        return 200, f"{request.params['function']}\nof {symbol}"

    return QuoteService(URL, API_KEY, transport, connections=2)


def watchlist(spark, *symbols):
    return make_df(spark, [(symbol,) for symbol in symbols], schemas.WATCHLIST)


def test_resumed_run_fetches_and_lands_each_symbol_once(spark, tmp_path):
    (tmp_path / "log").mkdir()
    service = make_recording_service(str(tmp_path / "log"))
    landing = Landing(Folder(spark, tmp_path / "landing"))
    fetch_and_land(watchlist(spark, "A", "DOWN"), service, landing, "monday")
    full_watchlist_df = watchlist(spark, "A", "A", "a ", "Å", "", None, "DOWN", "QUOTA")
    fetch_and_land(full_watchlist_df, service, landing, "monday")
    landed_df = fetch_and_land(full_watchlist_df, service, landing, "monday")

    assert collect_sorted(landed_df, "symbol", "status_code", "body") == [
        ("", 200, "TIME_SERIES_DAILY\nof "),
        ("A", 200, "TIME_SERIES_DAILY\nof A"),
        ("DOWN", None, None),
        ("QUOTA", 429, "key [API key] is used up"),
        ("a ", 200, "TIME_SERIES_DAILY\nof a "),
        ("Å", 200, "TIME_SERIES_DAILY\nof Å"),
    ]
    requested_symbols = sorted(
        path.read_text("utf-8") for path in (tmp_path / "log").iterdir()
    )
    assert requested_symbols == ["", "A", "DOWN", "QUOTA", "a ", "Å"]
    assert not [
        path
        for path in tmp_path.rglob("*")
        if path.is_file() and API_KEY.encode() in path.read_bytes()
    ]
    assert API_KEY not in repr(service)

    monday_seqs = [seq for (seq,) in collect_sorted(landed_df, "arrival_seq")]
    tuesday_seq = (
        fetch_and_land(watchlist(spark, "DOWN"), service, landing, "tuesday")
        .first()
        .arrival_seq
    )
    assert len(set(monday_seqs)) == 6 and tuesday_seq > max(monday_seqs)
    assert landing.read().count() == 7


def test_interrupted_run_preserves_committed_responses(spark, tmp_path):
    class FailingLandingZone(Landing):
        commits = 0

        def write(self, responses, run):
            if self.commits == 2:
                raise InterruptedError
            self.commits += 1
            super().write(responses, run)

    (tmp_path / "log").mkdir()
    service = make_recording_service(str(tmp_path / "log"))
    folder = Folder(spark, tmp_path / "landing")
    symbols = sorted(f"S{i}" for i in range(40))
    with pytest.raises(InterruptedError):
        fetch_and_land(
            watchlist(spark, *symbols), service, FailingLandingZone(folder), "monday"
        )
    assert 10 < Landing(folder).read().count() < 30
    landed_df = fetch_and_land(
        watchlist(spark, *symbols), service, Landing(folder), "monday"
    )
    assert collect_sorted(landed_df, "symbol") == [(symbol,) for symbol in symbols]
    assert (
        sorted(path.read_text("utf-8") for path in (tmp_path / "log").iterdir())
        == symbols
    )


@pytest.mark.parametrize(
    ("requests_per_commit", "commits"), [(500, 4), (30, 5), (16, 10)]
)
def test_pending_symbols_are_read_once_regardless_of_batch_count(
    spark, tmp_path, requests_per_commit, commits
):
    symbols = sorted(f"S{i}" for i in range(300))
    service = QuoteService(URL, API_KEY, lambda _: (200, ""), connections=2)
    landing = Landing(Folder(spark, tmp_path))
    with stages_run(spark) as stages:
        landed_df = fetch_and_land(
            watchlist(spark, *symbols), service, landing, "monday", requests_per_commit
        )
    batch_sizes = [stage.rows_read for stage in stages if stage.rows_read]
    assert (len(batch_sizes), sum(batch_sizes)) == (commits, len(symbols))
    assert max(batch_sizes) < 1.3 * len(symbols) / commits
    assert collect_sorted(landed_df, "symbol") == [(symbol,) for symbol in symbols]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(None, "east")], []),
        (
            [("", None), ("", None), ("a=b/c", "west")],
            [("", "{'route': None}"), ("a=b/c", "{'route': 'west'}")],
        ),
    ],
)
def test_edge_case_watchlists_pass_only_their_own_tags_to_transport(
    spark, tmp_path, rows, expected
):
    service = QuoteService(URL, API_KEY, lambda request: (200, str(request.tags)))
    scratch_before = list_scratch_folders(spark)
    tagged_df = make_df(spark, rows, "symbol STRING, route STRING")
    for _ in range(2):
        landed_df = fetch_and_land(
            tagged_df, service, Landing(Folder(spark, tmp_path)), "monday"
        )
        assert collect_sorted(landed_df, "symbol", "body") == expected
    assert list_scratch_folders(spark) == scratch_before


SERIES = '"Time Series (Daily)": {"2024-01-02": {"4. close": "10.1234", "5. volume": 1234, "}": "\\"1234"}}'


@pytest.mark.parametrize(
    ("answered", "landed"),
    [
        (f"{{{SERIES}}}", f"{{{SERIES}}}"),
        (
            f'{{"a": "key 1234",\n {SERIES}, "b": [1234]}}',
            f'{{"a": "key [API key]",\n {SERIES}, "b": ["[API key]"]}}',
        ),
        (
            '{"a": {"Time Series (Daily)": {"b": "1234"}}}',
            '{"a": {"Time Series (Daily)": {"b": "[API key]"}}}',
        ),
        (
            '{"Time Series (Daily)": "no key 1234"}',
            '{"Time Series (Daily)": "no key [API key]"}',
        ),
        (r'{"a": "\u1234", "b": "\u0031234"}', r'{"a": "\u1234", "b": "[API key]"}'),
        ("<p>1234</p>", "<p>[API key]</p>"),
    ],
)
def test_api_key_is_redacted_only_outside_time_series(answered, landed):
    assert QuoteService(URL, "1234", lambda _: (200, answered)).daily_series(
        "A", {}
    ) == (200, landed)


def test_small_watchlist_uses_all_connections(spark, tmp_path):
    connections = int(spark.conf.get("spark.sql.shuffle.partitions"))
    service = QuoteService(
        URL,
        API_KEY,
        lambda _: (200, str(TaskContext.get().partitionId())),
        connections=connections,
    )
    watchlist_df = watchlist(spark, *(f"S{i}" for i in range(200)))
    landed_df = fetch_and_land(
        watchlist_df, service, Landing(Folder(spark, tmp_path)), "monday"
    )
    assert len(set(collect_sorted(landed_df, "body"))) == connections
    assert len(set(collect_sorted(landed_df, "arrival_seq"))) == 200


def test_worker_crash_does_not_duplicate_responses(spark, tmp_path):
    crash_marker = str(tmp_path / "crashed")
    received_requests = []

    def transport(request):
        received_requests.append(request)
        if len(received_requests) == 700 and not os.path.exists(crash_marker):
            os.mkdir(crash_marker)
            os._exit(1)
        return 200, request.params["symbol"]

    symbols = sorted(f"S{i}" for i in range(4000))
    service = QuoteService(URL, API_KEY, transport, connections=1)
    landing = Landing(Folder(spark, tmp_path / "landing"))
    landed_df = fetch_and_land(
        watchlist(spark, *symbols), service, landing, "monday", requests_per_commit=1000
    )
    assert os.path.exists(crash_marker)
    assert collect_sorted(landed_df, "symbol", "body") == [
        (symbol, symbol) for symbol in symbols
    ]


def test_default_transport_encodes_query_and_handles_errors(monkeypatch):
    calls = []

    def urlopen(url, timeout):
        calls.append((url, timeout))
        headers = message_from_string("Content-Type: application/json; charset=latin-1")
        if "BUSY" in url:
            raise urllib.error.HTTPError(
                url, 503, "busy", headers, io.BytesIO(url.encode())
            )
        if "DOWN" in url:
            raise urllib.error.URLError(url)
        return urllib.response.addinfourl(
            io.BytesIO("é".encode("latin-1")), headers, url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    service = QuoteService(URL, API_KEY, timeout=3)
    assert service.daily_series("A&B", {}) == (200, "é")
    query = (
        "function=TIME_SERIES_DAILY&symbol=A%26B&interval=5min&apikey=made%2Fup%2Bkey"
    )
    assert calls == [(f"{URL}?{query}", 3)]
    status, body = service.daily_series("BUSY", {})
    assert status == 503 and body.endswith("apikey=[API key]")
    with pytest.warns(RuntimeWarning, match="fail with URLError$"):
        assert service.daily_series("DOWN", {}) == (None, None)


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_responses_round_trip_through_landing_zone(spark, tmp_path, compression):
    bodies = [
        None,
        "",
        " ",
        "null",
        "a\r\nb\n",
        '"\\n\\"',
        "é—😀\u2028\x00\x7f\ufeff",
        '{"cut": "off',
        "x" * 300_000,
    ]
    fetched_at = datetime(2024, 10, 6, 2, 30, 1, 123456)
    rows = [
        make_response(seq, " Å\n", body, seq or None, fetched_at)
        for seq, body in enumerate(bodies)
    ]
    landing = Landing(Folder(spark, tmp_path), compression)
    landing.write(make_df(spark, rows, schemas.RESPONSES), "2024-10-06")
    assert collect_sorted(landing.read()) == rows


def test_corrupt_landing_file_fails_read(spark, tmp_path):
    (tmp_path / "run").mkdir()
    (tmp_path / "run" / "part-0.json").write_text(
        '{"arrival_seq": 1, "symbol": "A", "bo'
    )
    with pytest.raises(Exception, match="part-0.json"):
        Landing(Folder(spark, tmp_path)).read().collect()


@pytest.mark.parametrize("run", ["", "../elsewhere", "_hidden", "a*"])
def test_invalid_run_names_are_rejected(spark, tmp_path, run):
    with pytest.raises(ValueError, match="name"):
        Landing(Folder(spark, tmp_path)).has(run)
