"""URL filtering with wildcard allow/block rules, evaluated together in a bit-parallel automaton.

Each character of each rule is one bit in a state vector that spans as many 64-bit words as needed. Consuming a
character takes one shift and two masks (Shift-And; Baeza-Yates and Gonnet, 1992), with no backtracking.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, regexp_extract, translate

from barflow.llm.batches import share, make_text_udf, utf8_bytes
from barflow.llm.frames import text_or_empty

ALLOW, BLOCK = "allow", "block"

# The masks take 64 bytes per state, so this caps the broadcast size at 64 MB.
MAX_STATES = 2**20
_STATE_WORDS_PER_BATCH = 2**18
# Separates host from path in the canonical form; it cannot occur in either.
_HOST_PATH_SEPARATOR = "#"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``.

    In both parts, ``*`` matches any sequence of characters and ``?`` matches one. Wildcards never cross the
    boundary between host and path.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or _HOST_PATH_SEPARATOR in str(self)
            or "/" in self.host
        ):
            raise ValueError(
                f"{self!r} needs the verdict {ALLOW} or {BLOCK}, a host and a path"
            )

    def __str__(self) -> str:
        return self.host + self.path


def apply_url_rules(
    pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and its ``verdict``, replacing any columns with those names.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lower-cased. The path
    runs from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The longest
    matching rule takes precedence; ties go to block rules, then to the first listed. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    URLs are never truncated and no shuffle is needed. Duplicate rows are kept, and empty input gives empty output.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
    )
    outcomes = [*((str(rule), rule.verdict) for rule in ranked_rules), (None, default)]
    outcomes = pa.array(
        outcomes, pa.struct({"rule": pa.string(), "verdict": pa.string()})
    )
    broadcast_rules = share(pages.sparkSession, (Automaton(ranked_rules), outcomes))

    def match_rules(urls: pa.Array) -> pa.Array:
        automaton, outcomes_by_rule = broadcast_rules.value
        return outcomes_by_rule.take(automaton.first_fitting(urls))

    host, path = extract_host_and_path(text_or_empty(url_col))
    outcome = make_text_udf(match_rules, "rule string, verdict string")(
        concat(lit("."), host, lit(_HOST_PATH_SEPARATOR), path)
    )
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": outcome["rule"],
            "verdict": outcome["verdict"],
        }
    )


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return host, regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


class Automaton:
    """Matches each rule's glob ``*.host#path*`` against canonical URLs ``.host#path``, byte by byte."""

    def __init__(self, rules: Sequence[Rule]):
        globs = [
            b"*."
            + rule.host.encode().lower()
            + f"{_HOST_PATH_SEPARATOR}{rule.path}*".encode()
            for rule in rules
        ]
        num_states = sum(len(glob) - glob.count(b"*") + 1 for glob in globs)
        if num_states > MAX_STATES:
            raise ValueError(
                f"the rules need {num_states} states, and an automaton holds {MAX_STATES}"
            )
        self._words = num_states // 64 + 1
        # Per-byte transition masks: states entered from their predecessor, and states with a self-loop.
        self._enters = np.zeros((256, self._words), np.uint64)
        self._stays = np.zeros((256, self._words), np.uint64)
        self._initial, self._accepting = np.zeros((2, self._words), np.uint64)
        last_states = [-1]
        for glob in globs:
            last_states.append(self._add(glob, last_states[-1] + 1))
        self._last_states = np.array(last_states[1:], np.int64)

    def _add(self, glob: bytes, state: int) -> int:
        """Add a glob's states starting at ``state`` and return its accepting state."""
        all_bytes = np.arange(256)
        not_separator = all_bytes != ord(_HOST_PATH_SEPARATOR)
        is_continuation = all_bytes & 0xC0 == 0x80
        _set_bit(self._initial, ..., state)
        for byte in glob:
            if byte == ord("*"):
                _set_bit(self._stays, not_separator, state)
                continue
            state += 1
            if byte == ord("?"):
                _set_bit(self._enters, not_separator & ~is_continuation, state)
                _set_bit(self._stays, is_continuation, state)
            else:
                _set_bit(self._enters, byte, state)
        _set_bit(self._accepting, ..., state)
        return state

    def first_fitting(self, urls: pa.Array) -> np.ndarray:
        """Return the index of the first matching rule per canonical URL, or the number of rules if none match."""
        data, offsets = utf8_bytes(urls)
        batch_size = max(_STATE_WORDS_PER_BATCH // self._words, 1)
        rule_indices = np.empty(len(urls), np.int64)
        for start in range(0, len(urls), batch_size):
            accepted = self._run(data, offsets[start : start + batch_size + 1])
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(accepted)), word_index]
            lowest_state = 64 * word_index + np.bitwise_count(
                ~bits & (bits - np.uint64(1))
            )
            rule_indices[start : start + batch_size] = np.searchsorted(
                self._last_states, np.where(bits != 0, lowest_state, MAX_STATES)
            )
        return rule_indices

    def _run(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the accepting states each URL reaches, stopping early once it has no other active states."""
        rows = np.arange(len(offsets) - 1)
        pos = offsets[:-1]
        active = np.tile(self._initial, (len(rows), 1))
        accepted = np.zeros_like(active)
        while len(rows):
            shifted = active << np.uint64(1)
            shifted[:, 1:] |= active[:, :-1] >> np.uint64(63)
            active = shifted & self._enters[data[pos]] | active & self._stays[data[pos]]
            in_progress = (pos + 1 < offsets[rows + 1]) & (
                active & ~self._accepting
            ).any(axis=1)
            accepted[rows[~in_progress]] = active[~in_progress] & self._accepting
            rows = rows[in_progress]
            pos = pos[in_progress] + 1
            active = active[in_progress]
        return accepted


def _set_bit(masks: np.ndarray, rows: object, state: int) -> None:
    masks[rows, state // 64] |= np.uint64(1 << state % 64)
