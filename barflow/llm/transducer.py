"""Byte-pair encoding as a deterministic finite-state transducer.

The transducer reads one symbol (a single-byte token) at a time. Its state is the suffix of the current word
whose tokens could still change with later bytes, and each transition is annotated with the tokens it emits
and their count. Byte-pair encoding has bounded lookahead (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023), so the state space is finite. It is too large to enumerate, though, so transitions are
compiled lazily on first use.

Input is split into chunks that advance in lockstep, with one table lookup per symbol. Each chunk yields a map
from entry state to exit state and token count, and a parallel prefix scan composes those maps.
"""

from array import array
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from barflow.llm.batches import concat_ranges

CHUNK_SYMBOLS = 128
# Number of preceding symbols used to predict a chunk's entry state. A misprediction only costs time.
_LOOK_BACK = 16
_CHUNK_BATCH_SIZE = 8192

_START_STATE = 0
_PADDING = 0
_SYMBOL_BITS = 10
_SLOT_BITS = 22
_EMPTY_SLOT = 2**32 - 1
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


class Merges:
    """BPE merge rules, applied incrementally to extend a word's encoding by one symbol.

    ``symbols`` are the tokens of the input alphabet, ``word_end_symbols`` is the subset that ends a word, and
    ``merges`` are ``(left, right, merged)`` tokens in rank order.

    Dropping the last token of an encoding gives the encoding of the remaining prefix. The last token of each
    prefix is therefore enough to recover them all, so a state is a string with one such token id per character.
    """

    def __init__(
        self,
        symbols: Sequence[int],
        word_end_symbols: Collection[int],
        merges: Sequence[tuple[int, int, int]],
    ):
        if len(symbols) >= 2**_SYMBOL_BITS - 1:
            raise ValueError(f"{len(symbols)} input symbols are too many")
        self.symbols = list(symbols)
        self._closing = frozenset(word_end_symbols)
        vocab = {token: chr(token) for token in symbols}
        for left, right, merged in merges:
            if left not in vocab or right not in vocab or merged in vocab:
                raise ValueError(
                    "every merge must make a new token out of two earlier ones"
                )
            vocab[merged] = vocab[left] + vocab[right]
        tokens = range(max(vocab) + 1)
        self._sizes = [len(vocab.get(token, "")) for token in tokens]
        self._last_symbols = [vocab.get(token, "")[-1:] for token in tokens]
        self._unfinished = {
            word[:end] for word in vocab.values() for end in range(1, len(word))
        }
        self._right_parts: dict[int, tuple[int, int]] = {}
        self._by_right_part: dict[int, dict[int, tuple[int, int]]] = {}
        for rank, (left, right, merged) in enumerate(merges):
            self._right_parts[merged] = right, rank
            self._by_right_part.setdefault(right, {})[left] = merged, rank

    def step(self, state: str, symbol: int) -> tuple[str, list[int]]:
        """Consume ``symbol`` and return the next state and the tokens that are now final."""
        sizes, token = self._sizes, symbol
        while (
            sizes[token] <= len(state)
            and (merged := self._absorb(ord(state[-sizes[token]]), token)) is not None
        ):
            token = merged
        state += chr(token)
        end = stable_length = (
            len(state) if symbol in self._closing else self._settled(state)
        )
        emitted = []
        while end:
            emitted.append(token := ord(state[end - 1]))
            end -= sizes[token]
        return state[stable_length:], emitted[::-1]

    def _absorb(self, left_token: int, token: int) -> int | None:
        """Return the result of merging ``token`` leftwards, or None if no merge applies.

        ``left_token`` is the last token of the preceding text when encoded on its own. As merges are applied,
        that text ends in successively larger right parts of ``left_token``. ``token`` merges with the first one
        that has not already been consumed by an earlier merge.
        """
        candidates = self._by_right_part.get(token)
        rank_limit = len(self._right_parts)
        merged = None
        while candidates and left_token is not None:
            if (candidate := candidates.get(left_token)) and candidate[1] < rank_limit:
                merged = candidate[0]
            left_token, rank_limit = self._right_parts.get(left_token, (None, 0))
        return merged

    def _settled(self, state: str) -> int:
        """Return the last token boundary shared by all prefixes that end where a future token could start."""
        decoded = state.translate(self._last_symbols)
        length = len(state)
        token_prefixes = self._unfinished
        boundary_mask = 1 << length
        for pos in range(length):
            if decoded[pos:] in token_prefixes:
                boundary_mask |= 1 << pos
        while boundary_mask & (boundary_mask - 1) and not boundary_mask & 1:
            last = boundary_mask.bit_length() - 1
            boundary_mask = (
                boundary_mask ^ 1 << last
                | 1 << last - self._sizes[ord(state[last - 1])]
            )
        return (boundary_mask & -boundary_mask).bit_length() - 1


@dataclass(frozen=True)
class _ScanResult:
    """Transitions taken for a batch of input (one row per chunk) and the token count before each chunk."""

    start: int
    transitions: np.ndarray
    emitted_before: np.ndarray


class _TableFullError(Exception):
    pass


class Transducer:
    """A transducer that caches compiled transitions in a fixed-size hash table, cleared when it fills up.

    Input is an array of 1-based indices into ``merges.symbols``. Every text must end with a word-ending symbol.
    """

    def __init__(self, merges: Merges, slot_bits: int = _SLOT_BITS):
        self._merges, self._slot_bits = merges, slot_bits
        self._forget()

    def _forget(self) -> None:
        self._keys = np.full(2**self._slot_bits, _EMPTY_SLOT, np.uint32)
        self._targets = np.zeros(2**self._slot_bits, np.uint32)
        self._counts = np.zeros(2**self._slot_bits, np.uint16)
        self._first_outputs = np.zeros(2**self._slot_bits, np.uint32)
        self._outputs = array("I")
        self._states, self._state_numbers, self._compiled = [""], {"": _START_STATE}, 0

    def count(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the cumulative token count at each offset into ``symbols``."""
        return sum(
            (self._emitted_at(scan, offsets) for scan in self._passes(symbols)),
            np.zeros_like(offsets),
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all tokens, along with the same cumulative counts as ``count``."""
        tokens = [np.zeros(0, np.uint32)]
        counts = np.zeros_like(offsets)
        for scan in self._passes(symbols):
            sizes = self._counts.take(scan.transitions.ravel())
            emitting = np.flatnonzero(sizes > 0)
            indices = concat_ranges(
                self._first_outputs.take(scan.transitions.take(emitting)),
                sizes.take(emitting),
            )
            tokens.append(np.frombuffer(self._outputs, np.uint32).take(indices))
            counts += self._emitted_at(scan, offsets)
        return np.concatenate(tokens), counts

    def _emitted_at(self, scan: _ScanResult, offsets: np.ndarray) -> np.ndarray:
        chunk_ids, pos = np.divmod(
            np.clip(offsets - scan.start, 0, scan.transitions.size), CHUNK_SYMBOLS
        )
        counts = self._counts.take(
            scan.transitions.take(chunk_ids, axis=0, mode="clip")
        )
        return scan.emitted_before[chunk_ids] + counts.sum(
            1, np.int64, where=np.arange(CHUNK_SYMBOLS) < pos[:, None]
        )

    def _passes(self, symbols: np.ndarray) -> Iterator[_ScanResult]:
        start = 0
        state = ""
        stride = _CHUNK_BATCH_SIZE * CHUNK_SYMBOLS
        while start < len(symbols):
            batch = symbols[start : start + stride]
            was_empty = not self._compiled
            chunks = np.pad(batch, (0, -len(batch) % CHUNK_SYMBOLS)).reshape(
                -1, CHUNK_SYMBOLS
            )
            try:
                successors, counts, transitions = self._chunk_maps(
                    chunks, self._number(state)
                )
            except _TableFullError:
                self._forget()
                stride //= 1 + was_empty
                continue
            path, emitted = scan_maps(successors, counts, len(chunks))
            yield _ScanResult(start, transitions[path], emitted)
            start = start + stride
            state = self._states[self._targets[transitions[path[-1], -1]]]

    def _chunk_maps(
        self, chunks: np.ndarray, initial_state: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build each chunk's state map for its predicted entry state and every exit state of the previous chunk.

        Returns three arrays with one item per map entry, starting with the first chunk's: the successor entry
        in the next map (-1 for the last map), the number of tokens emitted and the transitions taken.
        """
        lookback_states, _ = self._run(
            np.full(len(chunks) - 1, _START_STATE), chunks[:-1, -_LOOK_BACK:]
        )
        predictions = np.r_[initial_state, lookback_states]
        pending = np.arange(len(chunks)) << 32 | predictions
        entries = np.zeros(0, np.int64)
        exits = np.zeros(0, np.int64)
        transitions = []
        while len(pending):
            chunk_ids = pending >> 32
            states, chunk_transitions = self._run(pending % 2**32, chunks[chunk_ids])
            entries = np.r_[entries, pending]
            exits = np.r_[exits, chunk_ids + 1 << 32 | states]
            transitions.append(chunk_transitions)
            order = np.argsort(entries)
            successors = order.take(
                np.searchsorted(entries, exits, sorter=order), mode="clip"
            )
            successors[entries[successors] != exits] = -1
            pending = np.unique(exits[(successors < 0) & (exits >> 32 < len(chunks))])
            if len(pending) and len(transitions) > 1:
                # Mispredictions persist only in periodic input such as "aaaa", whose other chunks need the same states.
                misses = set(zip(predictions[pending >> 32], pending % 2**32))
                candidates = [
                    np.flatnonzero(predictions == predicted) << 32 | state
                    for predicted, state in misses
                ]
                pending = np.setdiff1d(np.concatenate(candidates), entries)
        transitions = np.concatenate(transitions)
        return successors, self._counts.take(transitions).sum(1, np.int64), transitions

    def _run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance one state per chunk through its symbols. Returns the exit states and the transitions taken."""
        states = states.astype(np.uint32)
        columns = np.ascontiguousarray(chunks.T)
        transitions = np.empty(columns.shape, np.int32)
        for pos, column in enumerate(columns):
            transitions[pos] = slots = self._transitions(
                states << _SYMBOL_BITS | column
            )
            states = self._targets.take(slots)
        return states, transitions.T

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        """Look up each (state, symbol) key's slot by linear probing. Missing keys are inserted and compiled."""
        slots = (keys * _GOLDEN_RATIO >> 32 - self._slot_bits).astype(np.int64)
        unresolved = np.flatnonzero(self._keys.take(slots) != keys)
        new_slots = set()
        while len(unresolved):
            probe_slots = slots[unresolved]
            probe_keys = keys[unresolved]
            is_empty = self._keys[probe_slots] == _EMPTY_SLOT
            self._keys[probe_slots[is_empty]] = probe_keys[is_empty]
            new_slots.update(probe_slots[is_empty].tolist())
            if 2 * (self._compiled + len(new_slots)) > len(self._keys):
                raise _TableFullError
            unresolved = unresolved[self._keys[probe_slots] != probe_keys]
            slots[unresolved] = (slots[unresolved] + 1) % len(self._keys)
        if new_slots:
            self._compile(np.fromiter(new_slots, np.int64))
        return slots

    def _compile(self, slots: np.ndarray) -> None:
        annotations = []
        for key in self._keys[slots].tolist():
            source, symbol = divmod(key, 2**_SYMBOL_BITS)
            state, emitted = self._states[source], []
            if symbol != _PADDING:
                state, emitted = self._merges.step(
                    state, self._merges.symbols[symbol - 1]
                )
            annotations.append((self._number(state), len(emitted), len(self._outputs)))
            self._outputs.extend(emitted)
        self._targets[slots], self._counts[slots], self._first_outputs[slots] = zip(
            *annotations
        )
        self._compiled += len(slots)

    def _number(self, state: str) -> int:
        state_id = self._state_numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id


def scan_maps(
    successors: np.ndarray, counts: np.ndarray, num_maps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compose a chain of ``num_maps`` state maps by recursive doubling, starting from entry 0.

    Returns the entry taken in each map, and the cumulative token count before each map and after the last. Each
    iteration extends the known prefixes by the current maps and then composes each map with its successor.
    """
    successors = np.append(successors, -1)
    counts = np.append(counts, 0)
    path = np.zeros(1, np.int64)
    emitted = np.zeros(1, np.int64)
    while len(path) <= num_maps:
        path, emitted = (
            np.r_[path, successors[path]],
            np.r_[emitted, emitted + counts[path]],
        )
        successors, counts = successors[successors], counts + counts[successors]
    return path[:num_maps], emitted[: num_maps + 1]
