"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers each annotate a token stream with one feature: reported speech, negation, a target, an insult
or a threat. They are composed into a single deterministic transducer whose transitions emit the matched patterns at
the end of each clause. The weight of a match is the total weight of the clause's tokens that have the same kind as
the pattern.
"""

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barflow.llm.batches import Words, sizes_to_offsets, concat_ranges, segment_sums

KINDS = (
    PLAIN,
    CLAUSE_END,
    LINE_END,
    QUOTE,
    INSULT,
    THREAT,
    TARGET,
    NEGATION,
    REPORTING,
) = range(9)

# English cue words by token kind. Additional insults in any language are learned from labelled data.
ENGLISH_LEXICON = {
    INSULT: "asshole bastard bitch cretin dumbass idiot imbecile jerk moron scumbag".split(),
    THREAT: "behead destroy hurt kill lynch murder punch shoot slaughter stab strangle torture".split(),
    TARGET: "he he's her him she she's them they they're you you'll you're your yours yourself yourselves".split(),
    NEGATION: "ain't aren't cannot can't didn't doesn't don't isn't never no nobody not wasn't won't wouldn't".split(),
    REPORTING: "alleged called claimed claims posted quoted reported said says shouted told wrote yelled".split(),
    CLAUSE_END: "although but however".split(),
}

# Weight of a lexicon insult or threat. A targeted match corresponds to a 90% probability that the text is toxic.
LEXICON_WEIGHT = -math.log(0.1)
_NEGATION_WINDOW = 3

# Regex replacements, applied in order, that split punctuation into separate tokens, and the kinds of those tokens.
_REWRITES = (
    ("’", "'"),
    (r"""[^\pL\pM\pN' \n.!?;"“”„«»]+""", " "),
    ("[.!?;]+", " . "),
    ('["“”„«»]', ' " '),
    ("\n", " ¶ "),
)
_PUNCTUATION = {".": CLAUSE_END, '"': QUOTE, "¶": LINE_END}


class ClausePattern(NamedTuple):
    """The kind of abuse in a clause (``INSULT`` or ``THREAT``) and its context flags."""

    kind: int
    targeted: bool
    negated: bool
    reported: bool


PATTERNS = [
    ClausePattern(kind, *flags)
    for kind in (INSULT, THREAT)
    for flags in product((False, True), repeat=3)
]


class _Word(NamedTuple):
    kind: int
    reported: bool = False
    negated: bool = False
    targeted: bool = False
    matches: tuple[ClausePattern, ...] = ()

    @property
    def ends_clause(self) -> bool:
        return self.kind in (CLAUSE_END, LINE_END)


# Maps (state, input word) to (next state, output word). The state is ``None`` initially and after each line end.
_Transducer = Callable[[Hashable, _Word], tuple[Hashable, _Word]]


def _mark_reported_speech(state: str | None, word: _Word) -> tuple[str | None, _Word]:
    """Mark the rest of a clause after a reporting verb, and any quotation opened there, as reported speech."""
    if word.kind == LINE_END or word.kind == (
        QUOTE if state == "quoting" else CLAUSE_END
    ):
        state = None
    elif word.kind == QUOTE and state:
        state = "quoting"
    elif word.kind == REPORTING:
        state = state or "reporting"
    return state, word._replace(reported=bool(state))


def _mark_negation(remaining: int | None, word: _Word) -> tuple[int | None, _Word]:
    """Mark up to ``_NEGATION_WINDOW`` words after a negation as negated, stopping at the end of the clause."""
    if word.kind == NEGATION:
        return _NEGATION_WINDOW, word
    if word.ends_clause or not remaining:
        return None, word
    return remaining - 1 or None, word._replace(negated=True)


def _mark_target(has_target: bool | None, word: _Word) -> tuple[bool | None, _Word]:
    """Mark the end of a clause as targeted if the clause addresses or refers to a person."""
    if word.ends_clause:
        return None, word._replace(targeted=bool(has_target))
    return True if word.kind == TARGET else has_target, word


def _detect_abuse(
    kind: int, flags: tuple[bool, bool] | None, word: _Word
) -> tuple[tuple[bool, bool] | None, _Word]:
    """Track the most direct word of ``kind`` in a clause and emit its pattern at the end of the clause."""
    if word.kind == kind:
        return min(flags or (True, True), (word.negated, word.reported)), word
    if word.ends_clause and flags:
        return None, word._replace(
            matches=(*word.matches, ClausePattern(kind, word.targeted, *flags))
        )
    return flags, word


def _compose_transducers(
    transducers: Sequence[_Transducer],
) -> tuple[list[list[int]], np.ndarray]:
    """Build transition and emission tables, indexed by state and kind, for the reachable product states."""
    states = [(None,) * len(transducers)]
    state_ids = {states[0]: 0}
    transitions = []
    emissions = []
    for state in states:
        transitions.append([])
        for kind in KINDS:
            word, next_state = _Word(kind), ()
            for transducer, substate in zip(transducers, state):
                substate, word = transducer(substate, word)
                next_state += (substate,)
            if state_ids.setdefault(next_state, len(states)) == len(states):
                states.append(next_state)
            transitions[-1].append(state_ids[next_state])
            emissions.append([pattern in word.matches for pattern in PATTERNS])
    return transitions, np.array(emissions).reshape(
        len(states), len(KINDS), len(PATTERNS)
    )


@dataclass(frozen=True)
class Grammar:
    """The composed transducer and the lexicon that maps each word to its kind and weight."""

    entries: pa.Array
    entry_kinds: np.ndarray
    entry_weights: np.ndarray
    stem_lengths: list[int]
    targets: list[list[int]]
    emitted: np.ndarray

    @classmethod
    def of(
        cls, lexicon: Mapping[int, Sequence[str]], learned_insults: Mapping[str, float]
    ) -> "Grammar":
        """Build a grammar from lower-case lexicon entries grouped by kind, plus learned insults and their weights.

        An entry ending in ``*`` is a prefix wildcard. It applies unless a longer entry matches.
        """
        entries = {"": (PLAIN, 0.0)} | {
            term: (INSULT, weight) for term, weight in learned_insults.items() if term
        }
        entries |= {
            term: (kind, LEXICON_WEIGHT)
            for kind, terms in lexicon.items()
            for term in terms
        }
        entries |= {mark: (kind, 0.0) for mark, kind in _PUNCTUATION.items()}
        kinds, weights = map(np.array, zip(*entries.values()))
        stem_lengths = sorted(
            {len(term) - 1 for term in entries if term.endswith("*")}, reverse=True
        )
        transducers = [
            _mark_reported_speech,
            _mark_negation,
            _mark_target,
            partial(_detect_abuse, INSULT),
            partial(_detect_abuse, THREAT),
        ]
        return cls(
            pa.array(list(entries)),
            kinds,
            weights,
            stem_lengths,
            *_compose_transducers(transducers)
        )

    def matches(self, texts: pa.Array) -> np.ndarray:
        """Return each text's total match weight for each pattern in ``PATTERNS``."""
        words = tokenize_with_punctuation(texts)
        entry_indices = self._look_up(words.values)
        # Skip texts with no insults or threats, since they cannot match any pattern.
        is_abusive = np.isin(self.entry_kinds, (INSULT, THREAT))[entry_indices]
        scan_lengths = words.counts * (
            segment_sums(is_abusive, words.offsets, np.int64) > 0
        )
        entry_indices = entry_indices[concat_ranges(words.offsets[:-1], scan_lengths)]
        kinds = self.entry_kinds[entry_indices]
        weights = self.entry_weights[entry_indices]
        states = accumulate(
            kinds.tolist(), lambda state, kind: self.targets[state][kind], initial=0
        )

        clause_ends = np.flatnonzero((kinds == CLAUSE_END) | (kinds == LINE_END))
        weights_by_kind = {
            kind: segment_sums(weights * (kinds == kind), np.r_[0, clause_ends + 1])
            for kind in (INSULT, THREAT)
        }
        match_mask = self.emitted[
            np.fromiter(states, np.int64)[clause_ends], kinds[clause_ends]
        ]
        clause_weights = match_mask * np.column_stack(
            [weights_by_kind[pattern.kind] for pattern in PATTERNS]
        )
        return segment_sums(
            clause_weights, np.searchsorted(clause_ends, sizes_to_offsets(scan_lengths))
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's lexicon index. Out-of-vocabulary words map to 0, the empty ``PLAIN`` entry."""
        encoded = words.dictionary_encode()
        forms = [
            encoded.dictionary,
            *(
                to_prefix_stems(encoded.dictionary, length)
                for length in self.stem_lengths
            ),
        ]
        entry_indices = pc.coalesce(
            *(pc.index_in(form, self.entries) for form in forms)
        ).fill_null(0)
        return entry_indices.take(encoded.indices).to_numpy()


def tokenize_with_punctuation(texts: pa.Array) -> Words:
    """Split texts into lower-case words and clause punctuation, appending a line-end token to each text."""
    texts = _append_suffix(pc.utf8_lower(texts), "\n")
    for pattern, replacement in _REWRITES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    words = Words.of(texts)
    return Words(pc.ascii_trim(words.values, "'"), words.offsets)


def to_prefix_stems(words: pa.Array, length: int) -> pa.Array:
    return _append_suffix(pc.utf8_slice_codeunits(words, 0, length), "*")


def _append_suffix(strings: pa.Array, suffix: str) -> pa.Array:
    return pc.binary_join_element_wise(
        strings, pa.scalar(suffix, strings.type), pa.scalar("", strings.type)
    )
