"""Compile a tokenizer file into a transducer and convert texts to the transducer's input symbols."""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from barflow.llm.batches import sizes_to_offsets
from barflow.llm.transducer import Merges, Transducer

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

# The supported normalisation and pre-tokenization steps, as they appear in a tokenizer file.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_PATTERN = "|".join([*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_EMPTY_BPE_MODEL = {"type": "BPE", "vocab": {}, "merges": []}

# Character classes, numbered by how many words the pattern matches when the character is doubled between two letters.
_UNKNOWN, _LETTER, _SPACE, _OTHER, _SINGLE = range(5)
# Bytes at or above this value never occur in UTF-8, so they are used to represent special tokens.
_FIRST_SPECIAL_BYTE = 0xF5
# Characters below U+0300 never combine with the preceding character and are stable across Unicode versions.
_NON_LATIN_PATTERN = re.compile(f"[^\\x00-{chr(0x2FF)}]+")


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"pass a tokenizer file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER_FILE}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)


class CompiledTokenizer:
    """Produces the same ids as the ``tokenizers`` library without added special tokens, truncation or padding.

    The file must describe a lowercasing BPE tokenizer with an end-of-word suffix; anything else raises ``ValueError``.
    As in ``tokenizers``, a special token's string inside a text is encoded as that token.
    """

    def __init__(self, path: str | None = None):
        config = json.loads(Path(path or default_tokenizer_path()).read_text("utf-8"))
        _check_supported(config)
        hf_tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": _EMPTY_BPE_MODEL, "added_tokens": []})
        )
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._kinds = np.zeros(0x110000, np.uint8)
        self._kinds_of_bytes = bytes(self._kinds_of(np.arange(128))).ljust(
            256, bytes([_SINGLE])
        )

        vocabulary = config["model"]["vocab"]
        word_end_suffix = config["model"]["end_of_word_suffix"]
        mid_word_ids = [vocabulary[character] for character in _byte_alphabet()]
        word_end_ids = [
            vocabulary[character + word_end_suffix] for character in _byte_alphabet()
        ]
        self._special_bytes = {}
        for byte, token in enumerate(config["added_tokens"], _FIRST_SPECIAL_BYTE):
            self._special_bytes[token["content"]], word_end_ids[byte] = (
                bytes([byte]),
                token["id"],
            )
        longest_first = sorted(self._special_bytes, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merges = (
            vocabulary[token]
            for left, right in pairs
            for token in (left, right, left + right)
        )
        self._inner = mid_word_ids
        self._closing = word_end_ids
        self._merges = np.fromiter(merges, np.int32).reshape(-1, 3)
        self._transducer = None

    def merges(self) -> Merges:
        return Merges(self._inner + self._closing, self._closing, self._merges.tolist())

    @property
    def transducer(self) -> Transducer:
        """The transducer, built lazily so that only the merge list is sent to the executors."""
        self._transducer = self._transducer or Transducer(self.merges())
        return self._transducer

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.transducer.count(*self.spell(texts)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        return self.transducer.encode(*self.spell(texts))

    def spell(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one transducer input symbol per byte of each word, and the offsets of the text boundaries."""
        normalised = [self._normalise(text) + b" " for text in texts.to_pylist()]
        # Pad both ends with spaces so that lookahead and lookbehind stay in bounds.
        joined = b"".join([b" ", *normalised, b"   "])
        data = np.frombuffer(joined, np.uint8)
        char_classes = np.frombuffer(
            bytearray(joined.translate(self._kinds_of_bytes)), np.uint8
        )
        self._classify_wide_characters(data, char_classes)
        symbols = (
            _find_word_ends(data, char_classes).astype(np.uint16) << 8 | data
        ) + 1
        non_space_indices = np.flatnonzero(char_classes != _SPACE)
        return symbols.take(non_space_indices), np.searchsorted(
            non_space_indices,
            sizes_to_offsets(np.fromiter(map(len, normalised), np.int64)),
        )

    def _normalise(self, text: str) -> bytes:
        parts = self._special.split(text)
        parts[0::2] = [self._compose_and_lower(part).encode() for part in parts[0::2]]
        parts[1::2] = [self._special_bytes[part] for part in parts[1::2]]
        return b"".join(parts)

    def _compose_and_lower(self, text: str) -> str:
        """Apply NFC normalisation and lowercase the text.

        Non-Latin spans use the tokenizer's own Unicode tables, whose version may differ from Python's.
        """
        parts, last_end = [], 0
        for match in () if text.isascii() else _NON_LATIN_PATTERN.finditer(text):
            start = max(match.start() - 1, 0)
            parts += text[last_end:start].lower(), self._normalizer.normalize_str(
                text[start : match.end()]
            )
            last_end = match.end()
        return "".join([*parts, text[last_end:].lower()])

    def _classify_wide_characters(
        self, data: np.ndarray, char_classes: np.ndarray
    ) -> None:
        """Assign each multi-byte UTF-8 character's class to all of its bytes, in place."""
        lead_indices = np.flatnonzero(data >= 0xC0)
        for width, lower, upper in (
            (2, 0xC0, 0xE0),
            (3, 0xE0, 0xF0),
            (4, 0xF0, _FIRST_SPECIAL_BYTE),
        ):
            starts = lead_indices[
                (data[lead_indices] >= lower) & (data[lead_indices] < upper)
            ]
            code_points = data[starts].astype(np.int64) - lower
            for offset in range(1, width):
                code_points = code_points << 6 | data[starts + offset] & 0x3F
            char_classes[starts + np.arange(width)[:, None]] = self._kinds_of(
                code_points
            )

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in set(
            code_points[self._kinds[code_points] == _UNKNOWN].tolist()
        ):
            self._kinds[code_point] = len(
                self._pre_tokenizer.pre_tokenize_str(f"a{chr(code_point) * 2}a")
            )
        return self._kinds[code_points]


def _find_word_ends(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that end a word-pattern match. Only neighbouring bytes need to be checked."""
    is_word_end = np.ones(len(data), bool)
    is_word_end[:-1] = (char_classes[:-1] != char_classes[1:]) | (
        char_classes[:-1] == _SINGLE
    ) & (data[1:] & 0xC0 != 0x80)
    apostrophes = np.flatnonzero(data == ord("'"))
    apostrophes = apostrophes[char_classes[apostrophes - 1] != _OTHER]
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset, byte in enumerate(contraction.encode()):
            starts = starts[data[starts + offset] == byte]
        is_word_end[starts], is_word_end[starts + len(contraction) - 1] = False, True
    return is_word_end


def _byte_alphabet() -> list[str]:
    """Return the byte-level BPE alphabet: visible Latin-1 bytes map to themselves, the rest to U+0100 onwards in order."""
    placeholders = map(chr, range(256, 512))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(placeholders)
        )
        for byte in range(256)
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    supported = (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and model["type"] == "BPE"
        and model.get("end_of_word_suffix")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "normalized")
        )
        and len(added_tokens) <= 256 - _FIRST_SPECIAL_BYTE
    )
    if not supported:
        raise ValueError(
            "only lower-casing byte-pair encodings with word ends can be compiled"
        )
