"""A BPE tokenizer with an end-of-word suffix, implemented as a deterministic transducer that emits token counts.

A token sequence is the BPE encoding if and only if no merge would join any two adjacent tokens
(Berglund and van der Merwe, NCMA 2023). An automaton can therefore hypothesize token boundaries and check each
token against the previous one. The subset construction makes it deterministic: a state holds all active
hypotheses, and a transition emits the tokens that all of them have completed (Mohri, 1997).
"""

from __future__ import annotations

import json
import re
import unicodedata
from bisect import bisect_left
from collections import defaultdict
from functools import lru_cache

import numpy as np
from tokenizers import Regex, normalizers, pre_tokenizers

# The pre-tokenizer pattern and normalizers that the transducer implements, as they appear in a tokenizer file.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
CONTRACTIONS = frozenset(["'s", "'t", "'re", "'ve", "'m", "'ll", "'d"])

_CONTRACTION_PREFIXES = frozenset(
    word[:end] for word in CONTRACTIONS for end in range(1, len(word))
)
_SPACE = "space"
_LETTER = "letter"
_DIGIT = "digit"
_SYMBOL = "symbol"
# A lone surrogate never occurs in valid text, so it is a safe placeholder for special tokens.
_SPECIAL_TOKEN_MARKER = "\ud800"
_NO_MERGE_RANK = 1 << 30

# The byte prefix of the current token, a bitmask of the candidate tokens with that prefix (in sorted order),
# and the number of completed tokens not yet emitted.
Hypothesis = tuple[bytes, int, int]
# The character class of the current word (or a contraction prefix), and the active hypotheses.
State = tuple[str, tuple[Hypothesis, ...]]
START_STATE: State = (_SPACE, ())


def check_supported(config: dict) -> None:
    """Raise `ValueError` if `WordBpe` does not support the parsed tokenizer file."""
    model = config["model"]
    splitters = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if not (
        (config["normalizer"] or {}).get("normalizers") == NORMALISERS
        and [splitter["type"] for splitter in splitters] == ["Split", "ByteLevel"]
        and splitters[0]["pattern"] == {"Regex": WORD_PATTERN}
        and not (splitters[1]["add_prefix_space"] or splitters[1]["use_regex"])
        and model.get("end_of_word_suffix")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(
            "only lower-casing byte-pair tokenizers with word ends can be compiled"
        )


class WordBpe:
    """The transition function of a tokenizer, built from the JSON content of its file."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._merges = _MergeTransducer(config["model"])
        # Unicode tables differ between versions, so delegate lowercasing and character classes to `tokenizers`.
        self._lower = lru_cache(1 << 16)(normalizers.Lowercase().normalize_str)
        self._splitter = pre_tokenizers.Split(
            Regex(WORD_PATTERN), "removed", invert=True
        )
        self._kind = lru_cache(1 << 16)(self._probe_kind)

    def symbols(self, text: str) -> str:
        """Return the transducer input: NFC-normalized text with each special token replaced by one marker."""
        return _SPECIAL_TOKEN_MARKER.join(
            (
                part
                if unicodedata.is_normalized("NFC", part)
                else normalizers.NFC().normalize_str(part)
            )
            for part in self._specials.split(text)
        )

    def step(self, state: State, symbol: int) -> tuple[State, int]:
        """Consume the code point `symbol` and return the next state and the number of tokens emitted."""
        if chr(symbol) == _SPECIAL_TOKEN_MARKER:
            return START_STATE, self._read(state, " ")[1] + 1
        total = 0
        for char in self._lower(chr(symbol)):
            state, count = self._read(state, char)
            total += count
        return state, total

    def _read(self, state: State, char: str) -> tuple[State, int]:
        (mode, hypotheses), merges = state, self._merges
        if mode in _CONTRACTION_PREFIXES:
            return self._read_contraction(mode + char)
        char_class, flushed = self._kind(char), 0
        if char_class == _SPACE:
            return START_STATE, merges.finish(hypotheses)
        if char_class != mode:
            flushed = merges.finish(hypotheses)
            hypotheses = ()
            if char in _CONTRACTION_PREFIXES:
                return (char, ()), flushed
        hypotheses, count = merges.extend(hypotheses, char)
        return (
            (START_STATE, flushed + count + merges.finish(hypotheses))
            if char_class == _DIGIT
            else ((char_class, hypotheses), flushed + count)
        )

    def _read_contraction(self, buffer: str) -> tuple[State, int]:
        if buffer in _CONTRACTION_PREFIXES:
            return (buffer, ()), 0
        if buffer in CONTRACTIONS:
            hypotheses, count = self._merges.extend((), buffer)
            return START_STATE, count + self._merges.finish(hypotheses)
        hypotheses, total = self._merges.extend((), buffer[0])
        state = (_SYMBOL, hypotheses)
        for char in buffer[1:]:
            state, count = self._read(state, char)
            total += count
        return state, total

    def _probe_kind(self, char: str) -> str:
        num_words = len(self._splitter.pre_tokenize_str(char * 2))
        if num_words != 1:
            return _DIGIT if num_words else _SPACE
        return (
            _LETTER
            if len(self._splitter.pre_tokenize_str("a" + char)) == 1
            else _SYMBOL
        )


class _MergeTransducer:
    """The part of the transducer that applies BPE merges to the bytes of a single word."""

    def __init__(self, model: dict) -> None:
        suffix = model["end_of_word_suffix"]
        char_to_byte = _byte_alphabet()
        sorted_vocab = sorted(
            (
                bytes(char_to_byte[char] for char in token.removesuffix(suffix)),
                token.endswith(suffix),
                token,
            )
            for token in model["vocab"]
        )
        self._tokens = [
            (token_bytes, ends_word) for token_bytes, ends_word, _ in sorted_vocab
        ]
        token_ids = {token: index for index, (_, _, token) in enumerate(sorted_vocab)}
        self._parts: dict[int, tuple[int, int, int]] = {}
        self._followers: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if (
                token_ids[left + right] in self._parts
                or token_ids[left + right] in self._followers
            ):
                raise ValueError(
                    f"the token {left + right!r} must be made by one merge, before it is used"
                )
            self._parts[token_ids[left + right]] = (
                token_ids[left],
                token_ids[right],
                rank,
            )
            self._followers[token_ids[left]].append((token_ids[right], rank))
        self._span = lru_cache(1 << 17)(self._find_span)
        self._allowed_after = lru_cache(1 << 16)(self._find_allowed_after)
        self._left_edges = lru_cache(256)(self._find_left_edges)
        self._crossings = lru_cache(1 << 13)(self._find_crossings)

    def extend(
        self, hypotheses: tuple[Hypothesis, ...], chars: str
    ) -> tuple[tuple[Hypothesis, ...], int]:
        """Consume `chars` and return the updated hypotheses and the number of tokens completed by all of them."""
        emitted = 0
        for value in chars.encode():
            byte = bytes([value])
            active = [] if hypotheses else [(byte, self._allowed_after(None, byte), 0)]
            for prefix, mask, pending in hypotheses:
                first_id, (start, end) = self._span(prefix)[0], self._span(
                    prefix + byte
                )
                if extended_mask := (mask >> (start - first_id)) & (
                    (1 << (end - start)) - 1
                ):
                    active.append((prefix + byte, extended_mask, pending))
                if mask & 1 and self._tokens[first_id] == (prefix, False):
                    if next_token_mask := self._allowed_after(first_id, byte):
                        active.append((byte, next_token_mask, pending + 1))
            confirmed = min(pending for _, _, pending in active)
            hypotheses = tuple(
                (prefix, mask, pending - confirmed) for prefix, mask, pending in active
            )
            emitted += confirmed
        return hypotheses, emitted

    def finish(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        """Return the number of tokens left to emit at the end of a word.

        If there are any hypotheses, exactly one of them can end the word.
        """
        for prefix, mask, pending in hypotheses:
            first_id = self._span(prefix)[0]
            for offset, token in enumerate(self._tokens[first_id : first_id + 2]):
                if token == (prefix, True) and mask >> offset & 1:
                    return pending + 1
        return 0

    def _find_span(self, prefix: bytes) -> tuple[int, int]:
        """Return the index range of tokens starting with `prefix`. Relies on 0xFF never occurring in UTF-8."""
        return bisect_left(self._tokens, (prefix,)), bisect_left(
            self._tokens, (prefix + b"\xff",)
        )

    def _edge(self, token_id: int, side: int) -> list[tuple[int, int]]:
        """Return the subtokens along one side of a token's merge tree, each with the rank of its parent merge."""
        subtokens = [(token_id, _NO_MERGE_RANK)]
        while merge := self._parts.get(subtokens[-1][0]):
            subtokens.append((merge[side], merge[2]))
        return subtokens

    def _find_left_edges(self, byte: bytes) -> np.ndarray:
        start, end = self._span(byte)
        edges = [
            (t - start, subtoken - start, parent_rank)
            for t in range(start, end)
            for subtoken, parent_rank in self._edge(t, 0)
        ]
        return np.array(edges).T.copy()

    def _find_crossings(self, token_id: int | None) -> np.ndarray:
        """Return the right operands and ranks of merges that would consume a token's right edge before it is formed."""
        edge = [] if token_id is None else self._edge(token_id, 1)
        crossings = [
            merge
            for subtoken, parent_rank in edge
            for merge in self._followers.get(subtoken, ())
            if merge[1] < parent_rank
        ]
        return np.array(sorted(crossings), np.int32).reshape(-1, 2).T.copy()

    def _find_allowed_after(self, token_id: int | None, byte: bytes) -> int:
        """Return a bitmask of the tokens starting with `byte` that can follow `token_id` with no cross-boundary merge."""
        (start, end), (right_ids, ranks) = self._span(byte), self._crossings(token_id)
        in_range = slice(*np.searchsorted(right_ids, [start, end]))
        min_merge_ranks = np.full(end - start, _NO_MERGE_RANK + 1, np.int32)
        np.minimum.at(min_merge_ranks, right_ids[in_range] - start, ranks[in_range])
        candidates, subtokens, parent_ranks = self._left_edges(byte)
        allowed = np.ones(end - start, bool)
        allowed[candidates[min_merge_ranks.take(subtokens) <= parent_ranks]] = False
        return int.from_bytes(np.packbits(allowed, bitorder="little"), "little")


def _byte_alphabet() -> dict[str, int]:
    """Return the byte-level BPE character-to-byte map. Printable bytes map directly, and the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + index): byte for index, byte in enumerate(non_printable)
    }
