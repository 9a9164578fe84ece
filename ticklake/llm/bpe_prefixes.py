"""Compute the exact BPE token count of every prefix of a text using dynamic programming.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning it encodes back to the same two tokens (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). Of the tokens that end at a position, exactly one is therefore compatible
with the last token of the preceding prefix, and

    count[end] = count[end - len(that token)] + 1.

The end of a prefix is also the end of a word, which BPE marks with a suffix, so each prefix has
both a word-internal and a word-final last token. The recurrence is vectorized over all distinct
words in a batch.
"""

import json
import re
import unicodedata
from collections.abc import Callable
from enum import IntEnum
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Encoding, Tokenizer

from ticklake.llm.arrays import Ragged, to_code_points, mix_hash64, translate

# Normalizer steps and pre-tokenizer pattern of the supported tokenizers.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTIONS = "(?i:'(?:s|t|re|ve|m|ll|d))"

_HANGUL_VOWELS_AND_FINALS = range(0x1160, 0x1200)
_ID_BITS = 20


class _CharKind(IntEnum):
    SPACE = 0
    LETTER = 1
    NUMBER = 2
    OTHER = 3
    # Normalization may compose it with an adjacent character, reorder it, or expand it.
    UNSTABLE = 4


class _ResumePoint(NamedTuple):
    """An offset from which the encoding of a word can be resumed.

    Valid as long as the tokens encoded from `start` begin with `head`. The word's token count is
    then the number of those tokens plus `before`.
    """

    start: int
    before: int
    head: list[int]


class PrefixCounter:
    """Prefix counts for a `tokenizers` file of lower-cased BPE with marked word ends."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json) | {"truncation": None, "padding": None}
        normalizers = [
            step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
        ]
        has_word_pattern = json.dumps(_WORD_PATTERN) in json.dumps(
            config["pre_tokenizer"]
        )
        if normalizers != _NORMALIZERS or not has_word_pattern:
            raise ValueError("Only lower-cased BPE with marked word ends is supported.")
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        self._words = _WordRecurrence(config)
        special_tokens = [token["content"] for token in config["added_tokens"]]
        patterns = [f"({re.escape(token)})" for token in special_tokens]
        self._exceptions = re.compile("|".join([*patterns, _CONTRACTIONS]))
        # Appending a character cannot change word boundaries further back than this.
        self._reach = max(map(len, [*special_tokens, "'ll"]))
        self._spellings: dict[str, tuple[_CharKind, list[int]]] = {}

    def tables(self, texts: pa.Array) -> Ragged:
        """Return each text's token counts for prefixes of 0, 1, ..., len(text) characters."""
        chars = to_code_points(texts)
        batch_text = chars.values.tobytes().decode("utf-32-le")
        starts, is_irregular = self._cut_into_words(chars, batch_text)
        word_ids = _factorize_segments(batch_text, starts)
        ends = np.append(starts[1:], len(batch_text))

        unique_idx = np.zeros(word_ids.max(initial=-1) + 1, np.int64)
        unique_idx[word_ids] = np.arange(len(word_ids))
        regular_idx = unique_idx[~is_irregular[unique_idx]]
        irregular_idx = unique_idx[is_irregular[unique_idx]]
        deltas = np.zeros(len(batch_text), np.int32)
        positions = _ranges(starts[regular_idx], ends[regular_idx])
        deltas[positions.values] = self._gains(
            positions.holding(chars.values[positions.values])
        )
        for start, end in zip(
            starts[irregular_idx].tolist(), ends[irregular_idx].tolist()
        ):
            deltas[start:end] = np.diff(self._resumed_counts(batch_text[start:end]))

        gather_idx = _ranges(
            starts[unique_idx][word_ids], ends[unique_idx][word_ids]
        ).values
        totals = np.cumsum(deltas.take(gather_idx), dtype=np.int32)
        totals -= chars.spread(totals[chars.offsets[:-1]])
        is_entry = np.ones(len(batch_text), bool)
        is_entry[chars.offsets[1:] - 1] = False
        return chars.holding(totals).where(is_entry)

    def _resumed_counts(self, word: str) -> list[int]:
        """Count the tokens of each prefix of an irregular word, encoding from a resume point."""
        counts = [0]
        resume_points = [_ResumePoint(0, 0, [])]
        while (stop := len(counts)) <= len(word):
            start, base_count, head_ids = resume_points[-1]
            tail_ids = self._encode(word[start:stop]).ids
            if tail_ids[: len(head_ids)] != head_ids:
                resume_points.pop()
                continue
            counts.append(base_count + len(tail_ids))
            if stop - start >= 3 * self._reach:
                middle = (start + stop) // 2
                if resume_point := self._anchor(
                    word[middle:stop], middle, tail_ids, counts[-1]
                ):
                    resume_points.append(resume_point)
        return counts

    def _anchor(
        self, suffix: str, start: int, tail_ids: list[int], count: int
    ) -> _ResumePoint | None:
        """Return a resume point at `start` if the encoding of `suffix` converges with `tail_ids`.

        The two encodings are identical after a shared token. That token must be far enough from
        the end that normalizing or pre-tokenizing a longer prefix cannot change it.
        """
        encoding = self._encode(suffix)
        first_shared = len(encoding) - len(
            commonprefix([encoding.ids[::-1], tail_ids[::-1]])
        )
        stable_end = len(suffix) - self._reach
        if (
            first_shared == len(encoding)
            or encoding.offsets[first_shared][1] > stable_end
        ):
            return None
        if all(map(_may_combine, suffix[stable_end:])):
            return None
        return _ResumePoint(
            start, count - len(encoding), encoding.ids[: first_shared + 1]
        )

    def _encode(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _cut_into_words(
        self, chars: Ragged, batch_text: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return word start offsets that hold for every prefix, and a mask of irregular words.

        A word includes its leading space. It is irregular if it contains a contraction, a special
        token or an unstable character. Such a word splits differently as it grows, so it falls
        back to incremental encoding with the tokenizer.
        """
        kinds = translate(chars, lambda char: self._spell(char)[0]).values.astype(
            np.uint8
        )
        prev_kinds = np.roll(kinds, 1)
        needs_fallback = kinds == _CharKind.UNSTABLE
        is_boundary = (
            (kinds != prev_kinds) | (kinds == _CharKind.NUMBER)
        ) & ~needs_fallback
        is_boundary &= (prev_kinds != _CharKind.SPACE) & (
            prev_kinds != _CharKind.UNSTABLE
        )
        is_boundary |= kinds == _CharKind.SPACE
        for match in self._exceptions.finditer(batch_text):
            (
                needs_fallback[match.start()],
                is_boundary[match.start() + 1 : match.end()],
            ) = (True, False)
            is_boundary[match.end()] |= match.lastindex is not None
        starts = np.flatnonzero(is_boundary)
        is_irregular = np.zeros(len(starts), bool)
        is_irregular[
            np.searchsorted(starts, np.flatnonzero(needs_fallback), "right") - 1
        ] = True
        return starts, is_irregular

    def _gains(self, words: Ragged) -> np.ndarray:
        """Return the token count delta for each character of the given regular words."""
        code_points = pa.array(words.values).dictionary_encode()
        symbol_lists = [
            self._spell(chr(code))[1] for code in code_points.dictionary.to_pylist()
        ]
        symbols = Ragged.from_arrow(
            pa.array(symbol_lists, pa.list_(pa.int64())).take(code_points.indices)
        )
        symbol_deltas = self._words.gains(
            Ragged(symbols.values, symbols.offsets[words.offsets])
        )
        return np.diff(np.concatenate(([0], np.cumsum(symbol_deltas)))[symbols.offsets])

    def _spell(self, char: str) -> tuple[_CharKind, list[int]]:
        """Return a character's kind and byte-level symbols, as determined by the tokenizer."""
        if char not in self._spellings:
            normalized = self._tokenizer.normalizer.normalize_str(char)
            split = self._tokenizer.pre_tokenizer.pre_tokenize_str
            symbols = [ord(symbol) for word, _ in split(normalized) for symbol in word]
            if len(normalized) != 1 or _may_combine(normalized):
                kind = _CharKind.UNSTABLE
            elif not symbols:
                kind = _CharKind.SPACE
            elif len(split(f"a{normalized}")) == 1:
                kind = _CharKind.LETTER
            else:
                kind = (
                    _CharKind.OTHER
                    if len(split(f"!{normalized}")) == 1
                    else _CharKind.NUMBER
                )
            self._spellings[char] = kind, symbols
        return self._spellings[char]


class _WordRecurrence:
    """Evaluate the token count recurrence over the byte-level symbols of words.

    Every token prefix has an id, with 0 for the empty prefix. The state at a position is the
    longest token prefix that ends there. It determines the candidate tokens, longest first.
    """

    def __init__(self, config: dict):
        vocabulary = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"]
        stripped = {token.removesuffix(suffix) for token in vocabulary}
        self._texts = sorted(
            {token[:end] for token in stripped for end in range(len(token) + 1)}
        )
        self._numbers = {text: prefix_id for prefix_id, text in enumerate(self._texts)}
        self._next_state = _PairCache(
            lambda state, symbol: self._longest_end(
                self._texts[state] + chr(symbol), self._numbers
            )
        )
        no_suffix_config = config | {
            "model": config["model"] | {"end_of_word_suffix": None}
        }
        self._inside = self._last_token_rule(
            no_suffix_config, stripped & vocabulary.keys()
        )
        self._at_end = self._last_token_rule(
            config, {t for t in stripped if t + suffix in vocabulary}
        )

    def gains(self, words: Ragged) -> np.ndarray:
        """Return the token count delta for each symbol of each word."""
        # Each word has one DP cell for its empty prefix, followed by one per symbol.
        base_cells = words.offsets[:-1] + np.arange(len(words))
        cells = np.arange(len(words.values)) + words.spread(
            np.arange(1, len(words) + 1)
        )
        symbols, states, last_tokens, counts = np.zeros(
            (4, len(cells) + len(base_cells)), np.int64
        )
        symbols[cells] = words.values

        longest_first = base_cells[np.argsort(-words.sizes, kind="stable")]
        active_counts = len(words) - np.cumsum(np.bincount(words.sizes))[:-1]
        for length, n_active in enumerate(active_counts.tolist(), start=1):
            active_cells = longest_first[:n_active] + length
            states[active_cells] = self._next_state(
                states[active_cells - 1], symbols[active_cells]
            )
            last_tokens[active_cells], prev_cells = self._inside(
                active_cells, states, last_tokens
            )
            counts[active_cells] = counts[prev_cells] + 1

        counts[cells] = counts[self._at_end(cells, states, last_tokens)[1]] + 1
        return counts[cells] - counts[cells - 1]

    def _last_token_rule(self, config: dict, vocabulary: set[str]) -> Callable:
        """Build a function that returns each cell's last token and the cell before that token."""
        model = Tokenizer.from_str(json.dumps(config)).model
        prefixes = self._texts
        lengths = np.array([len(prefix) for prefix in prefixes])
        longest_match = np.array(
            [self._longest_end(prefix, vocabulary) for prefix in prefixes]
        )
        suffix_links = np.array(
            [self._longest_end(prefix[1:], vocabulary) for prefix in prefixes]
        )

        @_PairCache
        def is_compatible(left: int, right: int) -> bool:
            encoded = model.tokenize(prefixes[left] + prefixes[right])
            return [token.value for token in encoded[:-1]] == (
                [prefixes[left]] if left else []
            )

        def find_last_tokens(
            cells: np.ndarray, states: np.ndarray, last_tokens: np.ndarray
        ):
            tokens = longest_match[states[cells]]
            pending = np.arange(len(cells))
            while len(pending):
                candidates = tokens[pending]
                valid = is_compatible(
                    last_tokens[cells[pending] - lengths[candidates]], candidates
                )
                pending = pending[(valid == 0) & (suffix_links[candidates] > 0)]
                tokens[pending] = suffix_links[tokens[pending]]
            return tokens, cells - lengths[tokens]

        return find_last_tokens

    def _longest_end(self, text: str, candidates) -> int:
        while text and text not in candidates:
            text = text[1:]
        return self._numbers[text]


class _PairCache:
    """Apply a function of two small integers element-wise, memoized in a fixed-size cache."""

    def __init__(self, function: Callable[[int, int], int], n_slots: int = 2**21):
        self._function = function
        self._entries = np.full(n_slots, -1)

    def __call__(self, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        keys = firsts << _ID_BITS | seconds
        slots = mix_hash64(keys.view(np.uint64)).view(np.int64) & (
            len(self._entries) - 1
        )
        entries = self._entries.take(slots)
        misses = np.flatnonzero(entries >> _ID_BITS != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results = [
                int(self._function(*divmod(key, 2**_ID_BITS)))
                for key in new_keys.tolist()
            ]
            entries[misses] = self._entries[slots[misses]] = (
                new_keys << _ID_BITS | results
            )[inverse]
        return entries & (2**_ID_BITS - 1)


def _may_combine(char: str) -> bool:
    category = unicodedata.category(char)
    return (
        category[0] == "M" or category == "Cn" or ord(char) in _HANGUL_VOWELS_AND_FINALS
    )


def _ranges(starts: np.ndarray, ends: np.ndarray) -> Ragged:
    ranges = Ragged.of_sizes(np.arange((ends - starts).sum()), ends - starts)
    return ranges.holding(ranges.values + ranges.spread(starts - ranges.offsets[:-1]))


def _factorize_segments(text: str, starts: np.ndarray) -> np.ndarray:
    """Split `text` at `starts` and return an id per segment. Equal segments share an id."""
    data = np.frombuffer(text.encode(), np.uint8)
    offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80)[starts], len(data))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return segments.dictionary_encode().indices.to_numpy()
