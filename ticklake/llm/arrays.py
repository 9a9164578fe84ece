"""Vectorized text processing on flat NumPy arrays, with no per-character or per-word Python loops."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Code assigned to characters that only delimit words.
SEPARATOR = 0

# The odd multipliers of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_ASCII_SIZE = 128


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored contiguously: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: Sequence[int]) -> "Ragged":
        return cls(values, np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))))

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> "Ragged":
        return cls.of_sizes(
            list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each per-row value once for every element in that row."""
        return np.repeat(per_row, self.sizes)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each row to the values where `mask` is true."""
        dropped_before = np.searchsorted(np.flatnonzero(~mask), self.offsets)
        return Ragged(self.values[mask], self.offsets - dropped_before)

    def repeats(self) -> np.ndarray:
        """Return a mask of the values that equal the previous value in their row."""
        is_repeat = np.zeros(len(self.values) + 1, bool)
        is_repeat[1:-1] = self.values[1:] == self.values[:-1]
        is_repeat[self.offsets] = False
        return is_repeat[:-1]

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for empty rows."""
        sums = np.zeros(len(self))
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return sums


def to_code_points(texts: pa.Array) -> Ragged:
    """Convert each text to Unicode code points, padded with a space at both ends."""
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    padded = [f" {text.decode(errors='replace')} " for text in raw]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    return Ragged.of_sizes(code_points, [len(text) for text in padded])


def translate(chars: Ragged, encode_char: Callable[[str], int]) -> Ragged:
    """Encode characters via a lookup table, calling `encode_char` once per distinct character."""
    lookup = np.zeros(chars.values.max(initial=_ASCII_SIZE) + 1, np.uint32)
    lookup[:_ASCII_SIZE] = lookup[chars.values[chars.values >= _ASCII_SIZE]] = 1
    code_points = np.flatnonzero(lookup)
    lookup[code_points] = [
        encode_char(chr(code_point)) for code_point in code_points.tolist()
    ]
    return chars.holding(lookup.take(chars.values))


def folded_alphanumeric(char: str) -> int:
    """Return the lowercase code point of an alphanumeric character, otherwise `SEPARATOR`."""
    return ord(char.lower()[0]) if char.isalnum() else SEPARATOR


def word_hashes(codes: Ragged, prefix_length: int | None = None) -> Ragged:
    """Compute a 64-bit hash of each separator-delimited word, or its first `prefix_length` codes."""
    in_word = codes.values != SEPARATOR
    starts = np.flatnonzero(in_word[1:] > in_word[:-1]) + 1
    strides = np.diff(starts, prepend=0, append=len(in_word))
    positions = np.arange(len(in_word)) - np.repeat(
        np.concatenate(([0], starts)), strides
    )
    weights = mix_hash64(np.arange(1, strides.max() + 1, dtype=np.uint64) * _STEP)
    if prefix_length is not None:
        weights[prefix_length:] = 0
    terms = weights.take(positions)
    terms *= codes.values
    return Ragged(
        mix_hash64(np.add.reduceat(terms, starts)),
        np.searchsorted(starts, codes.offsets),
    )


def masked_hashes(tokens: Ragged, mask: str) -> Ragged:
    """Hash each sliding window in a row, using only the positions set in `mask`, e.g. "1101"."""
    num_windows = max(len(tokens.values) - len(mask) + 1, 0)
    hashes = np.full(num_windows, int(mask, 2) * int(_FIRST_MIX) % 2**64, np.uint64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            hashes += tokens.values[offset : offset + num_windows]
            hashes *= _STEP
    within_row = np.ones(num_windows, bool)
    near_row_end = (tokens.offsets[1:, None] - np.arange(1, len(mask))).ravel()
    within_row[near_row_end[(near_row_end >= 0) & (near_row_end < num_windows)]] = False
    return Ragged.of_sizes(
        hashes[within_row], np.maximum(tokens.sizes - len(mask) + 1, 0)
    )


def ngram_buckets(tokens: Ragged, ngram_size: int, bits: int) -> Ragged:
    """Hash each row's n-grams into `2**bits` buckets."""
    hashes = masked_hashes(tokens, "1" * ngram_size)
    return hashes.holding((hashes.values >> np.uint64(64 - bits)).view(np.int64))


def merge_sorted_buckets(parts: Sequence[Ragged], bits: int) -> Ragged:
    """Merge the buckets of all parts row by row, as 32-bit integers in ascending order."""
    row_prefixes = np.arange(len(parts[0])) << bits
    keys = np.concatenate([part.spread(row_prefixes) | part.values for part in parts])
    keys.sort()
    buckets = (keys & (2**bits - 1)).astype(np.int32)
    return Ragged(buckets, sum(part.offsets for part in parts))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MIX
    values = (values ^ (values >> np.uint64(27))) * _SECOND_MIX
    return values ^ (values >> np.uint64(31))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
