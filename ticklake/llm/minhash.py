"""MinHash sketches and sequential Bayesian verification of candidate pairs.

Texts whose signatures match in a whole LSH band are candidates. A second, independent signature is
then compared in batches. After each batch, the match count gives a Beta posterior for the pair's
Jaccard similarity, and the pair is pruned once it is too unlikely to reach the threshold. The
remaining pairs are verified on their full shingle sets. This is BayesLSH-Lite, from Satuluri and
Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search" (2012).
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from ticklake.llm.arrays import (
    SEPARATOR,
    Ragged,
    to_code_points,
    masked_hashes,
    mix_hash64,
    translate,
    word_hashes,
)
from ticklake.llm.batches import to_struct_array

SKETCH_SCHEMA = "n_shingles long, fingerprint binary, buckets array<long>"

BAND_SIZE = 6
BATCH_SIZE, BATCHES = 32, 8

_WHITE_SPACE = " \t\n\v\f\r"
_SHINGLE_BATCH_SIZE = 2048


class MinHash:
    """Near-duplicate matcher that derives its sketch sizes from the similarity settings.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shingle set holds the 64-bit hashes
    of all runs of `shingle_words` words. Shorter texts yield one shingle, and texts without words
    yield an empty set. Two sets match if their Jaccard similarity is at least `threshold`, with no
    false positives. At the threshold, the false negative rate is at most `miss_probability`, split
    evenly between banding and pruning. It falls steeply for more similar pairs.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        miss_probability: float = 1e-4,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < miss_probability < 1:
            raise ValueError(
                "Shingles need a word, and both shares must lie between 0 and 1."
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        band_miss_probability = max(1 - threshold**BAND_SIZE, miss_probability / 2)
        self.bands = math.ceil(math.log(miss_probability / 2, band_miss_probability))
        self.min_matches = [
            min_matches(
                BATCH_SIZE * (batch + 1), threshold, miss_probability / 2 / BATCHES
            )
            for batch in range(BATCHES)
        ]
        seeds = np.arange(
            1, self.bands * BAND_SIZE + BATCHES * BATCH_SIZE + 1, dtype=np.uint64
        )
        self._for_bands, self._for_pruning = np.split(
            mix_hash64(seeds).astype(np.uint32) | 1, [self.bands * BAND_SIZE]
        )

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, 128-bit shingle set digest and LSH bucket per band."""
        sets = self.shingle_sets(texts)
        buckets = self._buckets(sets).view(np.int64).ravel()
        return to_struct_array(
            n_shingles=np.array([len(shingles) for shingles in sets], np.int64),
            fingerprint=pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            buckets=Ragged.of_sizes(buckets, [self.bands] * len(sets)).to_arrow(),
        )

    def connect(
        self, texts: pa.Array, components: np.ndarray, sides: np.ndarray
    ) -> np.ndarray:
        """Merge the `components` of matching texts, labelling each with its minimum component id.

        Pairs with the same value in `sides`, or already in the same component, are skipped.
        """
        sets = self.shingle_sets(texts)
        buckets = self._buckets(sets)
        signatures = _compute_signatures(sets, self._for_pruning).reshape(
            -1, BATCHES, BATCH_SIZE
        )
        index = _ShingleSetIndex(sets)
        components = components.copy()
        for row in range(len(sets)):
            eligible_rows = np.flatnonzero(
                (components[:row] != components[row]) & (sides[:row] != sides[row])
            )
            candidates = eligible_rows[(buckets[eligible_rows] == buckets[row]).any(1)]
            remaining = self.survivors(signatures, row, candidates)
            if len(remaining):
                merged_ids = components[
                    [row, *index.similar(row, remaining, self.threshold)]
                ]
                components[np.isin(components, merged_ids)] = merged_ids.min()
        return components

    def survivors(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates for text `row` that pass pruning on every signature batch."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, required in enumerate(self.min_matches):
            if not len(candidates):
                break
            matches += (signatures[candidates, batch] == signatures[row, batch]).sum(1)
            candidates = candidates[matches >= required]
            matches = matches[matches >= required]
        return candidates

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = word_hashes(translate(to_code_points(texts), _normalize_ascii))
        shingles = masked_hashes(words, "1" * self.shingle_words)
        shingles = shingles.holding(mix_hash64(shingles.values))
        sets = []
        for row, size in enumerate(words.sizes.tolist()):
            if 0 < size < self.shingle_words:
                sets.append(
                    masked_hashes(
                        Ragged.of_sizes(words[row], [size]), "1" * size
                    ).values
                )
            else:
                hashes = np.sort(shingles[row])
                sets.append(
                    np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
                )
        return sets

    def _buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        terms = _compute_signatures(sets, self._for_bands) * mix_hash64(
            self._for_bands.astype(np.uint64)
        )
        return terms.reshape(len(sets), self.bands, BAND_SIZE).sum(-1)


def min_matches(num_hashes: int, threshold: float, miss_probability: float) -> int:
    """Return the minimum number of matches out of `num_hashes` that a pair needs to pass pruning.

    With a uniform prior, `m` matches give the posterior Beta(m + 1, num_hashes - m + 1). Its mass
    above the threshold equals the probability of at most `m` successes in `num_hashes + 1` trials.
    For a pair at the threshold, the probability of at most `m` matches is bounded by that mass
    divided by `1 - threshold`.
    """
    trials, mass = num_hashes + 1, 0.0
    for matches in range(num_hashes):
        failures = trials - matches
        mass += (
            math.comb(trials, matches)
            * threshold**matches
            * (1 - threshold) ** failures
        )
        if mass > miss_probability * (1 - threshold):
            return matches
    return num_hashes


class _ShingleSetIndex:
    """Dictionary-encoded shingle sets with a membership mask for one-to-many Jaccard checks."""

    def __init__(self, sets: list[np.ndarray]):
        encoded = pa.array(np.concatenate(sets)).dictionary_encode()
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._sets = np.split(encoded.indices.to_numpy(), np.cumsum(self._sizes)[:-1])
        self._marked = np.zeros(len(encoded.dictionary), bool)

    def similar(
        self, row: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        self._marked[self._sets[row]] = True
        is_shared = self._marked[
            np.concatenate([self._sets[i] for i in candidates.tolist()])
        ]
        self._marked[self._sets[row]] = False
        intersection = (
            Ragged.of_sizes(is_shared, self._sizes[candidates]).sums().astype(np.int64)
        )
        union = self._sizes[row] + self._sizes[candidates] - intersection
        return candidates[
            threshold.denominator * intersection >= threshold.numerator * union
        ]


def _compute_signatures(sets: list[np.ndarray], multipliers: np.ndarray) -> np.ndarray:
    """Compute MinHash signatures. Each odd multiplier permutes the odd 32-bit integers."""
    signatures = np.full((len(sets), len(multipliers)), 2**32 - 1, np.uint32)
    for signature, shingles in zip(signatures, sets):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            odd_hashes = (
                shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32) | 1
            )
            np.minimum(
                signature,
                np.multiply.outer(multipliers, odd_hashes).min(1),
                out=signature,
            )
    return signatures


def _normalize_ascii(char: str) -> int:
    return (
        SEPARATOR
        if char in _WHITE_SPACE
        else ord(char.lower() if char.isascii() else char) + 1
    )
