"""Compute shingle sets and circulant MinHash signatures for a batch of texts within a task.

The method is from Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (ICML 2022).
An initial permutation randomizes the set. A second one, circularly shifted by k, gives coordinate k of the
signature, so all coordinates of a shingle form a contiguous slice of a single lookup table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from tieout.llm.texts import split_words

SKETCH_SCHEMA = "struct<size: bigint, digest: binary, buckets: array<bigint>>"
BITMAP_WORDS = 16

_UNIVERSE_SIZE = 1 << 22
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and locality-sensitive hashing (LSH) parameters for near-duplicate detection.

    Attributes:
        percent: The minimum Jaccard similarity of two shingle sets, as a percentage.
        shingle_words: The number of words per shingle.
        bands: The number of LSH bands per signature. Texts that match on an entire band become candidate pairs.
        band_rows: The number of signature coordinates per band. With the defaults, the false negative rate is
            5 in a million for pairs at the threshold, and 5 in 100 million at 80 percent similarity.
        seed: The random seed for the two permutations.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than ``shingle_words`` produces a single shingle, or none if it has no words.
        """
        words = split_words(pc.ascii_lower(texts))
        hashes = words.hashes()[words.codes]
        multipliers = _generate_hash_multipliers(self.shingle_words)
        for start, stop in pairwise(words.bounds.tolist()):
            if start == stop:
                yield np.empty(0, np.uint64)
                continue
            shingles = np.sort(
                np.correlate(hashes[start:stop], multipliers[: stop - start])
            )
            yield shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return ``shingle_sets`` as an Arrow list array."""
        return pa.array(
            [shingles.view(np.int64) for shingles in self.shingle_sets(texts)],
            pa.list_(pa.int64()),
        )

    def bitmaps(self, texts: pa.Array) -> pa.Array:
        """Return a parity bitmap per text, in which each shingle toggles one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        bits = 64 * BITMAP_WORDS
        flips = (
            np.bincount((shingles % bits).view(np.int64), minlength=bits)
            for shingles in self.shingle_sets(texts)
        )
        return pa.array(
            [np.packbits(counts % 2).view(np.int64) for counts in flips],
            pa.list_(pa.int64()),
        )

    def holds(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Check whether each pair of texts meets the threshold, using exact Jaccard similarity of their shingles."""
        encoded = pa.concat_arrays([left_texts, right_texts]).dictionary_encode()
        sets = list(self.shingle_sets(encoded.dictionary))
        results = []
        for left, right in encoded.indices.to_numpy().reshape(2, -1).T:
            common = len(np.intersect1d(sets[left], sets[right], assume_unique=True))
            results.append(
                common > 0
                and 100 * common
                >= self.percent * (len(sets[left]) + len(sets[right]) - common)
            )
        return pa.array(results, pa.bool_())


class CirculantMinHash:
    """Compute C-MinHash signatures. Both permutations derive from the seed, so they are identical across tasks."""

    def __init__(self, similarity: SimilarityConfig):
        rng = np.random.default_rng(similarity.seed)
        self.scatter, circulant = (
            rng.permutation(np.arange(_UNIVERSE_SIZE, dtype=np.uint32))
            for _ in range(2)
        )
        num_hashes = similarity.bands * similarity.band_rows
        self.shifts = sliding_window_view(
            np.concatenate([circulant[1:], circulant[:num_hashes]]), num_hashes
        )
        self.band_factors = _generate_hash_multipliers(num_hashes)
        self.similarity = similarity

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a non-empty shingle set."""
        positions = self.scatter[shingles % _UNIVERSE_SIZE]
        starts = range(0, len(positions), _SHINGLE_BATCH_SIZE)
        return np.min(
            [
                self.shifts[positions[i : i + _SHINGLE_BATCH_SIZE]].min(axis=0)
                for i in starts
            ],
            axis=0,
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle set ``size``, a 128-bit ``digest`` of the set, and one LSH bucket per band."""
        sets = list(self.similarity.shingle_sets(texts))
        columns = {
            "size": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "buckets": pa.array(map(self._buckets, sets), pa.list_(pa.int64())),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _buckets(self, shingles: np.ndarray) -> np.ndarray:
        if not len(shingles):
            return np.empty(0, np.int64)
        weighted = (self.signature(shingles) + np.uint64(1)) * self.band_factors
        return weighted.reshape(self.similarity.bands, -1).sum(axis=1).view(np.int64)


def _generate_hash_multipliers(count: int) -> np.ndarray:
    """Generate deterministic pseudorandom multipliers for hashing a sequence as a weighted sum modulo 2^64."""
    return np.array(
        [xxhash.xxh3_64_intdigest(str(i)) | 1 for i in range(count)], np.uint64
    )
