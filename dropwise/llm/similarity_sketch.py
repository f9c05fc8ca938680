"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017).

A sketch has t bins. In each of t rounds every shingle is hashed to one bin, and in t more rounds to each bin in turn.
A bin keeps the minimum hash from the first round that fills it, so no bin stays empty and a long text needs only one
round. Two sets match in a bin with probability equal to their Jaccard similarity, and the number of matching bins
satisfies Chernoff bounds.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dropwise.llm.arrays import (
    hash_rows,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    run_heads,
    to_list_array,
    to_struct,
)
from dropwise.llm.text import split_words

SKETCH_TYPE = "struct<n_shingles: long, buckets: array<long>>"
PARITY_SKETCH_TYPE = "struct<n_shingles: long, outline: binary>"

_PARITY_BITS = 2048
_FALSE_NEGATIVE_PROBABILITY = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold (`percent`) and LSH settings. Sketches have `bands` times `band_size` bins.

    With the defaults, a pair exactly at the threshold shares no band with a probability of about 2 in 10 million.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 40
    band_size: int = 4

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(f"Not a usable similarity: {self}")

    @property
    def bins(self) -> int:
        return self.bands * self.band_size

    def holds(self, left_text: bytes, right_text: bytes) -> bool:
        """Return whether the exact Jaccard similarity of the two shingle sets meets the threshold."""
        left_shingles = self._shingle_set(left_text)
        right_shingles = self._shingle_set(right_text)
        n_common = len(left_shingles & right_shingles)
        return n_common > 0 and 100 * n_common >= self.percent * (
            len(left_shingles) + len(right_shingles) - n_common
        )

    def _shingle_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and hashes of each text's distinct shingles. A text under `shingle_words` is one shingle."""
        words = split_words(texts)
        width = self.shingle_words
        lengths = np.diff(words.offsets)
        starts = words.offsets[:-1] + width * np.arange(len(texts))
        padded = np.zeros(len(words.ids) + width * len(texts), np.uint64)
        padded[ranges(starts, lengths)] = words.fingerprints()[words.ids]
        counts = np.maximum(lengths - width + 1, lengths > 0)
        shingle_starts = ranges(starts, counts)
        offsets = lengths_to_offsets(counts)
        hashes = hash_rows(
            [padded[i : len(padded) - width + 1 + i] for i in range(width)]
        )[shingle_starts]
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_distinct = run_heads(hashes)
        is_distinct[offsets[:-1][counts > 0]] = True
        return lengths_to_offsets(is_distinct)[offsets], hashes[is_distinct]

    def sketches(self, offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Compute one row of bins per set. A value's high bits store its round, so earlier rounds take precedence."""
        n_bins = self.bins
        empty_sentinel = np.iinfo(np.uint64).max
        sketches = np.full((len(offsets) - 1, n_bins), empty_sentinel)
        set_indices = offsets_to_segment_ids(offsets)
        for round_index, seed in enumerate(mix64(np.arange(2 * n_bins))):
            hashes = mix64(shingles ^ seed)
            bin_indices = (
                (hashes % np.uint64(n_bins)).astype(np.int64)
                if round_index < n_bins
                else round_index - n_bins
            )
            values = np.uint64(round_index << 48) | hashes >> np.uint64(16)
            np.minimum.at(
                sketches.reshape(-1), set_indices * n_bins + bin_indices, values
            )
            has_empty_bins = (sketches == empty_sentinel).any(axis=1)[set_indices]
            shingles = shingles[has_empty_bins]
            set_indices = set_indices[has_empty_bins]
            if not len(shingles):
                break
        return sketches

    def describe(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's distinct shingle count and its LSH bucket in every band."""
        offsets, shingles = self.shingles(texts)
        bands = self.sketches(offsets, shingles).reshape(-1, self.band_size)
        buckets = hash_rows(
            [np.tile(np.arange(self.bands), len(texts)), *bands.T]
        ).view(np.int64)
        return to_struct(
            n_shingles=np.diff(offsets),
            buckets=to_list_array(np.arange(len(offsets)) * self.bands, buckets),
        )

    def outline(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's inputs to `mismatch`: shingle count, shingle hash parity bits, and one byte per bin."""
        offsets, shingles = self.shingles(texts)
        parities = np.zeros((len(texts), _PARITY_BITS), np.uint8)
        bit_indices = offsets_to_segment_ids(offsets) * _PARITY_BITS + (
            shingles % np.uint64(_PARITY_BITS)
        ).astype(np.int64)
        np.add.at(parities.reshape(-1), bit_indices, np.uint8(1))
        parity_sketches = np.hstack(
            [
                np.packbits(parities & 1, axis=1),
                self.sketches(offsets, shingles).astype(np.uint8),
            ]
        )
        return to_struct(
            n_shingles=np.diff(offsets),
            outline=pa.array(map(np.ndarray.tobytes, parity_sketches), pa.binary()),
        )

    def mismatch(
        self,
        set_sizes: np.ndarray,
        parity_sketches: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return the number of differing bins for each pair of sketches, or -1 if the pair is pruned as dissimilar.

        The set sizes and the parity bits each give a guaranteed lower bound on the size of the symmetric difference.
        The bins prune long texts that those bits cannot distinguish, with a false negative probability below 1e-9.
        """
        parities = np.ascontiguousarray(parity_sketches[:, : _PARITY_BITS // 8]).view(
            np.uint64
        )
        bins = parity_sketches[:, _PARITY_BITS // 8 :]
        hamming_distance = np.bitwise_count(parities[left] ^ parities[right]).sum(
            axis=1, dtype=np.int64
        )
        min_symmetric_diff = np.maximum(
            hamming_distance, np.abs(set_sizes[left] - set_sizes[right])
        )
        candidates = np.flatnonzero(
            (100 + self.percent) * min_symmetric_diff
            <= (100 - self.percent) * (set_sizes[left] + set_sizes[right])
        )
        mismatches = (bins[left[candidates]] != bins[right[candidates]]).sum(axis=1)
        max_mismatches = self.bins * (1 - self.percent / 100) + math.sqrt(
            self.bins * -math.log(_FALSE_NEGATIVE_PROBABILITY) / 2
        )
        result = np.full(len(left), -1)
        result[candidates] = np.where(mismatches <= max_mismatches, mismatches, -1)
        return result
