"""MinHash LSH candidate generation and exact Jaccard verification over character shingles."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from offerlens.llm import arrays

SHINGLE_CHARS = 5
EMPTY = np.uint32(2**32 - 1)


def code_points(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode lines into a flat array of Unicode code points and per-line offsets."""
    data, offsets = arrays.unpack_binary(lines)
    chars = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return chars, offsets - np.searchsorted(
        np.flatnonzero(arrays.is_continuation(data)), offsets
    )


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme: lines are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float, rows: int = 8) -> Banding:
        """Return the scheme with the fewest bands that achieves ``recall`` at ``similarity``.

        Using many rows per band keeps false positives rare, even across billions of lines.
        """
        band_miss_prob = max(1 - similarity**rows, 1e-9)
        return cls(
            max(1, int(np.ceil(np.log(1 - recall) / np.log(band_miss_prob)))), rows
        )

    def keys(self, lines: pa.Array) -> np.ndarray:
        """Compute a 64-bit key per line and band. Every line must have at least one shingle."""
        values = signatures(lines, self.bands * self.rows).reshape(
            -1, self.bands, self.rows
        )
        multipliers = arrays.hash_multipliers(self.bands * self.rows).reshape(
            self.bands, self.rows
        )
        return arrays.mix64(np.einsum("lbr,br->lb", values, multipliers))


def signatures(lines: pa.Array, n_bins: int) -> np.ndarray:
    """Compute MinHash signatures by one-permutation hashing, which hashes each shingle only once.

    Each hash maps to a bin, and each bin keeps its minimum. An empty bin copies the first non-empty
    bin in its own random probe sequence (Shrivastava, "Optimal Densification", 2017).
    """
    chars, offsets = code_points(lines)
    hashes = np.zeros(len(chars), np.uint32)
    for shift, multiplier in enumerate(
        arrays.hash_multipliers(SHINGLE_CHARS).astype(np.uint32)
    ):
        hashes[: len(chars) - shift] += chars[shift:] * multiplier
    hashes ^= hashes >> 15
    hashes *= 0x85EBCA6B
    hashes ^= hashes >> 16
    hashes[offsets[1:, None] - np.arange(1, SHINGLE_CHARS)] = EMPTY

    bin_idx = np.repeat(np.arange(len(lines)) * n_bins, np.diff(offsets))
    bin_idx += (hashes & 0xFFFF) * n_bins >> 16
    minima = np.full(len(lines) * n_bins, EMPTY)
    np.minimum.at(minima, bin_idx, hashes)

    values = minima.copy()
    empty_idx = np.flatnonzero(minima == EMPTY)
    empty_bins = empty_idx % n_bins
    probe_sequences = (
        arrays.hash_multipliers(n_bins**2).reshape(n_bins, -1).argsort(axis=1)
    )
    for probe_offsets in probe_sequences.T - np.arange(n_bins):
        values[empty_idx] = fill_values = minima[empty_idx + probe_offsets[empty_bins]]
        still_empty = np.flatnonzero(fill_values == EMPTY)
        if not len(still_empty):
            break
        empty_idx = empty_idx[still_empty]
        empty_bins = empty_bins[still_empty]
    return values.reshape(-1, n_bins)


def shingle_sets(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct shingles as collision-free integer ids, with per-line offsets."""
    chars, offsets = code_points(lines)
    chars = chars.astype(np.int64)
    # Three code points fit in one int64, and two overlapping trigrams identify a shingle.
    trigrams = arrays.factorize(
        chars[:-2] << 42 | chars[1:-1] << 21 | chars[2:]
    ).astype(np.int64)
    shift = SHINGLE_CHARS - 3
    shingles = arrays.factorize(trigrams[:-shift] << 32 | trigrams[shift:])
    counts = np.diff(offsets) - SHINGLE_CHARS + 1
    pairs = np.sort(
        arrays.row_indices(counts) << 32
        | shingles[arrays.concat_ranges(offsets[:-1], counts)]
    )
    pairs = pairs[arrays.run_start_mask(pairs)]
    return pairs & 0xFFFFFFFF, np.searchsorted(pairs, np.arange(len(lines) + 1) << 32)


def is_similar(overlap: np.ndarray, size_sum: np.ndarray, percent: int) -> np.ndarray:
    """Check whether Jaccard similarity reaches ``percent``, given overlap and summed set sizes."""
    return 100 * overlap >= percent * (size_sum - overlap)


def similar_pairs(left: pa.Array, right: pa.Array, percent: int) -> np.ndarray:
    """Check element-wise whether ``left`` and ``right`` reach the Jaccard similarity threshold."""
    shingles, offsets = shingle_sets(pa.concat_arrays([left, right]))
    sizes = np.diff(offsets)
    pair_shingles = np.sort(
        np.repeat(np.tile(np.arange(len(left)), 2), sizes) << 32 | shingles
    )
    overlap = np.bincount(
        pair_shingles[~arrays.run_start_mask(pair_shingles)] >> 32, minlength=len(left)
    )
    return is_similar(overlap, sizes[: len(left)] + sizes[len(left) :], percent)
