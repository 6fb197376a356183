"""Word shingling, Jaccard similarity, and blocking keys that similar sets are guaranteed to share."""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from basketline.llm.words import (
    GOLDEN_GAMMA,
    RollingHash,
    Words,
    as_bytes,
    counts_to_offsets,
    enumerate_runs,
)

# A set's size class is the bit length of its size. It is encoded in the low bits of a cell (blocking key).
SIZE_CLASSES = 32


@dataclass(frozen=True)
class ShingleSimilarity:
    """Matches two texts if the Jaccard similarity of their shingle sets is at least ``percent``.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words``
    words is a single shingle. A text with no words has no shingles and never matches.
    Shingles are compared by 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must lie between 1 and 100 percent"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words.of([text.lower() for text in as_bytes(texts)])
        shingle_counts = np.maximum(
            words.counts - self.shingle_words + 1, words.counts > 0
        )
        text_idx, shingle_idx = enumerate_runs(shingle_counts)
        starts = words.bounds[text_idx] + shingle_idx
        hashes = RollingHash(words.hashes()).of(
            starts, np.minimum(starts + self.shingle_words, words.bounds[text_idx + 1])
        )
        return [
            _distinct(text_hashes)
            for text_hashes in np.split(hashes, counts_to_offsets(shingle_counts)[1:-1])
        ]

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def sketches(
        self, texts: pa.Array
    ) -> tuple[list[int], list[bytes], list[np.ndarray]]:
        """Return the size, 128-bit digest and :meth:`cells` of each text's shingle set."""
        shingle_sets = self.sets(texts)
        digests = [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets]
        return (
            [len(shingles) for shingles in shingle_sets],
            digests,
            [self.cells(shingles) for shingles in shingle_sets],
        )

    def cells(self, shingles: np.ndarray) -> np.ndarray:
        """Return blocking keys. Matching sets share more than :meth:`spare_cells` in the larger set's size class.

        Shingles are hashed into more buckets than matching sets can have differences, so some buckets are
        identical in both. A cell is the hash of one bucket's contents. Each set emits its largest buckets,
        which are the least likely to match by chance, and only as many as the guarantee requires.
        """
        size = len(shingles)
        if size == 0:
            return np.empty(0, np.int64)
        size_classes = range(
            size.bit_length(), (size * 100 // self.percent).bit_length() + 1
        )
        return np.concatenate(
            [self._cells_in_class(shingles, size_class) for size_class in size_classes]
        )

    def spare_cells(self, size_class: int) -> int:
        """Return how many cells of this size class a set can skip, provided all sets rank cells in the same order."""
        return self._differences(2**size_class) // 5

    def _differences(self, size: int) -> int:
        """Return the maximum size of the symmetric difference between a set of this size and a matching set."""
        return size * (100 - self.percent) // self.percent

    def _cells_in_class(self, shingles: np.ndarray, size_class: int) -> np.ndarray:
        min_shared = self.spare_cells(size_class) + 1
        num_buckets = self._differences(2**size_class - 1) + min_shared
        bucket_ids = (((shingles >> 32) * np.uint64(num_buckets)) >> 32).view(np.int64)
        bucket_hashes = np.arange(num_buckets, dtype=np.uint64) * np.uint64(
            GOLDEN_GAMMA
        )
        np.add.at(bucket_hashes, bucket_ids, shingles)
        buckets_by_size = np.argsort(
            -np.bincount(bucket_ids, minlength=num_buckets), kind="stable"
        )
        selected_hashes = bucket_hashes[
            buckets_by_size[: self._differences(len(shingles)) + min_shared]
        ].view(np.int64)
        return (selected_hashes & -SIZE_CLASSES) | size_class


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    return hashes[is_first]
