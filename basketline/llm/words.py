"""Vectorized word splitting and hashing for batches of texts."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Lookup tables from byte to character class. A word is a run of bytes of the same nonzero class.
WHITESPACE_SPLIT_TABLE = bytes(
    chr(byte) not in string.whitespace for byte in range(256)
)
PUNCTUATION_SPLIT_TABLE = bytes(
    2 if chr(byte) in string.punctuation else WHITESPACE_SPLIT_TABLE[byte]
    for byte in range(256)
)

# The increment and the two multipliers of the SplitMix64 generator. All are odd.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
SECOND_MULTIPLIER = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective uint64 hash in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(FIRST_MULTIPLIER)
    values = (values ^ (values >> 27)) * np.uint64(SECOND_MULTIPLIER)
    return values ^ (values >> 31)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - counts_to_offsets(counts)[run_idx]


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges into the concatenated ``content``.

    Text ``i`` starts at byte ``text_starts[i]`` and contains words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    content: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], split_table: bytes = WHITESPACE_SPLIT_TABLE
    ) -> "Words":
        # Pad the buffer so that an 8-byte read from any offset in a word stays in bounds.
        content = b" ".join([*texts, b" " * 8])
        char_classes = np.frombuffer(content.translate(split_table), np.uint8)
        transitions = np.flatnonzero(np.diff(char_classes, prepend=np.uint8(0)) != 0)
        start_idx = np.flatnonzero(char_classes[transitions] != 0)
        starts = transitions[start_idx]
        text_starts = counts_to_offsets([len(text) + 1 for text in texts])
        return cls(
            content,
            text_starts,
            starts,
            transitions[start_idx + 1],
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, processing it in 8-byte blocks."""
        blocks = np.ndarray(len(self.content) - 7, "<u8", self.content, strides=1)
        lengths = self.ends - self.starts

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            block = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(mix64(block) + remaining.view(np.uint64))

        hashes = hash_blocks(self.starts, lengths)
        word_idx, block_idx = enumerate_runs((lengths - 1) // 8)
        offsets = 8 * (block_idx + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets),
        )
        return hashes

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of ``size`` words within a single text."""
        text_idx, offsets = enumerate_runs(np.maximum(self.counts - size + 1, 0))
        return text_idx, self.bounds[text_idx] + offsets


class RollingHash:
    """A polynomial rolling hash over a sequence of hashes, with constant-time range queries."""

    def __init__(self, items: np.ndarray, base: int = GOLDEN_GAMMA):
        self._sums = np.zeros(len(items) + 1, np.uint64)
        np.cumsum(
            items * np.cumprod(np.full(len(items), base, np.uint64)), out=self._sums[1:]
        )
        self._shift_back = np.cumprod(
            np.full(len(items) + 1, pow(base, -1, 2**64), np.uint64)
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return position-independent hashes of the ranges from ``starts`` to ``ends`` (exclusive)."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._shift_back[starts])
