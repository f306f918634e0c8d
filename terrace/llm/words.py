"""Vectorized word tokenization and character encoding for batches of texts, using NumPy."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from terrace.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    get_byte_buffer,
    row_sums,
)

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


class Words:
    """Whitespace-delimited words of non-null texts, indexed across the whole batch.

    `bounds` holds each text's word offsets, and `byte_bounds` its byte offsets into `content`.
    Word `j` is `content[starts[j]:stops[j]]` and has the 64-bit hash `hashes[j]`.
    """

    def __init__(self, texts: pa.Array):
        self.content, self.byte_bounds = get_byte_buffer(texts)
        is_word_byte = (self.content != 0x20) & (
            (self.content < 0x09) | (self.content > 0x0D)
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self.hashes = self._hash_words()
        # Polynomial rolling hash: any word span's digest comes from a difference of prefix sums.
        num_words = len(self.hashes)
        self._sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(num_words, GOLDEN_GAMMA)),
            out=self._sums[1:],
        )
        self._unshift = np.cumprod(np.full(num_words, _GOLDEN_GAMMA_INVERSE))

    def digests(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each word span, ignoring the whitespace between words."""
        return mix64((self._sums[stops] - self._sums[starts]) * self._unshift[starts])

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, stops and per-text offsets of all shingles of `width` words.

        A text with fewer words yields one shingle, or none if it has no words.
        """
        widths = np.minimum(self.counts, width)
        shingle_counts = np.where(self.counts > 0, self.counts - widths + 1, 0)
        starts = concat_ranges(self.bounds[:-1], shingle_counts)
        return (
            starts,
            starts + np.repeat(widths, shingle_counts),
            sizes_to_offsets(shingle_counts),
        )

    def _hash_words(self) -> np.ndarray:
        """Hash each word by summing its 8-byte blocks, mixed with their distance from its end."""
        padded = np.concatenate([self.content, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.content) + 1, "<u8", padded, strides=(1,))
        block_counts = (self.stops - self.starts + 7) >> 3
        block_starts = np.repeat(self.starts, block_counts) + 8 * concat_ranges(
            0, block_counts
        )
        remaining = np.repeat(self.stops, block_counts) - block_starts
        blocks = uint64_view[block_starts] & _BYTE_MASKS[np.minimum(remaining, 8)]
        return row_sums(
            mix64(blocks + remaining.view(np.uint64) * GOLDEN_GAMMA),
            sizes_to_offsets(block_counts),
        )


def encode_characters(
    texts: pa.Array, encode_char: Callable[[str], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return encoded characters and per-text offsets, encoding each distinct character once."""
    content, _ = get_byte_buffer(texts)
    code_points = np.frombuffer(
        content.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    unique_code_points = pc.unique(pa.array(code_points)).to_numpy()
    lookup = np.zeros(unique_code_points.max(initial=0) + 1, np.uint32)
    lookup[unique_code_points] = [
        encode_char(chr(code)) for code in unique_code_points.tolist()
    ]
    return lookup.take(code_points), sizes_to_offsets(pc.utf8_length(texts).to_numpy())
