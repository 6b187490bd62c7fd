"""Vectorized text operations on flat arrays with offsets, avoiding Python loops over bytes or words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = 0x20
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of an array. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, dtype)
    nonempty = offsets[:-1] < offsets[1:]
    sums[nonempty] = np.add.reduceat(values, offsets[:-1][nonempty], dtype=dtype)
    return sums


def min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum integer value in each element's group. Group IDs must be less than the array length."""
    group_mins = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(group_mins, group_ids, np.ascontiguousarray(values))
    return group_mins[group_ids]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the SplitMix64 finalizer, a bijection on 64-bit values."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN_RATIO)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values by doubling. The high bits are best mixed."""
    hashes = values.astype(np.uint64) * np.uint64(_GOLDEN_RATIO)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        next_hashes = hashes[:-step] * np.uint64(
            pow(_GOLDEN_RATIO, current_width + 1, 1 << 64)
        )
        next_hashes += hashes[step:]
        hashes = next_hashes
        current_width = current_width + step
    return hashes


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a big-endian uint64, zero-padded past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))


@dataclass(frozen=True)
class Strings:
    """Byte strings in a flat buffer, where string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Strings":
        """Build from an Arrow string or binary array, treating nulls as empty strings."""
        binary_array = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = binary_array.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [
            pa.py_buffer(np.ascontiguousarray(array))
            for array in (self.offsets, self.data)
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, [None, *buffers]
        )

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> "Strings":
        """Extract the byte ranges ``[start, end)``, which may overlap."""
        views = pa.LargeListViewArray.from_arrays(
            starts, ends - starts, pa.array(self.data)
        )
        return Strings(views.flatten().to_numpy(), sizes_to_offsets(ends - starts))

    def without_last_byte(self) -> "Strings":
        """Drop the trailing separator byte from each string. Empty strings are unchanged."""
        nonempty = self.sizes > 0
        return Strings(
            np.delete(self.data, self.offsets[1:][nonempty] - 1),
            sizes_to_offsets(self.sizes - nonempty),
        )


@dataclass(frozen=True)
class Words:
    """Texts split on ASCII whitespace. ``spelled`` stores each word with one trailing space.

    Text ``i`` contains the words with indices in ``[offsets[i], offsets[i + 1])``.
    """

    spelled: Strings
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        strings = Strings.of(texts)
        data = np.insert(strings.data, strings.offsets[1:], SPACE)
        data[data - np.uint8(0x09) <= 0x0D - 0x09] = SPACE
        in_word = data != SPACE
        is_word_end = ~in_word & np.roll(in_word, 1)
        counts = segment_sums(
            is_word_end, strings.offsets + np.arange(len(strings.offsets))
        )
        data = data[in_word | is_word_end]
        return cls(
            Strings(data, np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])),
            sizes_to_offsets(counts),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a fast hash of each word from its length and its first and last eight bytes."""
        starts = self.spelled.offsets[:-1]
        sizes = self.spelled.sizes - 1
        windows = uint64_windows(self.spelled.data)
        unused_bits = (8 * np.maximum(8 - sizes, 0)).astype(np.uint64)
        prefix = windows[starts] >> unused_bits
        suffix = windows[starts + np.maximum(sizes - 8, 0)] >> unused_bits
        return splitmix64(splitmix64(prefix) + suffix + sizes.astype(np.uint64))

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Strings:
        """Return the words in each index range ``[start, end)`` as a single string."""
        return self.spelled.pieces(
            self.spelled.offsets[starts], self.spelled.offsets[ends]
        )


def factorize_strings(strings: pa.Array) -> np.ndarray:
    """Dictionary-encode strings as dense integer codes, one per distinct value."""
    return strings.dictionary_encode().indices.to_numpy().astype(np.int64)
