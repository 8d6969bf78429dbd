"""Vectorized word tokenization and hashing for batches of texts."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd multipliers, one per window doubling. Each is 3 mod 4 to avoid collisions on patterned text.
HASH_MULTIPLIERS = np.array(
    [xxhash.xxh3_64_intdigest(bytes([n])) | 3 for n in range(64)], np.uint64
)
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# Appended to each text so that words never span texts and eight-byte reads stay in bounds.
PADDING = b"\n" * 8


def byte_class(chars: str, beyond_ascii: bool = False) -> np.ndarray:
    """Build a byte lookup table matching the ASCII ``chars`` and, optionally, non-ASCII bytes."""
    table = (np.arange(256) > 127) & beyond_ascii
    table[list(chars.encode())] = True
    return table


NOT_SPACE = ~byte_class(string.whitespace)
LETTERS_AND_DIGITS = byte_class(string.ascii_letters + string.digits, beyond_ascii=True)
PUNCTUATION = byte_class(string.punctuation)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and start offsets, plus a final end offset."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def ascii_lower(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return pa.array([text.lower() for text in texts.to_pylist()], pa.large_binary())


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer so that every output bit depends on every input bit."""
    for multiplier in HASH_MULTIPLIERS[-2:]:
        values = (values ^ (values >> 32)) * multiplier
    return values ^ (values >> 32)


def doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a window from 1 to ``width``, combining two windows per step."""
    return [
        min(2**level, width - 2**level) for level in range((width - 1).bit_length())
    ]


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values."""
    hashes = values.astype(np.uint64, copy=False)
    for step, multiplier in zip(doubling_steps(width), HASH_MULTIPLIERS):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hashes


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def enumerate_group_members(group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's group id and zero-based index within its group."""
    group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(group_sizes) - group_sizes)[group_ids],
    )


class TokenisedBatch:
    """A batch of texts split into words, where a word is a run of ``word_bytes``.

    Text ``n`` contains words ``bounds[n]`` up to ``bounds[n + 1]`` and begins at offset
    ``text_starts[n]`` in ``data``. ``starts`` and ``ends`` hold each word's offsets in ``data``.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE):
        padding, separator = (
            pa.scalar(value, pa.large_binary()) for value in (PADDING, b"")
        )
        padded = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), padding, separator
        )
        self.data, self.text_starts = flatten_texts(padded)
        self.starts, self.ends = find_true_runs(word_bytes.take(self.data))
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed eight bytes at a time."""
        uint64_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * HASH_MULTIPLIERS[-3]
        remaining = slice(None)
        for offset in (0, 8, 16, 24):
            mask = LOW_BYTE_MASKS[np.minimum(lengths[remaining] - offset, 8)]
            chunk = uint64_view[self.starts[remaining] + offset] & mask
            hashes[remaining] = mix_bits(hashes[remaining] ^ chunk)
            remaining = np.flatnonzero(lengths > offset + 8)
        for word_idx in remaining:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def shingles(self, width: int) -> list[np.ndarray]:
        """Return the hashes of each text's ``width``-word shingles, in order of occurrence."""
        hashes = window_hashes(self.hashes, width)
        counts = np.maximum(self.counts - width + 1, 0).tolist()
        return [
            hashes[start : start + count]
            for start, count in zip(self.bounds.tolist(), counts)
        ]

    def spellings(self) -> pa.Array:
        """Return the bytes of each word as an Arrow array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
