"""Vectorised 64-bit vocabulary hashing for jobs that make several passes over a corpus."""

import numpy as np
import pyarrow as pa

from sunledger.llm.batches import hash_words, get_utf8_buffers

MAX_SHORT_WORD_BYTES = 16
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def hash_vocabulary(words: pa.Array) -> np.ndarray:
    """Hash each word's bytes, independently of the other words in the array.

    Short words are read as two 64-bit integers and mixed with their length. Only the few longer
    words are hashed individually.
    """
    if not len(words):
        return np.zeros(0, np.uint64)
    data, offsets = get_utf8_buffers(words)
    padded = np.concatenate([data, np.zeros(MAX_SHORT_WORD_BYTES, np.uint8)])
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = _splitmix64_finalize(lengths.astype(np.uint64))
    for byte_offset in range(0, MAX_SHORT_WORD_BYTES, 8):
        masks = LOW_BYTE_MASKS.take(lengths - byte_offset, mode="clip")
        hashes = _splitmix64_finalize(
            hashes + (uint64_windows[starts + byte_offset] & masks)
        )
    long_word_indices = np.flatnonzero(lengths > MAX_SHORT_WORD_BYTES)
    hashes[long_word_indices] = hash_words(words.take(long_word_indices))
    return hashes


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser (Steele, Lea and Flood, 2014)."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
