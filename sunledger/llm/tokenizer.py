"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

from sunledger.llm.batches import (
    binary_slices,
    lengths_to_offsets,
    get_utf8_buffers,
    iter_text_chunks,
)

DEFAULT_FILE = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
CHUNK_BYTES = 1 << 22
MAX_CACHED_BYTES = 1 << 23
SLOT_BITS = 22
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LEADING_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# The byte-level pre-tokenizer always ends a word at this punctuation and never splits a plain word.
PUNCTUATION = b".,;:!?)#$%&*"
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ž]+$"
IS_PUNCTUATION = bytes(code in PUNCTUATION for code in range(256))
# Plain words are encoded in runs, delimited by a byte that never occurs in UTF-8 and that maps to
# itself in the byte-level alphabet.
SEPARATOR = "\xff"
RUN_WORDS = 32


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialised with each task, and the end-of-document token id.

    With ``plain_specials``, special token strings inside a text are encoded as ordinary text.
    """

    definition: str
    end_id: int
    plain_specials: bool
    splits_at_words: bool
    worker_cache: Broadcast | None = None

    @classmethod
    def load(
        cls, end_id: int, path: str | None = None, plain_specials: bool = False
    ) -> "Vocabulary":
        """Load a tokenizer file, defaulting to the byte-level one in ``TOKENIZER_DIR``."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        definition = file.read_text(encoding="utf-8")
        return cls(
            definition,
            end_id,
            plain_specials,
            _supports_word_splitting(json.loads(definition)),
        )

    def kept_by_workers(self, spark: SparkSession) -> "Vocabulary":
        """Return a copy whose tokenizer and word cache are reused across tasks on a Python worker.

        Each worker loads a broadcast once, so an empty broadcast dict acts as a worker-local cache.
        A worker with a cold cache produces the same ids.
        """
        return replace(self, worker_cache=spark.sparkContext.broadcast({}))

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each chunk with its flat token ids and per-row token counts, including end ids."""
        cache = self.worker_cache.value if self.worker_cache else {}
        encoder = cache.pop("encoder", None)
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            encoder = encoder or (
                _CachedWordEncoder if self.splits_at_words else _TextEncoder
            )(self)
            ids, offsets = encoder.encode(chunk["text"])
            yield chunk, np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1
        cache["encoder"] = encoder


def _supports_word_splitting(definition: dict) -> bool:
    """Return whether a text can be split at ``_find_word_boundaries`` without changing its ids."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"].encode()) & set(b" \n" + PUNCTUATION)
            for token in definition["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token can span: text boundaries and unambiguous word ends."""
    is_visible = (data > 0x20) & (data < 0x7F)
    # These lead bytes start the two-byte characters U+00C0 to U+07FF, none of which is whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    punct_positions = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(IS_PUNCTUATION), bool)
    )
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space | is_newline)[1:]
    is_boundary[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    is_boundary[punct_positions[_follows_letter(data, punct_positions)]] = is_boundary[
        offsets
    ] = True
    return np.flatnonzero(is_boundary)


def _follows_letter(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position directly follows a letter in ASCII or U+00C0 to U+017F."""
    lead_byte, last_byte = (
        data.take(positions - lookback, mode="clip") for lookback in (2, 1)
    )
    is_ascii_letter = ((last_byte | 0x20) >= ord("a")) & (
        (last_byte | 0x20) <= ord("z")
    )
    # Exclude the multiplication and division signs, which fall within that range.
    is_math_sign = (lead_byte == 0xC3) & (last_byte | 0x20 == 0xB7)
    return is_ascii_letter | (lead_byte >= 0xC3) & (lead_byte <= 0xC5) & ~is_math_sign


def _compute_cache_slots(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Hash the first and last eight bytes of each word into a slot index of SLOT_BITS bits."""
    byte_windows = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = np.diff(boundaries)
    hashes = byte_windows[boundaries[:-1]] & LEADING_BYTE_MASKS.take(
        lengths, mode="clip"
    )
    long_indices = np.flatnonzero(lengths > 8)
    hashes[long_indices] = (
        hashes[long_indices] * HASH_MULTIPLIER
        ^ byte_windows[boundaries[long_indices + 1] - 8]
    )
    hashes ^= hashes >> 32
    hashes *= HASH_MULTIPLIER
    return (hashes >> 64 - SLOT_BITS).view(np.int64)


def _bytes_to_unicode() -> np.ndarray:
    """Build a lookup table from each byte to its byte-level vocabulary character, as UTF-16."""
    alphabet = np.array(sorted(map(ord, ByteLevel.alphabet())))
    byte_to_char = np.arange(256, dtype="<u2")
    byte_to_char[~np.isin(byte_to_char, alphabet)] = alphabet[alphabet >= 256]
    return byte_to_char


class _TextEncoder:
    """Encodes a batch of texts into concatenated token ids and per-text offsets."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = vocabulary.plain_specials

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _ids_of(self.tokenizer, texts.to_pylist())


class _CachedWordEncoder:
    """Produces the same ids as ``_TextEncoder`` several times faster by caching them per word.

    Each hash slot holds the index of one cached word. Lookups compare the full word, so a hash
    collision may cause a word to be re-encoded but never returns the wrong ids.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._whole = _TextEncoder(vocabulary)
        self._bare = Tokenizer(self._whole.tokenizer.model)
        self._spelling = _bytes_to_unicode()
        token_to_id = self._bare.get_vocab()
        self._separator = token_to_id[SEPARATOR]
        # If the separator is in no BPE merge, it already isolates words and no split is needed.
        if (
            self._bare.model.ignore_merges
            or sum(SEPARATOR in token for token in token_to_id) > 1
        ):
            self._bare.pre_tokenizer = CharDelimiterSplit(SEPARATOR)
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int64)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        # Unused slots point to index 0, an empty sentinel entry.
        self._words = self._ids = pa.array([b""], pa.binary())
        self._places = np.zeros(1 << SLOT_BITS, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words.nbytes > MAX_CACHED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to appear first.
            half = len(self._words) // 2 + 1
            self._words, self._ids = self._words[:half], self._ids[:half]
            self._places *= self._places < half
        data, offsets = get_utf8_buffers(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = binary_slices(data, boundaries)
        slots = _compute_cache_slots(data, boundaries)
        cache_indices = self._places.take(slots)
        cached_words = pc.take(self._words, cache_indices, boundscheck=False)
        misses = np.flatnonzero(
            pc.not_equal(cached_words, words).to_numpy(zero_copy_only=False)
        )
        new_words = words.take(misses).dictionary_encode()
        self._places[slots[misses]] = cache_indices[misses] = (
            new_words.indices.to_numpy() + len(self._words)
        )
        new_ids = self._encode_words(new_words.dictionary.cast(pa.string()))
        self._words = pa.concat_arrays([self._words, new_words.dictionary])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        ids, word_offsets = get_utf8_buffers(
            pc.take(self._ids, cache_indices, boundscheck=False)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            word_offsets[np.searchsorted(boundaries, offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = np.asarray(pc.match_substring_regex(words, PLAIN_WORD_PATTERN))
        parts = [
            self._whole.encode(words.filter(~is_plain)),
            self._encode_plain(words.filter(is_plain)),
        ]
        inverse_permutation = np.argsort(np.argsort(is_plain, kind="stable"))
        return pa.concat_arrays([binary_slices(*part) for part in parts]).take(
            inverse_permutation
        )

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words without the expensive pre-tokenizer, which would not split them."""
        data, offsets = get_utf8_buffers(words)
        delimited = np.insert(data, offsets[1:], ord(SEPARATOR))
        byte_level_text = self._spelling.take(delimited).tobytes().decode("utf-16-le")
        run_starts = (offsets + np.arange(len(offsets)))[:-1:RUN_WORDS].tolist()
        ids, _ = _ids_of(
            self._bare,
            [
                byte_level_text[start:end]
                for start, end in pairwise([*run_starts, None])
            ],
        )
        ids = ids[ids != self._separator]
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)


def _ids_of(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), lengths_to_offsets(
        list(map(len, ids))
    )
