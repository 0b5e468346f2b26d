"""Word shingle sets: rarest-first prefixes for prefix filtering, and exact intersection sizes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.batches import (
    run_start_mask,
    hash_words,
    lengths_to_offsets,
    split_words,
    iter_text_chunks,
    value_counts,
)
from sunledger.llm.documents import document_key, text
from sunledger.scratch import checkpoint

MAX_COMMON_SHINGLES = 1 << 20
COUNTING_BYTES = 1 << 24
MIN_OCCURRENCES = 3
# Each batch samples 1 in N of the shingles seen fewer than MIN_OCCURRENCES times. Must be a power of two.
DOWNSAMPLING_FACTOR = 256
SKETCH_BITS = 1024
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words (``width``) and Jaccard similarity threshold (``percent``).

    Words are compared after ASCII lowercasing. A text shorter than ``width`` words has one shingle,
    and a text without words has none and matches nothing. Shingles are represented by 64-bit hashes.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and the threshold 1 to 100 percent"
            )

    def reached(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        return 100 * overlap >= self.percent * (size_a + size_b - overlap)

    def allows(self, distance: Column, size_a: Column, size_b: Column) -> Column:
        """Check whether sets with a symmetric difference of size ``distance`` can meet the threshold."""
        return distance * (100 + self.percent) <= (size_a + size_b) * (
            100 - self.percent
        )

    def reach(self, size: Column, position: Column) -> Column:
        """Return the maximum size of a similar set that shares no shingle before ``position``."""
        max_total = F.call_function(
            "div", (size - position) * (100 + self.percent), F.lit(self.percent)
        )
        return max_total - size

    def prefix_length(self, size: int) -> int:
        """Return the prefix length that guarantees any similar set contains a prefix shingle."""
        return size * (100 - self.percent) // 100 + 1

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text, in ascending order."""
        words = split_words(pc.ascii_lower(texts))
        hashes = hash_words(words.vocabulary)[words.codes]
        offsets = lengths_to_offsets(words.counts)
        windows = _hash_shingles(hashes, self.width)
        sets = []
        for start, n in zip(offsets.tolist(), words.counts.tolist()):
            if n >= self.width:
                shingles = np.sort(windows[start : start + n - self.width + 1])
            else:
                shingles = _hash_shingles(hashes[start : start + n], max(n, 1))
            sets.append(shingles[run_start_mask(shingles)])
        return sets


def _hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    state = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        state += hashes[offset : offset + len(state)]
        state *= GOLDEN_RATIO
        state ^= state >> 32
    return state.view(np.int64)


def find_common_shingles(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the frequent shingles in ascending order, and the log2 of their estimated document frequency.

    All texts are counted in batches, with identical shingle sets deduplicated per batch. Each batch
    emits the shingles seen at least ``MIN_OCCURRENCES`` times plus a hash-based sample of the rest,
    so shingles that are rare per batch but frequent across a large corpus are also found.
    At most ``MAX_COMMON_SHINGLES`` are returned. They only affect shingle ordering and which buckets
    are salted: any selection yields the same matches, but this one keeps the candidate count low.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches, COUNTING_BYTES):
            chunks = iter_text_chunks([batch])
            distinct_sets = {
                s.tobytes() for chunk in chunks for s in similarity.sets(chunk["text"])
            }
            shingles, n = value_counts(np.frombuffer(b"".join(distinct_sets), np.int64))
            sample_bucket = xxhash.xxh3_64_intdigest(shingles) % DOWNSAMPLING_FACTOR
            should_emit = (n >= MIN_OCCURRENCES) | (
                shingles & (DOWNSAMPLING_FACTOR - 1) == sample_bucket
            )
            yield pa.record_batch({"shingle": shingles, "n": n}).filter(should_emit)

    partial_counts = docs.select(text()).mapInArrow(
        count_shingles, "shingle long, n long"
    )
    estimate = F.sum(
        F.col("n")
        * F.when(F.col("n") < MIN_OCCURRENCES, DOWNSAMPLING_FACTOR).otherwise(1)
    )
    level = F.floor(F.log2(estimate)).cast("byte").alias("level")
    totals = partial_counts.groupBy("shingle").agg(level, F.sum("n").alias("n"))
    levels = checkpoint(totals.filter(F.col("n") >= MIN_OCCURRENCES).drop("n"))
    selected_levels, total = [], 0
    for value, n in sorted(levels.groupBy("level").count().collect(), reverse=True):
        total += n
        if total <= MAX_COMMON_SHINGLES:
            selected_levels.append(value)
    common = (
        levels.filter(F.col("level").isin(selected_levels)).toArrow().sort_by("shingle")
    )
    return np.asarray(common["shingle"]), np.asarray(common["level"])


def compute_prefix_signatures(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's key, shingle set size, 128-bit ``set_id``, bitmap, sketch and prefix.

    The first ``n_rare`` shingles of the prefix are not among those returned by ``find_common_shingles``.
    """
    common_broadcast = docs.sparkSession.sparkContext.broadcast(
        find_common_shingles(docs, similarity)
    )

    def build_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, levels = common_broadcast.value
        common, levels = np.append(common, np.iinfo(np.int64).max), np.append(
            levels, np.int8(0)
        )

        def select_prefix(own: np.ndarray) -> tuple[np.ndarray, int]:
            common_idx = np.searchsorted(common, own)
            level = levels[common_idx] * (common[common_idx] == own)
            prefix_idx = np.argsort(level, kind="stable")[
                : similarity.prefix_length(len(own))
            ]
            return own[prefix_idx], len(prefix_idx) - np.count_nonzero(
                level[prefix_idx]
            )

        for chunk in iter_text_chunks(batches):
            sets = similarity.sets(chunk["text"])
            prefix, n_rare = zip(*map(select_prefix, sets))
            sketches = [_build_bitmap(shingles, SKETCH_BITS) for shingles in sets]
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "size": [len(shingles) for shingles in sets],
                    "set_id": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "bitmap": pa.array(map(_build_bitmap, sets), pa.list_(pa.int64())),
                    "sketch": pa.array(sketches, pa.list_(pa.int64())),
                    "prefix": pa.array(prefix, pa.list_(pa.int64())),
                    "n_rare": pa.array(n_rare, pa.int64()),
                }
            )

    keyed_docs = docs.select(document_key(), text())
    key_type = keyed_docs.schema["key"].dataType.simpleString()
    array_fields = "bitmap array<long>, sketch array<long>, prefix array<long>"
    schema = f"key {key_type}, size long, set_id binary, {array_fields}, n_rare long"
    return keyed_docs.mapInArrow(build_signatures, schema)


def _build_bitmap(own: np.ndarray, n_bits: int | None = None) -> np.ndarray:
    """Build an XOR bitmap in which each shingle hash toggles one bit. Defaults to 2-4 bits per shingle."""
    n_bits = n_bits or max(64, 2 << len(own).bit_length())
    return np.packbits(np.bincount(own & (n_bits - 1), minlength=n_bits) & 1 > 0).view(
        "<i8"
    )


def sketch_hamming_distance(x: Column, y: Column) -> Column:
    """Return the Hamming distance between two sketches, or 0 if either is null.

    Equivalent to ``hamming_lower_bound``, but the fixed sketch size allows Spark code generation.
    """
    xor_words = (F.get(x, i).bitwiseXOR(F.get(y, i)) for i in range(SKETCH_BITS // 64))
    return F.coalesce(sum(map(F.bit_count, xor_words)), F.lit(0))


def hamming_lower_bound(x: Column, y: Column) -> Column:
    """Return a lower bound on the symmetric difference size of two shingle sets, given their bitmaps.

    Shared shingles toggle the same bits, so the symmetric difference is at least the Hamming distance
    between the bitmaps (Sandes, Teodoro and Melo, 2020). A bitmap twice as wide as the other is
    XOR-folded to match.
    """
    width = F.least(F.array_size(x), F.array_size(y))

    def add_word_distance(n_bits: Column, i: Column) -> Column:
        folded = F.zeroifnull(F.coalesce(F.get(x, i + width), F.get(y, i + width)))
        return n_bits + F.bit_count(
            F.get(x, i).bitwiseXOR(F.get(y, i)).bitwiseXOR(folded)
        )

    distance = F.aggregate(F.sequence(F.lit(0), width - 1), F.lit(0), add_word_distance)
    return F.when(F.array_size(x) + F.array_size(y) <= 3 * width, distance).otherwise(0)


def overlaps(pairs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (a, b, overlap, size_a, size_b) for pairs whose ``text`` array holds both documents' texts."""

    def compute_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = iter_text_chunks(
                [pa.record_batch({"text": batch["text"].flatten()})]
            )
            sets = (
                shingles
                for chunk in chunks
                for shingles in similarity.sets(chunk["text"])
            )
            sizes = [
                (len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))
                for a, b in zip(sets, sets)
            ]
            columns = dict(zip(["overlap", "size_a", "size_b"], np.array(sizes).T))
            yield pa.record_batch({"a": batch["a"], "b": batch["b"], **columns})

    return pairs.mapInArrow(
        compute_overlaps, "a long, b long, overlap long, size_a long, size_b long"
    )
