"""Pack documents into training sequences with the best-two-fit bin packing heuristic.

Chunks of equal length are interchangeable, so the heuristic only needs a histogram of chunk
lengths. The histogram has at most ``capacity`` entries regardless of corpus size, so the corpus is
packed globally, avoiding the wasted space of per-shard packing. Spark computes the histogram,
ranks the chunks and joins each chunk to its placement.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.batches import binary_slices, lengths_to_offsets
from sunledger.llm.documents import doc_id, with_row_id, text
from sunledger.llm.ordering import with_prefix_sums
from sunledger.llm.tokenizer import Vocabulary
from sunledger.scratch import checkpoint

CAPACITY = 1024
PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_bin",
    "first_bin",
    "first_offset",
]


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    dtype: str = "<u4",
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Returns one row per chunk: doc_id, piece (chunk index), start, length and ids (the bytes of a
    ``dtype`` array). Every document ends with the end token, so empty or null text yields a
    one-token chunk. Only documents longer than ``capacity`` are split, and only their first chunk
    may be partial. Duplicate rows produce duplicate chunks.
    """

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids, lengths in vocabulary.encode(batches):
            if ids.max() > np.iinfo(dtype).max:
                raise ValueError(f"Token id {ids.max()} does not fit into {dtype}")
            n_chunks = -(-lengths // capacity)
            row_idx = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_idx = np.arange(len(row_idx)) - lengths_to_offsets(n_chunks)[row_idx]
            end = lengths[row_idx] - (n_chunks[row_idx] - 1 - chunk_idx) * capacity
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": binary_slices(
                        ids.astype(dtype, copy=False), lengths_to_offsets(end - start)
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(doc_id(), text()).mapInArrow(tokenize_and_chunk, schema)


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with doc_id, piece and length.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. All other
    columns are preserved. Chunks of equal length are assigned in (doc_id, piece) order.
    """
    items = with_row_id(
        chunks.select("length", F.lit(1).alias("one"), F.struct("*").alias("item"))
    )
    length_counts = dict(items.groupBy("length").count().collect())
    sort_columns = ["length", "item.doc_id", "item.piece", "row"]
    ranked = with_prefix_sums(items, sort_columns, rank="one")

    placements = chunks.sparkSession.createDataFrame(_places(length_counts, capacity))
    joined = ranked.join(F.broadcast(placements), "length")
    return joined.filter("rank >= first_rank AND rank < end_rank").select(
        *(
            F.col("item")[name].alias(name)
            for name in chunks.drop("sequence_id", "offset").columns
        ),
        F.expr("first_bin + (rank - first_rank) DIV per_bin").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % per_bin * length").alias("offset"),
    )


def build_packing_layout(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY
) -> DataFrame:
    """Chunk and pack ``docs``, replacing each chunk's token ids with an ``ids_crc32`` checksum."""
    chunks = chunk_documents(docs, vocabulary, capacity)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence: sequence_id, doc_ids, offsets and ids."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def build_training_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    dtype: str = "<u2",
    seed: int = 0,
) -> DataFrame:
    """Chunk, pack and assemble ``docs`` into sequences sorted by a randomized ``sequence_id``.

    Any long range of sequences therefore has the same source distribution as ``docs``. A full chunk
    is already a complete sequence, so only partial chunks are packed, without their token ids.
    """
    chunks = chunk_documents(docs, vocabulary, capacity, dtype)
    chunks = checkpoint(
        chunks.withColumn("serial", F.monotonically_increasing_id()), "zstd"
    )
    is_full = F.col("length") == capacity
    full_chunks = chunks.filter(is_full).selectExpr(
        "*", "-1 - serial AS sequence_id", "0L AS offset"
    )
    placements = pack_chunks(chunks.filter(~is_full).drop("ids"), capacity)
    partial_chunks = placements.join(
        chunks.filter(~is_full).select("serial", "ids"), "serial"
    )
    # Hashing a single 64-bit value is a bijection, so sequence ids cannot collide.
    hashed_id = F.xxhash64(F.lit(seed), "sequence_id")
    packed = partial_chunks.unionByName(full_chunks).withColumn(
        "sequence_id", hashed_id
    )
    sequences = assemble_sequences(packed.repartitionByRange("sequence_id"))
    return sequences.sortWithinPartitions("sequence_id")


def best_two_fit(
    length_counts: dict[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield bin patterns for a length histogram, as (chunk counts by length, number of bins).

    Each pattern is repeated until too few chunks of one of its lengths remain, so the number of
    patterns scales with the number of distinct lengths rather than the number of chunks.
    """
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens")
    remaining = Counter(length_counts)
    lengths = sorted(length_counts)
    while lengths:
        pattern = _fill_greedily(lengths, remaining, capacity)
        pattern = _swap_smallest_for_pair(pattern, lengths, remaining, capacity)
        n_bins = min(remaining[length] // n for length, n in pattern.items())
        for length, n in pattern.items():
            remaining[length] -= n * n_bins
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, n_bins


def _fill_greedily(lengths: list[int], remaining: Counter, capacity: int) -> Counter:
    """Fill one bin by repeatedly adding the longest chunk that still fits."""
    pattern = Counter()
    free_space = capacity
    index = len(lengths)
    while (index := bisect_right(lengths, free_space, hi=index) - 1) >= 0:
        length = lengths[index]
        pattern[length] = min(remaining[length], free_space // length)
        free_space -= length * pattern[length]
    return pattern


def _swap_smallest_for_pair(
    pattern: Counter, lengths: list[int], remaining: Counter, capacity: int
) -> Counter:
    """Replace the smallest chunk with the best-fitting unpacked pair, if that wastes less space.

    A single-chunk bin is unchanged: its chunk is the longest remaining and would need a bin anyway.
    """
    free_space = capacity - sum(length * n for length, n in pattern.items())
    if free_space == 0 or pattern.total() == 1:
        return pattern
    smallest = min(pattern)
    max_pair_length = free_space + smallest
    candidates = [
        n
        for n in lengths[: bisect_right(lengths, max_pair_length)]
        if remaining[n] > pattern[n]
    ]
    best = [smallest]
    low = 0
    high = len(candidates) - 1
    while low < high or (
        low == high and remaining[candidates[low]] - pattern[candidates[low]] > 1
    ):
        pair = [candidates[low], candidates[high]]
        if sum(pair) > max_pair_length:
            high -= 1
            continue
        # Break ties with the most balanced pair, which saves short chunks for later gaps.
        if sum(pair) > smallest and sum(pair) >= sum(best):
            best = pair
        low += 1
    return pattern - Counter([smallest]) + Counter(best)


def _places(length_counts: dict[int, int], capacity: int) -> pa.Table:
    """Build the placement table, assigning a range of chunk ranks to each (bin pattern, length)."""
    lengths = sorted(length_counts, key=lambda length: length or 0)
    next_rank = dict(
        zip(lengths, lengths_to_offsets([length_counts[length] for length in lengths]))
    )
    placements, first_bin = [], 0
    for pattern, n_bins in best_two_fit(length_counts, capacity):
        offset = 0
        for length, per_bin in sorted(pattern.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += per_bin * n_bins
            placements.append(
                (length, first_rank, next_rank[length], per_bin, first_bin, offset)
            )
            offset += length * per_bin
        first_bin += n_bins
    columns = np.array(placements, np.int64).reshape(-1, len(PLACEMENT_COLUMNS)).T
    return pa.table(dict(zip(PLACEMENT_COLUMNS, columns)))
