"""Score documents by masked pseudo-likelihood under a network trained on the same corpus.

The vocabulary is built from exact word counts. Training is one epoch of local SGD: documents are
hash-partitioned into phases and across trainers. Each trainer updates its own model replica, and
the replicas are averaged after each phase. Every document is counted, trained on and scored.

The network predicts ids, and rare words share out-of-vocabulary (OOV) bucket ids. A bucket's
probability is split among its words in proportion to their counts, so the counts of all words are
kept in a Spark DataFrame.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    split_words,
    iter_text_chunks,
    value_counts,
)
from sunledger.llm.documents import doc_id, with_row_id, text
from sunledger.llm.window_network import (
    DIGITS,
    UNSEEN_PSEUDOCOUNT,
    WindowNetwork,
    get_branching_factor,
    init_weights,
    pad_with_boundary_ids,
)
from sunledger.llm.word_hashes import hash_vocabulary
from sunledger.scratch import checkpoint

# Id 0 is the boundary token, followed by the most frequent words. The last ids are OOV buckets.
NUM_OOV_BUCKETS = 1024
MIN_COUNT = 200
MAX_IDS = 1_000_000
# Cumulative percentages of documents at which replicas are averaged. Averaging is more frequent
# early in training, while the replicas still diverge.
PHASE_ENDS = (2, 10, 30, 60, 100)
# A phase with n times this many words uses sqrt(n) trainers, so both the trainer count and the
# words per trainer between averaging steps grow with the corpus.
SINGLE_TRAINER_WORDS = 100_000
NUM_PARAMETER_SLICES = 256
COUNTING_BYTES = 1 << 23


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its vocabulary, stored as word hashes in ascending order.

    ``totals`` holds the corpus count ``n`` of every ``word`` hash. It is checkpointed and only
    valid while the checkpoint exists. It is omitted from the model copies sent to Spark tasks.
    """

    words: np.ndarray
    word_ids: np.ndarray
    counts: np.ndarray
    weights: np.ndarray
    totals: DataFrame | None = None

    def read(
        self, texts: pa.Array
    ) -> tuple[TokenizedTexts, np.ndarray, np.ndarray, np.ndarray]:
        """Encode ``texts`` as (words, vocabulary hashes, boundary-padded ids, word positions)."""
        words, hashes = _tokenize_and_hash(texts)
        ids = len(self.counts) - NUM_OOV_BUCKETS + hashes % NUM_OOV_BUCKETS
        vocab_idx = np.searchsorted(self.words, hashes)
        known_idx = np.flatnonzero(vocab_idx < len(self.words))
        known_idx = known_idx[self.words[vocab_idx[known_idx]] == hashes[known_idx]]
        ids[known_idx] = self.word_ids[vocab_idx[known_idx]]
        return words, hashes, *pad_with_boundary_ids(ids[words.codes], words.rows)


def train(
    docs: DataFrame, seed: int = 0, min_count: int = MIN_COUNT, max_ids: int = MAX_IDS
) -> LanguageModel:
    """Train on every ASCII-lowercased word of ``docs``, independently of input partitioning.

    The network is sized to give a dedicated id to every word with at least ``min_count``
    occurrences, up to about ``max_ids``. Each id costs 64 bytes per task. A corpus without words
    yields a uniform model.
    """
    texts = docs.select(doc_id(), text())
    word_counts = _count_word_hashes(texts.select("text"))
    agg_exprs = F.zeroifnull(F.sum("n")), F.count_if(F.col("n") >= min_count)
    n_words, n_frequent = word_counts.agg(*agg_exprs).first()
    branching_factor = get_branching_factor(
        min(1 + n_frequent + NUM_OOV_BUCKETS, max_ids)
    )
    model = LanguageModel(
        *_build_vocabulary(word_counts, branching_factor**DIGITS),
        init_weights(seed, branching_factor),
    )

    hashed_texts = texts.select(
        "text", F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot")
    )
    for start, end in pairwise([0, *PHASE_ENDS]):
        n_trainers = max(
            isqrt(n_words * (end - start) // 100 // SINGLE_TRAINER_WORDS), 1
        )
        phase_texts = hashed_texts.filter(
            F.pmod("lot", F.lit(100)).between(start, end - 1)
        )
        model = _train_phase(phase_texts, model, n_trainers)
    return replace(model, totals=word_counts)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, n_words, log_likelihood and perplexity for each row of ``docs``.

    ``log_likelihood`` is the sum of log P(word | left and right context) over the text, in nats.
    ``perplexity`` is exp(-log_likelihood / n_words). A text without words has a log-likelihood of
    0 and a null perplexity.

    An OOV word has probability P(id | context) * P(word | id), where P(word | id) is the word's
    count divided by its bucket's count. Each id's count is smoothed by adding
    ``UNSEEN_PSEUDOCOUNT``, which also serves as the count of any word absent from the corpus.
    """
    scored = with_row_id(_score_ids(docs, replace(model, totals=None)))
    log_count = F.log(F.coalesce("n", F.lit(UNSEEN_PSEUDOCOUNT)))
    oov_log_counts = (
        scored.select("row", F.inline("sharing"))
        .join(model.totals, "word", "left")
        .groupBy("row")
        .agg(F.sum(F.col("times") * log_count).alias("log_counts"))
    )
    log_likelihood = F.col("as_if_seen_once") + F.coalesce("log_counts", F.lit(0.0))
    return (
        scored.join(oov_log_counts, "row", "left")
        .select("doc_id", "n_words", log_likelihood.alias("log_likelihood"))
        .withColumn("perplexity", F.exp(-F.try_divide("log_likelihood", "n_words")))
    )


def _score_ids(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each text's OOV words and its log-likelihood assuming their corpus counts are 1."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(model.weights, model.counts)
        log_id_counts = np.log(model.counts + UNSEEN_PSEUDOCOUNT)
        for batch in iter_text_chunks(batches):
            words, hashes, padded_ids, positions = model.read(batch["text"])
            ids = padded_ids[positions]
            log_probs = network.log_probabilities(padded_ids)[positions]
            oov_idx = np.flatnonzero(ids >= len(model.counts) - NUM_OOV_BUCKETS)
            log_probs[oov_idx] -= log_id_counts[ids[oov_idx]]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "as_if_seen_once": np.bincount(
                        words.rows, log_probs, len(batch)
                    ).astype(np.float64),
                    "sharing": _counts_by_text(words, hashes, oov_idx),
                }
            )

    schema = (
        "doc_id long, n_words long, as_if_seen_once double, "
        "sharing array<struct<word: long, times: long>>"
    )
    return docs.select(doc_id(), text()).mapInArrow(score_batches, schema)


def _counts_by_text(
    words: TokenizedTexts, hashes: np.ndarray, indices: np.ndarray
) -> pa.Array:
    """Count the words at ``indices``, returning a list of (word, times) structs per text."""
    pair_keys, counts = value_counts(
        words.rows[indices] * len(hashes) + words.codes[indices]
    )
    rows, codes = np.divmod(pair_keys, len(hashes))
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(words.counts)))
    entries = pa.StructArray.from_arrays([hashes[codes], counts], ["word", "times"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), entries)


def _tokenize_and_hash(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    return words, hash_vocabulary(words.vocabulary).view(np.int64)


def _count_word_hashes(texts: DataFrame) -> DataFrame:
    """Return the hash and occurrence count of every distinct word."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches, COUNTING_BYTES):
            words, hashes = _tokenize_and_hash(batch["text"])
            yield pa.record_batch({"word": hashes, "n": np.bincount(words.codes)})

    partial_counts = texts.mapInArrow(count_words, "word long, n long")
    return checkpoint(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))


def _build_vocabulary(
    word_counts: DataFrame, n_ids: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted hashes of the most frequent words, their ids, and corpus counts per id."""
    top_words = (
        word_counts.orderBy(F.desc("n"), "word")
        .limit(n_ids - NUM_OOV_BUCKETS - 1)
        .toArrow()
    )
    hashes = np.asarray(top_words["word"])
    top_counts = np.asarray(top_words["n"])

    id_counts = np.zeros(n_ids, np.int64)
    id_counts[1 : 1 + len(top_counts)] = top_counts
    oov_counts = id_counts[-NUM_OOV_BUCKETS:]
    for bucket, total in (
        word_counts.groupBy(F.pmod("word", F.lit(NUM_OOV_BUCKETS))).sum("n").collect()
    ):
        oov_counts[bucket] = total
    np.subtract.at(oov_counts, hashes % NUM_OOV_BUCKETS, top_counts)
    order = np.argsort(hashes)
    return hashes[order], order + 1, id_counts


def _train_phase(
    texts: DataFrame, model: LanguageModel, n_trainers: int
) -> LanguageModel:
    """Train ``n_trainers`` replicas and average each parameter slice, weighted by word count."""

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A plain copy would keep the unpickled dtype, which makes NumPy scatter updates far slower.
        weights = model.weights.astype(np.float32)
        n_words = 0
        network = WindowNetwork(weights, model.counts)
        for batch in iter_text_chunks(batches):
            *_, padded_ids, positions = model.read(batch["text"])
            network.learn(padded_ids)
            n_words += len(positions)
        if n_words:
            n = [n_words] * NUM_PARAMETER_SLICES
            values = np.array_split(weights, NUM_PARAMETER_SLICES)
            yield pa.record_batch(
                {"slice": range(NUM_PARAMETER_SLICES), "n": n, "values": values}
            )

    def average_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sums = defaultdict(float)
        n_words = defaultdict(int)
        for batch in batches:
            for slice_id, n, values, _ in zip(*map(np.asarray, batch.columns)):
                weighted_sums[slice_id] += n * values.astype(np.float64)
                n_words[slice_id] += n
        for slice_id, total in weighted_sums.items():
            mean = (total / n_words[slice_id]).astype(np.float32)
            yield pa.record_batch(
                {"slice": [slice_id], "n": [n_words[slice_id]], "values": [mean]}
            )

    schema = "slice long, n long, values array<float>"
    trainer_id = F.pmod(F.xxhash64("lot"), n_trainers).cast("int")
    partitioned = (
        texts.repartitionById(n_trainers, trainer_id)
        .sortWithinPartitions("lot")
        .select("text")
    )
    replicas = partitioned.mapInArrow(train_replica, schema).withColumn(
        "trainer", F.spark_partition_id()
    )
    means = (
        replicas.repartition("slice")
        .sortWithinPartitions("trainer")
        .mapInArrow(average_slices, schema)
    )
    weights = np.asarray(pc.list_flatten(means.toArrow().sort_by("slice")["values"]))
    return replace(model, weights=weights) if len(weights) else model
