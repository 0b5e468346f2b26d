"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of its shuffled documents, repeated ``max_epochs`` times. A document's
virtual finish time is its queue's cumulative word count through that document, divided by the
source's weight. Sorting by finish time interleaves the queues so that every prefix of the stream
has the target proportions, and an exhausted queue's share is redistributed to the others. The
stream is truncated at the word budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.joins import attach
from sunledger.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    document_key,
    with_row_id,
    deduplicate_by_key,
    text,
)
from sunledger.llm.ordering import with_prefix_sums
from sunledger.scratch import checkpoint


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and sampling limits for a data mixture.

    ``weights`` maps sources to weights; unlisted sources are excluded. A sequence of weights is
    assigned round-robin to the sources in code-point order, with the null source last. The budget
    is ``budget_share`` times the total word count, and no document is sampled more than
    ``max_epochs`` times. The document that reaches its source's target is truncated at that point,
    unless ``whole_documents`` is set.
    """

    weights: Sequence[float] | Mapping[str | None, float] = (5, 2, 1)
    budget_share: float = 1.5
    max_epochs: int = 2
    seed: int = 0
    whole_documents: bool = False

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "A recipe needs weights and a budget of 0 or more, and an epoch"
            )

    def weight(self, name: Column, rank: Column) -> Column:
        if not isinstance(self.weights, Mapping):
            weight_array = F.lit([float(weight) for weight in self.weights])
            return F.get(weight_array, (rank % len(self.weights)).cast("int"))
        cases = (
            F.when(name.eqNullSafe(key), float(value))
            for key, value in self.weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))


class DataMixture:
    """A deterministic weighted mixture of ``docs``, which must also have a ``source`` column.

    Null is treated as a separate source, texts without words use no budget, and duplicate rows are
    queued individually. Ties in finish time are broken by source, epoch and queue position.
    """

    def __init__(self, docs: DataFrame, config: MixtureConfig = MixtureConfig()):
        self._docs = docs
        self._recipe = config
        name = F.col("source").cast("string")
        self._key = document_key(name)
        source = F.struct(name.isNull().alias("unnamed"), name.alias("name")).alias(
            "source"
        )
        word_count = (
            F.regexp_count(text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
        )
        doc_sizes = with_row_id(docs.select(self._key, source, word_count))

        sources = self._weighed_sources(doc_sizes)
        self.budget = config.budget_share * (
            sources.agg(F.sum("source_size")).first()[0] or 0
        )
        self.sources = sources.withColumn("target", self._target(sources))
        shuffled = doc_sizes.withColumn("luck", F.xxhash64("key", F.lit(config.seed)))
        queued = with_prefix_sums(
            shuffled, ["source", "luck", "key", "row"], before="size"
        )
        self._queued = attach(queued, self.sources, ["source"], spread_by="row")

    def stream(self) -> DataFrame:
        """Return the mixture with each entry's offset in the training order.

        Columns include doc_id, source, epoch, size, taken (words sampled) and start (the offset).
        """
        epoch = F.explode(F.sequence(F.lit(0), F.lit(self._recipe.max_epochs - 1)))
        queue_offset = F.expr("epoch * source_size + before - source_start")
        remaining = F.floor(F.round("target", 6)) - queue_offset
        is_truncated = remaining.between(1, F.col("size")) & F.lit(
            not self._recipe.whole_documents
        )
        entries = (
            self._queued.filter("weight > 0")
            .withColumn("epoch", epoch)
            .withColumn(
                "taken", F.when(is_truncated, remaining).otherwise(F.col("size"))
            )
            .withColumn("finish", (queue_offset + F.col("taken")) / F.col("weight"))
            .select("finish", "source", "epoch", "luck", "row", "key", "size", "taken")
        )
        sort_keys = ["finish", "source", "epoch", "luck", "row"]
        return (
            with_prefix_sums(entries, sort_keys, start="taken")
            .filter(F.col("start") + F.col("taken") <= self.budget)
            .withColumn("source", F.col("source.name"))
            .select(
                "key.doc_id", "source", "epoch", "size", "taken", "start", "row", "key"
            )
        )

    def report(self) -> DataFrame:
        """Return (doc_id, size, source_size, target, taken, copies, source) for each document."""
        usage_aggs = F.sum("taken").alias("taken"), F.count("*").alias("copies")
        return (
            self._queued.join(
                self.stream().groupBy("row").agg(*usage_aggs), "row", "left"
            )
            .fillna(0, ["taken", "copies"])
            .withColumn("source", F.col("source.name"))
            .select(
                "key.doc_id",
                "size",
                "source_size",
                "target",
                "taken",
                "copies",
                "source",
            )
        )

    def documents(self) -> DataFrame:
        """Return the rows of ``docs`` with all their columns, once per occurrence in the mixture.

        The ``text`` of a truncated document ends at the last sampled word.
        """
        word_limit = F.when(F.col("taken") < F.col("size"), F.col("taken")).alias(
            "words"
        )
        samples = self.stream().select("key", word_limit)
        prefix_pattern = F.format_string(
            rf"\A(?:{WHITESPACE_PATTERN}*+{WORD_PATTERN}+){{%d}}+", "words"
        )
        truncated = F.when(
            F.col("words").isNotNull(), F.regexp_substr("document.text", prefix_pattern)
        )
        document = F.col("document").withField(
            "text", F.coalesce(truncated, "document.text")
        )
        sampled_docs = deduplicate_by_key(self._docs, self._key).join(samples, "key")
        return sampled_docs.select(document.alias("document")).select("document.*")

    def _weighed_sources(self, doc_sizes: DataFrame) -> DataFrame:
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        source_sizes = checkpoint(source_sizes.withColumn("one", F.lit(1)))
        ranked = with_prefix_sums(
            source_sizes, ["source"], rank="one", source_start="source_size"
        )
        weight = self._recipe.weight(F.col("source.name"), F.col("rank")).alias(
            "weight"
        )
        return checkpoint(
            ranked.select("source", "source_size", "source_start", weight)
        )

    def _target(self, sources: DataFrame) -> Column:
        """Allocate the budget by weight, redistributing any excess over a source's limit."""
        limit = (F.col("source_size") * self._recipe.max_epochs).cast("double")
        words_per_weight, prev_n_capped = 0.0, -1
        while True:
            is_capped = limit <= F.col("weight") * words_per_weight
            n_capped, capped_words, uncapped_weight = sources.agg(
                F.count_if(is_capped),
                F.sum(F.when(is_capped, limit)),
                F.sum(F.when(~is_capped, F.col("weight"))),
            ).first()
            if n_capped <= prev_n_capped or not uncapped_weight:
                return F.least(limit, F.col("weight") * words_per_weight)
            words_per_weight = (self.budget - (capped_words or 0)) / uncapped_weight
            prev_n_capped = n_capped
