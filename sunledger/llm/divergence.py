"""Vocabulary divergence between a corpus's sources, and the most distinctive terms of each.

Terms are runs of ASCII letters and non-ASCII characters, with A to Z lowercased. A language's
vocabulary is the V terms that meet a minimum document frequency. A *group* (one source in one
language) gives each vocabulary term the smoothed, scaled probability
p = 1 + floor(SCALE * (count + 1) / (N + V)), where N is its total count of vocabulary terms; so
does the language as a whole. The distance of p from another probability q is the chi-square term
floor((p - q)^2 / q). All arithmetic uses integers, so results are exactly reproducible.

Only nonzero counts are stored. Absent terms share one default probability per group, so only
their number is needed.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.joins import attach
from sunledger.functions.ranking import top_k_per_group
from sunledger.llm.batches import lengths_to_offsets, iter_text_chunks, value_counts
from sunledger.llm.documents import text
from sunledger.scratch import checkpoint

SCALE = 1_000_000_000
MIN_DOCUMENTS = 3
TOP_TERMS = 200
GROUP = ["lang", "source"]

# The number of counts a task buffers before flushing, and the approximate number per block.
MAX_HELD_COUNTS = 600_000
BLOCK_COUNTS = 100_000

# Maps each UTF-8 byte to its lowercase form if it can be part of a term, and otherwise to a space.
TERM_TRANSLATION_TABLE = bytes(
    code if code > 0x7F or bytes([code]).isalpha() else ord(" ") for code in range(256)
).lower()


def term_frequencies(utf8: bytes) -> Counter[bytes]:
    """Count the occurrences of each term in one text."""
    return Counter(utf8.translate(TERM_TRANSLATION_TABLE).split())


def term_counts(docs: DataFrame) -> DataFrame:
    """Return the nonzero term and document frequencies as (lang, source, term, n, n_docs).

    Counts are pre-aggregated in each task, so a term produces one row per task and source
    regardless of its frequency. The result is partitioned by language and term.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulators: dict[tuple, _TermAccumulator] = defaultdict(_TermAccumulator)
        for chunk in iter_text_chunks(batches):
            for lang, source, utf8 in zip(*chunk.to_pydict().values()):
                accumulators[lang, source].add(term_frequencies(utf8))
            if (
                sum(len(acc.documents) + 1 for acc in accumulators.values())
                >= MAX_HELD_COUNTS
            ):
                yield from _flush_accumulators(accumulators)
        yield from _flush_accumulators(accumulators)

    # Cast to binary so that invalid UTF-8 can also pass through Python.
    texts = docs.select(*_group_columns(), text()).select(
        *(F.col(name).cast("binary") for name in [*GROUP, "text"])
    )
    return (
        texts.mapInArrow(
            count_terms, "lang binary, source binary, term binary, n long, n_docs long"
        )
        .withColumns({name: F.col(name).cast("string") for name in [*GROUP, "term"]})
        .repartition("lang", "term")
        .groupBy(*GROUP, "term")
        .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    )


class SourceDivergence:
    """Divergence reports for ``docs``, which must have the columns text, lang and source.

    Nulls in those columns are treated as empty strings. Every row counts as a document, including
    duplicates. Groups with no vocabulary terms are still included, and empty input produces empty
    reports. In both reports ``rank`` starts at 1 and follows descending ``value``, with ties broken
    by ascending UTF-8 byte order of ``item``.
    """

    def __init__(self, docs: DataFrame, min_documents: int = MIN_DOCUMENTS):
        term_window = Window.partitionBy("lang", "term")
        self._counts = checkpoint(
            term_counts(docs)
            .withColumn("lang_n", F.sum("n").over(term_window))
            .withColumn("lang_docs", F.sum("n_docs").over(term_window))
            .withColumn(
                "is_first", F.col("source") == F.min("source").over(term_window)
            )
            .filter(F.col("lang_docs") >= min_documents)
            .select(*GROUP, "term", "n", "lang_n", "is_first")
        )
        self._groups = checkpoint(
            self._sized(docs.select(*_group_columns()).distinct())
        )

    def pairs(self) -> DataFrame:
        """Return pairwise source distances per language as (lang, source, item, value, rank).

        ``item`` is the other source, whose probabilities are q. ``value`` is summed over the
        vocabulary, and is 0 if that is empty. Terms are hash-partitioned into blocks, so no task
        has to hold a whole vocabulary.
        """
        groups = self._groups.filter("n_sources > 1")
        probability = _scaled_probability(F.col("n"), F.col("mass")).alias("share")
        block = F.pmod(F.xxhash64("term"), "n_blocks").alias("block")
        observed = attach(self._counts, groups, GROUP, spread_by="term")
        all_blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias(
            "block"
        )
        defaults = groups.withColumns({"term": F.lit(None), "n": F.lit(0)})
        distances = (
            observed.select("lang", block, "place", "term", probability)
            .union(defaults.select("lang", all_blocks, "place", "term", probability))
            .withColumns(
                {name: F.col(name).cast("binary") for name in ("lang", "term")}
            )
            .groupBy("lang", "block")
            .applyInArrow(
                _compute_block_distances,
                "lang binary, place int, other int, value long",
            )
            .groupBy(F.col("lang").cast("string"), "place", "other")
            .agg(F.sum("value").alias("value"))
        )
        source_names = groups.select(*GROUP, "place")
        source_pairs = distances.join(source_names, ["lang", "place"]).join(
            source_names.toDF("lang", "item", "other"), ["lang", "other"]
        )
        rank = F.row_number().over(
            Window.partitionBy(*GROUP).orderBy(*_ranking_order())
        )
        return source_pairs.select(*GROUP, "item", "value", rank.alias("rank"))

    def terms(self, top_k: int = TOP_TERMS) -> DataFrame:
        """Return each group's ``top_k`` overrepresented terms as (lang, source, item, value, rank).

        A term qualifies if it occurs in the group and is more probable there than in the language.
        """
        p = _scaled_probability(F.col("n"), F.col("mass"))
        q = _scaled_probability(F.col("lang_n"), F.col("lang_mass"))
        overrepresented = (
            attach(self._counts, self._groups, GROUP, spread_by="term")
            .withColumns({"p": p, "q": q})
            .filter("p > q")
            .selectExpr(*GROUP, "term AS item", "(p - q) * (p - q) DIV q AS value")
        )
        ranked = top_k_per_group(
            overrepresented, GROUP, _ranking_order(), top_k, "rank"
        )
        return ranked.withColumn("rank", F.col("rank").cast("int"))

    def report(self, top_k: int = TOP_TERMS) -> DataFrame:
        """Return the union of both reports, with ``part`` set to "pair" or "term"."""
        pairs = self.pairs().withColumn("part", F.lit("pair"))
        terms = self.terms(top_k).withColumn("part", F.lit("term"))
        return pairs.unionByName(terms).select(*GROUP, "part", "item", "value", "rank")

    def _sized(self, groups: DataFrame) -> DataFrame:
        """Add N + V per group and language, the source index, and the source and block counts."""
        totals = self._counts.groupBy(*GROUP).agg(
            F.sum("n").alias("total"),
            F.count("*").alias("n_counts"),
            F.count_if("is_first").alias("n_terms"),
        )
        lang_window = Window.partitionBy("lang")
        n_terms = F.sum("n_terms").over(lang_window)
        return (
            groups.join(totals, GROUP, "left")
            .fillna(0)
            .select(
                *GROUP,
                (F.col("total") + n_terms).alias("mass"),
                (F.sum("total").over(lang_window) + n_terms).alias("lang_mass"),
                (F.row_number().over(lang_window.orderBy("source")) - 1).alias("place"),
                F.count("*").over(lang_window).alias("n_sources"),
                (F.floor(F.sum("n_counts").over(lang_window) / BLOCK_COUNTS) + 1).alias(
                    "n_blocks"
                ),
            )
        )


class _TermAccumulator:
    """Per-term document frequencies and within-document repeat counts for one group."""

    def __init__(self) -> None:
        self.documents: Counter[bytes] = Counter()
        self.repeats: dict[bytes, int] = defaultdict(int)

    def add(self, frequencies: Counter[bytes]) -> None:
        self.documents.update(frequencies.keys())
        repeats = self.repeats
        for term, n in frequencies.items():
            if n > 1:
                repeats[term] += n - 1


def _flush_accumulators(
    accumulators: dict[tuple, _TermAccumulator],
) -> Iterator[pa.RecordBatch]:
    while accumulators:
        (lang, source), acc = accumulators.popitem()
        terms = list(acc.documents)
        n_docs = np.fromiter(acc.documents.values(), np.int64, len(terms))
        repeats = np.fromiter(
            map(acc.repeats.get, terms, [0] * len(terms)), np.int64, len(terms)
        )
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(terms)),
                "source": pa.repeat(source, len(terms)),
                "term": pa.array(terms, pa.binary()),
                "n": n_docs + repeats,
                "n_docs": n_docs,
            }
        )


def _group_columns() -> list[Column]:
    return [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in GROUP
    ]


def _ranking_order() -> list[Column]:
    return [F.desc("value"), F.asc("item")]


def _scaled_probability(count: Column, denominator: Column) -> Column:
    """Compute p exactly, falling back to decimals where the product could overflow 64 bits."""

    def divide_as(dtype: str) -> Column:
        return F.call_function(
            "div", (count + 1).cast(dtype) * SCALE, F.greatest(denominator, F.lit(1))
        )

    return 1 + F.when(count < 2**62 // SCALE, divide_as("long")).otherwise(
        divide_as("decimal(20)")
    )


def _chi_square_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _compute_block_distances(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute pairwise source distances, summed over the terms of one block.

    A row with a null term holds its source's default probability for absent terms. Each source is
    first compared with the other sources' defaults, then corrected for the terms they do contain.
    """
    table = pa.Table.from_batches(batches).sort_by("place")
    is_observed = table["term"].is_valid()
    default_probs = np.asarray(table["share"])[~np.asarray(is_observed)]
    observed = table.filter(is_observed)
    source_ids = np.asarray(observed["place"])
    probs = np.asarray(observed["share"])
    encoded = observed["term"].combine_chunks().dictionary_encode()
    term_ids = np.asarray(encoded.indices)
    all_sources = np.arange(len(default_probs), dtype=np.int32)
    offsets = lengths_to_offsets(np.bincount(source_ids, minlength=len(default_probs)))
    row_defaults = default_probs[source_ids]

    for source in all_sources:
        source_slice = slice(offsets[source], offsets[source + 1])
        p = np.full(len(encoded.dictionary), default_probs[source])
        p[term_ids[source_slice]] = probs[source_slice]
        unique_probs, counts = value_counts(p)
        distances = counts @ _chi_square_distance(unique_probs[:, None], default_probs)
        # The cumulative sum may overflow and wrap around, but its differences are exact.
        corrections = lengths_to_offsets(
            _chi_square_distance(p[term_ids], probs)
            - _chi_square_distance(p[term_ids], row_defaults)
        )
        distances += np.diff(corrections[offsets])
        columns = {
            "lang": pa.repeat(table["lang"][0], len(all_sources)),
            "place": np.full_like(all_sources, source),
            "other": all_sources,
            "value": distances,
        }
        yield pa.record_batch(columns).filter(all_sources != source)
