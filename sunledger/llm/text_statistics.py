"""Text statistics: counts for the quality rules and ratio features for the quality models."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sunledger.llm.batches import (
    TokenizedTexts,
    split_words,
    get_utf8_buffers,
    iter_text_chunks,
    value_counts,
)
from sunledger.llm.documents import text

# ASCII character classes to count, keyed by output column.
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_exclamations": "!?",
}
PLAIN_WORD_PATTERN = (
    r"""^["'(]?[A-Za-z\x{80}-\x{10FFFF}][A-Za-z\x{80}-\x{10FFFF}'-]*[.,;:!?]?[")]?$"""
)
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_repeat_words",
    "n_echo_words",
    "n_plain_words",
    "n_short_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_CLASSES,
]

# Feature name -> (numerator, denominator). All features are independent of text length.
RATIO_FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "echo_share": ("n_echo_words", "n_words"),
    "plain_share": ("n_plain_words", "n_words"),
    "short_share": ("n_short_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
}


def compute_text_statistics(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return one row per document with ``passthrough_cols`` and these counts over its full text:

    * n_words: words, and word_chars: the total code points in them
    * n_repeat_words: words in any word trigram that occurs more than once
    * n_echo_words: words equal to the previous word
    * n_plain_words: words made of letters, optionally with ordinary prose punctuation
    * n_short_words: plain words of up to three characters, a proxy for stop words
    * n_lines: non-blank lines, and n_dup_lines: those that duplicate an earlier line
    * one character count for each of the ``CHARACTER_CLASSES``
    """

    def append_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            texts = chunk["text"]
            result = chunk.drop_columns(["text"])
            counts = (
                _word_counts(split_words(texts))
                | _line_counts(texts)
                | _character_class_counts(texts)
            )
            for name in COUNT_COLUMNS:
                result = result.append_column(
                    name, pa.array(counts[name].astype(np.int64))
                )
            yield result

    texts_df = docs.select(*passthrough_cols, text())
    count_fields = [StructField(name, LongType()) for name in COUNT_COLUMNS]
    return texts_df.mapInArrow(
        append_counts, StructType([*texts_df.drop("text").schema, *count_fields])
    )


def feature_vector() -> Column:
    """Build the ``RATIO_FEATURES`` array from ``compute_text_statistics`` output, with 0/0 as 0."""
    ratios = [
        F.col(numerator) / F.greatest(denominator, F.lit(1))
        for numerator, denominator in RATIO_FEATURES.values()
    ]
    return F.array(*ratios).alias("features")


def feature_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(column)).reshape(-1, len(RATIO_FEATURES))


def collect_labelled_sample(
    df: DataFrame, max_rows: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and labels for a deterministic sample of up to ``max_rows`` labelled rows."""
    labelled_df = df.filter(F.col("label").isNotNull()).select(
        "doc_id", feature_vector(), "label"
    )
    sample_df = labelled_df.orderBy(
        F.xxhash64("doc_id", "features", F.lit(seed))
    ).limit(max_rows)
    sample = sample_df.toArrow()
    return feature_matrix(sample["features"]), np.asarray(sample["label"])


def _word_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    def sum_per_text(weights: np.ndarray) -> np.ndarray:
        return np.bincount(words.rows, weights, len(words.counts))

    # Assign word ids scoped to each text, then derive bigram and trigram ids from them.
    unigrams = _factorize(words.rows * len(words.vocabulary) + words.codes)
    bigrams = _factorize(unigrams[:-1] * len(unigrams) + unigrams[1:])
    trigrams = _factorize(bigrams[:-1] * len(unigrams) + unigrams[2:])
    repeat_starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    is_repeated = np.zeros(len(unigrams), bool)
    is_repeated[repeat_starts] = is_repeated[repeat_starts + 1] = is_repeated[
        repeat_starts + 2
    ] = True
    lengths = np.asarray(pc.utf8_length(words.vocabulary))
    is_plain = np.asarray(
        pc.match_substring_regex(words.vocabulary, PLAIN_WORD_PATTERN)
    )
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(lengths[words.codes]),
        "n_plain_words": sum_per_text(is_plain[words.codes]),
        "n_short_words": sum_per_text((is_plain & (lengths <= 3))[words.codes]),
        "n_repeat_words": sum_per_text(is_repeated),
        "n_echo_words": sum_per_text(np.diff(unigrams, prepend=-1) == 0),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    row_indices = np.asarray(pc.list_parent_indices(lines_per_text).filter(has_word))
    distinct_keys, _ = value_counts(
        _factorize(lines.filter(has_word)) * len(texts) + row_indices
    )
    n_lines = np.bincount(row_indices, minlength=len(texts))
    n_distinct = np.bincount(distinct_keys % len(texts), minlength=len(texts))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _character_class_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES.values(), 1):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = get_utf8_buffers(texts)
    class_ids = byte_to_class.take(data)
    return {
        name: np.diff(np.searchsorted(np.flatnonzero(class_ids == class_id), offsets))
        for class_id, name in enumerate(CHARACTER_CLASSES, 1)
    }


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, one per distinct value."""
    return np.asarray(pc.dictionary_encode(values).indices, np.int64)
