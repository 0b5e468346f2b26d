"""Secret detection with regex rules and character Markov models, using only built-in Spark functions.

The rules match well-known secret formats. Any other long token is scored under two first-order
Markov models: one of random strings and one of ordinary identifiers. A token that is much more
likely under the first is reported as ``random``.
"""

import string
import warnings
from collections.abc import Callable
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.documents import doc_id, text


class SecretRule(NamedTuple):
    """A match of ``pattern`` is a secret if capture group ``value`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    value: int
    min_length: int


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    SecretRule("assign", ASSIGNMENT_PATTERN, 2, 6),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    SecretRule("hex", "[0-9a-f]{24,}", 0, 24),
)
RANDOM_KIND = "random"
TOKEN_PATTERN = "[A-Za-z0-9+/_-]{16,}"

# The model alphabet, grouped by character class. The space is the start-of-string marker.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
    " ",
)
ALPHABET = "".join(CHARACTER_CLASSES)
# Interpolation weight of the class-level model, which smooths bigrams missing from the samples.
CLASS_MODEL_WEIGHT = 0.3
MIN_LOG_LIKELIHOOD_RATIO = 8.0


def build_training_samples(docs: DataFrame) -> DataFrame:
    """Build (sample, is_random, weight) rows from the full text of an unlabelled corpus.

    Negative samples are all numbers and words in the corpus, weighted by frequency, with each word
    formatted in a common identifier naming style. Positive (random) samples are the digests of all
    its lines, in encodings commonly used for keys.
    """
    terms = F.regexp_extract_all(text(), F.lit(r"\p{L}++|\b[0-9]{2,32}\b"), 0)
    term_counts = docs.select(F.explode(terms).alias("term")).groupBy("term").count()
    sample = F.when(F.col("term").rlike("^[0-9]"), F.col("term")).otherwise(
        _synthesize_identifier("word")
    )
    negatives = term_counts.withColumn("word", _to_ascii("term")).select(
        sample, F.lit(False), "count"
    )

    lines = docs.select(F.explode(F.split(text(), "\n")).alias("line")).filter(
        "line != ''"
    )
    digests = lines.select(F.unhex(F.sha2("line", 224)).alias("digest")).distinct()
    positives = digests.select(_key("digest"), F.lit(True), F.lit(1))
    return negatives.union(positives).toDF("sample", "is_random", "weight")


def _to_ascii(word_col: str) -> Column:
    """Lowercase a word and keep only a-z. If nothing remains, derive letters from the word's hash."""
    ascii_letters = F.regexp_replace(F.lower(word_col), "[^a-z]", "")
    base26 = F.right(
        F.conv(F.xxhash64(word_col).cast("string"), 10, 26), F.length(word_col)
    )
    fallback = F.translate(base26, "0123456789ABCDEFGHIJKLMNOP", string.ascii_lowercase)
    return F.coalesce(F.nullif(ascii_letters, F.lit("")), fallback)


def _synthesize_identifier(word_col: str) -> Column:
    repeated = F.concat_ws(" ", word_col, word_col)
    camel_case = F.replace(F.initcap(repeated), F.lit(" "))
    suffix = F.pmod(F.hash(word_col), 100).cast("string")
    variants = [
        *(
            F.concat_ws(separator, word_col, word_col)
            for separator in ("", "_", "-", "/")
        ),
        camel_case,
        F.concat(camel_case, suffix),
        F.concat_ws("_", word_col, word_col, suffix),
        F.upper(F.concat_ws("_", word_col, word_col)),
    ]
    return _choose_by_hash(variants, word_col)


def _key(digest_col: str) -> Column:
    base64 = F.base64(F.substring(digest_col, 1, 24))
    hexadecimal = F.hex(F.substring(digest_col, 1, 16))
    base36 = F.concat(
        *(F.conv(F.substring(hexadecimal, start, 15), 16, 36) for start in (1, 16))
    )
    encodings = [base64, F.translate(base64, "+/", "-_")]
    encodings += [base36, F.lower(base36), hexadecimal, F.lower(hexadecimal)]
    return _choose_by_hash(encodings, digest_col)


def _choose_by_hash(choices: list[Column], seed_col: str) -> Column:
    return F.elt(F.pmod(F.hash(seed_col, F.lit(0)), len(choices)) + 1, *choices)


def train(samples: DataFrame) -> list[float]:
    """Return the random-versus-ordinary log-likelihood ratio of each ``ALPHABET`` bigram.

    Every (sample, is_random) row is counted, weighted by the optional ``weight`` column. Nulls and
    characters outside the alphabet are skipped. If either class has no samples, all ratios are 0
    and a warning is issued that only the regex rules will detect secrets.
    """
    bigram_col = F.explode(_character_bigrams(F.col("sample"))).alias("pair")
    weight = F.zeroifnull("weight") if "weight" in samples.columns else F.lit(1)
    bigrams = samples.dropna(subset=["is_random"]).select(
        "is_random", bigram_col, weight.alias("n")
    )
    counts: dict[bool, dict[str, int]] = {False: {}, True: {}}
    for is_random, bigram, n in bigrams.groupBy("is_random", "pair").sum("n").collect():
        counts[is_random][bigram] = n
    if not all(counts.values()):
        warnings.warn(
            "Without samples of both kinds, only the patterns find secrets",
            stacklevel=2,
        )
        return [0.0] * len(ALPHABET) ** 2
    p_random = _transition_probabilities(counts[True])
    p_ordinary = _transition_probabilities(counts[False])
    return [log(p / q) for p, q in zip(p_random, p_ordinary)]


def _transition_probabilities(counts: dict[str, int]) -> list[float]:
    """Return P(next | previous) in row-major order, interpolated with a character-class model."""
    table = []
    for src in CHARACTER_CLASSES:
        totals = [
            1 + sum(counts.get(a + b, 0) for a in src for b in dst)
            for dst in CHARACTER_CLASSES
        ]
        p_class = [
            n / sum(totals) / len(dst)
            for n, dst in zip(totals, CHARACTER_CLASSES)
            for _ in dst
        ]
        for prev_char in src:
            char_counts = [
                counts.get(prev_char + next_char, 0) for next_char in ALPHABET
            ]
            p_char = [
                (n + p) / (sum(char_counts) + 1) for n, p in zip(char_counts, p_class)
            ]
            table += [
                CLASS_MODEL_WEIGHT * p + (1 - CLASS_MODEL_WEIGHT) * q
                for p, q in zip(p_class, p_char)
            ]
    return table


def _character_bigrams(token: Column) -> Column:
    lookahead_pattern = f"(?=([ {ALPHABET.rstrip()}]{{2}}))"
    return F.regexp_extract_all(
        F.concat(F.lit(" "), token), F.lit(lookahead_pattern), 1
    )


def evidence(token: Column, model: list[float]) -> Column:
    """Return the log-likelihood ratio of ``token`` being a random string rather than an identifier."""
    ratios = F.expr("array(" + ", ".join(f"{ratio!r}D" for ratio in model) + ")")

    def add_bigram_score(acc: Column, bigram: Column) -> Column:
        row, column = (
            F.instr(F.lit(ALPHABET), bigram.substr(pos, 1)) - 1 for pos in (1, 2)
        )
        return acc + F.get(ratios, row * len(ALPHABET) + column)

    return F.aggregate(_character_bigrams(token), F.lit(0.0), add_bigram_score)


def find_secrets(
    docs: DataFrame, model: list[float], min_score: float = MIN_LOG_LIKELIHOOD_RATIO
) -> DataFrame:
    """Return one row per row of ``docs``, with doc_id and ``spans``, an array of (kind, start, end).

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start and
    then in ``RULES`` order, with ``random`` last. Rules are applied independently, so their spans
    may overlap. Plain numbers and tokens contained in a rule's span are not reported as random.
    Empty or null text has no spans. No shuffle is required.
    """

    def find_rule_spans(rank: int, rule: SecretRule) -> Column:
        def meets_min_length(match: Column) -> Column:
            return (
                F.length(F.regexp_extract(match, rule.pattern, rule.value))
                >= rule.min_length
            )

        return _find_match_spans(rule.pattern, rank, rule.kind, meets_min_length)

    def is_random_token(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (evidence(token, model) >= min_score)

    span_arrays = [find_rule_spans(rank, rule) for rank, rule in enumerate(RULES)]
    span_arrays.append(
        _find_match_spans(TOKEN_PATTERN, len(RULES), RANDOM_KIND, is_random_token)
    )
    spans = _evaluate_once(F.sort_array(F.concat(*span_arrays)), _drop_nested_tokens)
    return docs.select(doc_id(), text()).select("doc_id", spans.alias("spans"))


def _find_match_spans(
    pattern: str, rank: int, kind: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return (start, rank, end, kind) for the leftmost non-overlapping matches that satisfy ``predicate``.

    Spark does not return match offsets, so they are derived from the cumulative lengths of the
    matches and the gaps between them.
    """

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(F.split("text", pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )

        def build_span(match: Column, end: Column) -> Column:
            start = end - F.length(match)
            labels = [F.lit(rank), F.lit(kind)]
            return F.when(predicate(match), F.struct(start, labels[0], end, labels[1]))

        match_spans = F.array_compact(
            F.zip_with(matches, _evaluate_once(lengths, _prefix_sums), build_span)
        )
        return F.when(F.size(matches) > 0, match_spans).otherwise(F.array())

    spans = _evaluate_once(
        F.regexp_extract_all("text", F.lit(pattern), 0), compute_spans
    )
    return spans.cast("array<struct<start: int, rank: int, end: int, kind: string>>")


def _drop_nested_tokens(spans: Column) -> Column:
    """Drop ``random`` spans that are contained in one of the immediately preceding spans."""

    def should_keep(span: Column, idx: Column) -> Column:
        previous_ends = (
            F.get(spans, idx - lag)["end"] for lag in range(1, len(RULES) + 1)
        )
        return (span["kind"] != RANDOM_KIND) | (
            F.greatest(F.lit(0), *previous_ends) < span["end"]
        )

    def select_output_fields(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("kind", "start", "end")))

    return F.transform(F.filter(spans, should_keep), select_output_fields)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan: O(n log n), versus O(n^2) for array appends."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - stride)))

    exponents = F.sequence(F.lit(0), F.floor(F.log2(F.size(values))).cast("int"))
    return F.aggregate(exponents, values, scan_step)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in a lambda, it would run per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
