"""Small synthetic corpora for tests. The low-quality text and edge-case rows are intentional."""

import os
import random
from collections import Counter
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sunledger.llm.definitions import definition
from sunledger.llm.tokenizer import DEFAULT_FILE
from tests.frames import make_df

SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = (
    "the an or in st re tion ing ble ly ka mo pu ver sch ei ous ment de qui".split()
)
# Column names that collide with the operators' internal columns or require quoting.
CLASHING_NAMES = "key row size kept label site copies document digest rank length place a.b `odd` _salt".split()


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def prose(rng: random.Random, n: int) -> str:
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=n)
    return "".join(word + sep for word, sep in zip(words(rng, n), separators)).strip()


def junk(rng: random.Random, n: int) -> str:
    corrupt_word = rng.choice(
        [lambda w: w.upper() + "!!", lambda w: w + "###", lambda w: w * 2 + " |"]
    )
    return " ".join(map(corrupt_word, words(rng, n)))


def make_edge_case_rows() -> list[tuple]:
    """Cover nulls in every column, empty, blank and long texts, ties, and duplicate IDs and rows."""
    rng = random.Random(0)
    text = prose(rng, 120)
    long_text = prose(rng, 40_000)
    return [
        (1, text, "en", "a"),
        (1, text, "en", "a"),
        (1, prose(rng, 70), "en", "b"),
        (2, text.replace(" ", "\t "), None, "a"),
        (3, f"{text} the end".upper(), "de", None),
        (None, text, "en", "b"),
        (None, prose(rng, 60), "en", "Ä"),
        (None, None, None, None),
        (4, None, "en", "a"),
        (5, "", "en", ""),
        (6, " \n\x0b\r", "en", "Z"),
        (7, "one", "en", "b"),
        (8, "One", "en", "b"),
        (9, "naïve 🌞 日本語 <|endoftext|> it's \x00 \x1c", "fr", "Z"),
        (2**62, long_text, "en", "a"),
        (-5, f"{long_text} and more", "en", "b"),
    ]


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a repartitioned DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows."""
    padded_rows = [(*row, "en", "a")[:4] if len(row) == 2 else row for row in rows]
    return make_df(spark, SCHEMA, padded_rows).repartition(partitions)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    extra_columns = [F.lit("extra").alias(name) for name in CLASHING_NAMES]
    return documents(spark, make_edge_case_rows()).select("*", *extra_columns)


def make_labels_df(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, "doc_id bigint, quality bigint", rows)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_reference_sql(name: str, docs: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register(
            "documents", docs.select("doc_id", "text", "lang", "source").toArrow()
        )
        return pa.table(connection.sql(definition(name)))


@cache
def plain_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


def tokenize_with_end_id(text: str | None, end_id: int) -> list[int]:
    return [*plain_tokenizer().encode(text or "", add_special_tokens=False).ids, end_id]
