"""Tests that tokenisation, range coding and storage preserve the tokenizer's ids exactly."""

import json
import os
import random
import sys
import zlib
from itertools import accumulate
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sunledger.llm import queries
from sunledger.llm.documents import read_table
from sunledger.llm.range_coder import (
    ID_MASK,
    IDS_PER_LANE,
    CorruptBlock,
    decode_block,
    encode_block,
)
from sunledger.llm.token_store import read_tokens, write_tokens
from sunledger.llm.tokenizer import TOKEN_ID_DTYPE, SEPARATOR, Vocabulary, _ids_of
from tests.frames import collect_sorted
from tests.llm.corpora import (
    make_edge_case_documents,
    make_edge_case_rows,
    documents,
    prose,
    tokenize_with_end_id,
)

FRAGMENTS = [*" \n\t\r.,'!1aZéß×日🌞 \u0085 \x1c", "  ", "'s", "the", "<|endoftext|>"]


def encode(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    batches = [pa.record_batch({"text": part}) for part in (texts[:7], texts[7:])]
    return [
        text_ids.tolist()
        for _, ids, lengths in vocabulary.encode(batches)
        for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ]


@pytest.mark.parametrize("plain_specials", [False, True])
@pytest.mark.parametrize(
    ("file", "cached"), [("byte_bpe_50k", True), ("word_bpe_49k", False)]
)
def test_per_word_encoding_matches_full_text_encoding(file, cached, plain_specials):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)]
    path = str(Path(os.environ["TOKENIZER_DIR"], f"{file}.json"))
    vocabulary = Vocabulary.load(2, path, plain_specials)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain_specials
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert vocabulary.splits_at_words == cached
    assert encode(vocabulary, texts) == expected


@pytest.mark.parametrize("max_bytes", [10**6, 50])
def test_reusing_word_cache_across_tasks_preserves_ids(spark, monkeypatch, max_bytes):
    monkeypatch.setattr("sunledger.llm.tokenizer.MAX_CACHED_BYTES", max_bytes)
    rng = random.Random(2)
    vocabulary = Vocabulary.load(0).kept_by_workers(spark)
    encoders = set()
    for _ in range(3):
        texts = [prose(rng, 30) for _ in range(9)]
        assert encode(vocabulary, texts) == [
            tokenize_with_end_id(text, 0) for text in texts
        ]
        encoders.add(vocabulary.worker_cache.value["encoder"])
    assert len(encoders) == 1


def test_plain_words_skip_normalizer_and_pre_tokenizer():
    rng = random.Random(3)
    words = ["".join(rng.choices("taeníàßž", k=rng.randint(1, 9))) for _ in range(200)]
    texts = [" ".join(words[n::10]) for n in range(10)]
    with patch("sunledger.llm.tokenizer._ids_of", wraps=_ids_of) as encode_spy:
        assert encode(Vocabulary.load(0), texts) == [
            tokenize_with_end_id(text, 0) for text in texts
        ]
    used_tokenizers = [
        call.args[0] for call in encode_spy.call_args_list if any(call.args[1])
    ]
    assert used_tokenizers and all(
        tok.normalizer is None and tok.pre_tokenizer is None for tok in used_tokenizers
    )


@pytest.mark.parametrize(
    ("token", "is_merged"), [(f"a{SEPARATOR}", True), ("Ġzqzq", False)]
)
def test_word_boundaries_are_preserved_with_custom_vocabulary(
    tmp_path, token, is_merged
):
    definition = json.loads(Tokenizer.from_str(Vocabulary.load(0).definition).to_str())
    model = definition["model"]
    path = tmp_path / "tokenizer.json"
    model["vocab"][token], model["ignore_merges"] = len(model["vocab"]), not is_merged
    if is_merged:
        model["merges"].insert(0, list(token))
    path.write_text(json.dumps(definition))
    texts = ["a sofa zqzq a"] * 8
    tokenizer = Tokenizer.from_file(str(path))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]
    assert encode(Vocabulary.load(0, str(path)), texts) == expected


def test_punctuation_splits_after_latin_letters_but_not_symbols():
    texts = [f"{chr(code)}. a{chr(code)},{chr(code)}*" for code in range(0x20, 0x200)]
    with patch("sunledger.llm.tokenizer._ids_of", wraps=_ids_of) as encode_spy:
        assert encode(Vocabulary.load(0), texts) == [
            tokenize_with_end_id(text, 0) for text in texts
        ]
    pieces = {piece for call in encode_spy.call_args_list for piece in call.args[1]}
    assert {"×.", "÷."} <= pieces and not {"é.", "ß.", "ž."} & pieces


def test_cache_slot_collisions_preserve_ids(monkeypatch):
    monkeypatch.setattr("sunledger.llm.tokenizer.SLOT_BITS", 2)
    rng = random.Random(4)
    texts = [prose(rng, 30) for _ in range(14)]
    assert encode(Vocabulary.load(0), texts) == [
        tokenize_with_end_id(text, 0) for text in texts
    ]


def test_block_format_is_stable():
    ids = np.arange(60_000) ** 2 // 97 % 41 + np.arange(60_000) ** 3 // 1009 % 3
    assert zlib.crc32(encode_block(ids)[:-4]) == 3019009306


@pytest.mark.parametrize(
    ("n_ids", "n_symbols", "checksum"),
    [
        (2, 9, 1840560449),
        (3, 9, 318690354),
        (33, 5, 607817334),
        (513, 300, 2062588924),
        (150_000, 3_000, 4003359947),
        (250_000, ID_MASK + 1, 3022524721),
    ],
)
def test_block_format_is_stable_for_short_blocks_and_large_alphabets(
    n_ids, n_symbols, checksum
):
    positions = np.arange(n_ids) % (n_ids * 2 // 5 + 1)
    ids = (positions**2 // 7 + positions**3 // 1009) % n_symbols
    block = encode_block(ids)
    assert zlib.crc32(block[:-4]) == checksum
    assert np.array_equal(decode_block(block), ids)


@pytest.mark.parametrize("decodes", [False, True])
def test_model_update_does_not_sort_earlier_ids_again(decodes):
    ids = np.random.default_rng(0).integers(16, size=100_000)
    descents = []
    block = encode_block(ids)

    def record_sort_descents(_, event, function):
        if event == "c_call" and function.__qualname__ == "ndarray.sort":
            values = function.__self__
            descents.append(np.count_nonzero(values[1:] < values[:-1]))

    previous_profiler = sys.getprofile()
    sys.setprofile(record_sort_descents)
    try:
        decode_block(block) if decodes else encode_block(ids)
    finally:
        sys.setprofile(previous_profiler)
    # About half of adjacent pairs in random data are out of order, so this is less than one full sort.
    assert 0 < sum(descents) < len(ids) / 2


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.integers(0, 5) | st.integers(0, ID_MASK), max_size=40),
    st.integers(1, 90),
)
def test_block_round_trip(pattern, repeats):
    ids = np.array(pattern * repeats, TOKEN_ID_DTYPE)
    assert decode_block(encode_block(ids)).tolist() == ids.tolist()


def bits_per_id(ids: np.ndarray) -> float:
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


def test_compression_approaches_entropy_for_each_context_order():
    rng = np.random.default_rng(0)
    a, b = rng.integers(16, size=(2, 100_000))
    assert bits_per_id(a * 1000) == pytest.approx(4, abs=0.4)
    assert bits_per_id(np.stack([a, a + 16], axis=1).ravel()) == pytest.approx(
        4 / 2, abs=0.4
    )
    second_order_ids = np.stack([a, b + 16, (a ^ b) + 32], axis=1).ravel()
    assert bits_per_id(second_order_ids) == pytest.approx(8 / 3, abs=0.4)


def test_decode_detects_corruption_at_any_offset():
    block = encode_block(np.arange(50))
    flipped = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in [*flipped, block[:-1], b""]:
        with pytest.raises(CorruptBlock):
            decode_block(corrupt_block)


def test_encode_rejects_out_of_range_id():
    with pytest.raises(ValueError, match="must be below"):
        encode_block(np.array([ID_MASK + 1]))


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    store_dir = str(tmp_path / "tokens")
    write_tokens(
        make_edge_case_documents(session),
        store_dir,
        Vocabulary.load(0),
        block_tokens=200,
    )
    assert session.read.parquet(store_dir).select("shard").distinct().count() > 3

    stored_rows = read_tokens(session, store_dir).sort("start").collect()
    expected_rows = sorted(
        make_edge_case_rows(), key=lambda row: (row[0] is None, row[0] or 0)
    )
    assert [row.doc_id for row in stored_rows] == [row[0] for row in expected_rows]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]
    actual_tokens = [
        (row.doc_id, np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist())
        for row in stored_rows
    ]
    expected_tokens = [
        (doc_id, tokenize_with_end_id(text, 0)) for doc_id, text, *_ in expected_rows
    ]
    assert sorted(actual_tokens, key=repr) == sorted(expected_tokens, key=repr)


def test_empty_corpus_round_trip(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path / "tokens"), Vocabulary.load(0))
    assert read_tokens(spark, str(tmp_path / "tokens")).isEmpty()


def test_reading_corrupt_store_raises(spark, tmp_path):
    valid_dir = str(tmp_path / "sound")
    corrupt_dir = str(tmp_path / "damaged")
    write_tokens(
        documents(spark, [(1, prose(random.Random(0), 99))]),
        valid_dir,
        Vocabulary.load(0),
    )
    corrupt_code = F.overlay("code", F.lit(b"oops"), 40)
    spark.read.parquet(valid_dir).withColumn("code", corrupt_code).write.parquet(
        corrupt_dir
    )
    with pytest.raises(Exception, match="do not match their checksum"):
        read_tokens(spark, corrupt_dir).collect()


def test_sample_report_matches_reference_tokenizer(spark, sample_dir):
    expected, start = [], 0
    for row in read_table(spark, sample_dir, "documents").sort("doc_id").collect():
        ids = np.array(tokenize_with_end_id(row.text, 0), TOKEN_ID_DTYPE)
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted(queries.range_coded_tokens(spark, sample_dir)) == expected


def test_model_adapts_to_symbols_first_seen_mid_block():
    lanes = np.random.default_rng(0).integers(256, size=(200, IDS_PER_LANE))
    noise_bytes = lanes.size // 2
    lanes[:, IDS_PER_LANE // 2 :] = 256
    # Without adaptation, the second half would take over twice the bytes of the first.
    assert len(encode_block(lanes.ravel())) < 2.5 * noise_bytes
