"""Test detection of common shingles, whose buckets are split across tasks to reduce skew."""

import math
from unittest.mock import patch

import pyarrow as pa

from sunledger.llm import shingles
from tests.llm.corpora import documents


def test_detects_common_shingle_occurring_at_most_once_per_batch(spark):
    footer = "all of these rights reserved"
    config = shingles.SimilarityConfig()
    n_texts = 6000
    rows = [(n, f"page{n} of{n} site{n} {footer}") for n in range(n_texts)] + [
        (None, None)
    ]
    with patch.object(shingles, "COUNTING_BYTES", 1):
        common, levels = shingles.find_common_shingles(documents(spark, rows), config)
    assert common.tolist() == config.sets(pa.array([footer]))[0].tolist()
    assert abs(levels[0] - math.floor(math.log2(n_texts))) <= 1
