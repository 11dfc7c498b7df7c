"""Tests that cached word-level encoding matches full-text encoding with ``tokenizers``."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings, strategies
from tokenizers import Tokenizer

from flagfall.llm.batches import WordCache, iter_slices
from flagfall.llm.encoding import WordEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, edge_case_text_strategy


@pytest.fixture(
    scope="module", params=["byte_tokenizer", "word_tokenizer", "prefix_space"]
)
def encoders(request):
    if request.param == "prefix_space":
        spec = json.loads(Path(request.getfixturevalue("byte_tokenizer")).read_bytes())
        spec["pre_tokenizer"]["add_prefix_space"] = True
        tokenizer_json = json.dumps(spec).encode()
    else:
        tokenizer_json = Path(request.getfixturevalue(request.param)).read_bytes()
    return WordEncoder(tokenizer_json), Tokenizer.from_buffer(tokenizer_json)


@settings(max_examples=200, deadline=None)
@given(strategies.lists(edge_case_text_strategy, min_size=1, max_size=4))
@example(EDGE_CASE_TEXTS[1:])
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(("max_bytes", "expected"), [(1000, b"abc"), (0, b"abbca")])
def test_cache_computes_each_word_once_until_full(max_bytes, expected):
    cache_misses = []

    def to_uppercase(words):
        cache_misses.extend(words)
        return [word.upper() for word in words]

    cache = WordCache(to_uppercase, max_bytes)
    for words in ([b"a", b"b", b"a"], [b"b", b"c", b"a"]):
        assert cache(pa.array(words, pa.large_binary())).to_pylist() == [
            w.upper() for w in words
        ]
    assert b"".join(cache_misses) == expected


def test_slices_cover_all_rows_and_isolate_long_texts():
    texts = pa.array(["aa", "bb", "c" * 10, "", "d"])
    assert list(iter_slices(texts, 4)) == [slice(0, 2), slice(2, 3), slice(3, 5)]
