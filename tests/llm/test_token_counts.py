"""Test that array-based BPE encoding exactly matches the tokenizers library."""

import os
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanline.llm.arrays import SortedHashes
from spanline.llm.bpe import BytePairModel
from spanline.llm.token_counts import count_tokens
from tests.llm.corpus import row_multiset, documents, edge_case_rows, random_text

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u3000",
    "\x85",
    "\x1c",
    "'",
    "'s",
    "'ll",
    "'re",
    "l",
    "e",
    "a",
    "aaa",
    "S",
    "1",
    "000",
    "²",
    "!",
    "...",
    "é",
    "e\u0301",
    "語",
    "😀",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "\0",
]


@pytest.fixture(scope="module")
def model():
    return BytePairModel()


def encode_texts(model, texts):
    encoded = model.encode(pa.array(texts, pa.string()))
    ids = encoded.ids().tolist()
    return [
        ids[start:end]
        for start, end in pairwise(encoded.token_offsets()[encoded.text_offsets])
    ]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=5,
    )
)
def test_token_ids_match_library_on_edge_cases(model, library_ids, texts):
    assert encode_texts(model, texts) == [library_ids(text) for text in texts]


def test_tokens_do_not_cross_text_boundaries(model, library_ids):
    texts = ["a!<|endof", "text|>!", "it'", "s ", "we'l", "l", None, "a", "a"]
    assert encode_texts(model, texts) == [library_ids(text) for text in texts]


def test_counts_tokens_in_edge_case_and_long_documents(spark, library_ids):
    rng = random.Random(1)
    rows = [
        (1, random_text(rng, 400_000)),
        (2, "a" * 100_001),
        (3, "".join(rng.choices("abcdefgh", k=5_000))),
        (4, " the" * 1024),
        (5, " the" * 1025),
        *edge_case_rows(10, "Déjà vu<|endoftext|>"),
    ]
    expected = [
        (i, len((t or "").encode()), n := len(library_ids(t)), n > 1024)
        for i, t in rows
    ]
    assert row_multiset(count_tokens(documents(spark, rows)).collect()) == row_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, [])).collect() == []


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        BytePairModel(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("n_keys", [0, 1, 1000])
def test_sorted_hashes_find_only_indexed_keys(n_keys):
    keys = np.random.default_rng(n_keys).permutation(3000)
    indices = SortedHashes(keys[:n_keys]).find(keys)
    assert indices.tolist() == [*range(n_keys), *[-1] * (3000 - n_keys)]
