"""Tests comparing the automaton with naive BPE, and the tokenizer with ``tokenizers``."""

import functools
import hashlib
import itertools
import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from rainfare.llm import queries
from rainfare.llm.arrays import lengths_to_offsets
from rainfare.llm.bpe import Tokenizer, decode_documents, encode_documents
from rainfare.llm.bpe_automaton import TokenAutomaton
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, read_documents

TOKENIZER_FILES = [queries.ROUND_TRIP_TOKENIZER, queries.PACKING_TOKENIZER]
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'.!1aAsßİΣé́",
    "'ll",
    "<|endoftext|>",
    "</w>",
]


@functools.cache
def both(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return Tokenizer(path), tokenizers.Tokenizer.from_file(path)


def assert_encoding_matches_reference(name, texts):
    tokenizer, reference = both(name)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    encoded = tokenizer.encode(pa.array(texts, pa.string())).to_pylist()
    assert [
        text for text, a, b in zip(texts, encoded, expected, strict=True) if a != b
    ] == []


def random_merges(seed):
    """Return random merge rules over the symbols 0 and 1, and each token's symbol sequence."""
    rng = random.Random(seed)
    vocab = [(0,), (1,)]
    merges = []
    while len(merges) < 10:
        left, right = (rng.randrange(len(vocab)) for _ in range(2))
        symbols = vocab[left] + vocab[right]
        if symbols not in vocab and len(symbols) < 6:
            merges.append((left, right, len(vocab)))
            vocab.append(symbols)
    return merges, vocab


def apply_merges_naively(symbols, merges):
    tokens = list(symbols)
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(10))
def test_automaton_accepts_exactly_the_canonical_tokenizations(seed):
    merges, vocab = random_merges(seed)
    arcs = TokenAutomaton({0: 0, 1: 1}, merges).arcs
    for tokens in itertools.product(range(len(vocab)), repeat=3):
        states = [0, *arcs.target[list(tokens)]]
        accepted = not any(map(arcs.lacks, states, tokens))
        symbols = [symbol for token in tokens for symbol in vocab[token]]
        assert accepted == (apply_merges_naively(symbols, merges) == list(tokens))


@pytest.mark.parametrize("seed", range(10))
def test_encoding_matches_naive_bpe_for_short_and_long_words(seed):
    merges, _ = random_merges(seed)
    rng = random.Random(seed)
    words = [
        rng.choices([0, 1], k=size) for size in [*range(40), 127, 128, 129, 500, 0]
    ]
    symbols, offsets = np.array(sum(words, [])), lengths_to_offsets(
        [len(word) for word in words]
    )
    tokens, offsets = TokenAutomaton({0: 0, 1: 1}, merges).encode(symbols, offsets)
    encoded = [
        tokens[start:stop].tolist() for start, stop in itertools.pairwise(offsets)
    ]
    assert encoded == [apply_merges_naively(word, merges) for word in words]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join)
    )
)
def test_encoding_matches_reference_for_arbitrary_text(name, texts):
    assert_encoding_matches_reference(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encoding_matches_reference_for_common_characters_and_tokens(name):
    code_points = [*range(0x3100), *range(0xA700, 0xA800), *range(0x10000, 0x33500, 37)]
    char_texts = [f"a{c}b {c} 1{c}.{c}  {c}{c}\n" for c in map(chr, code_points)]
    token_pairs = pa.array([[n, n // 2] for n in range(49_000)], pa.list_(pa.int32()))
    token_texts = both(name)[0].decode(token_pairs)
    assert_encoding_matches_reference(name, char_texts + token_texts.to_pylist())


def test_decoding_matches_reference_for_arbitrary_ids():
    tokenizer, reference = both(queries.ROUND_TRIP_TOKENIZER)
    rng = random.Random(0)
    ids = [
        rng.choices([*range(300), 50_255, 50_256, 60_000], k=n % 20) for n in range(500)
    ]
    decoded = tokenizer.decode(
        pa.array([*ids, None, [None, -1, 64]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        *reference.decode_batch(ids, skip_special_tokens=False),
        "",
        "a",
    ]


def test_round_trip_query_matches_reference(spark, corpus_dir):
    _, reference = both(queries.ROUND_TRIP_TOKENIZER)
    expected = []
    for doc_id, text in read_documents(corpus_dir):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, corpus_dir).collect(), expected)


def test_edge_case_rows_round_trip(spark):
    tokenizer, _ = both(queries.ROUND_TRIP_TOKENIZER)
    decoded = decode_documents(
        encode_documents(create_documents_df(spark, EDGE_CASE_ROWS), tokenizer),
        tokenizer,
    )
    assert_same_rows(
        decoded.collect(), [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(both(TOKENIZER_FILES[0])[1].to_str()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not supported"):
        Tokenizer(tmp_path / "tokenizer.json")
