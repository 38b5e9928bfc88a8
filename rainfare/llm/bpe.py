"""Encode documents as BPE token ids with a compiled automaton, and decode them back to text.

The automaton (see ``bpe_automaton``) is compiled once and broadcast with the tasks; its size
depends only on the vocabulary. Tasks process texts in slices and encode each distinct word once
per slice. No shuffle is required.
"""

import json
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.llm.arrays import (
    build_byte_strings,
    flatten_strings,
    build_list_array,
    lengths_to_offsets,
    iter_text_slices,
)
from rainfare.llm.bpe_automaton import TokenAutomaton
from rainfare.llm.corpus import doc_id, limit_arrow_batch_size, valid_utf8_text
from rainfare.llm.word_splitter import WordSplitter, split_into_chunks

SLICE_BYTES = 4 * 2**20

# Byte-level vocabularies map these bytes to their own code points, and the rest to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + index): byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}


class Tokenizer:
    """A byte-level BPE tokenizer, with or without word ends, from a ``tokenizer.json`` file.

    It gives the ids of the ``tokenizers`` library without truncation, padding or tokens of its
    own. Added tokens that a text spells out are recognized. Other kinds of file are refused.
    """

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError(f"{path} does not hold a plain BPE model")
        vocab = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        added_vocab = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._splitter = WordSplitter(config)
        self._added_words = pa.array(list(added_vocab), pa.string())
        self._added_ids = pa.array(
            [[idx] for idx in added_vocab.values()], pa.list_(pa.int32())
        )

        # A symbol is 2 * byte, plus 1 for a word's last byte if there is an end-of-word suffix.
        suffixes = ["", self._word_end] if self._word_end else [""]
        base_tokens = {
            2 * byte + is_word_end: vocab[character + suffix]
            for character, byte in _CHAR_TO_BYTE.items()
            for is_word_end, suffix in enumerate(suffixes)
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.automaton = TokenAutomaton(
            base_tokens, [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )

        labels = {
            idx: self._label(token)
            for token, idx in vocab.items()
            if token not in added_vocab
        }
        labels |= {idx: token.encode() for token, idx in added_vocab.items()}
        self._labels = pa.array(
            [labels.get(idx, b"") for idx in range(max(labels) + 2)]
        )

    def _label(self, token: str) -> bytes:
        stripped = token.removesuffix(self._word_end)
        return bytes(map(_CHAR_TO_BYTE.__getitem__, stripped)) + b" " * (
            stripped != token
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        chunks, text_offsets = split_into_chunks(texts)
        chunks = chunks.dictionary_encode()
        chunk_words = self._splitter.split(chunks.dictionary)
        words = chunk_words.flatten().dictionary_encode()
        word_ids = self._encode_words(words.dictionary).take(words.indices)
        chunk_ids = _concat_lists(word_ids, chunk_words.offsets.to_numpy())
        return _concat_lists(chunk_ids.take(chunks.indices), text_offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_strings(words)
        symbols = 2 * data.astype(np.int32)
        if self._word_end:
            symbols[offsets[1:] - 1] += 1
        added_ids = self._added_ids.take(pc.index_in(words, self._added_words))
        bpe_ids = build_list_array(*self.automaton.encode(symbols, offsets))
        return (
            bpe_ids
            if added_ids.null_count == len(added_ids)
            else pc.coalesce(added_ids, bpe_ids)
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, replacing end-of-word suffixes with spaces.

        Null and unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD.
        """
        empty_id = len(self._labels) - 1
        tokens = np.minimum(
            token_ids.flatten().fill_null(empty_id).to_numpy().view(np.uint32), empty_id
        )
        data, offsets = flatten_strings(self._labels.take(tokens))
        counts = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        byte_strings = build_byte_strings(
            data, offsets[lengths_to_offsets(counts)]
        ).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return build_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, round_trip: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each document; empty text yields no tokens.

    If ``round_trip`` is set, the ids are also decoded in the same pass into a ``decoded`` column.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, SLICE_BYTES):
            token_ids = tokenizer.encode(batch["text"])
            decoded = {"decoded": tokenizer.decode(token_ids)} if round_trip else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": token_ids, **decoded}
            )

    schema = "doc_id long, token_ids array<int>" + ", decoded string" * round_trip
    return (
        limit_arrow_batch_size(docs)
        .select(doc_id(), valid_utf8_text())
        .mapInArrow(encode_batches, schema)
    )


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id`` and decoded ``text`` for each row; null ``token_ids`` yield empty text."""

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = tokenizer.decode(batch["token_ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": text})

    token_ids = F.col("token_ids").try_cast("array<int>").alias("token_ids")
    input_df = limit_arrow_batch_size(encoded_df).select(doc_id(), token_ids)
    return input_df.mapInArrow(decode_batches, "doc_id long, text string")
