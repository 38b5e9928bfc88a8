"""Pre-tokenization: split texts into the words that BPE merges are applied to."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from rainfare.llm.arrays import NOT_WHITESPACE, build_byte_strings, flatten_strings

# Word patterns for byte-level tokenizers and for tokenizers that use an end-of-word suffix.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NO_WHITESPACE_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Latin and Cyrillic letters and common punctuation, which behave the same in all Unicode versions.
_SIMPLE_TEXT_PATTERN = (
    r"^[\t-\r -~\xA1-\x{12F}\x{131}-\x{17F}\x{400}-\x{45F}\x{2010}-\x{2027}]*$"
)
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_PENULTIMATE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where whitespace follows a visible character, which is always a word boundary.

    Returns the chunks and each text's offset into them. Chunks repeat about as often as words.
    """
    data, offsets = flatten_strings(texts)
    space_indices = np.flatnonzero(~NOT_WHITESPACE[data[2:]]) + 2
    prev_bytes = data[space_indices - 1]
    maybe_space = (prev_bytes >= 0x80) & np.isin(
        data[space_indices - 2], _MULTIBYTE_SPACE_PENULTIMATE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices[(prev_bytes > 0x20) & ~maybe_space]] = is_boundary[
        offsets
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_byte_strings(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class WordSplitter:
    """Matches added tokens, then normalizes and splits text according to a tokenizer config."""

    def __init__(self, config: dict) -> None:
        pattern, self._folds_case = _get_word_pattern(config)
        self._pattern = regex.compile(pattern)
        added_tokens = config["added_tokens"]
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[flag] for token in added_tokens for flag in flags):
            raise ValueError("added tokens must be matched as they are written")
        self._added = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        if any(character.isspace() for token in self._added for character in token):
            raise ValueError("added tokens must not hold white space")
        added_token_regex = "|".join(map(regex.escape, self._added)) or "(?!)"
        self._added_pattern = regex.compile(f"({added_token_regex})")
        empty_model_config = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._steps = json.dumps(config | empty_model_config)

    def split(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into words, treating each added token as a separate word.

        Less common scripts fall back to the tokenizers library so results match its Unicode tables.
        """
        is_simple = pc.match_substring_regex(chunks, _SIMPLE_TEXT_PATTERN)
        for token in self._added:
            is_simple = pc.and_not(is_simple, pc.match_substring(chunks, token))
        simple_chunks = pc.if_else(
            is_simple, pc.utf8_lower(chunks) if self._folds_case else chunks, ""
        )
        words = list(
            map(self._pattern.findall, simple_chunks.to_numpy(zero_copy_only=False))
        )
        tokenizer = tokenizers.Tokenizer.from_str(self._steps)
        for chunk_index in pc.indices_nonzero(pc.invert(is_simple)).to_pylist():
            for part_index, part in enumerate(
                self._added_pattern.split(chunks[chunk_index].as_py())
            ):
                words[chunk_index] += (
                    [part]
                    if part_index % 2
                    else _pre_tokenize_with_library(tokenizer, part)
                )
        return pa.array(words, pa.list_(pa.string()))


def _pre_tokenize_with_library(tokenizer: tokenizers.Tokenizer, text: str) -> list[str]:
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    return [
        text[start:stop]
        for _, (start, stop) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]


def _get_word_pattern(config: dict) -> tuple[str, bool]:
    """Return the word regex and whether the tokenizer lowercases its input."""
    match config["normalizer"], config["pre_tokenizer"]:
        case None, {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return _BYTE_LEVEL_WORD_PATTERN, False
        case {"normalizers": normalizers}, {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if (normalizers, pattern) == (
            _LOWERCASE_NORMALIZERS,
            _NO_WHITESPACE_WORD_PATTERN,
        ):
            return _NO_WHITESPACE_WORD_PATTERN, True
    raise ValueError("this way of normalizing and splitting text is not supported")
