"""Encode batches of texts with the tokenizers library."""

import json
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dropwise.llm.arrays import lengths_to_offsets, to_list_array
from dropwise.llm.text import split_at_positions, flat_bytes

_WORD_BATCH_SIZE = 2048

# Latin letters with an optional leading space, which a byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Byte lookup tables: possible first bytes of UTF-8 whitespace, visible ASCII characters, and ASCII letters.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_VISIBLE_ASCII = np.isin(np.arange(256), range(0x21, 0x7F))
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class TextEncoder:
    """Encodes whole texts to token ids without adding special tokens, given a tokenizer as a JSON string.

    A standard byte-level tokenizer never merges across word boundaries. In that case, texts are split into words and
    each distinct word in a batch is encoded once, which gives the same ids in a fraction of the time.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.highest_id = max(self._tokenizer.get_vocab().values())
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._splits_words = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
            and all(
                token["content"].startswith("<") for token in config["added_tokens"]
            )
            and not any(
                set(token["content"]) & set(" \n.,") for token in config["added_tokens"]
            )
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in config["added_tokens"]
            )
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flat_bytes(texts)
        words = split_at_positions(
            data,
            offsets,
            _find_word_boundaries(data) if self._splits_words else offsets,
        )
        distinct = words.distinct.cast(pa.large_string())
        is_plain = (
            pc.match_substring_regex(distinct, _PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self._splits_words
        )
        encoded = [
            self._by_model(distinct.filter(is_plain)),
            self._in_full(distinct.filter(~is_plain)),
        ]
        encoded_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        return words.expand(pa.concat_arrays(encoded).take(encoded_indices))

    def _by_model(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words directly with the model, skipping the library's expensive pre-tokenizer."""
        data, offsets = flat_bytes(words)
        extra_codepoints = count(256)
        byte_to_unicode = np.array(
            [
                byte if byte in _PRINTABLE_BYTES else next(extra_codepoints)
                for byte in range(256)
            ],
            "<u2",
        )
        mapped_text = byte_to_unicode[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        token_ids, token_offsets = [], [0]
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            token_ids += [token.id for token in tokenize(mapped_text[start:end])]
            token_offsets.append(len(token_ids))
        return to_list_array(np.array(token_offsets), np.array(token_ids, np.int32))

    def _in_full(self, texts: pa.Array) -> pa.ListArray:
        token_ids = [np.empty(0, np.int32)]
        lengths = [np.empty(0, np.int64)]
        for start in range(0, len(texts), _WORD_BATCH_SIZE):
            batch = texts[start : start + _WORD_BATCH_SIZE].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(np.array(encoding.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return to_list_array(
            lengths_to_offsets(np.concatenate(lengths)), np.concatenate(token_ids)
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Find offsets before a word's leading space, around a lone newline, and between a letter and a period or comma."""
    interior = data[1:-1]
    spaces, newlines, periods, commas = (
        np.flatnonzero(interior == byte) + 1 for byte in b" \n.,"
    )
    newlines, punctuation = newlines[_IS_VISIBLE_ASCII[data[newlines - 1]]], np.append(
        periods, commas
    )
    spaces, lone_newlines = (
        positions[~_MAY_START_WHITESPACE[data[positions + 1]]]
        for positions in (spaces, newlines)
    )
    return np.concatenate(
        [
            spaces,
            newlines,
            lone_newlines + 1,
            punctuation[_IS_ASCII_LETTER[data[punctuation - 1]]],
        ]
    )
