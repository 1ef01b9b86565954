"""Tokenization with the `tokenizers` library, encoding each distinct word once per block."""

import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from flagfall.errors import InputError
from flagfall.llm.arrays import (
    balanced_slices,
    to_list_array,
    expand_codes,
    split_at,
    append_terminator,
    unpack,
)

_BYTES_PER_CALL = 1 << 15
_BYTES_PER_STRING = 256
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# An optional space followed by UTF-8 Latin or Cyrillic letters, which the byte-level
# pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = (
    r"^ ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]|[\xC4\xC5\xD0\xD1][\x80-\xBF])+$"
)
# This byte never occurs in valid UTF-8.
_SEPARATOR = 0xFF
# Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
_BYTE_TO_CODEPOINT = np.arange(256, dtype="<u2")
_BYTE_TO_CODEPOINT[[*range(0x21), *range(0x7F, 0xA1), 0xAD]] = np.arange(0x100, 0x144)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BlockTokenizer:
    """Produces the same ids as encoding full texts with `tokenizers`, without special tokens.

    Only plain byte-level BPE is known to encode each word independently. All other tokenizers fall
    back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _is_plain_byte_level(self._tokenizer)
        self._merges_only = Tokenizer(self._tokenizer.model)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, treating null as empty."""
        if not self._by_words:
            return self._encode_each(texts.cast(pa.binary()).fill_null(b""))
        data, offsets = unpack(texts)
        symbols = split_at(data, offsets, _word_ends(data.tobytes()))
        words, codes = symbols.distinct()
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        ids = [
            self._encode_each(words.filter(~is_plain)),
            self._merge_each(words.filter(is_plain)),
        ]
        inverse_order = np.argsort(np.argsort(is_plain, kind="stable"))
        return expand_codes(
            pa.concat_arrays(ids).take(inverse_order), codes, symbols.rows
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], _TOKEN_IDS_TYPE)]
        for batch_slice in balanced_slices(np.diff(unpack(texts)[1]), _BYTES_PER_CALL):
            strings = [
                text.decode(errors="replace") for text in texts[batch_slice].to_pylist()
            ]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            encoded.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(encoded)

    def _merge_each(self, words: pa.Array) -> pa.ListArray:
        """Encode words that need no pre-tokenization, concatenated to reduce per-call overhead."""
        data, offsets = unpack(append_terminator(words, bytes([_SEPARATOR])))
        chars = _BYTE_TO_CODEPOINT[data].tobytes().decode("utf-16-le")
        chunks = balanced_slices(np.diff(offsets), _BYTES_PER_STRING)
        strings = (
            chars[offsets[chunk.start] : offsets[chunk.stop]] for chunk in chunks
        )
        encoded = (
            self._merges_only.encode_batch_fast([text])[0].ids for text in strings
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id(chr(_SEPARATOR)))
        return to_list_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )


def _word_ends(text: bytes) -> np.ndarray:
    """Return whether a byte-level BPE boundary is guaranteed after each byte except the last."""

    def match_bytes(byte_values: bytes | range) -> np.ndarray:
        return np.frombuffer(
            text.translate(bytes(byte in byte_values for byte in range(256))), bool
        )

    is_visible_char_end = match_bytes(range(0x21, 0x7F)).copy()
    # The only two-byte whitespace characters have lead byte 0xC2.
    is_visible_char_end[1:] |= match_bytes(range(0xC3, 0xE0))[:-1]
    before_space = is_visible_char_end[:-1] & match_bytes(b" ")[1:]
    before_delimiter = (
        match_bytes(string.ascii_letters.encode())[:-1]
        & match_bytes(b'\n\r.,:;!?")#$%&*')[1:]
    )
    return before_space | before_delimiter


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    separator_tokens = [
        token for token in tokenizer.get_vocab() if chr(_SEPARATOR) in token
    ]
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and isinstance(model, models.BPE)
        and not (model.dropout or model.ignore_merges)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and separator_tokens == [chr(_SEPARATOR)]
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(_word_ends(token.content.encode()).any() for token in added_tokens)
    )
