"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tieout.llm.texts import unflatten_bytes, flatten_bytes, map_texts, split_words

_KNOWN_BYTES = 16 << 20
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer configuration. The file is read on the driver and serialized with the tasks.

    Attributes:
        path: The tokenizer's JSON file. Relative paths are resolved against ``TOKENIZER_DIR``.
        word_level: Whether the tokenizer is a byte-level BPE that lowercases, drops whitespace, and never merges
            letters with punctuation. If so, a text's ids are the concatenated ids of its words, and a task
            tokenizes each distinct word only once.
        escapes_specials: Whether special token strings are encoded as ordinary text, so that no input can
            produce a special id.
    """

    path: str
    word_level: bool = False
    escapes_specials: bool = False

    def ids(self, text: Column | str, dtype: str = "<u4") -> Column:
        """Encode text as packed ids of a NumPy ``dtype``, without adding special tokens. Null text yields no ids."""
        encoder_factory = self.encoder(dtype)
        return map_texts(lambda: encoder_factory().encode, "binary", text)

    def count(self, text: Column | str) -> Column:
        """Count the tokens in each text."""
        encoder_factory = self.encoder()
        return map_texts(lambda: encoder_factory().count, "bigint", text)

    def encoder(self, dtype: str = "<u4") -> Callable[[], Encoder]:
        """Return a factory that each task calls to create its own encoder."""
        tokenizer_json = Path(os.environ.get("TOKENIZER_DIR", ""), self.path).read_text(
            encoding="utf-8"
        )
        return lambda: Encoder(tokenizer_json, self, np.dtype(dtype))


class Encoder:
    """A task-local tokenizer."""

    def __init__(self, tokenizer_json: str, vocabulary: Vocabulary, dtype: np.dtype):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = dtype
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = vocabulary.escapes_specials
        if self.tokenizer.get_vocab_size() - 1 > np.iinfo(dtype).max:
            raise ValueError(f"The ids of {vocabulary.path} don't fit in {dtype}.")
        self.known = (
            _TokenCache(self.tokenizer, dtype) if vocabulary.word_level else None
        )

    def count(self, texts: pa.Array) -> pa.Array:
        return pc.divide(
            pc.binary_length(self.encode(texts)).cast(pa.int64()), self.dtype.itemsize
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if self.known is None:
            strings = (
                text.decode(errors="replace")
                for text in texts.cast(pa.binary()).to_pylist()
            )
            encodings = (
                self.tokenizer.encode(text, add_special_tokens=False)
                for text in strings
            )
            return pa.array(
                [
                    np.array(encoding.ids, self.dtype).tobytes()
                    for encoding in encodings
                ],
                pa.binary(),
            )
        words = split_words(texts)
        packed_ids, word_offsets = flatten_bytes(
            self.known.ids_of(words.vocabulary).take(words.codes)
        )
        return unflatten_bytes(packed_ids, word_offsets[words.bounds])


class _TokenCache:
    """A task-local cache from word pieces to packed token ids, stored in two flat arrays.

    A *plain* word consists of Latin-1 letters followed by optional ASCII punctuation, and is split into two
    pieces: the lowercased letters and the punctuation. Any other word is a single piece.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        self.tokenizer = tokenizer
        self.dtype = dtype
        self.merge = tokenizer.model.tokenize
        self.as_bytes = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self.pieces = self.ids = pa.array([], pa.binary())

    def ids_of(self, words: pa.BinaryArray) -> pa.BinaryArray:
        words = words.view(pa.string())
        is_plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+[[:punct:]]*$")
        plain_words = pc.if_else(is_plain, words, "")
        prefixes = pc.if_else(
            is_plain,
            pc.utf8_lower(pc.ascii_rtrim(plain_words, string.punctuation)),
            words,
        )
        ids = self._look_up(
            pa.concat_arrays([prefixes, pc.utf8_ltrim(plain_words, _LETTERS)]).view(
                pa.binary()
            )
        )
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _look_up(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        # Frequent pieces tend to be cached first, so evict the newer half when the cache is full.
        num_retained = len(self.pieces) // (
            2 if self.pieces.nbytes + self.ids.nbytes > _KNOWN_BYTES else 1
        )
        encoded = pa.concat_arrays(
            [self.pieces[:num_retained], pieces]
        ).dictionary_encode()
        self.pieces = encoded.dictionary
        self.ids = pa.concat_arrays(
            [self.ids[:num_retained], self._tokenized(self.pieces[num_retained:])]
        )
        return self.ids.take(encoded.indices[num_retained:])

    def _tokenized(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Tokenize pieces into packed ids.

        Letter-only pieces skip normalization and splitting, which they don't need and which cost three times as
        much as the BPE merges.
        """
        alpha_mask = pc.match_substring_regex(
            pieces.view(pa.string()), f"^[{_LETTERS}]+$"
        )
        ids, offsets = array("I"), array("q", [0])
        for piece, is_alpha in zip(
            pieces.to_numpy(False), alpha_mask.to_numpy(False), strict=True
        ):
            text = piece.decode(errors="replace")
            if is_alpha:
                ids.extend(
                    [
                        token.id
                        for token in self.merge(
                            text if text.isascii() else self.as_bytes(text)[0][0]
                        )
                    ]
                )
            else:
                ids.extend(self.tokenizer.encode(text, add_special_tokens=False).ids)
            offsets.append(len(ids))
        return unflatten_bytes(
            np.array(ids, self.dtype), np.array(offsets) * self.dtype.itemsize
        )
