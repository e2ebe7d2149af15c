"""Tests that per-word tokenization matches the reference tokenizer and that sequence packing is lossless."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.expected import collect_rows
from tests.llm.corpus import documents, prose
from tieout.llm import queries
from tieout.llm.packing import assemble_sequences, split_into_pieces
from tieout.llm.queries import END_ID, VOCABULARY
from tieout.llm.tokenizing import Vocabulary
from tieout.sources.tables import read_table

FRAGMENTS = (*"aZßÉÿ×İΣJ\u030c\u0338'.,<_|7 \n\u00a0\u2000\x1c\x00中😀",)
FRAGMENTS += ("'s", "'RE", "word", "<|endoftext|>", "<|EndOfText|>")


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def ids_of(text: str | None, name: str = VOCABULARY.path) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.fixture(scope="module")
def encoder():
    return VOCABULARY.encoder()()


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(encoder, texts):
    assert list(map(unpacked, encoder.encode(pa.array(texts)).to_pylist())) == list(
        map(ids_of, texts)
    )


def test_full_cache_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr("tieout.llm.tokenizing._KNOWN_BYTES", 500)
    for seed in range(20):
        assert unpacked(
            encoder.encode(pa.array([prose(seed, 100)]))[0].as_py()
        ) == ids_of(prose(seed, 100))


def test_tokenizes_all_latin1_character_pairs_after_letter(encoder):
    text = " ".join(
        f"x{chr(first)}{chr(second)}" for first in range(256) for second in range(256)
    )
    assert unpacked(encoder.encode(pa.array([text]))[0].as_py()) == ids_of(text)


def test_whitespace_preserving_tokenizer():
    name = "byte_bpe_50k.json"
    texts = ["Two  spaces\n", ""]
    encoded = Vocabulary(name).encoder()().encode(pa.array(texts))
    assert list(map(unpacked, encoded.to_pylist())) == [
        ids_of(text, name) for text in texts
    ]


def test_edge_cases_round_trip_through_packing(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    rows = [(n, prose(n, n * 3)) for n in range(40)]
    rows += [
        (40, None),
        (41, "a " * 63),
        (42, "a " * 64),
        (43, prose(0, 50_000)),
        (None, "x"),
        rows[7],
    ]
    pieces_df = split_into_pieces(
        documents(spark, rows, partitions=5), VOCABULARY, END_ID, length=64
    )
    sequences = collect_rows(
        assemble_sequences(pieces_df, pad_id=7, length=64).orderBy("sequence_id")
    )

    assert [row["sequence_id"] for row in sequences] == list(range(len(sequences)))
    assert {row["n_tokens"] for row in sequences[:-1]} == {64}
    restored = []
    for row in sequences:
        ids = unpacked(row["ids"])
        assert ids[row["n_tokens"] :] == [7] * (64 - row["n_tokens"])
        assert row["doc_ids"] == [piece["doc_id"] for piece in row["boundaries"]]
        for piece in row["boundaries"]:
            if piece["start"] == 0:
                restored.append([piece["doc_id"]])
            assert piece["start"] == len(restored[-1]) - 1
            restored[-1] += ids[piece["offset"] : piece["offset"] + piece["length"]]
    assert Counter(map(tuple, restored)) == Counter(
        (doc_id, *ids_of(text), END_ID) for doc_id, text in rows
    )


def test_empty_input(spark):
    assert (
        assemble_sequences(
            split_into_pieces(documents(spark, []), VOCABULARY, END_ID), 0
        ).collect()
        == []
    )


def test_sample_data_is_packed_contiguously_without_token_loss(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    ids_by_doc = {
        doc_id: np.array([*ids_of(text), END_ID], "<u4") for doc_id, text in docs
    }
    position, packed_counts = 0, defaultdict(int)
    for piece in collect_rows(
        queries.packed_pieces(spark, sample_dir).orderBy("sequence_id", "offset")
    ):
        token_ids = ids_by_doc[piece["doc_id"]]
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, 4096)
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert 0 < piece["length"] <= 4096 - piece["offset"]
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] : piece["start"] + piece["length"]]
        )
        position += piece["length"]
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
