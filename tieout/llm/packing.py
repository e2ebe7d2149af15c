"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length.

The first pass tokenizes and materializes each partition, recording each document's offset within it. A prefix
sum over the partition totals gives each partition's start offset. The second pass adds the two offsets and
splits at sequence boundaries, so texts are tokenized once and positions are assigned without shuffling tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
)

from tieout.llm.documents import select_id_and_text
from tieout.llm.texts import map_texts
from tieout.llm.tokenizing import Encoder, Vocabulary
from tieout.operators.groups import join_lookup, running_sum
from tieout.workspace import scratch_table

SEQUENCE_LENGTH = 4096

_ID_BYTES = 4
_STREAM_SCHEMA = (
    "struct<part: bigint, part_offset: bigint, doc_tokens: bigint, ids: binary>"
)


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Split documents across sequences of ``length`` tokens, returning one boundary record per piece.

    Each document is encoded as its token ids followed by ``eos_id``, for a total of ``doc_tokens``. A piece holds
    ``length`` of those tokens beginning at ``start``, as little-endian uint32 ``ids``, and is located at
    ``offset`` in ``sequence_id``. Documents are concatenated in input partition order, and every sequence except
    the last is full.

    Null or empty texts encode to just ``eos_id``, and long texts span multiple sequences. Every row is packed,
    including duplicates, and a null ``doc_id`` is preserved. Empty input returns no rows.
    """
    encoder_factory = vocabulary.encoder()
    encoded = map_texts(
        lambda: _PartitionStream(encoder_factory(), eos_id).append,
        _STREAM_SCHEMA,
        "text",
    )
    tokenized_docs = scratch_table(
        select_id_and_text(docs)
        .select("doc_id", encoded.alias("placed"))
        .select("doc_id", "placed.*")
    )

    partition_totals = scratch_table(
        tokenized_docs.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    )
    partition_starts = running_sum(
        partition_totals, [], ["part"], "tokens", "so_far"
    ).selectExpr("part", "so_far - tokens AS part_start")
    return (
        join_lookup(tokenized_docs, scratch_table(partition_starts), ["part"])
        .selectExpr("*", "part_start + part_offset AS at")
        .selectExpr(
            "*",
            f"explode(sequence(at div {length}, (at + doc_tokens - 1) div {length})) AS sequence_id",
        )
        .selectExpr("*", f"greatest(sequence_id * {length} - at, 0) AS start")
        .selectExpr(
            "*",
            f"least((sequence_id + 1) * {length} - at, doc_tokens) - start AS length",
        )
        .selectExpr(
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "sequence_id",
            f"(at + start) % {length} AS offset",
            f"substring(ids, int(start * {_ID_BYTES} + 1), int(length * {_ID_BYTES})) AS ids",
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with its ``n_tokens``, ``ids`` padded to ``length``, and document boundaries.

    ``doc_ids`` and ``boundaries`` list the pieces in order so a trainer can build attention masks. The single
    shuffle also spreads adjacent sequences across the output, and each group is at most one sequence in size.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "boundaries"
            ),
            rpad(
                concatenated_ids,
                length * _ID_BYTES,
                lit(pad_id.to_bytes(_ID_BYTES, "little")),
            ).alias("ids"),
        )
    )


class _PartitionStream:
    """Tokenizes one task's documents and tracks their running token offset within the partition."""

    def __init__(self, encoder: Encoder, eos_id: int):
        self.encoder = encoder
        self.end = eos_id.to_bytes(_ID_BYTES, "little")
        self.tokens = 0

    def append(self, texts: pa.Array) -> pa.StructArray:
        ids = pc.binary_join_element_wise(self.encoder.encode(texts), self.end, b"")
        token_counts = pc.binary_length(ids).to_numpy().astype(np.int64) // _ID_BYTES
        offsets = self.tokens + np.cumsum(token_counts) - token_counts
        self.tokens += token_counts.sum()
        partition_ids = np.full(len(texts), TaskContext.get().partitionId())
        return pa.StructArray.from_arrays(
            [partition_ids, offsets, token_counts, ids],
            ["part", "part_offset", "doc_tokens", "ids"],
        )
