"""Find exact duplicate documents by inserting their full text bytes into Patricia tries.

Texts are partitioned by a hash of their length and content, but equality is decided only by the target
partition's trie, so a hash collision can't merge distinct texts. Each task first deduplicates map-side, choosing
one representative (``delegate``) per text. Only representatives are shuffled with their text; the remaining
duplicates stay distributed across the cluster and are joined to their representative's result afterwards.

Each partition's trie keys are prefixed with a short hash (``subtree``). Spark's external sort orders the
partition by subtree, spilling as needed, so subtrees arrive one at a time. Completed subtrees are flushed
whenever the trie exceeds its memory budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_replace

from tieout.llm.documents import select_id_and_text, filter_kept_documents
from tieout.llm.radix_trie import Node, insert
from tieout.llm.texts import use_small_batches
from tieout.operators.groups import join_lookup
from tieout.workspace import scratch_table

_SUBTREE_BYTES = 2
_NODE_BYTES = 400
_ROUTED_SCHEMA = "doc_id bigint, digest binary, route bigint, content binary, delegate bigint, copies bigint"
_RESOLVED_SCHEMA = "doc_id bigint, digest binary, delegate bigint, copies bigint, keep_id bigint, group_size bigint"
_PASSTHROUGH_COLUMNS = ["doc_id", "digest", "delegate", "copies"]


def collapse_spaces(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces for performance."""
    return regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def find_exact_duplicates(docs: DataFrame, trie_bytes: int = 32 << 20) -> DataFrame:
    """Group rows by whitespace-normalized text and return each row's ``keep_id`` and ``group_size``.

    A row is ``kept`` if it has its group's smallest id. ``text_sha256`` is the digest of the normalized text.
    ``trie_bytes`` is the memory budget at which a trie flushes its completed entries.

    Null text is treated as empty, and texts are compared in full regardless of length. Duplicate rows each count
    toward the group size and get the same result. Rows with a null id also count but are never kept. Empty input
    returns no rows.
    """
    use_small_batches(docs.sparkSession)
    normalized = select_id_and_text(docs).select(
        "doc_id", collapse_spaces("text").cast("binary").alias("content")
    )
    resolved = scratch_table(
        normalized.selectExpr(
            "*",
            "unhex(sha2(content, 256)) AS digest",
            "xxhash64(length(content), content) AS route",
        )
        .mapInArrow(
            partial(_deduplicate_locally, trie_bytes=trie_bytes), _ROUTED_SCHEMA
        )
        .repartition("route")
        .selectExpr("*", f"pmod(route, {256**_SUBTREE_BYTES}) AS subtree")
        .sortWithinPartitions("subtree")
        .mapInArrow(
            partial(_resolve_partition, trie_bytes=trie_bytes), _RESOLVED_SCHEMA
        )
    )
    groups = (
        resolved.filter("copies > 1")
        .select("delegate", "digest", "keep_id", "group_size")
        .distinct()
    )
    duplicates = join_lookup(
        resolved.filter("copies = 0").select(*_PASSTHROUGH_COLUMNS),
        groups,
        ["delegate", "digest"],
    )
    return (
        resolved.filter("copies > 0")
        .unionByName(duplicates)
        .selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "coalesce(doc_id = keep_id, false) AS kept",
            "lower(hex(digest)) AS text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their columns. Duplicate rows appear once."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def _deduplicate_locally(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate map-side: the first occurrence of a text carries its count (``copies``) and smallest id.

    Later occurrences have their text set to null and are partitioned by their own id to avoid skew.
    """
    root, pending, buffered_bytes = Node(), [], 0
    for batch in batches:
        terminals, is_first = [], []
        for content, doc_id in zip(
            batch["content"], batch["doc_id"].to_pylist(), strict=True
        ):
            terminals.append(insert(root, content.as_py(), doc_id))
            is_first.append(terminals[-1].count == 1)
        is_first = pa.array(is_first, pa.bool_())
        rows = _copy_columns(batch, ["doc_id", "digest"])
        rows = rows.append_column(
            "route", pc.if_else(is_first, batch["route"], batch["doc_id"].fill_null(0))
        )
        rows = rows.append_column(
            "content",
            batch["content"].take(pc.if_else(is_first, np.arange(len(batch)), None)),
        )
        pending.append((rows, terminals))
        buffered_bytes += rows.nbytes + _NODE_BYTES * len(rows)
        if buffered_bytes >= trie_bytes:
            yield from starmap(_with_delegates, pending)
            root, pending, buffered_bytes = Node(), [], 0
    yield from starmap(_with_delegates, pending)


def _with_delegates(rows: pa.RecordBatch, terminals: list[Node]) -> pa.RecordBatch:
    copies = pc.if_else(
        rows["content"].is_valid(),
        pa.array([node.count for node in terminals], pa.int64()),
        0,
    )
    representative_ids = pa.array([node.smallest_id for node in terminals], pa.int64())
    return rows.append_column("delegate", representative_ids).append_column(
        "copies", copies
    )


def _copy_columns(batch: pa.RecordBatch, columns: list[str]) -> pa.RecordBatch:
    """Copy the given columns into new buffers. Zero-copy views would keep the batch's texts in memory."""
    return batch.select(columns).take(np.arange(len(batch)))


def _resolve_partition(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    resolver = _DuplicateResolver()
    for batch in batches:
        duplicates = batch.filter(pc.equal(batch["copies"], 0))
        yield _build_resolved_batch(
            duplicates, [None] * len(duplicates), [None] * len(duplicates)
        )
        representatives = batch.filter(pc.greater(batch["copies"], 0))
        # The previous subtree may continue into this batch. Past that boundary, all earlier subtrees are complete.
        boundary = int(
            np.searchsorted(
                representatives["subtree"].to_numpy(), resolver.last_subtree, "right"
            )
        )
        resolver.add(representatives[:boundary])
        if boundary < len(representatives) and resolver.held_bytes >= trie_bytes:
            yield from resolver.answers()
            resolver = _DuplicateResolver()
        resolver.add(representatives[boundary:])
    yield from resolver.answers()


class _DuplicateResolver:
    """Insert representative rows into a trie and buffer them until their subtrees are complete."""

    def __init__(self):
        self.root = Node()
        self.held_bytes = 0
        self.last_subtree = -1
        self.waiting: list[tuple[pa.RecordBatch, list[Node]]] = []

    def add(self, representatives: pa.RecordBatch) -> None:
        terminals = []
        columns = (
            representatives[name].to_pylist()
            for name in ("subtree", "delegate", "copies")
        )
        for content, subtree, min_id, copies in zip(
            representatives["content"], *columns, strict=True
        ):
            terminals.append(
                insert(
                    self.root,
                    subtree.to_bytes(_SUBTREE_BYTES) + content.as_py(),
                    min_id,
                    copies,
                )
            )
            self.last_subtree = subtree
        self.held_bytes += representatives.nbytes + _NODE_BYTES * len(representatives)
        self.waiting.append(
            (_copy_columns(representatives, _PASSTHROUGH_COLUMNS), terminals)
        )

    def answers(self) -> Iterator[pa.RecordBatch]:
        for rows, terminals in self.waiting:
            yield _build_resolved_batch(
                rows,
                [node.smallest_id for node in terminals],
                [node.count for node in terminals],
            )


def _build_resolved_batch(
    rows: pa.RecordBatch, keep_ids: list, group_sizes: list
) -> pa.RecordBatch:
    group_columns = {
        "keep_id": pa.array(keep_ids, pa.int64()),
        "group_size": pa.array(group_sizes, pa.int64()),
    }
    return pa.record_batch(
        {name: rows[name] for name in _PASSTHROUGH_COLUMNS} | group_columns
    )
