"""Count the tokens of each document in flat token files that have no index.

Each file is a sequence of fixed-width ids, with a separator id after each document. Files are split into
blocks, which tasks scan for separators independently. Documents that span any number of blocks are resolved
by a prefix scan over one summary row per block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tieout.llm.texts import use_small_batches
from tieout.operators.groups import join_lookup
from tieout.workspace import scratch_table

_BLOCK_KEY = ["path", "block_start"]
_DOC_ENDS_SCHEMA = "path string, block_start bigint, place bigint, start bigint, end bigint, terminated boolean"
_BLOCKS_PER_TASK = 16
_ROWS_PER_BATCH = 65_536


def count_tokens(
    spark: SparkSession,
    path: str,
    separator_id: int,
    dtype: str = "<u2",
    block_tokens: int = 8 << 20,
) -> DataFrame:
    """Return one row per document in the files under ``path``: its file, ``doc_no``, ``start`` and ``n_tokens``.

    ``doc_no`` and ``start`` are zero-based within each file, and ``n_tokens`` excludes the separator. ``dtype``
    is the NumPy type of an id. Tasks read their own byte ranges through PyArrow, so file size is unlimited. On
    file systems that only Spark supports, its reader loads each file whole instead and rejects files over 2 GB.

    Consecutive separators delimit an empty document. Ids after a file's last separator form a document with
    ``terminated`` set to false, and a trailing partial id is ignored. Files and documents are not deduplicated.
    An empty file or directory yields no rows.
    """
    id_type = np.dtype(dtype)
    blocks = (
        spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        .selectExpr("path", "content", f"length div {id_type.itemsize} AS file_tokens")
        .filter("file_tokens > 0")
        .selectExpr(
            "*", f"explode(sequence(0, file_tokens - 1, {block_tokens})) AS block_start"
        )
    )
    scan = partial(
        _scan_blocks,
        separator_id=separator_id,
        id_type=id_type,
        block_tokens=block_tokens,
    )
    doc_ends = scratch_table(
        _distribute_blocks(blocks, id_type.itemsize, block_tokens).mapInArrow(
            scan, _DOC_ENDS_SCHEMA
        )
    )

    prefix_window = (
        Window.partitionBy("path")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        doc_ends.groupBy(*_BLOCK_KEY)
        .agg(count("*").alias("docs"), (F.max("end") + 1).alias("next_start"))
        .withColumns(
            {
                "docs_before": F.sum("docs").over(prefix_window),
                "open": F.max("next_start").over(prefix_window),
            }
        )
        .drop("docs", "next_start")
    )
    return join_lookup(doc_ends, scratch_table(block_offsets), _BLOCK_KEY).selectExpr(
        "path",
        "coalesce(docs_before, 0) + place AS doc_no",
        "coalesce(start, open, 0) AS start",
        "end - coalesce(start, open, 0) AS n_tokens",
        "terminated",
    )


def _distribute_blocks(
    blocks: DataFrame, id_bytes: int, block_tokens: int
) -> DataFrame:
    """Repartition blocks for range reads or, if those are unsupported, give each block its slice of ``content``."""
    spark = blocks.sparkSession
    sample = blocks.select("path").first()
    if sample is None or _supports_range_reads(sample.path):
        num_partitions = max(
            ceil(blocks.count() / _BLOCKS_PER_TASK),
            spark.sparkContext.defaultParallelism,
        )
        return blocks.drop("content").repartition(num_partitions, *_BLOCK_KEY)
    use_small_batches(spark)
    slice_sql = f"substring(content, int(block_start * {id_bytes} + 1), {block_tokens * id_bytes})"
    return blocks.withColumn("content", expr(slice_sql))


def _supports_range_reads(path: str) -> bool:
    try:
        return bool(_read(path, 0, 1))
    except (OSError, pa.ArrowException):
        return False


def _scan_blocks(
    batches: Iterator[pa.RecordBatch],
    separator_id: int,
    id_type: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the documents that end in each block. ``start`` is null for a block's first one, as it isn't known yet."""
    for block in (row for batch in batches for row in batch.to_pylist()):
        block_start = block["block_start"]
        file_tokens = block["file_tokens"]
        num_tokens = min(block_tokens, file_tokens - block_start)
        content = block.get("content") or _read(
            block["path"], block_start * id_type.itemsize, num_tokens * id_type.itemsize
        )
        ids = np.frombuffer(content, id_type, num_tokens)
        doc_ends = block_start + np.flatnonzero(ids == separator_id)
        if block_start + num_tokens == file_tokens and ids[-1] != separator_id:
            doc_ends = np.append(doc_ends, file_tokens)
        for batch_start in range(0, len(doc_ends), _ROWS_PER_BATCH):
            doc_indices = np.arange(
                batch_start, min(batch_start + _ROWS_PER_BATCH, len(doc_ends))
            )
            yield pa.record_batch(
                {
                    "path": pa.repeat(block["path"], len(doc_indices)),
                    "block_start": np.full(len(doc_indices), block_start),
                    "place": doc_indices,
                    "start": pa.array(
                        doc_ends[doc_indices - 1] + 1, mask=doc_indices == 0
                    ),
                    "end": doc_ends[doc_indices],
                    "terminated": doc_ends[doc_indices] < file_tokens,
                }
            )


def _read(path: str, offset: int, length: int) -> bytes:
    scheme, authority, file_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", path, re.DOTALL
    ).groups("")
    filesystem, root = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    with filesystem.open_input_file(root.rstrip("/") + file_path) as file:
        return file.read_at(length, offset)
