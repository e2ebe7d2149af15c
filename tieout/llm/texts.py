"""Vectorised text processing within a task, on slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, struct

_SLICE_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default is 64 MB, and each task holds several times that amount off-heap.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _SLICE_BYTES * 3 // 4)


def map_texts(
    transform_factory: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    *texts: Column | str,
) -> Column:
    """Apply an Arrow UDF to text columns, treating nulls as empty strings.

    Each task calls ``transform_factory`` once and applies the returned function to slices of a few megabytes.
    A text is never split across slices.
    """
    use_small_batches(SparkSession.active())

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            transform = transform or transform_factory()
            columns = batch.flatten()
            row_sizes = sum(
                pc.binary_length(column).to_numpy().astype(np.int64)
                for column in columns
            )
            slice_starts = np.unique(
                np.cumsum(row_sizes) // _SLICE_BYTES, return_index=True
            )[1]
            for start, stop in pairwise([*slice_starts, len(row_sizes)]):
                yield transform(*(column[start:stop] for column in columns))
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so that the optimizer can't inline it into a filter and evaluate it twice.
    udf = arrow_udf(compute, return_type).asNondeterministic()
    return udf(struct(*(coalesce(text, lit("")) for text in texts)))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch. Text ``i`` has the words ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.entries()),
            np.uint64,
            len(self.vocabulary),
        )

    def entries(self) -> list[bytes]:
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on runs of ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values.cast(pa.binary())
    bounds = word_lists.offsets.to_numpy()
    empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
    encoded = words.dictionary_encode()
    codes = np.delete(encoded.indices.to_numpy(), empty_indices)
    return TokenizedTexts(
        encoded.dictionary, codes, bounds - empty_indices.searchsorted(bounds)
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from concatenated bytes and offsets. The inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
