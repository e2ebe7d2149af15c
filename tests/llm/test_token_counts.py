"""Tests that block-wise token counting finds the same documents as a sequential scan of each file."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tests.expected import count_rows
from tieout.llm.token_counts import count_tokens

SEPARATOR = 256
FILES = {
    "plain.bin": np.random.default_rng(0)
    .choice([SEPARATOR, 1, 0, 7, 300], 500)
    .tolist(),
    "empty documents.bin": [SEPARATOR] * 3 + [5, SEPARATOR, SEPARATOR],
    "a copy 100%.bin": [SEPARATOR] * 3 + [5, SEPARATOR, SEPARATOR],
    "deeper/long.bin": [1] * 400 + [SEPARATOR] + [2] * 300 + [SEPARATOR],
    "cut.bin": [1, SEPARATOR, 2, 3],
    "no separator.bin": [0, 1] * 20,
    "nothing.bin": [],
}


def brute_force() -> Counter:
    expected = Counter()
    for name, token_ids in FILES.items():
        doc_no = start = 0
        for offset, token in enumerate([*token_ids, None]):
            if token == SEPARATOR or (token is None and start < offset):
                expected[name, doc_no, start, offset - start, token is not None] += 1
                doc_no, start = doc_no + 1, offset + 1
    return expected


def write_files(output_dir: Path, dtype: str) -> None:
    (output_dir / "deeper").mkdir()
    for name, token_ids in FILES.items():
        (output_dir / name).write_bytes(
            np.array(token_ids, dtype).tobytes() + b"\x00" * (name == "cut.bin")
        )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<i4", 1 << 20)]
)
def test_matches_brute_force_across_block_sizes_and_dtypes(
    spark, tmp_path, dtype, block_tokens
):
    write_files(tmp_path, dtype)
    counts = count_tokens(spark, str(tmp_path), SEPARATOR, dtype, block_tokens)
    actual = counts.selectExpr(
        f"substring_index(path, '{tmp_path}/', -1)", "* EXCEPT (path)"
    )
    assert count_rows(actual) == brute_force()


def test_reads_from_hadoop_only_filesystem(spark, tmp_path, set_conf):
    write_files(tmp_path, "<u2")
    set_conf("fs.viewfs.mounttable.tokens.link./shards", tmp_path.as_uri())
    counts = count_tokens(spark, "viewfs://tokens/shards", SEPARATOR, block_tokens=7)
    assert (
        count_rows(
            counts.selectExpr(
                "substring_index(path, '/shards/', -1)", "* EXCEPT (path)"
            )
        )
        == brute_force()
    )


def test_block_with_more_documents_than_batch_size(spark, tmp_path):
    (tmp_path / "short.bin").write_bytes(
        np.array([1, 2, SEPARATOR] * 70_000, "<u2").tobytes()
    )
    counts = count_tokens(spark, str(tmp_path), SEPARATOR)
    assert count_rows(counts.selectExpr("n_tokens", "start = 3 * doc_no")) == {
        (2, True): 70_000
    }


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), SEPARATOR).collect() == []
