"""Tests that operators returning full rows preserve extra columns of any name or type."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from tests.expected import count_rows
from tests.llm.corpus import documents, prose
from tieout.llm.exact_dedup import drop_exact_duplicates
from tieout.llm.mixing import Recipe, mix_documents
from tieout.llm.queries import VOCABULARY
from tieout.operators import frames
from tieout.workspace import scratch_table

EXTRA_COLUMNS = {
    "_right_doc_id": "1",
    "_salt": "2",
    "a.b c": "3",
    "headers": "map('k', 4)",
    "meta": "parse_json('[5]')",
}
EXTRA_VALUE_EXPRS = (
    "_right_doc_id",
    "_salt",
    "`a.b c`",
    "headers.k",
    "variant_get(meta, '$[0]', 'int')",
)


@pytest.fixture
def docs(spark, hot_groups, monkeypatch):
    """Build six documents plus many duplicates of the first, and force every join onto the salted path."""
    monkeypatch.setattr(frames, "_BROADCAST_BYTES", 0)
    rows = [(n, prose(n, 20)) for n in (*range(6), *[0] * 8)]
    return scratch_table(
        documents(spark, rows).withColumns(
            {name: expr(value) for name, value in EXTRA_COLUMNS.items()}
        )
    )


def test_exact_dedup_preserves_extra_columns(docs):
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert count_rows(deduped_df.selectExpr("doc_id", *EXTRA_VALUE_EXPRS)) == {
        (n, 1, 2, 3, 4, 5): 1 for n in range(6)
    }


def test_mixing_preserves_extra_columns(docs):
    mixed_df = mix_documents(docs, VOCABULARY, Recipe())
    assert mixed_df.dtypes == docs.dtypes
    assert count_rows(mixed_df.selectExpr("doc_id", *EXTRA_VALUE_EXPRS)) == count_rows(
        docs.selectExpr("doc_id", *EXTRA_VALUE_EXPRS)
    )
