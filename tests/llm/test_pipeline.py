"""Tests that each pipeline stage processes the output of the previous stage."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.expected import collect_rows, count_rows
from tests.llm.corpus import documents, prose
from tieout.operators.frames import create_small_df
from tieout.sources.tables import read_table
from tieout.workspace import scratch_table


def write_corpus(spark, output_dir, rows: list[tuple], labels: list[tuple]) -> str:
    documents(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    create_small_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    clean = [(n, prose(n, 200), "en", "src0" if n < 50 else "src8") for n in range(60)]
    clean.append((60, prose(60, 9000), None, None))
    # Synthetic low-quality documents.
    low_quality = [
        (n, prose(n, 200).upper().replace(" ", "!! ")) for n in range(100, 130)
    ] + [(130, None), (131, "")]
    duplicates = [(200, clean[0][1].replace(" ", "\n")), clean[1], (None, clean[3][1])]
    near_duplicates = [(300, f"{clean[2][1]} and a little more")]
    labels = [(n, 1) for n in range(20)] + [(n, 0) for n in range(100, 120)]
    data_dir = write_corpus(
        spark, tmp_path, clean + low_quality + duplicates + near_duplicates, labels
    )

    results = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(scratch_table(stage(spark, results[-1], data_dir)))
    assert {tuple(result.dtypes) for result in results[:-1]} == {
        tuple(results[0].dtypes)
    }

    filtered, exact_deduped, near_deduped, mixed = (
        count_rows(result, "doc_id") for result in results[1:-1]
    )
    assert filtered == Counter(row[:1] for row in clean + duplicates + near_duplicates)
    assert exact_deduped == Counter(row[:1] for row in clean + near_duplicates)
    assert near_deduped == Counter(row[:1] for row in clean)
    assert set(mixed) < set(near_deduped)
    assert [mixed[(n,)] for n in range(50, 60)] == [2] * 10
    segments = (
        segment for row in collect_rows(results[-1]) for segment in row["boundaries"]
    )
    assert (
        Counter((segment["doc_id"],) for segment in segments if segment["start"] == 0)
        == mixed
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
