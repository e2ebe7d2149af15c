"""Tests that the secret scan extracts exact spans and its random forest rejects unseen false positives.

All keys, tokens and passwords in this file are fake test data made of random characters.
"""

from __future__ import annotations

import hashlib
import random
import re
import string

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler

from tests.expected import collect_rows, count_rows
from tests.llm.corpus import documents, prose
from tieout.llm import secret_scan
from tieout.llm.secret_scan import fit_secret_model, propose_candidates, scan_secrets
from tieout.operators.frames import create_small_df

FINDINGS_SCHEMA = (
    "candidate string, path string, before string, after string, is_secret boolean"
)


def make_fake_key(
    seed: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=24 + seed % 17))


def make_findings_df(spark, seeds: range):
    rows = []
    for seed in seeds:
        key = make_fake_key(seed)
        digest = make_fake_key(seed, "0123456789abcdef")
        text = prose(seed, 12)
        word = re.sub("[^a-z]", "", text)[: len(key)]
        rows += [
            (key, "src/app.py", f"{text[:20]} ", text[20:50], True),
            (digest, None, 'token = "', '"', True),
            (digest, None, "commit ", "", False),
            (key, "package-lock.json", f"{text[:20]} ", text[20:50], False),
            (word, "src/app.py", 'token = "', None, False),
            (word, "web", f"{text[:20]} ", text[20:50], False),
            (key, "web", "", "", None),
        ]
    return create_small_df(spark, rows, FINDINGS_SCHEMA)


def assert_finding_matches_text(text: str, finding: dict) -> None:
    start = finding["start"]
    end = finding["end"]
    width = secret_scan.CONTEXT_LENGTH
    expected = (
        text[max(start - width, 0) : start],
        text[start:end],
        text[end : end + width],
    )
    assert (finding["before"], finding["candidate"], finding["after"]) == expected


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(make_findings_df(spark, range(100)))


def test_held_out_accuracy(spark, model):
    scored = model.score(make_findings_df(spark, range(1000, 1100)).fillna("")).where(
        "is_secret IS NOT NULL"
    )
    correctness_counts = count_rows(scored.selectExpr("(score >= 0.5) = is_secret"))
    assert correctness_counts[(True,)] >= 0.98 * correctness_counts.total()


def test_tree_sql_matches_fitted_tree_predictions(spark):
    columns = (
        "id % 7 - 3.5 AS a",
        "1e-9 * (id % 11) AS b",
        "double(hash(id % 77) > 0) AS label",
    )
    training_df = spark.range(400).selectExpr(*columns)
    vectors = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        training_df
    )
    tree = DecisionTreeClassifier(maxDepth=6).fit(vectors)
    assert tree.depth > 3
    tree_sql = secret_scan._tree_to_sql(tree.toDebugString, ["a", "b"])
    assert tree.transform(vectors).where(f"prediction <> {tree_sql}").isEmpty()


def test_candidates_have_exact_spans_and_context(spark):
    mixed = f'😀 {make_fake_key(1)}, é pwd: "s3cr!t-pw" then {make_fake_key(2)}=='
    texts = [mixed, f"{make_fake_key(3)} " * 3000, "A" * 500_000]
    candidates = collect_rows(propose_candidates(documents(spark, enumerate(texts))))
    assert count_rows(candidates, "doc_id") == {(0,): 3, (1,): 3000, (2,): 1}
    assert len(count_rows(candidates, "doc_id", "start")) == len(candidates)
    for row in candidates:
        assert_finding_matches_text(texts[row["doc_id"]], row)


def test_context_spans_adjacent_minimum_length_candidates(spark):
    text = "".join(f'="{make_fake_key(seed)[:8]}"' for seed in range(30))
    candidates = collect_rows(propose_candidates(documents(spark, [(1, text)])))
    assert len(candidates) == 30
    for row in candidates:
        assert_finding_matches_text(text, row)


def test_candidates_include_unquoted_passwords(spark):
    texts = [
        "DB_PASSWORD=x9$kQ2!mz7\nPORT=54325432",
        "pwd: x9$kQ2!mz7, then postgres://app:x9$kQ2!mz7@db/orders",
        "redis://:x9$kQ2!mz7@cache",
        "password: short and http://host:80808080/path at time:12345678",
    ]
    candidates = propose_candidates(documents(spark, enumerate(texts)))
    assert count_rows(candidates, "doc_id", "candidate") == {
        (n, "x9$kQ2!mz7"): count for n, count in enumerate((1, 2, 1))
    }


def test_detects_secret_assigned_to_long_variable_name(spark, model):
    digest = make_fake_key(16, "0123456789abcdef")
    prefix = 'service_account_access_token = "'
    findings = count_rows(
        scan_secrets(documents(spark, [(1, f'{prefix}{digest}"')]), model),
        "start",
        "end",
    )
    assert (len(prefix), len(prefix) + len(digest)) in findings


def test_handles_edge_case_documents(spark, model):
    key = make_fake_key(5000)
    long_text = prose(0, 200_000)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, f"commit {make_fake_key(1, '0123456789abcdef')}"),
            (4, "kalomi" * 50_000),
        ],
        *[
            (5, key),
            (5, key),
            (None, key, None, None),
            (6, key, "en", "yarn.lock"),
            (7, f"{long_text} {key}"),
        ],
    ]
    digest = hashlib.sha256(key.encode()).hexdigest()
    findings = count_rows(
        scan_secrets(documents(spark, rows), model), "doc_id", "start", "secret_sha256"
    )
    assert findings == {
        (5, 0, digest): 1,
        (None, 0, digest): 1,
        (7, len(long_text) + 1, digest): 1,
    }


def test_scan_plan_has_no_udfs(spark, model, capsys):
    model.score(propose_candidates(documents(spark, [(1, "text")]))).explain()
    assert not re.search("Python|Pandas|Arrow|UDF", capsys.readouterr().out)


def test_handles_empty_corpus_and_training_set(spark, model):
    assert scan_secrets(documents(spark, []), model).collect() == []
    untrained = fit_secret_model(make_findings_df(spark, range(0)))
    assert count_rows(
        scan_secrets(documents(spark, [(1, "x" * 20)]), untrained), "score"
    ) == {(1.0,): 1}
