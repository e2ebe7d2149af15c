"""Detect leaked credentials: a high-recall regex extracts candidates, and a random forest removes false positives.

Only DataFrame and SQL functions are used. The forest is trained with Spark ML on labelled findings and then
compiled to a single ``CASE`` expression, so a scan needs no Python workers and shuffles only the candidates.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    replace,
    split,
    xxhash64,
)

from tieout.llm.documents import seeded_sample
from tieout.workspace import scratch_table

FINDING_COLUMNS = ("candidate", "path", "before", "after")
CONTEXT_LENGTH = 40

_URL_USER = r"://[^\s:/@]{0,64}:"
_QUOTED_VALUE = r"""(?<=[=:] ?["'])[^\s"']{8,}+(?=["'])"""
_URL_PASSWORD = rf"(?<={_URL_USER})[^\s/@]{{8,}}+(?=@)"
_BARE_PASSWORD = (
    r"""(?<=(?i:password|passwd|pwd|secret) ?[=:] ?)[^\s"']{7,}[^\s"'.,;)]"""
)
_KEY = "[A-Za-z0-9+/_-]{16,}+={0,2}"
# The short look-behinds reject most positions before the long ones are evaluated.
_CANDIDATE = rf"""(?<=["'=: ])(?:{_QUOTED_VALUE}|(?<=[=:] ?)(?:{_URL_PASSWORD}|{_BARE_PASSWORD}))|{_KEY}"""
# Candidates have at least 8 characters, so this many neighbours are enough to fill the context.
_CONTEXT_NEIGHBOURS = CONTEXT_LENGTH // 8
_DELIMITER = "\x00"

_SECRET_WORDS = "auth|bearer|credential|key|passw|pwd|secret|token"
_HARMLESS_WORDS = "base64|checksum|commit|digest|etag|hash|integrity|md5|revision|sha[0-9]|uuid|version|[^a-z]id[^a-z]"
# Exclude host names such as example.com, which don't imply that a nearby value is a placeholder.
_SAMPLE_WORDS = r"(dummy|example|fake|placeholder|sample)(?!\.(com|net|org))"
# Common identifier and placeholder words, included in the dictionary regardless of the corpus language.
_CODE_WORDS = (
    "access api application change client config configuration connection default environment example factory "
    "handler here insert manager name password please private replace request response secret service string test "
    "token user value your"
)


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest that scores secret candidates.

    Attributes:
        dictionary: Words used to distinguish natural language from random characters.
        trees: Each tree's vote as a SQL expression over the features. If empty, every candidate scores 1.
    """

    dictionary: tuple[str, ...]
    trees: tuple[str, ...] = ()

    def score(self, findings: DataFrame) -> DataFrame:
        """Add ``score``, the fraction of trees that classify each finding as a secret."""
        features = _features(self.dictionary)
        score_sql = (
            f"({' + '.join(self.trees)}) / {len(self.trees)}" if self.trees else "1D"
        )
        return (
            findings.withColumns(features)
            .withColumn("score", expr(score_sql))
            .drop(*features)
        )


def fit_secret_model(
    findings: DataFrame,
    max_findings: int = 20_000,
    dictionary_words: int = 2000,
    num_trees: int = 25,
    max_depth: int = 8,
    seed: int = 0,
) -> SecretModel:
    """Train a model on a seeded sample of at most ``max_findings`` findings with an ``is_secret`` label.

    A finding consists of the ``candidate``, its ``path``, and the context ``before`` and ``after`` it. The
    ``dictionary_words`` most frequent context words are added to the dictionary. Null strings are treated as
    empty, rows with a null label are dropped, and findings are deduplicated. With no findings, the model has no
    trees and filters nothing out.
    """
    labelled = findings.filter("is_secret IS NOT NULL").selectExpr(
        *(f"coalesce({name}, '') AS {name}" for name in FINDING_COLUMNS),
        "double(is_secret) AS label",
    )
    sample = scratch_table(
        seeded_sample(labelled, labelled.columns, max_findings, seed)
    )
    top_words = (
        sample.selectExpr(
            "explode(regexp_extract_all(lower(before || ' ' || after), '[a-z]{3,24}', 0)) AS word"
        )
        .groupBy("word")
        .count()
        .orderBy(desc("count"), "word")
        .take(dictionary_words)
    )
    dictionary = tuple(sorted({*_CODE_WORDS.split(), *(row.word for row in top_words)}))
    if sample.isEmpty():
        return SecretModel(dictionary)
    features = _features(dictionary)
    features_df = scratch_table(sample.withColumns(features).select("label", *features))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        features_df
    )
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=seed
    ).fit(vectors)
    return SecretModel(
        dictionary,
        tuple(
            _tree_to_sql(tree.toDebugString, list(features)) for tree in forest.trees
        ),
    )


def propose_candidates(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """Extract potential secrets as findings with ``doc_id``, ``start`` and ``end``, ready for labelling.

    Candidates are quoted values in assignments, passwords in URLs and settings, and long runs of characters
    typical of keys. ``before`` and ``after`` hold the surrounding context. This includes other candidates,
    because a long key name is often a candidate itself.
    """
    # Wrap candidates in delimiters in one regex pass, so that splitting yields alternating gaps and candidates.
    delimited = regexp_replace(
        replace("text", lit(_DELIMITER), lit(" ")),
        _CANDIDATE,
        f"{_DELIMITER}$0{_DELIMITER}",
    )
    candidates = (
        docs.select(
            col("doc_id").cast("bigint"),
            coalesce(col(path_column).cast("string"), lit("")).alias("path"),
            xxhash64("text").alias("text_hash"),
            explode(array(split(delimited, _DELIMITER))).alias("gap"),
        )
        .selectExpr(
            "*",
            "slice(gap, 2, size(gap)) AS candidate",
            "slice(gap, 3, size(gap)) AS next_gap",
        )
        .selectExpr(
            "doc_id",
            "path",
            "text_hash",
            "posexplode(arrays_zip(gap, candidate, next_gap)) AS (place, part)",
        )
        .filter("place % 2 = 0 AND part.candidate IS NOT NULL")
        .selectExpr(
            "* EXCEPT (part)",
            "part.candidate",
            "length(part.gap) + length(part.candidate) AS step",
            f"right(part.gap, {CONTEXT_LENGTH}) AS before",
            f"left(part.next_gap, {CONTEXT_LENGTH}) AS after",
        )
        .distinct()
    )
    doc_window = Window.partitionBy("doc_id", "path", "text_hash").orderBy("place")
    end = F.sum("step").over(doc_window)
    width = lit(CONTEXT_LENGTH)
    offsets = range(1, _CONTEXT_NEIGHBOURS + 1)
    tail = F.right(concat("before", "candidate"), width)
    head = F.left(concat("candidate", "after"), width)
    preceding = (
        lag("tail", offset, "").over(doc_window) for offset in reversed(offsets)
    )
    following = (lead("head", offset, "").over(doc_window) for offset in offsets)
    return candidates.withColumns({"tail": tail, "head": head}).select(
        "doc_id",
        (end - F.length("candidate")).alias("start"),
        end.alias("end"),
        "candidate",
        "path",
        F.right(concat(*preceding, "before"), width).alias("before"),
        F.left(concat("after", *following), width).alias("after"),
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str = "source",
    min_score: float = 0.5,
) -> DataFrame:
    """Return one row per secret: ``doc_id``, ``path``, span in code points, ``score`` and SHA-256 digest.

    The secret itself is never returned. Null or empty texts yield no rows, and long texts are scanned in full.
    A null path becomes an empty string, and a null ``doc_id`` is preserved. Duplicate rows are reported once,
    and empty input gives an empty result.
    """
    # Materialize the scores so that the optimizer doesn't inline every feature into every branch of the filter.
    scored = model.score(propose_candidates(docs, path_column)).selectExpr(
        "doc_id",
        "path",
        "start",
        "end",
        "score",
        "sha2(candidate, 256) AS secret_sha256",
    )
    return scratch_table(scored).filter(col("score") >= min_score)


def _features(dictionary: tuple[str, ...]) -> dict[str, Column]:
    length = F.length("candidate")

    def match_rate(pattern: str) -> Column:
        return regexp_count("candidate", lit(pattern)) / greatest(length, lit(1))

    def contains_pattern(text: Column | str, pattern: str) -> Column:
        return lower(text).rlike(pattern).cast("int")

    known_trigrams = sorted(
        {word[i : i + 3] for word in dictionary for i in range(len(word) - 2)}
    )
    trigrams = "regexp_extract_all(lower(candidate), '(?=([a-z]{3}))')"
    known_count = expr(
        f"size(filter({trigrams}, trigram -> trigram IN ({', '.join(map(repr, known_trigrams))})))"
    )
    return {
        "length": length,
        "digit_share": match_rate("[0-9]"),
        "letter_digit_turns": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_turns": match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "symbol_turns": match_rate("[A-Za-z0-9](?=[^A-Za-z0-9])"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "beyond_hex": match_rate("[g-zG-Z]"),
        "dictionary_coverage": known_count / greatest(length - 2, lit(1)),
        "sample_path": contains_pattern(
            "path", f"test|fixture|docs?/|readme|{_SAMPLE_WORDS}"
        ),
        "generated_path": contains_pattern(
            "path", r"lock|vendor|\.min\.|\.sum$|\.svg$"
        ),
        "settings_path": contains_pattern(
            "path", r"\.env|config|credential|secret|settings"
        ),
        "secret_word_before": contains_pattern(
            "before", rf"({_SECRET_WORDS})\w*\W*(\w+\W+)?$|{_URL_USER}$"
        ),
        "harmless_word_before": contains_pattern(
            concat(lit(" "), "before"), rf"({_HARMLESS_WORDS})\w*\W*$"
        ),
        "sample_word_near": contains_pattern(
            concat_ws(" ", "before", "candidate", "after"), _SAMPLE_WORDS
        ),
        "assigned": contains_pattern("before", """[=:] *["']?$"""),
    }


def _tree_to_sql(debug_string: str, features: list[str]) -> str:
    """Convert a Spark ML tree's debug string, which lists nodes in preorder, to nested ``CASE`` expressions."""
    lines = (
        line.strip()
        for line in debug_string.splitlines()[1:]
        if not line.strip().startswith("Else")
    )

    def parse_node() -> str:
        line = next(lines)
        if line.startswith("Predict: "):
            return f"{line.removeprefix('Predict: ')}D"
        feature, threshold = re.fullmatch(
            r"If \(feature (\d+) <= (\S+)\)", line
        ).groups()
        left, right = parse_node(), parse_node()
        return (
            left
            if left == right
            else f"CASE WHEN {features[int(feature)]} <= {threshold}D THEN {left} ELSE {right} END"
        )

    return parse_node()
