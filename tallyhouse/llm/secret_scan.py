"""Credential detection and redaction: high-recall patterns find candidates and a random forest drops false positives.

The forest is trained on labelled findings. `list_candidates` extracts findings from a corpus for review, and
`generate_synthetic_findings` provides training data until reviewed findings are available. Scanning is a single pass
over the texts with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyhouse.llm.corpus import bounded_sample, read_table, whole_text
from tallyhouse.llm.forest import Forest, train_forest
from tallyhouse.llm.secret_candidates import (
    CANDIDATE_PATTERN,
    Candidate,
    Featurizer,
    find_candidates,
)
from tallyhouse.llm.secret_examples import generate_synthetic_findings

MAX_TRAINING_FINDINGS = 50_000
MIN_PROBABILITY = 0.5
REDACTED = "[SECRET]"

_FEATURE_INPUT_COLUMNS = ("path", "kind", "before", "value", "after")
_CANDIDATE_BATCH_SIZE = 4096


class Secret(NamedTuple):
    """A detected secret, spanning the zero-based character range `[start, end)` of a text."""

    kind: str
    start: int
    end: int
    probability: float


@dataclass(frozen=True)
class SecretModel:
    """Classifies candidates as secrets or false positives."""

    featurizer: Featurizer
    forest: Forest
    min_probability: float = MIN_PROBABILITY

    def scan(
        self, texts: pa.Array, paths: pa.Array
    ) -> Iterator[tuple[int, int, list[Secret]]]:
        """Yield `(row index, candidate count, secrets)` for each text with candidates, merging overlapping secrets."""
        for row, scored_candidates in groupby(
            self._judged(texts, paths), key=lambda entry: entry[0]
        ):
            num_candidates, secrets = 0, []
            for _, candidate in scored_candidates:
                num_candidates += 1
                if candidate.probability < self.min_probability:
                    continue
                if secrets and candidate.start < secrets[-1].end:
                    secrets[-1] = _merge_secrets(secrets[-1], candidate)
                else:
                    secrets.append(candidate)
            yield row, num_candidates, secrets

    def _judged(self, texts: pa.Array, paths: pa.Array) -> Iterator[tuple[int, Secret]]:
        candidates = _candidates_by_row(texts)
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            features = [
                self.featurizer.features(
                    paths[row].as_py() or "",
                    match.kind,
                    match.before,
                    match.value,
                    match.after,
                )
                for row, match in batch
            ]
            for (row, match), probability in zip(
                batch, self.forest.probabilities(np.array(features)), strict=True
            ):
                yield row, Secret(
                    match.kind, match.start, match.end, float(probability)
                )


def train_secret_model(
    findings: DataFrame, max_findings: int = MAX_TRAINING_FINDINGS
) -> SecretModel:
    """Train a model on labelled findings with columns `(path, kind, before, value, after, is_secret)`.

    At most half of `max_findings` are sampled per label. Unlabelled findings are ignored, null strings are treated as
    empty, and findings are deduplicated. Both labels must be present.
    """
    training_df = findings.select(*_FEATURE_INPUT_COLUMNS, "is_secret").fillna(
        "", list(_FEATURE_INPUT_COLUMNS)
    )
    sample = []
    for label in (True, False):
        class_df = training_df.where(F.col("is_secret") == label)
        num_distinct = class_df.select(
            F.approx_count_distinct(F.xxhash64(*_FEATURE_INPUT_COLUMNS))
        ).first()[0]
        if not num_distinct:
            raise ValueError("training needs both secrets and false positives")
        sample += bounded_sample(class_df, num_distinct, max_findings // 2).to_pylist()
    featurizer = Featurizer.fit(sample)
    features = np.array(
        [
            featurizer.features(*(finding[name] for name in _FEATURE_INPUT_COLUMNS))
            for finding in sample
        ]
    )
    labels = np.array([finding["is_secret"] for finding in sample])
    return SecretModel(
        featurizer, train_forest(findings.sparkSession, features, labels)
    )


def list_candidates(documents: DataFrame, path_column: str | None = None) -> DataFrame:
    """Return `(doc_id, path, kind, start, end, before, value, after)` for each candidate.

    Add an `is_secret` label column to use the result as training data.
    """
    schema = DataType.fromDDL(
        "array<struct<kind:string,start:long,end:long,before:string,value:string,after:string>>"
    )

    @F.arrow_udf(schema)
    def extract_candidates(texts: pa.Array) -> pa.Array:
        results = [[] for _ in range(len(texts))]
        for row, candidate in _candidates_by_row(texts):
            results[row].append(candidate)
        return pa.array(results, to_arrow_type(schema))

    return documents.select(
        "doc_id", _path_expr(path_column), F.inline(extract_candidates(whole_text()))
    )


def scan_for_secrets(
    documents: DataFrame, model: SecretModel, path_column: str | None = None
) -> DataFrame:
    """Return `(doc_id, n_candidates, n_secrets, secrets)` per row. Each secret is `(kind, start, end, probability)`.

    Secret values are not included in the result. Texts are scanned in full regardless of length. Null or empty texts
    have no findings, and null paths are treated as empty. Null and duplicate ids are passed through. Empty input
    returns an empty DataFrame.
    """
    secret_ddl = "struct<kind: string, start: long, end: long, probability: double>"
    schema = DataType.fromDDL(f"candidates long, secrets array<{secret_ddl}>")

    @F.arrow_udf(schema)
    def scan(texts: pa.Array, paths: pa.Array) -> pa.Array:
        results = [(0, [])] * len(texts)
        for row, num_candidates, secrets in model.scan(texts, paths):
            results[row] = (num_candidates, secrets)
        return pa.array(results, to_arrow_type(schema))

    return documents.select(
        "doc_id", scan(whole_text(), _path_expr(path_column)).alias("found")
    ).selectExpr(
        "doc_id",
        "found.candidates AS n_candidates",
        "bigint(size(found.secrets)) AS n_secrets",
        "found.secrets",
    )


def redact_secrets(
    documents: DataFrame,
    model: SecretModel,
    path_column: str | None = None,
    replacement: str = REDACTED,
) -> DataFrame:
    """Replace each secret in `text`, keeping all rows and columns. Nulls and texts without secrets are unchanged."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array, paths: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for row, _, secrets in model.scan(texts, paths):
            if secrets:
                text = texts[row].as_py()
                starts, ends = [0, *(secret.end for secret in secrets)], [
                    *(secret.start for secret in secrets),
                    None,
                ]
                results[row] = replacement.join(
                    text[start:end] for start, end in zip(starts, ends, strict=True)
                )
        return pa.array(results, pa.string())

    return documents.withColumn(
        "text", F.coalesce(redact(whole_text(), _path_expr(path_column)), "text")
    )


def _candidates_by_row(texts: pa.Array) -> Iterator[tuple[int, Candidate]]:
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, CANDIDATE_PATTERN)
    ).to_pylist():
        for candidate in find_candidates(texts[row].as_py()):
            yield row, candidate


def _merge_secrets(first: Secret, second: Secret) -> Secret:
    longer = max(first, second, key=lambda secret: secret.end - secret.start)
    return longer._replace(start=first.start, end=max(first.end, second.end))


def _path_expr(column: str | None) -> Column:
    return (
        F.make_valid_utf8(F.col(column).cast("string")) if column else F.lit("")
    ).alias("path")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scan each document for secrets with a model trained on synthetic findings, using `source` as the path."""
    model = train_secret_model(generate_synthetic_findings(spark))
    return scan_for_secrets(read_table(spark, source_dir, "documents"), model, "source")
