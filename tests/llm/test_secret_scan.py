"""Test secret scanning on held-out data and hand-written examples. All credentials here are fake."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import textwrap

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import read_table, create_lookup_table
from tallyhouse.llm.forest import load_forest
from tallyhouse.llm.secret_examples import generate_synthetic_findings
from tallyhouse.llm.secret_scan import (
    list_candidates,
    redact_secrets,
    scan_for_secrets,
    train_secret_model,
)
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows, get_sample_folder

HEX_SECRET = hashlib.sha1(b"made up").hexdigest()
ALPHANUMERIC_SECRET = "q7Zr4LmW9xTb2KcV8nYd5HsJ3pFg6AeU1oRi"


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(generate_synthetic_findings(spark))


def test_precision_and_recall_on_held_out_findings(spark, model):
    held_out = generate_synthetic_findings(spark, 2000, seed=1).collect()
    predictions = (
        model.forest.probabilities(
            np.array([model.featurizer.features(*row[:5]) for row in held_out])
        )
        >= 0.5
    )
    labels = np.array([row.is_secret for row in held_out])
    assert predictions[labels].mean() >= 0.97 and labels[predictions].mean() >= 0.97


def test_exported_forest_matches_mllib_predictions(spark, tmp_path):
    features = np.random.default_rng(0).random((300, 4))
    train_df = create_lookup_table(
        spark,
        [(row, float(row[0] + row[1] > 2 * row[2])) for row in features],
        "x array<double>, label double",
    )
    train_df = train_df.coalesce(1).withColumn("features", array_to_vector("x"))
    mllib_model = RandomForestClassifier(numTrees=5, maxDepth=4).fit(train_df)
    mllib_model.save(str(tmp_path / "model"))
    expected = [row.probability[1] for row in mllib_model.transform(train_df).collect()]
    assert load_forest(spark, str(tmp_path / "model")).probabilities(
        features
    ) == pytest.approx(expected)


def test_redacts_secrets_without_false_positives(spark, model):
    secret_cases = [
        ('naïve 😀 token = "{}" and so on', HEX_SECRET),
        ("export API_KEY={}", ALPHANUMERIC_SECRET),
        ("use {} to log in", f"ghp_{ALPHANUMERIC_SECRET}"),
        ("postgres://app:{}@db.example/shop", "x9$Lq2!vTz"),
        (
            "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END RSA PRIVATE KEY-----",
            f"{ALPHANUMERIC_SECRET}\n{ALPHANUMERIC_SECRET[::-1]}\nAb==",
        ),
        (generate_text(0, 60_000) + " password: {}", "Tr0ub4dor&3x"),
    ]
    clean_texts = [
        f"commit {HEX_SECRET}",
        f'sha256 = "{HEX_SECRET}"',
        'api_key = "YOUR_API_KEY_HERE"',
        "password = settings.database_password",
        'token = "xxxxxxxxxxxxxxxxxxxxxxxx"',
        "order 4093172650981234 was shipped",
        "1" * 200_000,
        "",
        None,
    ]
    docs_df = documents(
        spark,
        enumerate(
            [
                *(template.format(secret) for template, secret in secret_cases),
                *clean_texts,
            ]
        ),
    )
    redacted_df = redact_secrets(docs_df, model, "source")
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == list(
        enumerate(
            [
                *(template.format("[SECRET]") for template, _ in secret_cases),
                *clean_texts,
            ]
        )
    )


def test_fully_redacts_private_keys_across_formats(spark, model):
    def make_key_variants(body: str) -> list[str]:
        def format_key_block(label: str, headers: str = "") -> str:
            return f"-----BEGIN {label}-----\n{headers}{body}\n-----END {label}-----\n"

        pem = format_key_block("PRIVATE KEY")
        return [
            json.dumps({"private_key": pem}),
            "tls:\n  pem: |\n" + textwrap.indent(pem, " " * 12),
            pem.replace("\n", "\r\n"),
            pem.replace("\n", " "),
            format_key_block(
                "RSA PRIVATE KEY", "Proc-Type: 4,ENCRYPTED\nDEK-Info: DES-CBC,00FF\n\n"
            ),
            format_key_block("PGP PRIVATE KEY BLOCK", "Version: Made up 1.0\n\n"),
        ]

    keys = (
        base64.b64encode(hashlib.shake_128(bytes(size)).digest(size)).decode()
        for size in range(100, 1300, 49)
    )
    texts = [
        text
        for key in keys
        for text in make_key_variants("\n".join(textwrap.wrap(key, 64)))
    ]
    redacted_df = redact_secrets(documents(spark, enumerate(texts)), model)
    assert {row.text for row in redacted_df.collect()} == set(
        make_key_variants("[SECRET]")
    )


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark, model):
    line = f'token = "{HEX_SECRET}"\n'
    docs_df = documents(
        spark,
        [(None, None), (1, line), (1, line), (2, line * 5000 + f"commit {HEX_SECRET}")],
    )
    actual = collect_sorted_rows(
        scan_for_secrets(docs_df, model), "doc_id", "n_candidates", "n_secrets"
    )
    assert actual == [(None, 0, 0), (1, 1, 1), (1, 1, 1), (2, 5001, 5000)]
    assert scan_for_secrets(documents(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="both"):
        train_secret_model(generate_synthetic_findings(spark, 50).filter("is_secret"))


def test_learns_new_keywords_and_paths_from_reviewed_findings(spark):
    def make_corpus(doc_ids: range):
        texts = (
            (n, f"{('ticket', 'voucher')[n % 2]} {hashlib.md5(bytes(n)).hexdigest()}")
            for n in doc_ids
        )
        return documents(
            spark,
            [
                (n, text, None, "sandbox/a" if n % 3 == 0 else "shop/a")
                for n, text in texts
            ],
        )

    reviewed_df = list_candidates(make_corpus(range(300)), "source").withColumn(
        "is_secret", F.expr("doc_id % 6 IN (1, 5)")
    )
    result_df = scan_for_secrets(
        make_corpus(range(300, 360)), train_secret_model(reviewed_df), "source"
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_secrets") == [
        (n, int(n % 6 in (1, 5))) for n in range(300, 360)
    ]


def test_sample_secrets_match_token_assignments_exactly(spark, model):
    docs_df = read_table(spark, get_sample_folder("sf0.1"), "documents")
    expected = [
        (doc_id, *match.span(1))
        for doc_id, text in collect_sorted_rows(docs_df, "doc_id", "text")
        for match in re.finditer(r'(?i)token = "(\w+)"', text)
    ]
    secrets_df = scan_for_secrets(docs_df, model, "source").selectExpr(
        "doc_id", "inline(secrets)"
    )
    assert (
        expected
        and collect_sorted_rows(secrets_df, "doc_id", "start", "end") == expected
    )
