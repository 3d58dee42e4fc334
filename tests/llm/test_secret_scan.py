"""Tests for secret detection and redaction. All credentials in this module are fake."""

import random
import string

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from candlewick.llm.secret_scan import (
    find_candidates,
    build_word_dictionary,
    classify_candidates,
    redact_secrets,
    scan_secrets,
    train_secret_filter,
)
from tests.llm.building import WORDS, make_dataframe, random_text

DOC_SCHEMA = "doc_id long, source string, text string"
FINDING_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)
DICTIONARY = frozenset(word.lower() for word in WORDS if word.isascii())
TOKEN = "q7Zr2LmX9vB4kT8wN3yH6cJ1"


def make_findings(seed, count):
    """Generate labelled secrets and five kinds of false positive, each differing from a secret in only one respect."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        value = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 30))
        )
        letters = "".join(rng.choices("aeioukltsrnh", k=24))
        words = "".join(rng.choices(sorted(DICTIONARY), k=9))[:24]
        cases = [
            *[("app/config.py", "token = ", value, True)] * 3,
            ("app/config.py", "token = ", letters, True),
            ("app/config.py", "token = ", words, False),
            ("app/config.py", "token = ", "".join(sorted(value)), False),
            ("app/config.py", "token = ", value * 9, False),
            ("tests/sample.py", "token = ", value, False),
            ("app/config.py", "checksum = ", value, False),
        ]
        path, prefix, value, is_secret = cases[i % len(cases)]
        rows.append(
            (
                path,
                f"{random_text(rng.random(), 4)} {prefix}",
                value,
                random_text(rng.random(), 3),
                is_secret,
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows_with_nulls = [(None, None, None, None, False), ("a", "b", "c", "d", None)]
    return train_secret_filter(
        make_dataframe(spark, make_findings(0, 900) + rows_with_nulls, FINDING_SCHEMA),
        DICTIONARY,
    )


def test_classifies_held_out_findings_accurately(spark, model):
    held_out_df = spark.createDataFrame(
        make_findings(1, 450), FINDING_SCHEMA
    ).withColumnRenamed("is_secret", "truth")
    predictions = classify_candidates(held_out_df, model).collect()
    assert sum(row.truth == row.is_secret for row in predictions) >= 0.97 * len(
        predictions
    )


def test_preserves_input_columns_that_collide_with_model_columns(spark, model):
    column_names = [
        "measures",
        "words",
        "present",
        "features",
        "probability",
        "prediction",
        "candidate",
    ]
    base_df = make_dataframe(spark, make_findings(2, 9), FINDING_SCHEMA)
    colliding_df = base_df.selectExpr("*", *(f"'x' AS {name}" for name in column_names))
    classified_df = classify_candidates(colliding_df, model)
    assert classified_df.columns == colliding_df.columns
    assert classified_df.collect() == [
        (*row, *"x" * len(column_names))
        for row in classify_candidates(base_df, model).collect()
    ]


def test_finds_candidates_of_each_kind(spark):
    cases = {
        f'é API_KEY: "{TOKEN}",': ("assignment", TOKEN),
        "MY_SERVICE_ACCOUNT_PASSWORD=hunter2!": ("assignment", "hunter2!"),
        "db://user:s3cr3t@host/x": ("url_password", "s3cr3t"),
        "-----BEGIN RSA PRIVATE KEY-----\nAAAA\nBBB=\n-----END RSA": (
            "private_key",
            "AAAA\nBBB=",
        ),
        f"{random_text(0, 50_000)} {TOKEN}.": ("opaque", TOKEN),
    }
    rows = [
        (doc_id, None, text)
        for doc_id, text in enumerate([*cases, None, "", "the key to it: nothing"])
    ]
    actual = (
        find_candidates(make_dataframe(spark, rows, DOC_SCHEMA))
        .select("doc_id", "kind", "value", "start")
        .collect()
    )
    assert actual == [
        (doc_id, kind, value, text.index(value))
        for doc_id, (text, (kind, value)) in enumerate(cases.items())
    ]


def test_only_real_secrets_are_redacted(spark, model):
    secret_text = f"é token = {TOKEN} lo token = {TOKEN[::-1]} ka"
    benign_text = f"ka lo checksum = {TOKEN} so"
    rows = [
        *[(1, "app/config.py", secret_text)] * 2,
        (2, "app/config.py", benign_text),
        (3, None, None),
        (None, None, ""),
    ]
    docs_df = make_dataframe(spark, rows, DOC_SCHEMA)
    redacted_df = redact_secrets(docs_df, scan_secrets(docs_df, model))
    assert redacted_df.columns == docs_df.columns
    texts = [row.text for row in redacted_df.orderBy("doc_id").collect()]
    assert texts == [
        "",
        *["é token = [SECRET] lo token = [SECRET] ka"] * 2,
        benign_text,
        None,
    ]


def test_empty_tables(spark, model):
    assert scan_secrets(make_dataframe(spark, [], DOC_SCHEMA), model).collect() == []
    untrained_model = train_secret_filter(
        make_dataframe(spark, [], FINDING_SCHEMA),
        build_word_dictionary(make_dataframe(spark, [], DOC_SCHEMA)),
    )
    assert scan_secrets(
        make_dataframe(spark, [(1, "a", TOKEN)], DOC_SCHEMA), untrained_model
    ).collect() == [(1, "opaque", 0, 24, 1.0, True)]


def test_dictionary_contains_most_frequent_words(spark):
    docs_df = make_dataframe(
        spark, [(1, "Für für, FOR for for a a a a"), (2, None), (3, "zoo ant für")]
    )
    assert build_word_dictionary(docs_df, size=3) == {"for", "für", "ant"}


def test_classifier_works_after_session_uses_observation(spark, model):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert (
        len(
            classify_candidates(
                make_dataframe(spark, make_findings(2, 9), FINDING_SCHEMA).drop(
                    "is_secret"
                ),
                model,
            ).collect()
        )
        == 9
    )
