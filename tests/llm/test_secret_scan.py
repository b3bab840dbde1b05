"""Secret scanning tests. All credentials in this module are fake."""

from __future__ import annotations

import random
import string

from pyspark.sql.functions import col, lit

from aulario.llm.secret_scan import (
    find_candidates,
    fit_secret_filter,
    scan_for_secrets,
    score_candidates,
)
from tests.llm.corpus import documents, generate_edge_case_docs, generate_words
from tests.support import assert_same_rows, create_dataframe, rows_of

_WORDS = "account billing change customer default example manager service settings window".split()


def _files(spark, first_id, num_docs):
    """Generate documents with one candidate each, which is a secret if the ID is even."""
    rng, rows = random.Random(first_id), []
    for doc_id in range(first_id, first_id + num_docs):
        hex_string = "".join(rng.choices("0123456789abcdef", k=40))
        random_letters = "".join(
            rng.choices(string.ascii_letters, k=rng.randint(20, 30))
        )
        identifier = "".join(word.title() for word in rng.sample(_WORDS, 4))
        # Each pair differs in one feature only: the neighbouring word, the candidate, or the path.
        example_pair = rng.choice(
            [
                [
                    (f"token {hex_string}", "src/app"),
                    (f"commit {hex_string}", "src/app"),
                ],
                [
                    (f"secret = {random_letters}", "src/app"),
                    (f"secret = {identifier}", "src/app"),
                ],
                [
                    (f"password={random_letters}", "deploy/live"),
                    (f"password={random_letters}", "tests/fixtures"),
                ],
            ]
        )
        snippet, path = example_pair[doc_id % 2]
        rows.append(
            (
                doc_id,
                " ".join([*generate_words(rng, 8), snippet, *generate_words(rng, 8)]),
                path,
            )
        )
    return create_dataframe(spark, rows, "doc_id bigint, text string, source string")


def test_classifier_separates_held_out_secrets_from_false_positives(spark):
    candidates_df = find_candidates(_files(spark, 0, 900))
    model = fit_secret_filter(
        candidates_df.withColumn("is_secret", col("doc_id") % 2 == 0), _WORDS
    )
    predictions = rows_of(
        scan_for_secrets(_files(spark, 5000, 400), model), "doc_id", "is_secret"
    )
    assert len(predictions) == 400
    assert (
        sum(is_secret == (doc_id % 2 == 0) for doc_id, is_secret in predictions) >= 392
    )

    schema = (
        "candidate string, path string, before string, after string, features string"
    )
    scored_df = score_candidates(
        create_dataframe(spark, [(None, None, None, None, "kept")], schema), model
    )
    assert scored_df.first().features == "kept" and 0 <= scored_df.first().score <= 1


def test_finds_candidates_at_any_offset_in_edge_case_rows(spark):
    key = "AKIA" + "Q7" * 8
    secret_docs = [
        (None, f"é {key}, pwd: 'hunter22' note=nothing_here"),
        (3000, "word " * 50_000 + "db://app:s3cr3t@host"),
        (3001, f"api_key={key}!x"),
        (3001, f"api_key={key}!x"),
    ]
    docs_df = documents(spark, generate_edge_case_docs() + secret_docs).withColumn(
        "source", lit(None)
    )
    assert_same_rows(
        rows_of(find_candidates(docs_df), "doc_id", "start", "end", "candidate"),
        [
            (None, 2, 22, key),
            (None, 30, 38, "hunter22"),
            (3000, 250_009, 250_015, "s3cr3t"),
            *[(3001, 8, 30, f"{key}!x")] * 2,
        ],
    )


def test_all_candidates_are_flagged_without_labels(spark):
    docs_df = _files(spark, 0, 6)
    model = fit_secret_filter(
        find_candidates(docs_df).withColumn("is_secret", lit(None))
    )
    assert rows_of(scan_for_secrets(docs_df, model), "is_secret") == [(True,)] * 6
