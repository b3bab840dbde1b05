"""End-to-end tests of the jobs and the corpus pipeline on complete data folders."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from aulario.concurrency import run_concurrently
from aulario.llm import jobs, jobs_sql, secret_scan
from aulario.llm.token_counts import resolve_tokenizer_path
from aulario.scratch import materialize
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, words_of
from tests.llm.test_mixing import compute_redistributed_targets
from tests.llm.test_repeats import brute_force, utf8
from tests.support import assert_matches_sql, assert_same_rows, query, rows_of

_JOBS = [
    jobs.near_duplicates,
    jobs.exact_duplicates,
    jobs.benchmark_contamination,
    jobs.toxicity_scores,
    jobs.language_model_scores,
    jobs.document_tokens,
    jobs.repeated_passages,
    jobs.source_mix,
    jobs.repeated_bytes,
    corpus_pipeline.run,
]
_CONTAMINATED_DOCS_SQL = r"""
    SELECT DISTINCT doc_id FROM documents d, benchmark b
    WHERE contains(regexp_replace(d.text, '\s+', ' ', 'g'), regexp_replace(b.text, '\s+', ' ', 'g'))
"""


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, small_dir):
    folder = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_dir}/{name}").empty_table(), folder / name
        )
    return str(folder)


def test_jobs_return_no_rows_for_empty_corpus(spark, empty_corpus):
    tasks = [lambda job=job: job(spark, empty_corpus).collect() for job in _JOBS]
    assert run_concurrently(spark, *tasks) == [[]] * len(_JOBS)


def test_secret_scan_returns_no_rows_for_empty_corpus(spark, empty_corpus):
    docs = jobs.read_table(spark, empty_corpus)
    findings = secret_scan.find_candidates(docs).selectExpr("*", "true AS is_secret")
    assert secret_scan.scan_for_secrets(
        docs, secret_scan.fit_secret_filter(findings)
    ).isEmpty()


@pytest.mark.parametrize(
    "name", ["near_duplicates", "exact_duplicates", "repeated_passages"]
)
def test_job_matches_reference_sql(spark, medium_dir, name):
    result = getattr(jobs, name)(spark, medium_dir)
    assert_matches_sql(result, getattr(jobs_sql, name.upper()), medium_dir)


def test_repeated_bytes_match_brute_force(spark, small_dir):
    rows = brute_force(
        query(small_dir, "SELECT doc_id, text FROM documents"), 100, utf8, bytes
    )
    assert_same_rows(
        rows_of(jobs.repeated_bytes(spark, small_dir)),
        [(*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest()) for row in rows],
    )


def test_token_counts_match_tokenizers_library(spark, small_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    expected = []
    for doc_id, text in query(small_dir, "SELECT doc_id, text FROM documents"):
        num_tokens = len(tokenizer.encode(text, add_special_tokens=False))
        expected.append((doc_id, len(text.encode()), num_tokens, num_tokens > 512))
    assert_same_rows(rows_of(jobs.document_tokens(spark, small_dir)), expected)


def test_flags_all_documents_quoting_a_benchmark_item(spark, small_dir):
    result = jobs.benchmark_contamination(spark, small_dir)
    assert_same_rows(
        rows_of(result.filter("contaminated"), "doc_id"),
        query(small_dir, _CONTAMINATED_DOCS_SQL),
    )


def test_toxicity_precision_and_recall_on_held_out_labels(spark, large_dir):
    labels = dict(query(large_dir, "SELECT doc_id, toxic FROM labels"))
    confusion_matrix = Counter()
    for row in jobs.toxicity_scores(spark, large_dir).collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        if row.held_out and row.doc_id in labels:
            confusion_matrix[labels[row.doc_id], row.predicted] += 1
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.95
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.9
    )


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, medium_dir):
    scored = jobs.language_model_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        for row in scored
    )
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0


def test_source_mix_is_within_one_block_of_each_target(spark, medium_dir):
    plan = jobs.source_mix(spark, medium_dir).collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted(sizes))}
    targets = compute_redistributed_targets(sizes, weights, sizes.total())
    assert all(row.target == pytest.approx(targets[row.source]) for row in plan)
    assert all(
        abs(sampled_sizes[source] - target) <= 64 for source, target in targets.items()
    )


def test_each_stage_drops_only_its_expected_documents(spark, large_dir):
    base_words = [f"word{index}" for index in range(200)]
    ((benchmark_text,),) = query(
        large_dir, "SELECT text FROM benchmark ORDER BY item_id LIMIT 1"
    )
    dropped_by_stage = {
        # An insult made up for the test.
        "toxicity": [(10, "you stupid idiot, you moron")],
        "exact_dedup": [(11, "\n".join(base_words)), (12, ""), (3, "twice over")],
        "near_dedup": [(None, " ".join(base_words[:-3]))],
        "decontamination": [(3, f"Quoting: {benchmark_text}")],
    }
    clean_docs = [
        (1, " ".join(base_words)),
        (2, None),
        (3, "twice over"),
        (None, "long " * 200_000),
    ]
    remaining = clean_docs + [doc for docs in dropped_by_stage.values() for doc in docs]
    docs = documents(spark, remaining).selectExpr("*", "string(null) AS source")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, large_dir))
        for doc in dropped_by_stage[name]:
            remaining.remove(doc)
        assert_same_rows(
            rows_of(docs), [(*doc, *CONFLICTING_COLUMNS, None) for doc in remaining]
        )
    mix = corpus_pipeline.STAGES[-1][1](spark, docs, large_dir).collect()
    assert all(
        row.taken == len(words_of(row.text)) and row.n_chars == len(row.text)
        for row in mix
    )
    assert sum(row.taken for row in mix) == pytest.approx(200_202, abs=32)


def test_pipeline_excludes_duplicate_and_contaminated_documents(spark, small_dir):
    sampled_ids = {
        doc_id for (doc_id,) in rows_of(corpus_pipeline.run(spark, small_dir), "doc_id")
    }
    duplicates_sql = f"SELECT doc_id FROM ({jobs_sql.EXACT_DUPLICATES}) WHERE NOT kept"
    assert not sampled_ids & {
        doc_id
        for (doc_id,) in query(
            small_dir, f"{duplicates_sql} UNION {_CONTAMINATED_DOCS_SQL}"
        )
    }
    assert len(sampled_ids) > 100
