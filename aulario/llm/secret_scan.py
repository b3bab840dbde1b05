"""Scan for leaked credentials, using a random forest to filter out false positives.

High-recall patterns find *candidates*: long strings that don't look like words, and values assigned
to names such as "password". Most are checksums, identifiers or placeholders. A random forest
trained on labelled findings classifies them by length, character class transitions, dictionary
coverage, path and context words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise, product
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    reverse,
    xxhash64,
)

from aulario.llm.frames import (
    select_id_and_text,
    set_aside,
    materialize_and_clean_shuffle,
)

_OPAQUE_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9_+/-]{16,}={0,2}")
_ASSIGNMENT_PATTERN = re.compile(r"""[:=][ \t]*["']?([^\s"',;]{6,})""")
_SENSITIVE_NAME_PATTERN = re.compile(
    r"""(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth|credentials?)["']?[ \t]*$""",
    re.I,
)
_URL_PASSWORD_PATTERN = re.compile(r"://[^\s:/@]+:([^\s/@]+)@")
_CONTEXT_CHARACTERS = 48

_FINDING_COLUMNS = ("candidate", "path", "before", "after")
_CHAR_CLASSES = "aA0-"
_WORD_LENGTHS = range(3, 21)
_TRAINING_PARTITIONS = 8


class SecretFilter(NamedTuple):
    """A fitted secret classifier.

    If ``forest`` is None (e.g. one class had no examples), every candidate is scored as ``prior``.
    """

    dictionary: frozenset[str]
    forest: RandomForestClassificationModel | None
    prior: float


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per potential credential, reading each document's path from ``path_col``.

    The output has ``doc_id``, ``path``, ``start`` (0-based character offset), ``end`` (exclusive),
    the ``candidate`` and the context ``before`` and ``after`` it. Candidates never overlap. Null or
    empty text yields no rows. IDs and paths pass through unchanged, including nulls and duplicates.
    """
    schema = {
        "doc_id": pa.int64(),
        "path": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
    schema = pa.schema(
        schema | dict.fromkeys(("candidate", "before", "after"), pa.string())
    )

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for values in zip(*batch.columns):
                doc_id, text, doc_path = (value.as_py() for value in values)
                for start, end in _find_candidate_spans(text):
                    before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
                    after = text[end : end + _CONTEXT_CHARACTERS]
                    row = (doc_id, doc_path, start, end, text[start:end], before, after)
                    rows.append(dict(zip(schema.names, row)))
            yield pa.RecordBatch.from_pylist(rows, schema)

    texts = select_id_and_text(docs, col(path_col).cast("string").alias("path"))
    return texts.withColumn("text", make_valid_utf8("text")).mapInArrow(
        extract_candidates,
        """doc_id bigint, path string, start bigint, end bigint,
        candidate string, before string, after string""",
    )


def fit_secret_filter(
    findings: DataFrame,
    words: Iterable[str] = (),
    *,
    max_examples: int = 20_000,
    trees: int = 40,
    seed: int = 0,
) -> SecretFilter:
    """Train on ``findings``: the output of ``find_candidates`` with a boolean ``is_secret`` label.

    Uses at most ``max_examples`` distinct findings, sampled by hash, and ignores unlabelled rows.
    The dictionary is ``words`` plus any word that occurs at least twice in the sampled contexts.
    With no findings, the model classifies every candidate as a secret.
    """
    examples = materialize_and_clean_shuffle(
        findings.select(
            *_FINDING_COLUMNS, col("is_secret").cast("double").alias("label")
        )
        .filter("label IS NOT NULL")
        .distinct()
        .orderBy(xxhash64(*_FINDING_COLUMNS), "label")
        .limit(max_examples)
    )
    context_words = examples.select(
        explode(_words(concat_ws(" ", "before", "after"))).alias("word")
    )
    repeated_words = (
        context_words.groupBy("word")
        .count()
        .filter("count > 1")
        .toArrow()["word"]
        .to_pylist()
    )
    dictionary = frozenset([*repeated_words, *map(str.lower, words)])
    prior = examples.agg(coalesce(avg("label"), lit(1.0))).first()[0]
    if prior in (0.0, 1.0):
        return SecretFilter(dictionary, None, prior)

    features = _with_features(examples.repartition(_TRAINING_PARTITIONS), dictionary)
    features = features.select("features", "label").persist()
    try:
        forest = RandomForestClassifier(
            numTrees=trees,
            maxDepth=10,
            featureSubsetStrategy="onethird",
            maxMemoryInMB=64,
            seed=seed,
        ).fit(features)
    finally:
        features.unpersist()
    return SecretFilter(dictionary, forest, prior)


def score_candidates(
    candidates: DataFrame, model: SecretFilter, threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``is_secret``. Nulls are treated as empty strings."""
    candidates, restore_columns = set_aside(
        candidates, ("score", "is_secret"), _FINDING_COLUMNS
    )
    if model.forest is None:
        scored = candidates.withColumn("score", lit(model.prior))
    else:
        predictions = model.forest.transform(
            _with_features(candidates, model.dictionary)
        )
        scored = predictions.withColumn("score", vector_to_array(col("probability"))[1])
    return restore_columns(scored.withColumn("is_secret", col("score") >= threshold))


def scan_for_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Find and score candidate credentials.

    The output has ``doc_id``, ``path``, ``start``, ``end``, ``score`` and ``is_secret``. It omits
    the credentials, so it is safe to share. See ``find_candidates`` for null and duplicate handling.
    """
    scored = score_candidates(
        materialize_and_clean_shuffle(find_candidates(docs, path_col)), model, threshold
    )
    return scored.drop("candidate", "before", "after")


def _find_candidate_spans(text: str) -> list[tuple[int, int]]:
    spans = [
        match.span()
        for match in _OPAQUE_TOKEN_PATTERN.finditer(text)
        if not (match[0].isalpha() and match[0][1:].islower())
    ]
    if ":" in text or "=" in text:
        spans += [match.span(1) for match in _URL_PASSWORD_PATTERN.finditer(text)]
        spans += _find_assignment_spans(text)
    merged = []
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        if merged and start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _find_assignment_spans(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for separator in re.finditer("[:=]", text):
        pos = separator.start()
        if pos >= end and _SENSITIVE_NAME_PATTERN.search(
            text, max(pos - _CONTEXT_CHARACTERS, 0), pos
        ):
            if value_match := _ASSIGNMENT_PATTERN.match(text, pos):
                end = value_match.end()
                yield value_match.span(1)


def _words(text: Column | str) -> Column:
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\p{L}+"), 0)


def _with_features(findings: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    dictionary_bc = findings.sparkSession.sparkContext.broadcast(dictionary)

    @arrow_udf("array<double>")
    def compute_shape_features(candidates: pa.Array) -> pa.Array:
        features = map(
            partial(_extract_shape_features, dictionary_bc.value),
            candidates.fill_null("").to_pylist(),
        )
        return pa.array(features, pa.list_(pa.float64()))

    word_features = {
        "path_words": (_words("path"), 32),
        "words_before": (F.slice(reverse(_words("before")), 1, 2), 256),
        "words_after": (F.slice(_words("after"), 1, 1), 32),
    }
    findings = findings.withColumn(
        "shape", array_to_vector(compute_shape_features("candidate"))
    )
    for name, (words, num_features) in word_features.items():
        hasher = HashingTF(
            inputCol=f"{name}_list",
            outputCol=name,
            numFeatures=num_features,
            binary=True,
        )
        findings = hasher.transform(findings.withColumn(f"{name}_list", words))
    with_metadata = findings.withMetadata(
        "shape",
        {"ml_attr": {"num_attrs": len(_extract_shape_features(dictionary, ""))}},
    )
    return VectorAssembler(
        inputCols=["shape", *word_features], outputCol="features"
    ).transform(with_metadata)


def _extract_shape_features(dictionary: frozenset[str], candidate: str) -> list[float]:
    """Compute a candidate's numeric features.

    These are its length, entropy, dictionary coverage, fraction of repeated or sequential
    characters, and the frequency of each character class transition.
    """
    length = max(len(candidate), 1)
    entropy = -sum(
        n / length * math.log2(n / length) for n in Counter(candidate).values()
    )
    transitions = Counter(pairwise(map(_classify_char, candidate)))
    sequential_pairs = sum(ord(b) - ord(a) in (0, 1) for a, b in pairwise(candidate))
    transition_freqs = [
        transitions[pair] / length for pair in product(_CHAR_CLASSES, repeat=2)
    ]
    return [
        len(candidate),
        entropy,
        _count_dictionary_letters(dictionary, candidate) / length,
        sequential_pairs / length,
        *transition_freqs,
    ]


def _classify_char(character: str) -> str:
    class_matches = (
        character.islower(),
        character.isupper(),
        character.isdigit(),
        True,
    )
    return _CHAR_CLASSES[class_matches.index(True)]


def _count_dictionary_letters(dictionary: frozenset[str], candidate: str) -> int:
    """Return the maximum number of letters covered by non-overlapping dictionary words."""
    total = 0
    for letters in re.findall(r"[^\W\d_]{3,}", candidate.lower()):
        max_covered = [0]
        for end in range(1, len(letters) + 1):
            lengths = (
                n
                for n in _WORD_LENGTHS
                if n <= end and letters[end - n : end] in dictionary
            )
            max_covered.append(
                max([max_covered[-1], *(max_covered[end - n] + n for n in lengths)])
            )
        total += max_covered[-1]
    return total
