"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterable

import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aulario.llm import blocks
from tests.support import create_dataframe, rows_of

Doc = tuple[int | None, str | None]

# Names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key row size digest first node component score kept keep_id count length prefix part block "
    "shard draw target taken epoch offset quota best coverage item_id stays judgement _salt _word "
    "_carried_1 a.b"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_TO_LOWER) if lower else text
    )


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    syllables = "ba de fi go ku la me ni po ru sa té vi ño zu".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return words


def generate_edge_case_docs(seed: int = 0) -> list[Doc]:
    """Generate duplicate texts, ids and rows, shared passages, periodic and long texts, and nulls."""
    rng = random.Random(seed)
    passage = generate_words(rng, 60)
    base_words = generate_words(rng, 150)
    texts = [generate_words(rng, rng.randint(1, 120)) for _ in range(20)]
    texts += [
        generate_words(rng, 30) + passage + generate_words(rng, rng.randint(0, 30))
        for _ in range(8)
    ]
    texts += [
        base_words,
        base_words,
        *(apply_random_edits(rng, base_words, n) for n in (1, 2, 3, 4, 5, 8)),
    ]
    texts += [passage[:size] for size in (3, 4, 5, 19, 20, 21)] + [
        passage * 2,
        generate_words(rng, 40_000),
    ]
    texts = [" ".join(words) for words in texts]
    texts += [
        None,
        None,
        "",
        " ",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "one\ttwo",
        " one two",
        "É é",
    ]
    texts += [
        "\r\n".join(base_words),
        "a" * 40_000,
        "a" * 100,
        "ab " * 700,
        "x\0y \x1c \xa0 😀" * 40,
    ]
    docs = list(zip(rng.sample(range(-5, 1000), len(texts)), texts))
    duplicate_text = " ".join(generate_words(rng, 40))
    null_id_text = " ".join(generate_words(rng, 40))
    docs += [
        (2000, duplicate_text),
        (2000, duplicate_text),
        (2000, " ".join(generate_words(rng, 40))),
    ]
    docs += [
        (None, null_id_text),
        (None, null_id_text),
        (None, duplicate_text),
        (None, None),
        (2**63 - 1, duplicate_text),
    ]
    rng.shuffle(docs)
    return docs


def id_order(doc: Doc) -> tuple[bool, int]:
    return doc[0] is None, doc[0] or 0


def documents(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Create a DataFrame of ``docs`` plus ``CONFLICTING_COLUMNS``, each set to its own name."""
    extra_cols = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return create_dataframe(spark, docs, "doc_id bigint, text string").select(
        "*", *extra_cols
    )


def with_extra_columns(docs: Iterable[Doc]) -> list[tuple]:
    return [(*doc, *CONFLICTING_COLUMNS) for doc in docs]


def generate_near_duplicate_pairs(num_pairs: int = 24) -> list[Doc]:
    """Generate texts of about 1,100 bytes, each with a near duplicate ``num_pairs`` rows later."""
    rng = random.Random(0)
    texts = [generate_words(rng, 180) for _ in range(num_pairs)]
    return list(
        enumerate(
            map(
                " ".join, texts + [apply_random_edits(rng, words, 2) for words in texts]
            )
        )
    )


def measure_largest_group(
    spark: SparkSession, fan_out: int, operator: Callable[[], DataFrame]
) -> tuple[list[tuple], int]:
    """Return the operator's rows at ``fan_out``, and the peak bytes a task unpacked at once."""
    sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    original_unpack = blocks._opened

    def unpack_and_record_size(rows):
        parts = original_unpack(rows)
        sizes.add(
            [sum(column.nbytes for part in parts.values() for column in part.values())]
        )
        return parts

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(blocks, "FAN_OUT", fan_out)
        patch.setattr(blocks, "_opened", unpack_and_record_size)
        return rows_of(operator()), max(sizes.value)
