"""Data quality audit for defects in delivered files that a load silently accepts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count_if,
    isnull,
    lit,
    size,
    when,
)

from aulario.functions.delimited import has_unclosed_quote
from aulario.model.intake import judged_rows
from aulario.model.records import REASON
from aulario.operators.columns import any_of, with_columns_evaluated_once
from aulario.schema import NUMERIC_COLUMNS
from aulario.scratch import materialize, scratch_scope, store_all
from aulario.sources.deliveries import Delivery, has_known

DAMAGE_TYPES = ("unclosed", "short", "zero_filled", "cut")


class DamageAudit(NamedTuple):
    """Audit results: per-file counts, and the damaged lines with their ``damage`` types."""

    files: DataFrame
    lines: DataFrame


def audit_damage(delivery: Delivery, output_dir: str) -> DamageAudit:
    """Parse a delivery once and write its audit to ``output_dir/files`` and ``output_dir/lines``.

    Any line, including a header, is flagged ``unclosed`` if it ends inside a quoted field. Loadable
    rows are also flagged ``short`` if they have fewer fields than the header, ``zero_filled`` if a
    numeric column in the header has no value, and ``cut`` if a number has a fractional part. A
    file's ``unclosed_quotes`` count covers all lines; ``<type>_rows`` covers only loadable rows.
    """
    with scratch_scope(delivery.lines.sparkSession):
        lines = materialize(
            _audit_data_rows(delivery).unionByName(_find_unclosed_headers(delivery))
        )
        damaged = lines.filter(size("damage") > 0).drop("is_data", "loadable")
        return DamageAudit(
            **store_all(
                output_dir, files=_count_damage_by_file(delivery, lines), lines=damaged
            )
        )


def _audit_data_rows(delivery: Delivery) -> DataFrame:
    is_loadable = isnull(REASON)
    has_missing_number = any_of(
        has_known(name) & isnull(f"{name}_text") for name in NUMERIC_COLUMNS
    )
    checks = {
        "unclosed": col("unclosed_quote"),
        "short": is_loadable & (size("fields") < col("width")),
        "zero_filled": is_loadable & has_missing_number,
        "cut": is_loadable & any_of(col(name) % 1 != 0 for name in NUMERIC_COLUMNS),
    }
    damage = array_compact(array(*[when(checks[kind], kind) for kind in DAMAGE_TYPES]))
    return with_columns_evaluated_once(
        judged_rows(delivery), {"damage": damage}
    ).select(
        "file_id",
        "line_no",
        "damage",
        when(size("damage") > 0, col("line_text")).alias("line_text"),
        lit(True).alias("is_data"),
        is_loadable.alias("loadable"),
    )


def _find_unclosed_headers(delivery: Delivery) -> DataFrame:
    headers = delivery.files.select("file_id", col("header_line_no").alias("line_no"))
    unclosed_lines = delivery.lines.filter(has_unclosed_quote(col("line_text")))
    return unclosed_lines.join(headers, headers.columns, "left_semi").select(
        "file_id",
        "line_no",
        lit(["unclosed"]).alias("damage"),
        "line_text",
        lit(False).alias("is_data"),
        lit(False).alias("loadable"),
    )


def _count_damage_by_file(delivery: Delivery, lines: DataFrame) -> DataFrame:
    has_damage = {kind: array_contains("damage", kind) for kind in DAMAGE_TYPES}
    metric_conditions = {
        "data_rows": col("is_data"),
        "unclosed_quotes": has_damage["unclosed"],
        "loadable_rows": col("loadable"),
        **{f"{kind}_rows": col("loadable") & has_damage[kind] for kind in DAMAGE_TYPES},
    }
    counts = lines.groupBy("file_id").agg(
        *[
            count_if(condition).alias(name)
            for name, condition in metric_conditions.items()
        ]
    )
    files = delivery.files.select("file_id", "usable")
    return files.join(counts, "file_id", "left").fillna(0, list(metric_conditions))
