"""Test parish entity resolution against ground truth. Names and their corruptions are synthetic."""

from __future__ import annotations

from itertools import combinations
from random import Random
from string import ascii_uppercase

import pytest

from aulario.analytics import parishes
from aulario.plans import identity
from aulario.plans.common_sql import IS_REGULAR_YEAR, RELEASE_CTES
from aulario.scratch import materialize
from tests.support import assert_same_rows, create_dataframe, query, rows_of

SCHEMA = (
    "src_pos bigint, cod_amie string, anio_lectivo string, cod_canton bigint, canton string, "
    "parroquia string, total_estudiantes bigint"
)
VALLE = (1, "ALTO", "EL VALLÉ")
VARIANTS = [
    (1, "ALTO", " el valle\xa0"),
    (1, "Alto", "EL VALLÃ\x89"),
    (0, "ALTO", "EL VALLÉ"),
    (1, None, "EL VALLÉ"),
]
TYPO = (1, "ALTO", "EL BALLE")
NONSENSE = (1, "ALTO", "XQ ZZTOP 77")
OLD_NAME = (2, "BAJO", "VIEJA")
NEW_NAME = (2, "BAJO", "NUEVA")
NEW_NUMBER = (9, "BAJO", "NUEVA")
NEIGHBOUR = (1, "ALTO", "EL CALLE")
NAMESAKE = (5, "ALTO", "EL VALLÉ")


@pytest.fixture(scope="module")
def records(spark):
    histories = [
        *[[VALLE] * 6] * 8,
        *[[VALLE] * 3 + [variant] + [VALLE] * 2 for variant in [*VARIANTS, NONSENSE]],
        [VALLE] * 5 + [TYPO],
        *[[OLD_NAME] * 2 + [NEW_NAME] * 2 + [NEW_NUMBER] * 2] * 3,
        *[[NEIGHBOUR] * 6] * 2,
        [NEIGHBOUR] * 3 + [VALLE] * 3,
        [NAMESAKE] * 6,
        [NAMESAKE] * 6,
        [NAMESAKE] * 3 + [VALLE] * 3,
        [(1, "ALTO", None)] * 6,
    ]
    rows = [
        (f"S{school}", f"{year}-{year + 1} Inicio", *spelling, 10)
        for school, history in enumerate(histories)
        for year, spelling in enumerate(history, start=2015)
    ]
    rows += [
        ("NETWORK", "2016-2017 Inicio", *location, 0)
        for location in (OLD_NAME, NAMESAKE)
    ]
    rows += [
        ("NETWORK", "2017-2018 Inicio", *location, 0) for location in (NEIGHBOUR, VALLE)
    ]
    rows += [(None, None, *VALLE, 10)]
    return create_dataframe(spark, [(n, *row) for n, row in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="module")
def places(records):
    return materialize(parishes.harmonize(records))


def test_spellings_resolve_to_canonical_parish_without_merging_on_relocation(places):
    canonical_columns = [f"place_{column}" for column in parishes.SPELLING_COLUMNS]
    expected = [
        *[
            (*canonical, *canonical, "current")
            for canonical in (VALLE, NEW_NUMBER, NEIGHBOUR, NAMESAKE)
        ],
        *[(*variant, *VALLE, "variant") for variant in VARIANTS],
        *[(*misspelling, *VALLE, "misspelled") for misspelling in (TYPO, NONSENSE)],
        *[(*former, *NEW_NUMBER, "former") for former in (OLD_NAME, NEW_NAME)],
    ]
    assert_same_rows(
        rows_of(places, *parishes.SPELLING_COLUMNS, *canonical_columns, "relation"),
        expected,
    )


def test_renamed_parish_has_single_continuous_series(records, places):
    series_df = parishes.place_series(records, places).filter("place = '9/NUEVA'")
    expected = [(year, 30) for year in range(2015, 2021)]
    assert_same_rows(rows_of(series_df, "start_year", "students"), expected)


def generate_histories(rng):
    """Return each school's parish spelling by year and the true parish for each spelling.

    About 20% of parishes are renamed. Some schools relocate within their county, even if they are
    the only school in their parish. Some have a one-off misspelling, which can occur in their
    first year, their last year or any year in between.
    """

    def generate_name():
        return "".join(rng.choices(ascii_uppercase, k=rng.randint(6, 14)))

    histories, ground_truth = [], {}
    for county in range(1, 101):
        names = []
        for _ in range(5):
            rename_year = rng.randint(3, 9) if rng.random() < 0.2 else 12
            names.append(
                [generate_name()] * rename_year + [generate_name()] * (12 - rename_year)
            )
        for initial_parish in [
            initial_parish
            for initial_parish in range(5)
            for _ in range(rng.choice([1, 1, 2, 4, 8]))
        ]:
            years = range(rng.choice([0, 0, 2, 4]), rng.choice([9, 11, 12, 12]))
            relocation_year = rng.choice(years[2:]) if rng.random() < 0.06 else 12
            typo_year = rng.choice(
                [years[0], years[-1], rng.choice(years), *[None] * 15]
            )
            history = {}
            for year in years:
                parish = (
                    initial_parish
                    if year < relocation_year
                    else (initial_parish + 1) % 5
                )
                name = names[parish][year]
                if year == typo_year:
                    name = rng.choice(
                        [name[:2] + name[3:], generate_name() * 10, name.lower()]
                    )
                history[year] = (county, f"COUNTY {county}", name)
                ground_truth[history[year]] = (county, parish)
            histories.append(history)
    return histories, ground_truth


def test_harmonize_has_high_precision_and_recall_on_synthetic_histories(spark):
    histories, ground_truth = generate_histories(Random(7))
    rows = [
        (
            100 * school + year,
            f"S{school}",
            f"{2010 + year}-{2011 + year} Inicio",
            *spelling,
            1,
        )
        for school, history in enumerate(histories)
        for year, spelling in history.items()
    ]
    resolved_rows = rows_of(
        parishes.harmonize(create_dataframe(spark, rows, SCHEMA)),
        *parishes.SPELLING_COLUMNS,
        "place",
    )
    place_by_spelling = {row[:3]: row[3] for row in resolved_rows}
    predicted_pairs, true_pairs = (
        {(a, b) for a, b in combinations(ground_truth, 2) if mapping[a] == mapping[b]}
        for mapping in (place_by_spelling, ground_truth)
    )
    precision = len(predicted_pairs & true_pairs) / len(predicted_pairs)
    recall = len(predicted_pairs & true_pairs) / len(true_pairs)
    assert len(true_pairs) > 300 and precision >= 0.95 and recall >= 0.9, (
        precision,
        recall,
    )


def test_one_off_name_without_match_evidence_is_unresolved(spark):
    single_row_df = create_dataframe(
        spark, [(1, "S", "2015-2016 Inicio", *NONSENSE, 1)], SCHEMA
    )
    assert rows_of(parishes.harmonize(single_row_df), "relation") == [("unresolved",)]


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_series_count_every_student_once(spark, request, data):
    data_dir = request.getfixturevalue(data)
    series_df = identity.parish_enrollment_series(spark, data_dir)
    expected_sql = f"""
    WITH {RELEASE_CTES} SELECT sum(total_estudiantes) FROM clean
    WHERE cod_amie IS NOT NULL AND parroquia IS NOT NULL AND {IS_REGULAR_YEAR}
    """
    assert rows_of(series_df.groupBy().sum("students")) == query(data_dir, expected_sql)
