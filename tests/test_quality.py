"""Fault injection tests verifying that every data quality check detects the error it targets."""

import ast
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spanline import quality
from spanline.params import BuildParams
from spanline.plans.catalogue import build_catalogue
from spanline.plans.validate import CHECK_NAMES, SUITES, build_check_suites, validate
from spanline.quality.timeline import check_export_alignment
from spanline.storage.store import TableStore
from tests.small_catalogue import MIDDLE, NEW, OLD
from tests.support import row_multiset, create_df

IS_OLD = f"mbid = '{OLD}'"
IS_MIDDLE = f"mbid = '{MIDDLE}'"
CELL_FILTER = "genre_mbid = 'rock' AND year = 1986"
MEMBER_FILTER = f"band_mbid = '{NEW}'"


def change(condition, column, value):
    return lambda df: df.withColumn(
        column, F.expr(f"if({condition}, {value}, {column})")
    )


def repeat(condition):
    return lambda df: df.union(df.where(condition))


def remove_rows(condition):
    return lambda df: df.where(f"NOT ({condition})")


def replicate_rows(n_copies):
    return lambda df: df.selectExpr("*", f"explode(sequence(1, {n_copies}))").drop(
        "col"
    )


# (check name, target table, fault to inject, expected number of violating rows)
FAULTS = [
    ("duplicate_band", "bands", repeat(IS_OLD), 1),
    ("duplicate_band", "bands", change(IS_OLD, "mbid", "NULL"), 1),
    ("band_unexpected_type", "bands", change(IS_OLD, "type", "NULL"), 1),
    ("band_out_of_window", "bands", change(IS_OLD, "y0", 1849), 1),
    ("end_after_dump_year", "bands", change(IS_OLD, "y_end_declared", 2027), 1),
    ("end_before_min_year", "bands", change(IS_MIDDLE, "y_end", 1849), 1),
    ("presence_out_of_range", "bands", change(IS_OLD, "y_presence_end", 1983), 1),
    ("album_out_of_window", "albums", change("y = 1986", "y", 2027), 1),
    ("density_out_of_range", "density", change(CELL_FILTER, "year", 2027), 1),
    ("end_before_begin", "bands", change(IS_OLD, "y_end", 1979), 1),
    ("y0_source_mismatch", "bands", change(IS_MIDDLE, "y0_source", "'declared'"), 1),
    ("y_end_source_mismatch", "bands", change(IS_OLD, "y_end_source", "NULL"), 1),
    ("presence_end_mismatch", "bands", change(IS_OLD, "y_presence_end", "NULL"), 1),
    ("first_album_mismatch", "albums", remove_rows("y = 1983"), 1),
    ("last_album_mismatch", "bands", change(IS_OLD, "y_last_album", 1984), 1),
    ("album_without_band", "bands", change(IS_MIDDLE, "mbid", "NULL"), 2),
    (
        "album_extra_secondary_type",
        "albums",
        change("y = 1986", "rg_mbid", "'live'"),
        1,
    ),
    (
        "band_genres_out_of_order",
        "bands",
        change("true", "genres", "reverse(genres)"),
        2,
    ),
    ("unknown_genre", "genres", remove_rows("genre_mbid = 'folk'"), 3),
    ("genre_n_bands_mismatch", "bands", change("true", "genres", "NULL"), 3),
    ("density_above_band_count", "density", change(CELL_FILTER, "present", 3), 1),
    ("density_population_mismatch", "density", change(CELL_FILTER, "year", 1987), 1),
    (
        "density_excluded_genre_present",
        "density",
        change("year > 1999", "genre_mbid", "'duet'"),
        1,
    ),
    ("density_missing_cell", "density", remove_rows(CELL_FILTER), 1),
    ("frieze_population_mismatch", "frieze", change(IS_OLD, "mbid", "'stranger'"), 1),
    ("frieze_missing_band", "frieze", remove_rows(IS_OLD), 1),
    ("frieze_index_broken", "frieze", change("i = 2", "i", 3), 1),
    ("frieze_index_broken", "frieze", repeat("i = 2"), 3),
    ("frieze_year_unencodable", "frieze", change(IS_OLD, "y0", -1), 1),
    ("frieze_mbid_unencodable", "frieze", change(IS_OLD, "mbid", "mbid || chr(10)"), 1),
    ("lineage_mismatch", "lineage", change("src = 0", "shared", 1), 1),
    ("lineage_mismatch", "lineage", change("src = 0", "dst", 2), 2),
    ("member_without_band", "members", change(MEMBER_FILTER, "band_mbid", "NULL"), 1),
    (
        "member_without_person",
        "members",
        change(MEMBER_FILTER, "person_mbid", "NULL"),
        1,
    ),
    ("duplicate_member", "members", repeat(MEMBER_FILTER), 1),
    ("corrections_file_too_large", "corrections", replicate_rows(50), 0),
    ("corrections_file_too_large", "corrections", replicate_rows(51), 1),
    ("corrections_invalid", "corrections", change("true", "field", "'End'"), 1),
    ("corrections_invalid", "corrections", change("true", "mbid", "'stranger'"), 1),
    ("corrections_duplicate", "corrections", replicate_rows(3), 1),
]


def test_fault_cases_cover_every_check():
    assert len(CHECK_NAMES) == 35
    assert {fault[0] for fault in FAULTS} == set(CHECK_NAMES)


@pytest.mark.parametrize(
    ("check", "table", "fault", "n_rows"), FAULTS, ids=[f[0] for f in FAULTS]
)
def test_check_detects_injected_fault(
    small_catalogue, small_inputs, check, table, fault, n_rows
):
    tables = {**small_catalogue.tables, "corrections": small_inputs.corrections}
    tables[table] = fault(tables[table])
    suites = build_check_suites(
        replace(small_catalogue, tables=tables),
        replace(small_inputs, corrections=tables["corrections"]),
    )
    (suite_name,) = (name for name, checks in SUITES.items() if check in checks)
    assert row_multiset(suites[suite_name](), "check_name")[(check,)] == n_rows


def test_relaxed_build_params_do_not_suppress_violations(spark, small_inputs, tmp_path):
    relaxed_params = BuildParams(min_year=1700, multi_artist_drop_limit=100.1)
    catalogue = build_catalogue(small_inputs, f"{tmp_path}/catalogue", relaxed_params)
    result = validate(catalogue, small_inputs, f"{tmp_path}/checks")
    assert catalogue.params == relaxed_params
    assert result.failed == {
        "band_out_of_window": 1,
        "density_excluded_genre_present": 1,
    }
    report = TableStore(spark, f"{tmp_path}/checks").current()
    assert report.note == {"offences": result.offences, "passed": False}
    assert row_multiset(report.read("genre_gate"), "genre_mbid") == {("duet",): 1}


def test_detects_misaligned_exports(spark):
    violations = check_export_alignment(
        years=create_df(spark, "i long, y0 short", [(0, 1990), (1, 1990), (2, 1991)]),
        ids=create_df(
            spark, "i long, mbid string", [(0, "b"), (1, "a"), (2, "a"), (3, "a")]
        ),
        codes=create_df(spark, "i long, genre_code int", [(0, 1), (2, 2), (2, 3)]),
        link_ends=create_df(spark, "i long", [(0,), (2,), (0,), (3,), (1,), (3,)]),
        vocabulary=spark.range(2),
    )
    assert row_multiset(violations) == {
        ("out_of_order", 1): 1,
        ("genre_code_out_of_range", 2): 1,
        ("unpaired", 3): 1,
        ("link_end_out_of_range", 3): 1,
    }


def test_checks_do_not_import_build_logic_or_params():
    imported_modules = {
        node.module
        for source in Path(quality.__file__).parent.glob("*.py")
        for node in ast.walk(ast.parse(source.read_text()))
        if isinstance(node, ast.ImportFrom)
    }
    build_prefixes = tuple(
        f"spanline.{name}"
        for name in ("operators", "params", "plans", "functions.dates")
    )
    assert {
        module for module in imported_modules if module.startswith(build_prefixes)
    } == {
        "spanline.operators.frames",
        "spanline.operators.skew",
    }
