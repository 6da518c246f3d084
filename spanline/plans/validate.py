"""Validation job: run all data quality checks on a stored build and report pass or fail."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline import schemas
from spanline.operators.frames import create_literal_df
from spanline.plans.catalogue import Catalogue
from spanline.plans.inputs import Inputs
from spanline.quality.bands import (
    check_albums,
    check_band_keys,
    check_lifespans,
    check_year_bounds,
)
from spanline.quality.corrections import check_corrections
from spanline.quality.expectations import DEFAULT_EXPECTATIONS, Expectations
from spanline.quality.genres import check_density_cells, check_genre_gate, check_genres
from spanline.quality.lineage import check_lineage, check_members
from spanline.quality.timeline import check_timeline_encoding, check_timeline_population
from spanline.session import run_in_parallel
from spanline.storage.scratch import scratch_scope
from spanline.storage.store import TableStore

# Check names grouped by suite. Checks in a suite run together and share table scans.
SUITES = {
    "band_keys": ("duplicate_band", "band_unexpected_type"),
    "year_bounds": (
        "band_out_of_window",
        "end_after_dump_year",
        "end_before_min_year",
        "presence_out_of_range",
        "album_out_of_window",
        "density_out_of_range",
    ),
    "lifespans": (
        "end_before_begin",
        "y0_source_mismatch",
        "y_end_source_mismatch",
        "presence_end_mismatch",
    ),
    "albums": (
        "first_album_mismatch",
        "last_album_mismatch",
        "album_without_band",
        "album_extra_secondary_type",
    ),
    "genres": ("band_genres_out_of_order", "unknown_genre", "genre_n_bands_mismatch"),
    "density_cells": ("density_above_band_count", "density_population_mismatch"),
    "genre_gate": ("density_excluded_genre_present", "density_missing_cell"),
    "timeline_population": ("frieze_population_mismatch", "frieze_missing_band"),
    "timeline_encoding": (
        "frieze_index_broken",
        "frieze_year_unencodable",
        "frieze_mbid_unencodable",
    ),
    "lineage": ("lineage_mismatch",),
    "members": ("member_without_band", "member_without_person", "duplicate_member"),
    "corrections": (
        "corrections_file_too_large",
        "corrections_invalid",
        "corrections_duplicate",
    ),
}
CHECK_NAMES = tuple(name for names in SUITES.values() for name in names)


@dataclass(frozen=True)
class ValidationResult:
    """Violation counts by check name."""

    offences: Mapping[str, int]

    @property
    def failed(self) -> dict[str, int]:
        """Violation counts for the failed checks."""
        return {name: n for name, n in self.offences.items() if n}

    @property
    def passed(self) -> bool:
        """Whether all checks passed."""
        return not self.failed


def build_check_suites(
    catalogue: Catalogue, inputs: Inputs, expected: Expectations = DEFAULT_EXPECTATIONS
) -> dict[str, Callable[[], DataFrame]]:
    """Map each suite name in ``SUITES`` to a callable that returns its violations."""
    tables = catalogue.tables
    releases = inputs.releases
    bands = tables["bands"]
    albums = tables["albums"]
    genres = tables["genres"]
    density = tables["density"]
    members = tables["members"]
    timeline = tables["frieze"]
    corrections = inputs.corrections
    if corrections is None:
        corrections = create_literal_df(inputs.spark, [], schemas.CORRECTIONS)
    file_corrections = corrections.withColumn("file_id", F.lit(0))
    return {
        "band_keys": lambda: check_band_keys(bands, expected),
        "year_bounds": lambda: check_year_bounds(bands, albums, density, expected),
        "lifespans": lambda: check_lifespans(bands, catalogue.presence),
        "albums": lambda: check_albums(albums, bands, releases, expected),
        "genres": lambda: check_genres(bands, genres),
        "density_cells": lambda: check_density_cells(density, bands, genres),
        "genre_gate": lambda: check_genre_gate(density, bands, releases, expected),
        "timeline_population": lambda: check_timeline_population(
            timeline, bands, genres
        ),
        "timeline_encoding": lambda: check_timeline_encoding(timeline, expected),
        "lineage": lambda: check_lineage(
            tables["lineage"], timeline, bands, members, expected
        ),
        "members": lambda: check_members(members, bands),
        "corrections": lambda: check_corrections(
            file_corrections, inputs.raw_artists, expected
        ),
    }


@scratch_scope()
def validate(
    catalogue: Catalogue,
    inputs: Inputs,
    report_folder: str,
    expected: Expectations = DEFAULT_EXPECTATIONS,
) -> ValidationResult:
    """Run all checks and store the report as a new version in ``report_folder``.

    The report contains the violation counts, the pass/fail result and a table of violations
    for each failed suite.
    """
    report = TableStore(inputs.spark, report_folder).begin_empty()

    def run_suite(name: str, suite: Callable[[], DataFrame]) -> dict[str, int]:
        violations = suite()
        counts = dict(violations.groupBy("check_name").count().collect())
        if counts:
            report.replace(name, violations)
        return counts

    violation_counts = dict.fromkeys(CHECK_NAMES, 0)
    suites = build_check_suites(catalogue, inputs, expected)
    for counts in run_in_parallel(
        inputs.spark, *(partial(run_suite, *suite) for suite in suites.items())
    ):
        violation_counts.update(counts)
    result = ValidationResult(violation_counts)
    report.commit(offences=violation_counts, passed=result.passed)
    return result
