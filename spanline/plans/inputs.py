"""Load and validate the input tables for a build."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from spanline.operators.screening import (
    get_accepted_rows,
    get_rejected_rows,
    screen_records,
    screen_and_materialize,
)
from spanline.params import BAND_TYPES
from spanline.session import run_in_parallel
from spanline.sources.tables import read_table


def load_accepted_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accepted artists from ``data_dir`` without reading the other input tables."""
    return _select_accepted(
        screen_records(read_table(spark, data_dir, "raw_artists"), BAND_TYPES)
    )


def load_accepted_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accepted releases from ``data_dir`` without reading the other input tables."""
    return _select_accepted(
        screen_records(read_table(spark, data_dir, "raw_release_groups"))
    )


def _select_accepted(screened: DataFrame) -> DataFrame:
    return get_accepted_rows(screened).drop("shard_id")


@dataclass(frozen=True)
class Inputs:
    """Raw tables and their screening results, with optional corrections and count records."""

    raw_artists: DataFrame
    raw_releases: DataFrame
    screened_artists: DataFrame
    screened_releases: DataFrame
    corrections: DataFrame | None = None
    count_records: DataFrame | None = None
    is_staged: bool = False

    @classmethod
    def of(
        cls,
        raw_artists: DataFrame,
        raw_releases: DataFrame,
        corrections: DataFrame | None = None,
        count_records: DataFrame | None = None,
    ) -> Self:
        """Create inputs from the two raw tables. Screening is evaluated lazily."""
        screened = screen_records(raw_artists, BAND_TYPES), screen_records(raw_releases)
        return cls(raw_artists, raw_releases, *screened, corrections, count_records)

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, *, count_records: bool = False
    ) -> Self:
        """Read the raw tables, corrections and, optionally, count records from ``data_dir``."""
        table_names = ["raw_artists", "raw_release_groups", "corrections"]
        if count_records:
            table_names.append("extraction_records")
        return cls.of(*(read_table(spark, data_dir, name) for name in table_names))

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the tables belong to."""
        return self.raw_artists.sparkSession

    @property
    def artists(self) -> DataFrame:
        """The accepted artists, one row per ID."""
        return _select_accepted(self.screened_artists)

    @property
    def releases(self) -> DataFrame:
        """The accepted releases, one row per ID."""
        return _select_accepted(self.screened_releases)

    def quarantine(self) -> dict[str, DataFrame]:
        """Return the rejected raw rows, keyed by output table name."""
        return {
            "rejected_artists": get_rejected_rows(
                self.raw_artists, self.screened_artists
            ),
            "rejected_releases": get_rejected_rows(
                self.raw_releases, self.screened_releases
            ),
        }

    def staged(self) -> Self:
        """Materialize the screening results so repeated reads do not recompute them."""
        if self.is_staged:
            return self
        artists, releases = run_in_parallel(
            self.spark,
            lambda: screen_and_materialize(self.raw_artists, BAND_TYPES),
            lambda: screen_and_materialize(self.raw_releases),
        )
        return replace(
            self, screened_artists=artists, screened_releases=releases, is_staged=True
        )
