"""The data contract that consumers expect a delivery to meet."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanline.functions.expressions import labels_where


@dataclass(frozen=True)
class Expectations:
    """Thresholds and allowed values enforced by the data quality checks.

    These intentionally duplicate the default build parameters, so a build with different
    parameters fails validation until the expectations are updated too.
    """

    first_year: int = 1850
    last_year: int = 2026
    unreliable_pct: float = 50.0
    unreliable_credits: int = 200
    max_corrections: int = 50
    max_link_weight: int = 255
    max_encodable_year: int = 32767
    band_types: tuple[str, ...] = ("Group", "Orchestra", "Choir")
    album_secondary_types: tuple[str, ...] = ("Soundtrack", "Demo")
    correctable_fields: tuple[str, ...] = ("begin", "end")

    def outside_window(self, year_column: str) -> Column:
        """Return whether the year is outside the expected range, or null if the year is null."""
        return ~F.col(year_column).between(self.first_year, self.last_year)

    def has_other_secondary_type(self) -> Column:
        """Return whether a release's ``secondary`` array has a type not allowed for albums."""
        disallowed_types = reduce(
            F.array_remove, self.album_secondary_types, F.col("secondary")
        )
        return F.array_min(disallowed_types).isNotNull()


DEFAULT_EXPECTATIONS = Expectations()


def offences(
    df: DataFrame, rules: Mapping[str, Column], *columns: Column | str
) -> DataFrame:
    """Evaluate row-level rules in one scan, returning a violation per input row and true rule."""
    return df.select(F.explode(labels_where(rules)).alias("check_name"), *columns)
