"""Manual corrections to raw dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps a correction's ``field`` to the column it overrides.
CORRECTABLE_COLUMNS = {"begin": "begin_date", "end": "end_date"}


def apply_corrections(artists: DataFrame, corrections: DataFrame) -> DataFrame:
    """Override raw dates with their corrections and add ``begin_corrected`` and ``end_corrected``.

    Values are applied without validation, so an invalid correction is cleaned downstream like any
    invalid date, and a null clears the date. If an artist has multiple corrections for one field,
    the maximum value is used; the data quality checks report these duplicates.
    """
    # Wrap the value in a struct to distinguish a correction to null from a missing correction.
    override_aggs = [
        F.expr(f"max(struct(value)) FILTER (WHERE field = '{field}') AS {field}_fix")
        for field in CORRECTABLE_COLUMNS
    ]
    overrides = corrections.groupBy("mbid").agg(*override_aggs)
    columns = {}
    for field, date_col in CORRECTABLE_COLUMNS.items():
        columns[date_col] = F.expr(
            f"if({field}_fix IS NULL, {date_col}, {field}_fix.value)"
        )
        columns[f"{field}_corrected"] = F.expr(f"{field}_fix IS NOT NULL")
    corrected = artists.join(overrides, "mbid", "left").withColumns(columns)
    return corrected.drop(*(f"{field}_fix" for field in CORRECTABLE_COLUMNS))
