"""Streaming aggregation of releases into per-band album bounds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spanline.operators.changes import REMOVED
from spanline.operators.releases import filter_candidate_releases
from spanline.params import DEFAULT_PARAMS, BuildParams
from spanline.storage.scratch import stage
from spanline.storage.store import Draft, TableStore
from spanline.streaming.dedupe import deduplicate_stream
from spanline.streaming.sink import into_store


def maintain_album_bounds(
    releases: DataFrame,
    artists: DataFrame,
    store: TableStore,
    params: BuildParams = DEFAULT_PARAMS,
) -> DataStreamWriter:
    """Maintain ``album_bounds``: the first and last album year and the album count per band.

    Rows are filtered independently, so conflicting rows may give one release several years. Each
    row is therefore unpivoted into a (band, release) row and a (band, year) row, which are
    deduplicated separately. The join to bands runs after aggregation, when each band is a single
    row, so heavily credited bands cannot skew it.
    """
    bands = stage(artists.selectExpr("mbid AS band_mbid"), "bands")
    single_credit_releases = filter_candidate_releases(releases, params).where(
        "rg_mbid IS NOT NULL AND size(credits) = 1"
    )
    unpivoted = single_credit_releases.selectExpr(
        "get(credits, 0) AS band_mbid",
        "stack(2, rg_mbid, NULL, NULL, y) AS (rg_mbid, y)",
    )
    bounds = (
        deduplicate_stream(unpivoted, unpivoted.columns)
        .groupBy("band_mbid")
        .agg(
            F.min("y").alias("y_first_album"),
            F.max("y").alias("y_last_album"),
            F.count("rg_mbid").alias("n_albums"),
        )
    )

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        matched_bounds = stage(batch_df, "bounds").join(bands, "band_mbid", "left_semi")
        draft.patch(
            "album_bounds",
            matched_bounds.withColumn(REMOVED, F.lit(False)),
            ["band_mbid"],
        )

    return into_store(bounds, store, upsert_batch, "update")
