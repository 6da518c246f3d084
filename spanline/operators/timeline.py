"""Select the timeline's bands, index them in display order and encode them compactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanline.functions.ids import join_by_id
from spanline.operators.genres import band_genres, top_genre_id
from spanline.operators.indexing import with_offsets, with_row_index
from spanline.operators.lifespan import is_dated_group
from spanline.operators.skew import skew_join
from spanline.params import MAX_BYTE


def timeline_bands(profiles: DataFrame, genres: DataFrame) -> DataFrame:
    """Select dated groups with an eligible genre: the same bands counted in the density table."""
    genre_rows = band_genres(
        profiles.where(is_dated_group()),
        "mbid",
        "name",
        "smallint(y0) AS y0",
        "smallint(y_presence_end) AS y1",
        "ended IS TRUE AS ended",
        "y_end_source <=> 'declared' AS y_end_is_declared",
        f"smallint(least(n_albums, {MAX_BYTE})) AS n_albums",
    )
    eligible = skew_join(
        genre_rows, genres.where("density_eligible"), "genre_mbid", "left_semi"
    )
    return eligible.drop("genre_mbid").distinct()


def index_timeline(bands: DataFrame) -> DataFrame:
    """Add the contiguous index ``i`` to :func:`timeline_bands`, ordered by start year and id."""
    return with_row_index(bands, ["y0", "mbid"], "i")


def with_top_genre_id(timeline: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``genre_mbid``, each band's most-voted genre regardless of eligibility."""
    return timeline.join(
        bands.select("mbid", top_genre_id().alias("genre_mbid")), "mbid"
    )


def with_top_genre(
    timeline: DataFrame, bands: DataFrame, genres: DataFrame
) -> DataFrame:
    """Add ``top_genre``, the name of each band's most-voted genre as listed in ``genres``."""
    names = genres.select("genre_mbid", F.col("name").alias("top_genre"))
    return skew_join(with_top_genre_id(timeline, bands), names, "genre_mbid").drop(
        "genre_mbid"
    )


def encode_genres(
    timeline: DataFrame, bands: DataFrame, genres: DataFrame
) -> DataFrame:
    """Dictionary-encode each timeline band's genres as ``i``, ``position`` and ``genre_code``.

    The code is the genre's index in the full vocabulary sorted by id, including ineligible genres.
    """
    codes = with_row_index(genres.select("genre_mbid"), ["genre_mbid"], "genre_code")
    genre_rows = bands.select(
        "mbid", F.posexplode("genres.mbid").alias("position", "genre_mbid")
    )
    encoded = skew_join(genre_rows, codes, "genre_mbid", "left")
    joined = join_by_id(timeline.select("i", "mbid"), encoded, "mbid")
    return joined.select(
        "i", "position", F.col("genre_code").cast("int").alias("genre_code")
    )


def encode_name_line() -> Column:
    """Encode a band's name for export as newline-terminated UTF-8, treating null as empty."""
    return F.concat(F.coalesce("name", F.lit("")), F.lit("\n")).cast("binary")


def timeline_offsets(timeline: DataFrame, bands: DataFrame) -> DataFrame:
    """Compute the offsets of each band's name and genre codes in the concatenated timeline."""
    sizes = timeline.join(
        bands.select("mbid", F.size("genres").alias("n_genres")), "mbid"
    ).select("i", F.octet_length(encode_name_line()).alias("n_name_bytes"), "n_genres")
    offsets = with_offsets(sizes, ["i"], {"name": "n_name_bytes", "genre": "n_genres"})
    return offsets.drop("n_name_bytes", "n_genres")
