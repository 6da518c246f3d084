"""Parse dump records and project them to the artist and release extractions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanline import schemas
from spanline.errors import MissingVotesError
from spanline.functions.expressions import evaluate_once
from spanline.functions.strict_json import parse_object
from spanline.params import ALBUM, ARTIST, BAND_TYPES, MEMBER_RELATION

KEPT = "kept"
DROPPED = "dropped"
MALFORMED = "malformed"
NO_COUNT = "no_count"


def _or_empty(entries: Column) -> Column:
    return F.coalesce(entries, F.array())


def _vote_count(genre: Column) -> Column:
    return genre["count"].try_cast("int")


def _project_artist(record: Column) -> Column:
    def project_genre(entry: Column) -> Column:
        return F.struct(
            entry["id"].alias("mbid"),
            entry["name"].alias("name"),
            _vote_count(entry).alias("votes"),
        )

    def project_member(relation: Column) -> Column:
        return F.struct(
            relation["artist"]["id"].alias("mbid"),
            relation["begin"].alias("begin_date"),
            relation["end"].alias("end_date"),
        )

    memberships = F.filter(
        record["relations"], lambda entry: entry["type"] == MEMBER_RELATION
    )
    life_span = record["life-span"]
    return F.struct(
        record["id"].alias("mbid"),
        record["name"].alias("name"),
        record["type"].alias("type"),
        life_span["begin"].alias("begin_date"),
        life_span["end"].alias("end_date"),
        life_span["ended"].try_cast("boolean").alias("ended"),
        record["country"].alias("country"),
        record["begin-area"]["name"].alias("begin_area"),
        _or_empty(F.transform(record["genres"], project_genre)).alias("genres"),
        _or_empty(F.transform(memberships, project_member)).alias("members"),
    )


def _project_release(record: Column) -> Column:
    return F.struct(
        record["id"].alias("mbid"),
        record["title"].alias("title"),
        record["first-release-date"].alias("release_date"),
        _or_empty(record["secondary-types"]).alias("secondary"),
        _or_empty(record["artist-credit"]["artist"]["id"]).alias("artists"),
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` with the schema for its ``entity``. Invalid lines never fail the job.

    Adds the record's ``mbid`` and a ``status``: ``malformed``; ``dropped`` if it is not a band or
    album; ``no_count`` for a band with a genre missing its vote count; otherwise ``kept``. Kept
    lines also get their extraction row in the ``artist`` or ``release`` struct. ``relations``
    contains all of an artist's relations, including those that are not extracted.
    """
    is_artist = F.col("entity") == ARTIST

    def parse_when(condition: Column, schema: str) -> Column:
        return F.when(
            condition, parse_object(F.col("line"), schema, control_characters=True)
        )

    parsed_record = F.struct(
        parse_when(is_artist, schemas.ARTIST_RECORD_SCHEMA).alias("artist"),
        parse_when(~is_artist, schemas.RELEASE_RECORD_SCHEMA).alias("release"),
    )
    artist = F.col("record.artist")
    release = F.col("record.release")
    is_band_or_album = artist["type"].isin(*BAND_TYPES) | (
        release["primary-type"] == ALBUM
    )
    status = (
        F.when(artist.isNull() & release.isNull(), MALFORMED)
        .when(~F.coalesce(is_band_or_album, F.lit(False)), DROPPED)
        .when(
            F.exists(artist["genres"], lambda genre: _vote_count(genre).isNull()),
            NO_COUNT,
        )
        .otherwise(KEPT)
    )
    is_kept = F.col("status") == KEPT
    return (
        lines.select("*", evaluate_once(parsed_record).alias("record"))
        .withColumn("status", status)
        .select(
            *lines.columns,
            F.coalesce(artist["id"], release["id"]).alias("mbid"),
            "status",
            F.when(is_kept & is_artist, _project_artist(artist)).alias("artist"),
            F.when(is_kept & ~is_artist, _project_release(release)).alias("release"),
            artist["relations"].alias("relations"),
        )
    )


def prune_records(records: DataFrame, *quarantine_statuses: str) -> DataFrame:
    """Drop ``relations`` and null out ``line`` for non-quarantined records to save storage."""
    line = F.when(F.col("status").isin(*quarantine_statuses), F.col("line"))
    return records.withColumn("line", line).drop("relations")


def require_vote_counts(records: DataFrame) -> None:
    """Raise if any band in the parsed archive lines has a genre without a vote count."""
    missing_votes = records.where(F.col("status") == NO_COUNT)
    if first := missing_votes.first():
        raise MissingVotesError(
            f"{missing_votes.count()} artist line(s) have a genre without count, such as "
            f"line {first.line_no} of {first.member} in {first.file_name}"
        )


def extract_artists(records: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` followed by the extracted fields of each artist record."""
    return records.where("artist IS NOT NULL").select(*columns, "artist.*")


def extract_releases(records: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` followed by the extracted fields of each release record."""
    return records.where("release IS NOT NULL").select(*columns, "release.*")
