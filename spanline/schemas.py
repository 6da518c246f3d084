"""Explicit schemas for all inputs. Schema inference is never used."""

# Fields parsed from dump records. ``ended`` and ``count`` are read as strings and cast later, so
# that only a mismatched array or struct causes a line to be classified as malformed.
ARTIST_RECORD_SCHEMA = """
    id string, name string, type string, country string,
    `life-span` struct<`begin`: string, `end`: string, ended: string>,
    `begin-area` struct<name: string>,
    genres array<struct<id: string, name: string, count: string>>,
    relations array<struct<
        type: string, `begin`: string, `end`: string, artist: struct<id: string>>>
"""
RELEASE_RECORD_SCHEMA = """
    id string, title string, `first-release-date` string, `primary-type` string,
    `secondary-types` array<string>,
    `artist-credit` array<struct<artist: struct<id: string>>>
"""

# Schemas of the two tables extracted from dump records.
ARTISTS = """
    mbid string, name string, type string, begin_date string, end_date string, ended boolean,
    country string, begin_area string,
    genres array<struct<mbid: string, name: string, votes: int>>,
    members array<struct<mbid: string, begin_date: string, end_date: string>>
"""
RELEASES = """
    mbid string, title string, release_date string, secondary array<string>, artists array<string>
"""

CORRECTION_COLUMNS = ("mbid", "field", "value", "justification", "source")
CORRECTIONS = ", ".join(f"{name} string" for name in CORRECTION_COLUMNS)

INPUT_TABLES = {
    "raw_artists": f"{ARTISTS}, shard_id bigint",
    "raw_release_groups": f"{RELEASES}, shard_id bigint",
    "extraction_records": "shard_id bigint, content string",
    "corrections": CORRECTIONS,
    "correction_files": "file_id bigint, content string",
    "dump_archives": "file_name string, dump string, content binary",
    "archive_sums": "line_id bigint, dump string, line string",
    "dump_updates": """
        update_id bigint, entity string, deleted boolean,
        changed_at timestamp, received_at timestamp, line string
    """,
    "delivery_files": "folder string, file_path string, content binary",
    "web_files": "site_id bigint, dump string, file_path string, content binary",
    "watch_list": "mbid string, note string",
    "search_terms": "term_id bigint, term string",
}
