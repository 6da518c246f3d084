"""Test extraction from dump archives. All records and corrupt files are synthetic."""

import hashlib
import io
import json
import tarfile
from collections import Counter

import pytest

from spanline.errors import ChecksumError, MissingVotesError
from spanline.plans.extract import Extraction, extract_dump
from spanline.queries import ingest
from spanline.sources.feed import filter_quarantined_updates, classify_feed_batch
from spanline.sources.records import extract_artists, extract_releases, parse_records
from tests.support import (
    archive,
    artist_line,
    row_multiset,
    collect_by_key,
    deletion,
    create_df,
    release_line,
    read_input_rows,
    checksum_rows,
    update,
)

NO_VOTES = '{"id": "a", "type": "Group", "genres": [{"id": "g"}]}'


def extract(spark, output_dir, archives, listed=None):
    checksums_df = create_df(
        spark, "archive_sums", checksum_rows(archives if listed is None else listed)
    )
    return extract_dump(
        create_df(spark, "dump_archives", archives), checksums_df, "d1", str(output_dir)
    )


def test_records_are_projected_without_cleaning(spark):
    artist_record = {
        "id": "a",
        "name": " x ",
        "type": "Choir",
        "country": "XA",
        "life-span": {"begin": "????", "end": "", "ended": True},
        "begin-area": {"name": "Town"},
        "genres": [{"id": "g", "count": 0}, {"id": "g", "name": "n", "count": 2}],
        "relations": [
            {"type": "member of band", "begin": "1990"},
            {"type": "Member of Band", "artist": {"id": "no"}},
            None,
            {"type": "member of band", "end": "1991", "artist": {"id": "p"}},
        ],
    }
    release_overrides = {
        "artist-credit": [{"artist": {"id": "a"}}, {}, None],
        "secondary-types": [None, "Live"],
    }
    lines = [
        ("artist", json.dumps(artist_record)),
        ("artist", '{"type": "Group", "name": "raw\ttab", "genres": null}'),
        ("release-group", release_line("r", "1990", **release_overrides)),
        ("release-group", '{"primary-type": "Album"}'),
    ]
    parsed_df = parse_records(create_df(spark, "entity string, line string", lines))
    assert sorted(map(tuple, extract_artists(parsed_df).collect()), key=str) == [
        ("a", " x ", "Choir", "????", "", True, "XA", "Town")
        + (
            [("g", None, 0), ("g", "n", 2)],
            [(None, "1990", None), ("p", None, "1991")],
        ),
        (None, "raw\ttab", "Group", None, None, None, None, None, [], []),
    ]
    assert sorted(map(tuple, extract_releases(parsed_df).collect()), key=str) == [
        ("r", "title r", "1990", [None, "Live"], ["a", None, None]),
        (None, None, None, [], []),
    ]


def test_updates_are_assigned_first_matching_status(spark):
    cases = [
        (update(1, "artist", None), "noise"),
        (update(2, "artist", "# keep-alive"), "noise"),
        (update(3, "artist", '{"id": "a"', deleted=True), "malformed"),
        (
            update(4, "artist", '{"id": "a", "type": "Person", "genres": "rock"}'),
            "malformed",
        ),
        (update(5, "release-group", '{"id": "r", "artist-credit": {}}'), "malformed"),
        (update(6, "artist", '{"type": "Group"}', deleted=True), "no_id"),
        (deletion(7, "artist", "a"), "deleted"),
        (update(8, "artist", NO_VOTES.replace("Group", "group")), "dropped"),
        (update(9, "artist", NO_VOTES), "no_count"),
        (update(10, "artist", "\x0b " + artist_line("a")), "kept"),
        (update(11, "other", release_line("r", "1990")), "kept"),
    ]
    classified_df = classify_feed_batch(
        create_df(spark, "dump_updates", [row for row, _ in cases] * 2)
    )
    assert collect_by_key(classified_df, "update_id", "status") == {
        row[0]: status for row, status in cases
    }
    quarantined = collect_by_key(
        filter_quarantined_updates(classified_df), "update_id", "line"
    )
    assert quarantined == {
        row[0]: row[-1] for row, _ in cases if row[0] in (3, 4, 5, 6, 9)
    }


def test_extraction_accounts_for_every_line_and_is_idempotent(spark, tmp_path):
    lines = [
        artist_line("a"),
        artist_line("a"),
        artist_line("p", type="Person"),
        "{id: 1}",
        "null",
    ]
    archives = [
        archive("artist-1.tar.xz", lines),
        ("label-1.tar.xz", "d1", b"never opened"),
    ]
    extract(spark, tmp_path, archives)
    extract(spark, tmp_path, archives)
    extraction = Extraction.latest(spark, str(tmp_path), "d1")
    assert extraction.counts == {
        "artist": {"kept": 2, "dropped": 1, "malformed": 1},
        "release-group": {"kept": 0, "dropped": 0, "malformed": 0},
    }
    assert (
        extraction.recorded_counts()["artists_kept"] == extraction.artists.count() == 2
    )
    assert row_multiset(extraction.malformed_lines) == {
        ("artist", "artist-1.tar.xz", "mbdump/records", 4, "{id: 1}"): 1
    }


def test_bad_checksum_or_missing_votes_fails_without_writing_output(spark, tmp_path):
    archives = [archive("artist-1.tar.xz", [NO_VOTES])]
    with pytest.raises(ChecksumError, match="artist-1.tar.xz: mismatch"):
        extract(spark, tmp_path, archives, listed=[archive("artist-1.tar.xz", [])])
    with pytest.raises(MissingVotesError, match="line 1 of mbdump/records"):
        extract(spark, tmp_path, archives)
    assert list(tmp_path.iterdir()) == []


@pytest.fixture(scope="module")
def dump_lines(data_dir):
    """Return the stored dump's record lines, unpacked using only the standard library."""
    lines = []
    for archive_row in read_input_rows(data_dir, "dump_archives"):
        if archive_row["dump"] != ingest.DEFAULT_DUMP:
            continue
        with tarfile.open(fileobj=io.BytesIO(archive_row["content"])) as tar:
            for member in (
                m for m in tar if m.isreg() and m.name.startswith("mbdump/")
            ):
                for line_number, line in enumerate(
                    tar.extractfile(member).read().split(b"\n"), 1
                ):
                    lines.append(
                        (
                            archive_row["file_name"],
                            member.name,
                            line_number,
                            line.strip().decode(),
                        )
                    )
    return [line for line in lines if line[-1].startswith("{")]


def records_by_status(dump_lines, entity):
    by_status = {"kept": [], "dropped": [], "malformed": []}
    for text in (line[-1] for line in dump_lines if line[0].startswith(entity)):
        try:
            record = json.loads(text, strict=False)
        except ValueError:
            by_status["malformed"].append(text)
            continue
        record_type = record.get("type", record.get("primary-type"))
        is_supported = record_type in ("Group", "Orchestra", "Choir", "Album")
        by_status["kept" if is_supported else "dropped"].append(record)
    return by_status


def at(record, path):
    for key in path.split("."):
        record = (record or {}).get(key)
    return record


def format_entries(entries, *paths):
    values = (
        [at(entry, path) for path in paths] if paths else [entry]
        for entry in entries or []
    )
    return ";".join(
        "|".join("~" if v is None else str(v) for v in entry) for entry in values
    )


def test_dump_scan_and_counts_match_reference(spark, data_dir, dump_lines):
    assert row_multiset(ingest.scan_archives(spark, data_dir)) == Counter(dump_lines)
    assert row_multiset(ingest.extract_dump(spark, data_dir)) == Counter(
        (entity, *map(len, records_by_status(dump_lines, entity).values()))
        for entity in ("artist", "release-group")
    )


def test_artist_projection_and_relation_counts_match_reference(
    spark, data_dir, dump_lines
):
    artists = records_by_status(dump_lines, "artist")["kept"]
    paths = "id name type life-span.begin life-span.end life-span.ended country begin-area.name"
    expected = Counter()
    for record in artists:
        memberships = [
            r
            for r in record.get("relations") or []
            if r.get("type") == "member of band"
        ]
        genres = format_entries(record.get("genres"), "id", "name", "count")
        formatted_arrays = genres, format_entries(
            memberships, "artist.id", "begin", "end"
        )
        expected[*(at(record, path) for path in paths.split()), *formatted_arrays] += 1
    assert row_multiset(ingest.project_artists(spark, data_dir)) == expected

    relations = [
        (relation.get("type"), record["id"], at(relation, "artist.id"))
        for record in artists
        for relation in record.get("relations") or []
    ]
    assert row_multiset(ingest.relation_type_counts(spark, data_dir)) == Counter(
        (
            relation_type,
            count,
            sum(
                t == relation_type and target_id is not None
                for t, _, target_id in relations
            ),
            len({band_id for t, band_id, _ in relations if t == relation_type}),
            relation_type == "member of band",
        )
        for relation_type, count in Counter(t for t, _, _ in relations).items()
    )


def test_release_projection_matches_reference(spark, data_dir, dump_lines):
    assert row_multiset(ingest.project_releases(spark, data_dir)) == Counter(
        (
            *(record.get(key) for key in ("id", "title", "first-release-date")),
            format_entries(record.get("secondary-types")),
            format_entries(record.get("artist-credit"), "artist.id"),
        )
        for record in records_by_status(dump_lines, "release-group")["kept"]
    )
