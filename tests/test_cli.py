"""Test every CLI command against files on disk. The dump and extraction are synthetic."""

import hashlib
import json

import pyarrow.parquet as pq
import pytest

from spanline.cli import main
from spanline.plans.catalogue import Catalogue
from spanline.plans.extract import Extraction
from spanline.sources.jsonl import RAW_TABLES
from spanline.storage.store import TableStore
from tests.support import (
    archive,
    arrow_table,
    artist_line,
    row_multiset,
    collect_by_key,
    deletion,
    release_line,
    checksum_rows,
    uuid,
)

ARCHIVES = [
    archive(
        "artist-1.tar.xz",
        [artist_line(uuid(1), "1980", None, ["rock"], ["ann"]), "{cut"],
    ),
    archive(
        "artist-2.tar.xz", [artist_line(uuid(2), None, None, ["rock"], ["ann"])] * 2
    ),
    archive(
        "release-group-1.tar.xz",
        [release_line("r", "1990", uuid(2)), '{"id": "single"}'],
    ),
]


@pytest.fixture
def home(tmp_path):
    base_dir = tmp_path / "with space"
    (base_dir / "archives").mkdir(parents=True)
    for name, _, content in ARCHIVES:
        (base_dir / "archives" / name).write_bytes(content)
    (base_dir / "checksums").write_text(
        "".join(f"{line}\n" for _, _, line in checksum_rows(ARCHIVES))
    )
    (base_dir / "corrections").write_text(
        f"mbid,field,value,why,source\n{uuid(1)},end,1982,,\n"
    )
    return base_dir


def run_command(base_dir):
    paths = ("archives", "checksums", "corrections", "work", "deliveries")
    options = [f"--{name}={base_dir / name}" for name in paths]
    return main(["run", "--dump=d1", "--git-sha=abc123", *options])


def test_checksum_mismatch_aborts_run_before_any_write(spark, home, caplog):
    (home / "archives/artist-2.tar.xz").write_bytes(ARCHIVES[0][2])
    assert run_command(home) == 1
    assert "artist-2.tar.xz: mismatch" in caplog.text
    assert not (home / "work").exists() and not (home / "deliveries").exists()


def write_jsonl(output_dir, artists, releases):
    paths = [output_dir / "artists.jsonl", output_dir / "releases.jsonl"]
    for path, records in zip(paths, (artists, releases), strict=True):
        path.write_text("\n".join(map(json.dumps, records)))
    return ["--jsonl", *map(str, paths)]


@pytest.fixture
def jsonl(tmp_path):
    """Write a two-band JSONL extraction with short date field names and return its CLI args."""
    band = {
        "type": "Group",
        "genres": [{"mbid": "g"}],
        "members": [{"mbid": "p", "end": "1985"}],
    }
    artists = [
        band | {"mbid": uuid(1), "begin": "1980"},
        band | {"mbid": uuid(2), "end": "1995"},
    ]
    return write_jsonl(
        tmp_path, artists, [{"mbid": "r", "date": "1990", "artists": [uuid(2)]}]
    )


def test_subset_builds_but_drifts_from_full_dataset_baseline(spark, jsonl, tmp_path):
    options = [f"--work={tmp_path}/work", f"--baseline={tmp_path}/baseline"]
    assert main(["build", *jsonl, *options]) == 0

    (tmp_path / "ids").write_text(uuid(2))
    assert (
        main(["subset", *jsonl, f"--ids={tmp_path}/ids", f"--out={tmp_path}/cut"]) == 0
    )
    subset_paths = [f"{tmp_path}/cut/{name}" for name in RAW_TABLES]
    assert main(["build", "--jsonl", *subset_paths, *options]) == 1
    tables = Catalogue.latest(spark, f"{tmp_path}/work/catalogue").tables
    assert collect_by_key(tables["bands"], "mbid", "y0", "y_end") == {
        uuid(2): (1990, 1995)
    }
    assert collect_by_key(tables["members"], "person_mbid", "y_begin", "y_end") == {
        "p": (None, 1985)
    }


def test_truncated_extraction_is_not_published(spark, jsonl, tmp_path, caplog):
    (tmp_path / "counts").write_text('{"artists_kept": 3, "release_groups_kept": 1}')
    options = [f"--work={tmp_path}/work", f"--deliveries={tmp_path}/deliveries"]
    assert main(["publish", *jsonl, f"--count-record={tmp_path}/counts", *options]) == 1
    assert "contradict the counts" in caplog.text
    assert main(["audit", f"{tmp_path}/deliveries"]) == 1


def test_follow_command_applies_feed_updates(spark, jsonl, tmp_path):
    feed = arrow_table("dump_updates", [deletion(1, "artist", uuid(2))])
    pq.write_table(feed, tmp_path / "dump_updates.parquet")
    assert (
        main(["follow", *jsonl, f"--feed={tmp_path}", f"--store={tmp_path}/live"]) == 0
    )
    snapshot = TableStore(spark, f"{tmp_path}/live").current()
    assert row_multiset(snapshot.read("density")) == {("g", 1980, 1): 1}
    assert row_multiset(snapshot.read("link_changes"), "change") == {("removed",): 1}


def test_extract_command_runs_standalone(spark, home):
    options = [f"--{name}={home / name}" for name in ("archives", "checksums", "out")]
    assert main(["extract", "--dump=d1", *options]) == 0
    assert Extraction.latest(spark, f"{home}/out", "d1").malformed_lines.count() == 1


def test_query_command_runs_named_query(spark, data_dir, tmp_path):
    assert (
        main(
            ["query", "verify_checksums", f"--data={data_dir}", f"--out={tmp_path}/out"]
        )
        == 0
    )
    assert "ok" in pq.read_table(tmp_path / "out")["status"].to_pylist()


def test_empty_and_hidden_archives_are_all_rejected_and_counted(spark, home, caplog):
    for name in ["artist-1", "_hidden", *(f"artist-{k}" for k in range(10, 17))]:
        (home / f"archives/{name}.tar.xz").write_bytes(b"")
    assert run_command(home) == 1
    assert (
        "9 archive(s) refused: 1 mismatch" in caplog.text
        and "8 unlisted" in caplog.text
    )
