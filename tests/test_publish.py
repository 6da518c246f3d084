"""Tests for published deliveries: contents, quality gate and reproducibility."""

import gzip
import hashlib
import json
import shutil
from collections import Counter
from dataclasses import asdict, replace

import pyarrow as pa
import pytest

from spanline.operators.bands import BAND_COLUMNS
from spanline.params import DEFAULT_PARAMS
from spanline.plans.control import compare_with_baseline, write_baseline
from spanline.plans.delivery import Delivery, compare_deliveries
from spanline.plans.publish import (
    Provenance,
    build_and_publish,
    compute_corrections_digest,
    publish,
)
from tests.small_catalogue import ARTISTS, CORRECTIONS, RELEASES, ROW_COUNTS
from tests.support import (
    row_multiset,
    collect_by_key,
    read_folder_bytes,
    create_df,
    make_inputs,
    to_local_path,
)

PROVENANCE = Provenance(git_sha="abc123")


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return str(tmp_path_factory.mktemp("deliveries"))


@pytest.fixture(scope="module")
def delivery(small_catalogue, small_inputs, root, tmp_path_factory):
    reports_dir = str(tmp_path_factory.mktemp("checks"))
    return publish(
        small_catalogue, small_inputs, root, reports_dir, origin=PROVENANCE
    ).delivery


def test_all_datasets_are_published(delivery):
    web_counts = {
        name: ROW_COUNTS[name] for name in ("genres", "density", "frieze", "lineage")
    }
    web_counts |= {"bands_timeline": 4, "bands_rest": 2, "frieze_ids": 3}
    expected_counts = ROW_COUNTS | {f"web/{name}": n for name, n in web_counts.items()}
    summary = collect_by_key(delivery.summary(), "data_set", "n_rows", "digests_match")
    assert summary == {dataset: (n, True) for dataset, n in expected_counts.items()}
    assert delivery.misalignments().isEmpty()


def test_density_can_be_recomputed_from_web_exports(delivery):
    files = read_folder_bytes(delivery.folder)
    bands, genres, density = (
        pa.table(
            json.loads(gzip.decompress(files[f"web/{name}/part-00000000.json.gz"]))
        )
        for name in ("bands_timeline", "genres", "density")
    )
    assert bands.column_names == [*BAND_COLUMNS, "genres"]
    eligible = {
        genre["genre_mbid"] for genre in genres.to_pylist() if genre["density_eligible"]
    }
    recomputed = Counter(
        (genre["mbid"], year)
        for band in bands.to_pylist()
        for genre in band["genres"]
        for year in range(band["y0"], band["y_presence_end"] + 1)
        if band["type"] == "Group" and genre["mbid"] in eligible
    )
    assert recomputed == {
        (row["genre_mbid"], row["year"]): row["present"] for row in density.to_pylist()
    }


def test_manifest_matches_published_files(delivery, small_inputs):
    files = read_folder_bytes(delivery.folder)
    manifest = json.loads(files.pop("manifest.json"))
    date_issues = manifest.pop("r2_anomalies") | manifest.pop("neutralised_inferences")
    assert len(date_issues) == 10
    assert {name for name, n in date_issues.items() if n} == {
        "begin_illegible",
        "begin_below_min_year",
    }
    assert manifest == {
        "dump": None,
        "archive_sha256": None,
        "git_sha": "abc123",
        "corrections_sha256": compute_corrections_digest(small_inputs.corrections),
        "parameters": asdict(DEFAULT_PARAMS),
        "inputs": {
            "rows_loaded": {
                "raw_artists": len(ARTISTS),
                "raw_release_groups": len(RELEASES),
            },
            "extraction": None,
            "extraction_matches_rows_loaded": None,
        },
        "counts": ROW_COUNTS,
        "density_exclusions": {"genres": 1, "band_genre_pairs": 2},
        "output_sha256": {
            path: hashlib.sha256(data).hexdigest() for path, data in files.items()
        },
    }


def test_rejected_publish_leaves_output_unchanged(
    spark, small_catalogue, small_inputs, delivery, root, tmp_path
):
    before = read_folder_bytes(root)
    record = json.dumps(
        {"artists_kept": len(ARTISTS) + 1, "release_groups_kept": len(RELEASES)}
    )
    records = create_df(spark, "extraction_records", [(1, record)])
    truncated_inputs = replace(small_inputs, count_records=records)
    result = publish(small_catalogue, truncated_inputs, root, str(tmp_path))
    assert (result.delivery, result.verdict.passed, result.counts.match) == (
        None,
        True,
        False,
    )

    duplicated_inputs = replace(
        small_inputs, corrections=create_df(spark, "corrections", CORRECTIONS * 2)
    )
    result = publish(small_catalogue, duplicated_inputs, root, str(tmp_path))
    assert result.refusals == ["corrections_duplicate: 1 offending row(s)"]
    assert result.delivery is None
    assert read_folder_bytes(root) == before
    assert Delivery.latest(spark, root) == delivery


def test_output_is_byte_identical_across_input_orders_and_plans(
    spark, delivery, tmp_path, as_if_large
):
    reordered_inputs = make_inputs(spark, ARTISTS[::-1], RELEASES[::-1], CORRECTIONS)
    result = build_and_publish(
        reordered_inputs, f"{tmp_path}/work", f"{tmp_path}/out", origin=PROVENANCE
    )
    assert read_folder_bytes(result.delivery.folder) == read_folder_bytes(
        delivery.folder
    )


def test_audit_and_comparison_detect_tampering(spark, delivery, tmp_path):
    copy_dir = shutil.copytree(to_local_path(delivery.folder), tmp_path / "v000001")
    shutil.copy(
        copy_dir / "albums/part-00000000.parquet",
        copy_dir / "albums/part-00000001.parquet",
    )
    with (copy_dir / "web/frieze_ids/part-00000000.bin").open("ab") as ids_file:
        ids_file.write(b"\0")
    tampered = Delivery.latest(spark, str(tmp_path))
    failures = tampered.audit().where("status != 'ok'")
    assert collect_by_key(failures, "data_set", "status") == {
        "albums": "stale",
        "web/frieze_ids": "altered",
    }
    mismatches = compare_deliveries(delivery, tampered).where(
        "NOT (same_paths AND same_bytes)"
    )
    assert collect_by_key(mismatches, *mismatches.columns) == {
        "albums": (4, False, True, 2),
        "web/frieze_ids": (3, True, False, 1),
    }


def test_corrections_digest_depends_on_content_not_row_order(spark):
    def compute_digest(rows):
        return compute_corrections_digest(create_df(spark, "corrections", rows))

    rows = [("a", "begin", "1990"), ("b", "end", None)]
    assert compute_digest(rows) == compute_digest(rows[::-1])
    assert (
        len(
            {
                compute_digest(rows),
                compute_digest(rows[:1]),
                compute_digest(rows * 2),
                compute_digest([]),
            }
        )
        == 4
    )


def test_baseline_detects_drift_and_cannot_be_overwritten(small_catalogue, tmp_path):
    tables = small_catalogue.tables
    baseline_dir = f"{tmp_path}/baseline"
    write_baseline(tables, baseline_dir)
    drifted = {**tables, "lineage": tables["lineage"].where("shared = 1")}
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_baseline(drifted, baseline_dir)
    assert row_multiset(
        compare_with_baseline(drifted, baseline_dir).where("NOT ok")
    ) == {
        ("lineage", 2, 1, -1, False): 1,
        ("strong_links", 1, 0, -1, False): 1,
    }


def test_audit_detects_empty_and_hidden_files(spark, delivery, tmp_path):
    copy_dir = shutil.copytree(to_local_path(delivery.folder), tmp_path / "v000001")
    unexpected_files = {
        "bands/_old.parquet": b"x",
        "albums/.x": b"x",
        "web/lineage/part-9.bin.gz": b"",
    }
    for name, content in {
        **unexpected_files,
        "web/genres/part-00000000.json.gz": b"",
    }.items():
        (copy_dir / name).write_bytes(content)
    tampered = Delivery.latest(spark, str(tmp_path))
    assert collect_by_key(
        tampered.audit().where("status != 'ok'"), "file_path", "status"
    ) == {
        **dict.fromkeys(unexpected_files, "stale"),
        "web/genres/part-00000000.json.gz": "altered",
    }
    assert collect_by_key(
        tampered.summary().where("NOT digests_match"), "data_set", "n_rows"
    ) == {
        **{name: ROW_COUNTS[name] for name in ("bands", "albums")},
        "web/lineage": ROW_COUNTS["lineage"],
        "web/genres": 0,
    }
