"""Tests for table versioning, patches and scratch storage."""

from types import SimpleNamespace

import pytest

from spanline.cli import main
from spanline.session import run_in_parallel
from spanline.storage import store as table_store
from spanline.storage.scratch import CHECKPOINT_DIR, scratch_root, scratch_scope, stage
from spanline.storage.store import TableStore
from spanline.storage.streams import create_stream
from tests.support import (
    row_multiset,
    collect_by_key,
    read_folder_bytes,
    create_df,
    to_local_path,
)

ROW_SCHEMA = "key string, value int"
PATCH_SCHEMA = f"{ROW_SCHEMA}, removed boolean"


def test_draft_is_invisible_until_commit_and_old_versions_are_retained(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.begin().replace("t", create_df(spark, ROW_SCHEMA, [("abandoned", 0)]))
    assert store.latest() is None

    draft = store.begin()
    draft.replace_all(
        t=create_df(spark, ROW_SCHEMA, [("a", 1)]),
        untouched=create_df(spark, ROW_SCHEMA, []),
    )
    first_version = draft.commit(fact=1)
    draft = store.begin()
    draft.append("t", create_df(spark, ROW_SCHEMA, [("b", 2)]))
    assert row_multiset(store.current().read("t")) == {("a", 1): 1}
    draft.commit(other=2)

    assert collect_by_key(store.current().read("t"), "key", "value") == {"a": 1, "b": 2}
    assert store.current().note == {"fact": 1, "other": 2}
    assert store.current().read("untouched").count() == 0
    assert first_version.read("t").count() == 1
    assert "t" not in store.begin_empty().commit()


def test_patches_apply_in_order_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_store, "MAX_PATCHES", 2)
    store, expected = TableStore(spark, str(tmp_path)), {"a": 0, "b": 0, "c": 0}
    draft = store.begin()
    draft.replace("t", create_df(spark, ROW_SCHEMA, expected.items()))
    draft.commit()
    for patch in [{"a": 1, "b": None}, {"a": None, "d": 2}, {"a": 3}, {}, {"d": 5}]:
        draft = store.begin()
        rows = [(key, value, value is None) for key, value in patch.items()]
        draft.patch("t", create_df(spark, PATCH_SCHEMA, rows), ["key"])
        expected = {
            key: value for key, value in (expected | patch).items() if value is not None
        }
        assert collect_by_key(draft.commit().read("t"), "key", "value") == expected


def test_staging_uses_configured_checkpoint_dir(spark):
    (file,) = stage(spark.range(1, numPartitions=1), "probe").inputFiles()
    assert to_local_path(file).is_relative_to(spark.conf.get(CHECKPOINT_DIR))


def test_scratch_scope_deletes_only_files_staged_within_it(spark):
    outer_df = stage(spark.range(1), "before")
    with scratch_scope():
        (scoped_files,) = run_in_parallel(
            spark, lambda: stage(outer_df, "inside").inputFiles()
        )
    assert not any(to_local_path(file).exists() for file in scoped_files)
    assert outer_df.count() == stage(outer_df, "after").count() == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_write_leaves_no_output_file_and_retry_succeeds(tmp_path):
    paths = f"file:{tmp_path}/out/part", f"file:{tmp_path}/pending"
    with pytest.raises(ConnectionError), create_stream(*paths) as stream:
        stream.write(b"half")
        raise ConnectionError
    assert list((tmp_path / "out").iterdir()) == []
    with create_stream(*paths) as stream:
        stream.write(b"whole")
    assert (tmp_path / "out/part").read_bytes() == b"whole"


def test_expired_lists_only_folders_unreferenced_by_retained_versions(
    spark, tmp_path, capsys
):
    store = TableStore(spark, str(tmp_path))
    df = create_df(spark, ROW_SCHEMA, [("a", 1)])
    for table_names in (["kept", "replaced"], ["replaced"], ["replaced"]):
        draft = store.begin()
        draft.replace_all(**dict.fromkeys(table_names, df))
        draft.commit()
    for untracked_file in ("v000004/.hidden", "checkpoint/metadata"):
        (tmp_path / untracked_file).parent.mkdir()
        (tmp_path / untracked_file).touch()

    files_before = read_folder_bytes(tmp_path)
    for keep in (1, 2, 3):
        superseded = ["v000001/replaced", "v000002"][: 3 - keep]
        assert main(["expired", str(tmp_path), f"--keep={keep}"]) == 0
        expired_paths = [
            line
            for line in capsys.readouterr().out.split()
            if "commit.json" not in line
        ]
        assert expired_paths == [
            f"{tmp_path}/{folder}" for folder in [*superseded, "v000004"]
        ]
    assert read_folder_bytes(tmp_path) == files_before
