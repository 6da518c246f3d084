"""Physical plan tests that catch performance problems small datasets would not reveal."""

import io
import re
from contextlib import redirect_stdout

import pytest

from spanline.operators import indexing
from spanline.queries import checks, graphs, ingest, profile, tables

pytestmark = pytest.mark.usefixtures("as_if_large")


def explain_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def test_density_scans_each_input_once_and_joins_without_reshuffling(spark, data_dir):
    plan = explain_plan(tables.genre_density(spark, data_dir))
    assert plan.count("FileScan") == 3
    exchange_children = re.findall(r"Exchange [^\n]*\n[ :+-]*(\w+)", plan)
    assert len(exchange_children) == 6
    assert all(node.endswith("Aggregate") for node in exchange_children)


@pytest.mark.parametrize(
    "query",
    [
        tables.genre_density,
        tables.build_bands,
        tables.build_albums,
        tables.build_genres,
        tables.build_members,
        profile.album_rule_losses,
        profile.late_live_bands,
        graphs.genre_cooccurrence,
        checks.check_members,
        ingest.verify_checksums,
    ],
)
def test_plan_avoids_python_udfs_nested_loop_joins_and_single_partition(
    spark, data_dir, query
):
    plan = explain_plan(query(spark, data_dir))
    assert not re.search("Python|Arrow|NestedLoop|Cartesian|SinglePartition", plan)


def test_counting_rows_reads_one_column(spark, data_dir):
    plan = explain_plan(ingest.reconcile_counts(spark, data_dir), "formatted")
    assert plan.count("ReadSchema: struct<shard_id:bigint>") == 2


def test_dump_filter_is_pushed_down_to_scan(spark, data_dir):
    plan = explain_plan(ingest.scan_archives(spark, data_dir, "d1"), "formatted")
    assert "EqualTo(dump,d1)" in plan


def test_screening_shuffles_only_columns_required_for_density(spark, data_dir):
    plan = explain_plan(tables.genre_density(spark, data_dir), "formatted")
    aggregated_columns = set(re.findall(r"partial_first\((\w+)", plan))
    assert "release_date" in aggregated_columns and not aggregated_columns & {
        "title",
        "members",
        "name",
        "shard_id",
    }
    exchange_inputs = re.findall(r"\) Exchange\nInput[^\n]*", plan)
    assert exchange_inputs and not re.search("title|members", "".join(exchange_inputs))


def test_albums_do_not_rescan_raw_releases(spark, data_dir):
    assert "raw_release_groups" not in explain_plan(
        tables.build_albums(spark, data_dir), "formatted"
    )


def test_ranking_and_duplicate_key_detection_share_one_shuffle_and_sort(
    spark, monkeypatch
):
    plans, original_stage = [], indexing.stage
    monkeypatch.setattr(
        indexing,
        "stage",
        lambda df, name: plans.append(explain_plan(df)) or original_stage(df, name),
    )
    input_df = spark.range(9).selectExpr("nullif(id % 4, 0) AS a", "string(id) AS b")
    indexing.with_rank_and_copies(input_df, ["a", "b"], "rank", "copies")
    assert [(plan.count("Exchange"), plan.count("Sort ")) for plan in plans] == [(1, 1)]
