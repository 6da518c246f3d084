"""Tests for the columns a live catalogue shuffles and stores when lineage is disabled."""

from pyspark.sql import DataFrameWriter

from spanline.plans.refresh import start_live_catalogue
from spanline.storage.store import TableStore
from tests.support import row_multiset, settings
from tests.test_data_volume import exchanged_columns


def test_live_density_prunes_members_and_shuffles_credit_ids_as_binary(
    spark, small_inputs, small_catalogue, tmp_path, monkeypatch
):
    shuffled_columns = {}
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, **options):
        shuffled_columns[path.split("/")[-1]] = exchanged_columns(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        live = start_live_catalogue(
            TableStore(spark, str(tmp_path)), small_inputs, density=True
        )
    assert row_multiset(live.read("density")) == row_multiset(
        small_catalogue.tables["density"]
    )
    assert "members" in live.read("artists").columns
    assert (
        "members" not in shuffled_columns["bands"]
        and "members" not in live.read("bands").columns
    )
    assert (
        "mbid:binary" in shuffled_columns["credits"]
        and "mbid:string" not in shuffled_columns["credits"]
    )
