"""Queries over web deliveries from external producers."""

from pyspark.sql import DataFrame, SparkSession

from spanline.plans.intake import import_link_blobs
from spanline.plans.sync import sync_sites
from spanline.sources.tables import read_table
from spanline.sources.web_blobs import validate_blobs
from spanline.storage.scratch import new_folder


def triage_blob_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery's timeline, ID and link files, reporting why any are unreadable."""
    return validate_blobs(read_table(spark, data_dir, "web_files"))


def decode_link_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the links of every valid delivery, using IDs that are stable across deliveries."""
    web_files = read_table(spark, data_dir, "web_files")
    return import_link_blobs(web_files, new_folder(spark, "links")).read("links")


def sync_web_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync each site's deliveries in order and report what it serves after each attempt."""
    folder = new_folder(spark, "sites")
    web_files = read_table(spark, data_dir, "web_files")
    return sync_sites(web_files, f"{folder}/served", f"{folder}/reports").read("offers")
