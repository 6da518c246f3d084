"""Find obsolete files left by reruns, aborted attempts and compaction, without deleting them."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanline.sinks.manifest import MANIFEST_FILE
from spanline.sources.stored_files import list_files
from spanline.storage.store import TableStore
from spanline.storage.versions import Versions


def expired_files(spark: SparkSession, root: str, keep: int = 1) -> DataFrame:
    """List the files in a store or delivery that its latest ``keep`` versions do not need.

    These are the files of superseded versions and aborted attempts, excluding table folders still
    referenced by a retained version. Paths that do not match the version naming pattern, such as a
    streaming checkpoint, are never listed. Returns the ``list_files`` columns plus ``folder``, each
    file's highest-level folder that can be deleted entirely. Must not run while a job is writing
    to ``root``.
    """
    if keep < 1:
        raise ValueError("at least the version that readers see must be kept")
    snapshots = list(islice(TableStore(spark, root).history(), keep))
    retained = [s.folder for s in snapshots] or islice(
        Versions(spark, root, MANIFEST_FILE).finished(), keep
    )
    in_use = sorted(
        {folder for snapshot in snapshots for folder in snapshot.table_folders()}
    )

    top_dir, table_dir = (
        F.substring_index("file_path", "/", depth) for depth in (1, 2)
    )
    version = F.regexp_extract(top_dir, r"^(v[0-9]+)(\.pending|\.dump)?$", 1)
    is_retained = version.isin(
        [folder.split("/")[-1] for folder in retained]
    ) & ~top_dir.endswith(".pending")
    partly_in_use = top_dir.isin([folder.split("/")[0] for folder in in_use])
    expired = list_files(spark, root).where(
        (version != "") & ~is_retained & ~table_dir.isin(in_use)
    )
    return expired.withColumn(
        "folder", F.when(partly_in_use, table_dir).otherwise(top_dir)
    )
