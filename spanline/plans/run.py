"""End-to-end pipeline from a dump's archives to a validated, published delivery."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.params import DEFAULT_PARAMS, BuildParams
from spanline.plans.catalogue import Catalogue, build_catalogue
from spanline.plans.extract import Extraction, extract_dump
from spanline.plans.inputs import Inputs
from spanline.plans.progress import (
    CATALOGUE_BUILT,
    CATALOGUE_REUSED,
    EXTRACTION_REUSED,
    log_step,
)
from spanline.plans.publish import (
    Provenance,
    Publication,
    compute_corrections_digest,
    publish,
)
from spanline.quality.expectations import DEFAULT_EXPECTATIONS, Expectations
from spanline.sources.checksums import listed_checksums
from spanline.storage.scratch import scratch_scope


@dataclass(frozen=True)
class RunResult:
    """The extraction and publish result of a pipeline run."""

    extraction: Extraction
    publication: Publication


@scratch_scope()
def run_dump(
    archives: DataFrame,
    sums: DataFrame,
    corrections: DataFrame | None,
    dump: str,
    work_folder: str,
    delivery_folder: str,
    params: BuildParams = DEFAULT_PARAMS,
    *,
    git_sha: str | None = None,
    corrections_sha256: str | None = None,
    expected: Expectations = DEFAULT_EXPECTATIONS,
    on_step: Callable[[str], None] = log_step,
) -> RunResult:
    """Extract, build, validate and publish ``dump`` under ``delivery_folder/dump``.

    The job can be interrupted at any point and restarted with the same folders. It reuses a
    completed extraction of the dump. If ``git_sha`` is given, it also reuses a completed build
    with the same commit, extraction, corrections and parameters. The quality gate always runs.
    """
    spark = archives.sparkSession
    extraction_folder = f"{work_folder}/extraction"
    extraction = Extraction.latest(spark, extraction_folder, dump)
    if extraction is None:
        extraction = extract_dump(archives, sums, dump, extraction_folder, on_step)
    else:
        on_step(EXTRACTION_REUSED)

    inputs = Inputs.of(
        extraction.artists, extraction.releases, corrections, extraction.count_records()
    ).staged()
    source = {
        "extraction": extraction.folder,
        "corrections": compute_corrections_digest(corrections),
        "git_sha": git_sha,
    }
    catalogue_folder = f"{work_folder}/catalogue/{dump}"
    catalogue = Catalogue.latest(spark, catalogue_folder) if git_sha else None
    if catalogue is not None and (catalogue.source, catalogue.params) == (
        source,
        params,
    ):
        on_step(CATALOGUE_REUSED)
    else:
        catalogue = build_catalogue(inputs, catalogue_folder, params, source=source)
        on_step(CATALOGUE_BUILT)

    archive_checksums = listed_checksums(sums.where(F.col("dump") == dump)).drop("dump")
    publish_result = publish(
        catalogue,
        inputs,
        f"{delivery_folder}/{dump}",
        f"{work_folder}/checks/{dump}",
        origin=Provenance(dump, archive_checksums, git_sha, corrections_sha256),
        expected=expected,
        on_step=on_step,
    )
    return RunResult(extraction, publish_result)
