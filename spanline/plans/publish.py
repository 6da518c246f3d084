"""Publishing job: run the quality gate on a stored build, then write the delivery."""

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.operators.lifespan import DATE_ANOMALIES, REJECTED_INFERENCES
from spanline.params import DEFAULT_PARAMS, BuildParams
from spanline.plans.catalogue import Catalogue, build_catalogue
from spanline.plans.delivery import Delivery, begin_delivery, write_data_sets
from spanline.plans.inputs import Inputs
from spanline.plans.progress import (
    FILES_WRITTEN,
    GATE_PASSED,
    PUBLISHED,
    log_step,
    logger,
)
from spanline.plans.validate import ValidationResult, validate
from spanline.quality.counts import CountSummary, summarise_counts
from spanline.quality.expectations import DEFAULT_EXPECTATIONS, Expectations
from spanline.schemas import CORRECTION_COLUMNS
from spanline.session import run_in_parallel
from spanline.sinks.manifest import write_manifest
from spanline.storage.scratch import scratch_scope


@dataclass(frozen=True)
class Provenance:
    """Source metadata recorded in a delivery's manifest. Omitted fields remain null.

    ``archive_sha256`` has two columns: file name and digest. ``corrections_sha256`` is the digest
    of the corrections source file; if omitted, the correction rows are hashed instead.
    """

    dump: str | None = None
    archive_sha256: DataFrame | None = None
    git_sha: str | None = None
    corrections_sha256: str | None = None


UNKNOWN_PROVENANCE = Provenance()


@dataclass(frozen=True)
class Publication:
    """The result of a publish attempt. ``delivery`` is None if the quality gate failed."""

    verdict: ValidationResult
    counts: CountSummary
    delivery: Delivery | None = None

    @property
    def refusals(self) -> list[str]:
        """The reasons the quality gate failed, or an empty list if it passed."""
        reasons = [
            f"{name}: {n} offending row(s)" for name, n in self.verdict.failed.items()
        ]
        if self.counts.match is False:
            reasons.append(
                "the rows loaded contradict the counts recorded at extraction"
            )
        return reasons


def compute_corrections_digest(corrections: DataFrame | None) -> str | None:
    """Return a SHA-256 digest of the corrections, independent of row order and file format.

    Row digests are summed per 32-bit word, so no task has to collect or sort all the rows.
    """
    if corrections is None:
        return None
    digests = corrections.select(
        F.sha2(F.to_json(F.struct(*CORRECTION_COLUMNS)), 256).alias("hex")
    )
    sums = (
        f"sum(CAST(conv(substr(hex, {k}, 8), 16, 10) AS decimal(28)))"
        for k in range(1, 64, 8)
    )
    return digests.selectExpr(f"sha2(concat_ws(',', {', '.join(sums)}), 256)").first()[
        0
    ]


def build_manifest_entries(
    catalogue: Catalogue,
    inputs: Inputs,
    rows_written: Mapping[str, int],
    counts: CountSummary,
    origin: Provenance = UNKNOWN_PROVENANCE,
) -> dict[str, Any]:
    """Build the manifest entries: provenance, parameters, row counts, anomalies and exclusions."""
    return {
        "dump": origin.dump,
        "git_sha": origin.git_sha,
        "corrections_sha256": origin.corrections_sha256
        or compute_corrections_digest(inputs.corrections),
        "parameters": asdict(catalogue.params),
        "inputs": {
            "rows_loaded": counts.rows_loaded,
            "extraction": counts.recorded,
            "extraction_matches_rows_loaded": counts.match,
        },
        "counts": dict(rows_written),
        "r2_anomalies": {name: catalogue.losses[name] for name in DATE_ANOMALIES},
        "neutralised_inferences": {
            name: catalogue.losses[name] for name in REJECTED_INFERENCES
        },
        "density_exclusions": dict(catalogue.exclusions),
        "archive_sha256": origin.archive_sha256,
    }


@scratch_scope()
def publish(
    catalogue: Catalogue,
    inputs: Inputs,
    root: str,
    report_folder: str,
    *,
    origin: Provenance = UNKNOWN_PROVENANCE,
    expected: Expectations = DEFAULT_EXPECTATIONS,
    on_step: Callable[[str], None] = log_step,
) -> Publication:
    """Publish ``catalogue`` as a new version under ``root`` if it passes the quality gate.

    The gate fails if any check finds violations or the loaded row counts differ from a count
    record. On failure, the report is in ``report_folder`` and ``root`` is left unchanged.
    """
    spark = inputs.spark
    validation_result, counts = run_in_parallel(
        spark,
        lambda: validate(catalogue, inputs, report_folder, expected),
        lambda: summarise_counts(
            inputs.raw_artists, inputs.raw_releases, inputs.count_records
        ),
    )
    gate_result = Publication(validation_result, counts)
    if gate_result.refusals:
        logger.warning("not published: %s", "; ".join(gate_result.refusals))
        return gate_result
    on_step(GATE_PASSED)

    target = begin_delivery(spark, root)
    rows_written = write_data_sets(catalogue.tables, target)
    on_step(FILES_WRITTEN)
    write_manifest(
        spark,
        target,
        build_manifest_entries(catalogue, inputs, rows_written, counts, origin),
    )
    on_step(PUBLISHED)
    return Publication(validation_result, counts, Delivery(spark, target.folder))


@scratch_scope()
def build_and_publish(
    inputs: Inputs,
    work_folder: str,
    root: str,
    params: BuildParams = DEFAULT_PARAMS,
    *,
    origin: Provenance = UNKNOWN_PROVENANCE,
    expected: Expectations = DEFAULT_EXPECTATIONS,
) -> Publication:
    """Build a catalogue from ``inputs`` in ``work_folder``, validate it and publish to ``root``."""
    inputs = inputs.staged()
    catalogue = build_catalogue(inputs, f"{work_folder}/catalogue", params)
    report_folder = f"{work_folder}/checks"
    return publish(
        catalogue, inputs, root, report_folder, origin=origin, expected=expected
    )
