"""Queries that run the batch jobs end to end and summarise their persisted output."""

from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spanline.operators.frames import create_literal_df
from spanline.params import DEFAULT_PARAMS, BuildParams
from spanline.plans import catalogue, control
from spanline.plans.delivery import begin_delivery, write_archive_tables
from spanline.plans.inputs import Inputs
from spanline.plans.publish import build_and_publish, build_manifest_entries
from spanline.plans.run import run_dump
from spanline.plans.validate import CHECK_NAMES, ValidationResult, validate
from spanline.quality.counts import summarise_counts
from spanline.queries.checks import gate_violations_sql, year_violations_sql
from spanline.queries.ingest import DEFAULT_DUMP
from spanline.queries.profile import LOSS_COUNTERS_SELECT
from spanline.queries.shared_sql import (
    BUILD_CTES,
    UNCORRECTED_BUILD_CTES,
    render_build_ctes,
    figures,
    with_build_ctes,
    compose_sql,
)
from spanline.session import run_in_parallel
from spanline.sinks.manifest import read_manifest_metrics, write_manifest
from spanline.sources.tables import read_table
from spanline.storage.scratch import new_folder

RELAXED_PARAMS = BuildParams(
    min_year=1700, dump_year=2100, multi_artist_drop_limit=80.0, min_candidate_credits=5
)


def run_dump_to_delivery(
    spark: SparkSession,
    data_dir: str,
    dump: str = DEFAULT_DUMP,
    params: BuildParams = DEFAULT_PARAMS,
    folder: str | None = None,
) -> DataFrame:
    """Run the full pipeline on a dump and return its extraction counts and delivery metrics.

    Rerunning with the same ``folder`` reuses the completed extraction and repeats the build.
    """
    table_names = ("dump_archives", "archive_sums", "corrections")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    folder = folder or new_folder(spark, "run")
    run = run_dump(*tables, dump, f"{folder}/work", f"{folder}/deliveries", params)

    delivery = run.publication.delivery
    metrics = {
        **run.extraction.recorded_counts(),
        "published": int(delivery is not None),
    }
    rows = ({"metric": metric, "value": value} for metric, value in metrics.items())
    summary_df = create_literal_df(spark, rows, "metric string, value bigint")
    if delivery is None:
        return summary_df
    return summary_df.union(control.compute_control_metrics(delivery.tables()))


def build_catalogue(
    spark: SparkSession, data_dir: str, params: BuildParams = DEFAULT_PARAMS
) -> DataFrame:
    """Build and write all derived tables, and return their control metrics."""
    inputs = Inputs.read(spark, data_dir)
    built_catalogue = catalogue.build_catalogue(
        inputs, new_folder(spark, "catalogue"), params
    )
    return control.compute_control_metrics(built_catalogue.tables)


BUILD_CATALOGUE_SQL = with_build_ctes(figures())


def validate_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks on the standard build and on a relaxed one, which must not mask violations."""
    inputs = Inputs.read(spark, data_dir).staged()

    def build_and_validate(params: BuildParams) -> ValidationResult:
        folder = new_folder(spark, "validation")
        built_catalogue = catalogue.build_catalogue(
            inputs, f"{folder}/catalogue", params
        )
        return validate(built_catalogue, inputs, f"{folder}/checks")

    builds = {"standard": DEFAULT_PARAMS, "loose": RELAXED_PARAMS}
    results = run_in_parallel(
        spark, *(partial(build_and_validate, p) for p in builds.values())
    )
    rows = (
        {"build": build, "check_name": check, "n_offences": count, "passed": count == 0}
        for build, result in zip(builds, results, strict=True)
        for check, count in result.offences.items()
    )
    schema = "build string, check_name string, n_offences bigint, passed boolean"
    return create_literal_df(spark, rows, schema)


# A build's tables are mutually consistent, so only its thresholds and inputs can cause violations.
VALIDATE_BUILD_SQL = compose_sql(
    BUILD_CTES,
    render_build_ctes("loose_", RELAXED_PARAMS),
    "builds AS (SELECT unnest(['standard', 'loose']) AS build)",
    f"""found AS (
    SELECT 'loose' AS build, check_name FROM ({year_violations_sql("loose_")})
    UNION ALL SELECT 'loose', check_name FROM ({gate_violations_sql("loose_")})
    UNION ALL SELECT build, 'frieze_mbid_unencodable' FROM (
        SELECT 'standard' AS build, mbid FROM timeline
        UNION ALL SELECT 'loose', mbid FROM loose_timeline
    ) WHERE try_cast(mbid AS UUID)::TEXT IS DISTINCT FROM mbid
    UNION ALL SELECT build, check_name FROM builds, (
        SELECT 'corrections_invalid' AS check_name FROM corrections
        WHERE (mbid IN (SELECT mbid FROM raw_artists)
            AND ifnull(field, 'end') IN ('begin', 'end')) IS NOT TRUE
        UNION ALL SELECT 'corrections_file_too_large' WHERE (SELECT count(*) FROM corrections) > 50
        UNION ALL SELECT 'corrections_duplicate' FROM corrections
        QUALIFY row_number() OVER (PARTITION BY mbid, field) = 2))""",
    select=f"""
SELECT build, check_name, count(found.build) AS n_offences, n_offences = 0 AS passed
FROM builds CROSS JOIN (SELECT unnest({list(CHECK_NAMES)}) AS check_name)
LEFT JOIN found USING (build, check_name) GROUP BY build, check_name""",
)


def publish_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and publish, then summarise each data set as read back (empty if rejected)."""
    folder = new_folder(spark, "publish")
    inputs = Inputs.read(spark, data_dir)
    delivery = build_and_publish(
        inputs, f"{folder}/work", f"{folder}/deliveries"
    ).delivery
    if delivery is None:
        return create_literal_df(
            spark, [], "data_set string, n_rows bigint, digests_match boolean"
        )
    return delivery.summary()


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an uncorrected build's metrics as a baseline and compare the corrected build to it."""
    inputs = Inputs.read(spark, data_dir).staged()
    folder = new_folder(spark, "control")

    def write_uncorrected_baseline() -> None:
        baseline = catalogue.build_catalogue(
            replace(inputs, corrections=None), f"{folder}/plain"
        )
        control.write_baseline(baseline.tables, f"{folder}/baseline")

    _, corrected = run_in_parallel(
        spark,
        write_uncorrected_baseline,
        lambda: catalogue.build_catalogue(inputs, f"{folder}/corrected"),
    )
    return control.compare_with_baseline(corrected.tables, f"{folder}/baseline")


def _baseline_sql(prefix: str) -> str:
    return f"""{figures(prefix)}
    UNION ALL SELECT 'y0_declared', count(y0_declared) FROM {prefix}bands
    UNION ALL SELECT 'y0_first_album', count(y0) - count(y0_declared) FROM {prefix}bands
    UNION ALL SELECT 'y_end_declared', count(y_end_declared) FROM {prefix}bands
    UNION ALL SELECT 'y_end_last_album', count(y_end) - count(y_end_declared) FROM {prefix}bands"""


CONTROL_TOTALS_SQL = compose_sql(
    BUILD_CTES,
    UNCORRECTED_BUILD_CTES,
    select=f"""
SELECT metric, a.value AS expected, b.value AS actual, actual - expected AS difference,
       difference = 0 AS ok
FROM ({_baseline_sql("plain_")}) a JOIN ({_baseline_sql("")}) b USING (metric)""",
)


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive a build without validation, write its manifest, and read the metrics back."""
    inputs = Inputs.read(spark, data_dir)
    folder = new_folder(spark, "manifest")
    built_catalogue, counts = run_in_parallel(
        spark,
        lambda: catalogue.build_catalogue(inputs, f"{folder}/catalogue"),
        lambda: summarise_counts(
            inputs.raw_artists, inputs.raw_releases, inputs.count_records
        ),
    )
    target = begin_delivery(spark, f"{folder}/archive")
    rows_written = write_archive_tables(built_catalogue.tables, target)
    write_manifest(
        spark,
        target,
        build_manifest_entries(built_catalogue, inputs, rows_written, counts),
    )
    return read_manifest_metrics(spark, target.folder)


RUN_MANIFEST_SQL = with_build_ctes(f"""
SELECT 'counts' AS section, metric AS entry, value::DOUBLE AS value FROM ({figures()})
WHERE metric IN {list(catalogue.TABLE_KEYS)}
UNION ALL SELECT 'parameters', unnest({list(asdict(DEFAULT_PARAMS))}),
                 unnest({list(asdict(DEFAULT_PARAMS).values())})
UNION ALL SELECT 'rows_loaded', 'raw_artists', count(*) FROM raw_artists
UNION ALL SELECT 'rows_loaded', 'raw_release_groups', count(*) FROM raw_release_groups
UNION ALL SELECT if(counter LIKE '%album%', 'neutralised_inferences', 'r2_anomalies'), *
FROM ({LOSS_COUNTERS_SELECT})
UNION ALL SELECT 'density_exclusions', unnest(['genres', 'band_genre_pairs']),
                 unnest([count(*), ifnull(sum(n_bands), 0)])
FROM genres WHERE NOT density_eligible""")
