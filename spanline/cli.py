"""The command line. Every path may be any URI that Spark can read.

The exit status is 0 on success and 1 when the data was refused.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from spanline.errors import DataError
from spanline.params import BuildParams
from spanline.plans.catalogue import build_catalogue
from spanline.plans.control import (
    compare_with_baseline,
    compute_control_metrics,
    write_baseline,
)
from spanline.plans.delivery import Delivery
from spanline.plans.extract import extract_dump
from spanline.plans.inputs import Inputs
from spanline.plans.intake import write_subset
from spanline.plans.progress import logger
from spanline.plans.publish import Provenance, Publication, build_and_publish
from spanline.plans.refresh import start_live_catalogue
from spanline.plans.run import run_dump
from spanline.plans.sync import sync_sites
from spanline.plans.validate import validate
from spanline.quality.counts import build_single_count_record
from spanline.quality.expectations import DEFAULT_EXPECTATIONS, Expectations
from spanline.queries.registry import discover_queries
from spanline.session import get_session
from spanline.sources.archives import list_archives
from spanline.sources.checksums import read_checksum_file
from spanline.sources.corrections import hash_corrections_file, read_corrections
from spanline.sources.jsonl import read_artists, read_releases
from spanline.sources.tables import read_table, stream_table
from spanline.storage import files
from spanline.storage.expiry import expired_files
from spanline.storage.scratch import scratch_scope
from spanline.storage.store import TableStore
from spanline.streaming.feed import maintain_live_catalogue
from spanline.streaming.sink import drain

Args = argparse.Namespace
Parser = argparse.ArgumentParser


def _get_build_params(args: Args) -> BuildParams:
    return BuildParams(
        **{field.name: getattr(args, field.name) for field in fields(BuildParams)}
    )


def _get_expectations(args: Args) -> Expectations:
    return Expectations(last_year=args.expect_last_year)


def _read_dump_tables(spark: SparkSession, args: Args) -> tuple[DataFrame, DataFrame]:
    return (
        list_archives(spark, args.archives, args.dump),
        read_checksum_file(spark, args.checksums, args.dump),
    )


def _load_corrections(spark: SparkSession, args: Args) -> DataFrame | None:
    return read_corrections(spark, args.corrections) if args.corrections else None


def _load_inputs(spark: SparkSession, args: Args) -> Inputs:
    if args.data:
        has_records = files.exists(spark, f"{args.data}/extraction_records.parquet")
        inputs = Inputs.read(spark, args.data, count_records=has_records)
    else:
        inputs = Inputs.of(
            read_artists(spark, args.jsonl[0]), read_releases(spark, args.jsonl[1])
        )
    if args.corrections:
        inputs = replace(inputs, corrections=_load_corrections(spark, args))
    if args.count_record:
        record = build_single_count_record(
            spark, files.read_text(spark, args.count_record)
        )
        inputs = replace(inputs, count_records=record)
    return inputs


def _report_publication(publication: Publication) -> bool:
    if publication.delivery is not None:
        print(publication.delivery.folder)
    return publication.delivery is not None


def _is_clean(findings: DataFrame) -> bool:
    clean = findings.isEmpty()
    if not clean:
        findings.show(truncate=False)
    return clean


def run(spark: SparkSession, args: Args) -> bool:
    """Turn a dump's archives into a checked, published delivery."""
    outcome = run_dump(
        *_read_dump_tables(spark, args),
        _load_corrections(spark, args),
        args.dump,
        args.work,
        args.deliveries,
        _get_build_params(args),
        git_sha=args.git_sha,
        corrections_sha256=hash_corrections_file(spark, args.corrections),
        expected=_get_expectations(args),
    )
    return _report_publication(outcome.publication)


def extract(spark: SparkSession, args: Args) -> bool:
    """Verify a dump's archives and reduce them to the two extractions."""
    extraction = extract_dump(*_read_dump_tables(spark, args), args.dump, args.out)
    print(extraction.folder, extraction.counts)
    return True


def build(spark: SparkSession, args: Args) -> bool:
    """Build and check an extraction's derived tables without publishing them."""
    inputs = _load_inputs(spark, args).staged()
    catalogue = build_catalogue(
        inputs, f"{args.work}/catalogue", _get_build_params(args)
    )
    compute_control_metrics(catalogue.tables).show()
    verdict = validate(
        catalogue, inputs, f"{args.work}/checks", _get_expectations(args)
    )
    if not verdict.passed:
        logger.error("failed checks: %s", verdict.failed)
    if not verdict.passed or args.baseline is None:
        return verdict.passed
    if not files.exists(spark, args.baseline):
        write_baseline(catalogue.tables, args.baseline)
    return _is_clean(
        compare_with_baseline(catalogue.tables, args.baseline).where("NOT ok")
    )


def publish(spark: SparkSession, args: Args) -> bool:
    """Build, gate and publish an existing extraction."""
    digest = hash_corrections_file(spark, args.corrections)
    publication = build_and_publish(
        _load_inputs(spark, args),
        args.work,
        args.deliveries,
        _get_build_params(args),
        origin=Provenance(git_sha=args.git_sha, corrections_sha256=digest),
        expected=_get_expectations(args),
    )
    return _report_publication(publication)


def audit(spark: SparkSession, args: Args) -> bool:
    """Check the live delivery's files against its manifest and against each other."""
    delivery = Delivery.latest(spark, args.root)
    if delivery is None:
        raise DataError(f"no delivery under {args.root}")
    faults = delivery.audit().where("status != 'ok'")
    return _is_clean(faults) and _is_clean(delivery.misalignments())


def subset(spark: SparkSession, args: Args) -> bool:
    """Write chosen artists and their releases as a small extraction."""
    inputs = _load_inputs(spark, args)
    wanted = spark.read.text(args.ids).toDF("mbid")
    written = write_subset(inputs.raw_artists, inputs.raw_releases, wanted, args.out)
    written.groupBy("kind").count().show()
    return True


def follow(spark: SparkSession, args: Args) -> bool:
    """Apply the feed files that arrived since the last call to bands, density and lineage."""
    store = TableStore(spark, args.store)
    if store.latest() is None:
        start_live_catalogue(
            store,
            _load_inputs(spark, args),
            _get_build_params(args),
            density=True,
            lineage=True,
        )
    drain(
        maintain_live_catalogue(stream_table(spark, args.feed, "dump_updates"), store)
    )
    print(store.current().folder)
    return True


def sync(spark: SparkSession, args: Args) -> bool:
    """Promote each site's sound web deliveries to the folder that it serves."""
    report = sync_sites(
        read_table(spark, args.data, "web_files"), args.served, args.work
    )
    print(report.folder)
    return _is_clean(report.read("faults"))


def expired(spark: SparkSession, args: Args) -> bool:
    """Print the folders of a store or delivery that no kept version needs. Nothing is removed."""
    folders = expired_files(spark, args.root, args.keep).select("folder").distinct()
    for row in sorted(folders.collect()):
        print(f"{args.root}/{row.folder}")
    return True


def query(spark: SparkSession, args: Args) -> bool:
    """Run a ready-made query on a data folder."""
    result = discover_queries()[args.name](spark, args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=60)
    return True


def _dump_options(parser: Parser) -> None:
    parser.add_argument("--dump", required=True, help="id of the dump")
    parser.add_argument(
        "--archives", required=True, help="folder of its tar.xz archives"
    )
    parser.add_argument("--checksums", required=True, help="its list of SHA-256 sums")


def _corrections_option(parser: Parser) -> None:
    parser.add_argument("--corrections", help="CSV list of manual date corrections")


def _extraction_options(parser: Parser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder of the input tables")
    source.add_argument(
        "--jsonl", nargs=2, metavar=("ARTISTS", "RELEASES"), help="JSON lines"
    )
    parser.add_argument(
        "--count-record", help="JSON count record of an unsharded extraction"
    )
    _corrections_option(parser)


def _build_options(parser: Parser) -> None:
    for field in fields(BuildParams):
        option = f"--{field.name.replace('_', '-')}"
        parser.add_argument(
            option, type=field.type, default=field.default, help="(%(default)s)"
        )


def _check_options(parser: Parser) -> None:
    _build_options(parser)
    parser.add_argument(
        "--work", required=True, help="folder for builds and check reports"
    )
    parser.add_argument(
        "--expect-last-year",
        type=int,
        default=DEFAULT_EXPECTATIONS.last_year,
        help="last year that the checks allow; it does not follow --dump-year (%(default)s)",
    )


def _publish_options(parser: Parser) -> None:
    _check_options(parser)
    parser.add_argument("--deliveries", required=True, help="folder to publish under")
    parser.add_argument("--git-sha", help="version of the code, for the manifest")


def _build_parser() -> Parser:
    parser = Parser(prog="spanline", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable[..., bool], *option_groups: Callable[[Parser], None]
    ) -> Parser:
        options = commands.add_parser(command.__name__, help=command.__doc__)
        options.set_defaults(command=command)
        for add_options in option_groups:
            add_options(options)
        return options

    add(run, _dump_options, _corrections_option, _publish_options)

    options = add(extract, _dump_options)
    options.add_argument("--out", required=True, help="folder for extractions")

    options = add(build, _extraction_options, _check_options)
    options.add_argument(
        "--baseline", help="figures to compare with; frozen here if absent"
    )

    add(publish, _extraction_options, _publish_options)

    options = add(audit)
    options.add_argument("root", help="folder that holds the delivery's versions")

    options = add(subset, _extraction_options)
    options.add_argument(
        "--ids", required=True, help="text file with one artist id per line"
    )
    options.add_argument("--out", required=True, help="new folder for the JSON lines")

    options = add(follow, _extraction_options, _build_options)
    options.add_argument(
        "--feed", required=True, help="folder that holds dump_updates.parquet"
    )
    options.add_argument("--store", required=True, help="folder of the live catalogue")

    options = add(sync)
    options.add_argument(
        "--data", required=True, help="folder that holds web_files.parquet"
    )
    options.add_argument(
        "--served", required=True, help="folder with one subfolder per site"
    )
    options.add_argument("--work", required=True, help="folder for the reports")

    options = add(expired)
    options.add_argument("root", help="folder that holds the versions")
    options.add_argument(
        "--keep", type=int, default=1, help="versions to keep (%(default)s)"
    )

    options = add(query)
    options.add_argument(
        "name", choices=discover_queries(), metavar="name", help="%(choices)s"
    )
    options.add_argument("--data", required=True, help="folder of the input tables")
    options.add_argument(
        "--out", help="new folder for the result as Parquet; else it is shown"
    )
    return parser


@scratch_scope()
def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        return (
            0
            if args.command(SparkSession.getActiveSession() or get_session(), args)
            else 1
        )
    except DataError as error:
        logger.error("%s: %s", type(error).__name__, error)
        return 1
