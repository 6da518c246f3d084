"""The build job: derive all tables from an extraction and commit them as one version."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from spanline.operators.genres import count_exclusions
from spanline.operators.lifespan import count_date_issues, presence
from spanline.params import DEFAULT_PARAMS, BuildParams
from spanline.plans.build import StagedBuild
from spanline.plans.inputs import Inputs
from spanline.session import run_in_parallel
from spanline.storage.scratch import scratch_scope
from spanline.storage.store import Snapshot, TableStore

# Output tables and their primary keys. The timeline is published as ``frieze``.
TABLE_KEYS = {
    "bands": ("mbid",),
    "albums": ("rg_mbid",),
    "genres": ("genre_mbid",),
    "density": ("genre_mbid", "year"),
    "members": ("band_mbid", "person_mbid", "y_begin", "y_end"),
    "frieze": ("i",),
    "lineage": ("src", "dst"),
}


@dataclass(frozen=True)
class Catalogue:
    """A persisted build with its tables, data quality counters and effective parameters.

    ``source`` holds the input metadata supplied by the caller at build time.
    """

    tables: Mapping[str, DataFrame]
    presence: DataFrame
    params: BuildParams
    losses: Mapping[str, int]
    exclusions: Mapping[str, int]
    source: Any = None

    @classmethod
    def of(cls, snapshot: Snapshot) -> Self:
        """Load the catalogue from a snapshot written by :func:`build_catalogue`."""
        metadata = snapshot.note
        return cls(
            tables={name: snapshot.read(name) for name in TABLE_KEYS},
            presence=snapshot.read("presence"),
            params=BuildParams(**metadata["parameters"]),
            losses=metadata["losses"],
            exclusions=metadata["exclusions"],
            source=metadata["source"],
        )

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> Self | None:
        """Return the latest committed catalogue in ``folder``, or ``None`` if there is none."""
        snapshot = TableStore(spark, folder).latest()
        return None if snapshot is None else cls.of(snapshot)


@scratch_scope()
def build_catalogue(
    inputs: Inputs,
    folder: str,
    params: BuildParams = DEFAULT_PARAMS,
    *,
    source: Any = None
) -> Catalogue:
    """Build all tables and commit them with the rejected raw rows as a version in ``folder``."""
    spark = inputs.spark
    inputs = inputs.staged()
    build = StagedBuild.of(inputs, params)
    transaction = TableStore(spark, folder).begin_empty()

    def write_genre_outputs() -> dict[str, int]:
        genres = build.genres
        exclusions, *_ = run_in_parallel(
            spark,
            lambda: count_exclusions(genres).first().asDict(),
            lambda: transaction.replace("genres", genres),
            lambda: transaction.replace_all(
                frieze=build.timeline, lineage=build.lineage
            ),
        )
        return exclusions

    def write_profile_outputs() -> dict[str, dict[str, int]]:
        profiles = build.profiles
        exclusions, date_issue_counts, _ = run_in_parallel(
            spark,
            write_genre_outputs,
            lambda: dict(count_date_issues(profiles).collect()),
            lambda: transaction.replace_all(
                bands=build.bands,
                presence=presence(profiles),
                members=build.members,
                density=build.density,
            ),
        )
        return {"exclusions": exclusions, "losses": date_issue_counts}

    counters, _ = run_in_parallel(
        spark,
        write_profile_outputs,
        lambda: transaction.replace_all(albums=build.albums, **inputs.quarantine()),
    )
    return Catalogue.of(
        transaction.commit(parameters=asdict(params), source=source, **counters)
    )
