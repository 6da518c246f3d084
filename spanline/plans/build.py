"""The dependency graph of derived tables.

::

    releases -> candidates -> albums
                    |
    artists ---> profiles ---> bands, presence, members, density
    corrections     |
                    +--> genres -> timeline -> lineage
"""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from spanline.operators.bands import (
    BAND_COLUMNS,
    build_band_profiles,
    build_band_profiles_from_stored,
)
from spanline.operators.genres import (
    build_genres,
    compute_genre_density,
    aggregate_genre_spans,
)
from spanline.operators.lineage import (
    build_members,
    link_bands,
    explode_lineups,
    with_musicians,
)
from spanline.operators.releases import (
    build_albums,
    explode_candidate_credits,
    filter_candidate_releases,
)
from spanline.operators.timeline import index_timeline, timeline_bands
from spanline.params import DEFAULT_PARAMS, BuildParams
from spanline.plans.inputs import Inputs
from spanline.storage.scratch import stage


class Build:
    """Tables derived from accepted artists and releases, each built on first access.

    Tables with multiple downstream consumers are staged on first access. The rest are lazy plans
    over those, so a query computes only the part of the graph that it needs.
    """

    def __init__(
        self,
        artists: DataFrame,
        releases: DataFrame,
        corrections: DataFrame | None = None,
        params: BuildParams = DEFAULT_PARAMS,
    ) -> None:
        self.artists = artists
        self.releases = releases
        self.corrections = corrections
        self.params = params

    @classmethod
    def of(cls, inputs: Inputs, params: BuildParams = DEFAULT_PARAMS) -> Self:
        """Create a build from screened inputs."""
        return cls(inputs.artists, inputs.releases, inputs.corrections, params)

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, params: BuildParams = DEFAULT_PARAMS
    ) -> Self:
        """Create a build from the tables in ``data_dir``."""
        return cls.of(Inputs.read(spark, data_dir), params)

    @cached_property
    def candidates(self) -> DataFrame:
        """The candidate releases used to infer band activity."""
        return filter_candidate_releases(self.releases, self.params)

    @cached_property
    def lazy_profiles(self) -> DataFrame:
        """The band profiles as a lazy plan, for queries that read them only once."""
        credits = explode_candidate_credits(self.candidates)
        return build_band_profiles(self.artists, credits, self.corrections, self.params)

    @cached_property
    def profiles(self) -> DataFrame:
        """The staged band profiles."""
        return stage(self.lazy_profiles, "profiles")

    @cached_property
    def bands(self) -> DataFrame:
        """Every band with its lifespan and sorted genres."""
        return self.profiles.select(*BAND_COLUMNS, "genres")

    @cached_property
    def albums(self) -> DataFrame:
        """The candidate releases credited to exactly one band."""
        return build_albums(self.candidates, self.artists)

    @cached_property
    def members(self) -> DataFrame:
        """Band memberships with their begin and end years."""
        return build_members(self.profiles)

    @cached_property
    def genres(self) -> DataFrame:
        """The staged genre vocabulary with its density eligibility flag."""
        return stage(build_genres(self.profiles, self.params), "genres")

    @cached_property
    def density(self) -> DataFrame:
        """The number of active groups per eligible genre and year."""
        return compute_genre_density(aggregate_genre_spans(self.profiles), self.params)

    @cached_property
    def timeline_bands(self) -> DataFrame:
        """The timeline rows without the index, avoiding a global sort."""
        return timeline_bands(self.profiles, self.genres)

    @cached_property
    def timeline(self) -> DataFrame:
        """The staged, indexed timeline."""
        return index_timeline(self.timeline_bands)

    @cached_property
    def seats(self) -> DataFrame:
        """Staged band-musician pairs, with bands identified by timeline index."""
        return stage(
            explode_lineups(with_musicians(self.timeline, self.profiles), "i"), "seats"
        )

    @cached_property
    def lineage(self) -> DataFrame:
        """Links from older to newer timeline bands."""
        return link_bands(self.seats)


class StagedBuild(Build):
    """A :class:`Build` for staged inputs, which are cheaper to rescan than to shuffle.

    Member lists are read directly from the artists table and omitted from the profiles.
    """

    @cached_property
    def lazy_profiles(self) -> DataFrame:
        """The band profiles without their member lists, as a lazy plan."""
        credits = explode_candidate_credits(self.candidates)
        profiles = build_band_profiles_from_stored(
            self.artists, credits, self.corrections, self.params
        )
        return profiles.drop("members")

    @cached_property
    def albums(self) -> DataFrame:
        """The candidate releases credited to exactly one band."""
        return build_albums(self.candidates, self.artists, stored=True)

    @cached_property
    def members(self) -> DataFrame:
        """Band memberships with their begin and end years."""
        return build_members(self.artists)

    @cached_property
    def seats(self) -> DataFrame:
        """Staged band-musician pairs, identified by timeline index and packed musician id."""
        bands_with_members = self.artists.where("size(members) > 0")
        return stage(
            explode_lineups(
                with_musicians(self.timeline, bands_with_members, packed=True), "i"
            ),
            "seats",
        )
