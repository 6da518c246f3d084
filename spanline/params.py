"""Build parameters and catalogue constants."""

from dataclasses import dataclass

# The two record types in a dump or a feed.
ARTIST = "artist"
RELEASE = "release-group"

# Catalogue values that identify bands, albums and memberships.
BAND_TYPES = ("Group", "Orchestra", "Choir")
GROUP = "Group"
ALBUM = "Album"
ALBUM_SECONDARY_TYPES = ("Soundtrack", "Demo")
MEMBER_RELATION = "member of band"

# Album counts and link weights are exported as a single byte.
MAX_BYTE = 255


@dataclass(frozen=True)
class BuildParams:
    """Year range and thresholds for a build.

    Years outside ``min_year`` to ``dump_year`` are treated as unknown. A genre is excluded from
    the density table if it has at least ``min_candidate_credits`` credits and the single-credit
    rule drops at least ``multi_artist_drop_limit`` percent of them.
    """

    min_year: int = 1850
    dump_year: int = 2026
    multi_artist_drop_limit: float = 50.0
    min_candidate_credits: int = 200

    def __post_init__(self) -> None:
        if self.min_year > self.dump_year:
            raise ValueError(
                f"min_year {self.min_year} is after dump_year {self.dump_year}"
            )


DEFAULT_PARAMS = BuildParams()
