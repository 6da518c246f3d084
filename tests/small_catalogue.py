"""A synthetic catalogue of six bands that populates every table and passes all validation checks."""

from tests.support import artist, release, uuid

OLD, MIDDLE, NEW, DUO, CHOIR, UNDATED = map(uuid, range(6))

ARTISTS = [
    artist(OLD, "1980", "1984", [("rock", "rock", 5), "folk"], ["ann", "bob"]),
    artist(MIDDLE, None, None, ["rock"], ["ann", "bob", "cy"]),
    artist(NEW, "2000", None, ["folk", "duet"], ["cy"]),
    artist(DUO, "1990", None, ["duet"], ["ann"]),
    artist(CHOIR, "1750", None, ["folk"], type="Choir"),
    artist(UNDATED, "????"),
]
RELEASES = [
    release("first", "1983", MIDDLE),
    release("second", "1986", MIDDLE),
    release("live", "2020", MIDDLE, secondary=["Live"]),
    *(release(f"duet{k}", "1995", DUO, "guest") for k in range(200)),
]
CORRECTIONS = [(NEW, "end", "2001", "sleeve note", None)]
ROW_COUNTS = {
    "bands": 6,
    "albums": 2,
    "genres": 3,
    "density": 14,
    "members": 7,
    "frieze": 3,
    "lineage": 2,
}
