"""Incrementally refresh derived tables from the feed, processing only what each batch affects.

An update can only affect the bands it references or credits. Those bands are recomputed from their
stored credit counts, and the changes propagate downstream: signed count deltas update genre
density, and links incident to the changed bands are recomputed. Every table is read by key and
patched, and the result always matches a full rebuild.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanline.functions.expressions import labels_where
from spanline.functions.ids import pack_ids, unpack_ids
from spanline.operators.bands import (
    BAND_COLUMNS,
    build_band_profiles,
    build_band_profiles_from_stored,
)
from spanline.operators.changes import diff_to_patch, diff_snapshots, apply_patch
from spanline.operators.frames import union_all
from spanline.operators.genres import (
    band_genres,
    get_eligible_genres,
    compute_genre_density,
    aggregate_genre_spans,
    update_genre_spans,
)
from spanline.operators.lineage import (
    link_bands,
    find_incident_links,
    explode_lineups,
    with_musicians,
)
from spanline.operators.releases import (
    explode_candidate_credits,
    filter_candidate_releases,
    aggregate_credits,
)
from spanline.operators.skew import skew_join
from spanline.operators.timeline import timeline_bands
from spanline.params import DEFAULT_PARAMS, BuildParams
from spanline.plans.build import Build
from spanline.plans.inputs import Inputs
from spanline.plans.upsert import merge_feed, write_initial_tables
from spanline.session import run_in_parallel
from spanline.sources.feed import artist_patch, release_patch, classify_feed_batch
from spanline.storage.keyed import LookupKeys
from spanline.storage.scratch import scratch_scope, stage
from spanline.storage.store import Draft, Snapshot, TableStore

_BAND_KEY = ["mbid"]
_LINK_KEY = ["src_mbid", "dst_mbid"]


def rebuild(
    inputs: Inputs, updates: DataFrame, params: BuildParams = DEFAULT_PARAMS
) -> Build:
    """Apply ``updates`` to an extraction and return a full build of the result."""
    classified_updates = stage(classify_feed_batch(updates), "updates")
    artists = apply_patch(inputs.artists, artist_patch(classified_updates), ["mbid"])
    releases = apply_patch(inputs.releases, release_patch(classified_updates), ["mbid"])
    return Build(artists, releases, inputs.corrections, params)


def _get_candidate_credits(releases: DataFrame, params: BuildParams) -> DataFrame:
    return explode_candidate_credits(filter_candidate_releases(releases, params))


def _group_spans_by_genre(spans: DataFrame) -> DataFrame:
    """Collect span counts into one array per genre, with at most one entry per pair of years."""
    span_counts = F.sort_array(F.collect_list(F.expr("struct(* EXCEPT (genre_mbid))")))
    return spans.groupBy("genre_mbid").agg(span_counts.alias("tallies"))


def _read_spans(snapshot: Snapshot, genre_keys: LookupKeys | None = None) -> DataFrame:
    return snapshot.read("spans", genre_keys).select("genre_mbid", F.inline("tallies"))


def _get_genre_keys(profiles: DataFrame) -> LookupKeys:
    return LookupKeys.of(band_genres(profiles))


def _build_lineups(
    profiles: DataFrame, spans: DataFrame, params: BuildParams
) -> DataFrame:
    """Return each timeline band's start year and musicians, the only inputs links depend on."""
    genres = stage(get_eligible_genres(spans, params), "genres")
    return with_musicians(
        timeline_bands(profiles, genres).select("mbid", "y0"), profiles
    )


@scratch_scope()
def start_live_catalogue(
    store: TableStore,
    inputs: Inputs,
    params: BuildParams = DEFAULT_PARAMS,
    *,
    density: bool = False,
    lineage: bool = False,
) -> Snapshot:
    """Initialize the store with the extraction, ``bands`` and optional ``density`` and ``links``.

    Links are keyed by band ID because the timeline index is not stable across builds. Only links
    depend on member lists, so without ``lineage`` those lists are stored only in ``artists``.
    """
    inputs = inputs.staged()
    draft = store.begin_empty()
    artists, releases = write_initial_tables(
        draft, artists=inputs.artists, releases=inputs.releases
    )
    corrections = inputs.corrections
    if corrections is not None:
        corrections = draft.replace("corrections", corrections)
    credit_counts = aggregate_credits(
        pack_ids(_get_candidate_credits(releases, params), "mbid")
    )
    credits = draft.replace("credits", unpack_ids(credit_counts, "mbid"), "mbid")
    profiles = build_band_profiles_from_stored(artists, credits, corrections, params)
    bands = draft.replace(
        "bands", profiles if lineage else profiles.drop("members"), "mbid"
    )
    if density or lineage:
        draft.replace(
            "spans", _group_spans_by_genre(aggregate_genre_spans(bands)), "genre_mbid"
        )
    if density:
        draft.replace(
            "density", compute_genre_density(_read_spans(draft), params), "genre_mbid"
        )
    if lineage:
        lineups = draft.replace(
            "lineups", _build_lineups(bands, _read_spans(draft), params), "mbid"
        )
        memberships = draft.replace("seats", explode_lineups(lineups, "mbid"), "person")
        draft.replace("links", link_bands(memberships).toDF(*_LINK_KEY, "shared"))
    return draft.commit(parameters=asdict(params))


def _patch_table(
    draft: Draft, name: str, old: DataFrame, new: DataFrame, key_cols: list[str]
) -> None:
    draft.patch(
        name, diff_to_patch(diff_snapshots(old, new, key_cols), key_cols), key_cols
    )


def _split_changes(changes: DataFrame) -> list[DataFrame]:
    """Split a diff into its old and new rows."""
    return [
        changes.where(F.isnotnull(s)).select(*_BAND_KEY, f"{s}.*")
        for s in ("old", "new")
    ]


def _refresh_profiles(
    draft: Draft, updates: DataFrame, params: BuildParams
) -> DataFrame:
    """Merge the updates, recompute the affected band profiles and return the diff."""
    previous = draft.so_far()
    patches = merge_feed(draft, updates)
    old_releases = previous.read(
        "releases", LookupKeys.of(patches["releases"].select("mbid"))
    )
    retractions = _get_candidate_credits(old_releases, params).withColumn(
        "n", -F.col("n")
    )
    deltas = stage(
        aggregate_credits(
            retractions.union(_get_candidate_credits(patches["releases"], params))
        ),
        "shifts",
    )
    affected_keys = LookupKeys.of(
        patches["artists"].select("mbid").union(deltas.select("mbid"))
    )

    old_credits = previous.read("credits", affected_keys)
    new_credits = aggregate_credits(union_all([old_credits, deltas]))
    corrections = draft.read("corrections") if "corrections" in draft else None
    new_profiles = build_band_profiles(
        draft.read("artists", affected_keys), new_credits, corrections, params
    )
    changes, _ = run_in_parallel(
        draft.spark,
        lambda: stage(
            diff_snapshots(
                previous.read("bands", affected_keys), new_profiles, _BAND_KEY
            ),
            "changes",
        ),
        lambda: _patch_table(
            draft, "credits", old_credits, new_credits, ["mbid", "y", "multi"]
        ),
    )
    return changes


def _build_band_change_report(changes: DataFrame) -> DataFrame:
    """Report the band changes that affect published scalar columns."""
    compare_cols = sorted(set(BAND_COLUMNS) - set(_BAND_KEY))
    changed_cols = labels_where(
        {name: F.expr(f"NOT old.{name} <=> new.{name}") for name in compare_cols}
    )
    report = changes.select(
        "mbid",
        "change",
        F.when(F.col("change") == "changed", F.array_join(changed_cols, ";")).alias(
            "changed_columns"
        ),
        *(
            F.col(side)[y].alias(f"{side}_{y}")
            for y in ("y0", "y_end")
            for side in ("old", "new")
        ),
    )
    return report.where("NOT changed_columns <=> ''")


def _refresh_genres(draft: Draft, changes: DataFrame, params: BuildParams) -> DataFrame:
    """Update affected genres' span counts and density. Return those whose eligibility changed."""
    old_bands, new_bands = _split_changes(changes)
    genre_keys = _get_genre_keys(old_bands.union(new_bands))
    old_spans = _read_spans(draft, genre_keys)
    new_spans = stage(update_genre_spans(old_spans, old_bands, new_bands), "spans")
    _patch_table(
        draft,
        "spans",
        draft.read("spans", genre_keys),
        _group_spans_by_genre(new_spans),
        ["genre_mbid"],
    )
    if "density" in draft:
        density_versions = draft.read("density", genre_keys), compute_genre_density(
            new_spans, params
        )
        _patch_table(draft, "density", *density_versions, ["genre_mbid", "year"])
    diff = diff_snapshots(
        get_eligible_genres(old_spans, params),
        get_eligible_genres(new_spans, params),
        ["genre_mbid"],
    )
    return diff.select("genre_mbid")


def _diff_lineups(
    draft: Draft,
    changes: DataFrame,
    eligibility_changes: DataFrame,
    params: BuildParams,
) -> DataFrame:
    """Diff the lineups of changed bands and of all bands in genres whose eligibility changed.

    A full scan of the stored bands is only needed when a genre's eligibility changes.
    """
    candidates = changes.select("mbid")
    if not eligibility_changes.isEmpty():
        genre_tags = band_genres(draft.read("bands"), "mbid")
        matched_bands = skew_join(
            genre_tags, eligibility_changes, "genre_mbid", "left_semi"
        )
        candidates = candidates.union(matched_bands.select("mbid"))
    affected_keys = LookupKeys.of(candidates)
    profiles = stage(draft.read("bands", affected_keys), "profiles")
    lineups = _build_lineups(
        profiles, _read_spans(draft, _get_genre_keys(profiles)), params
    )
    return stage(
        diff_snapshots(draft.read("lineups", affected_keys), lineups, _BAND_KEY),
        "moves",
    )


def _refresh_links(draft: Draft, lineup_changes: DataFrame) -> None:
    """Apply lineup changes, then diff the affected bands' old and new links and patch ``links``."""
    previous = draft.so_far()
    old_memberships, new_memberships = (
        explode_lineups(df, "mbid") for df in _split_changes(lineup_changes)
    )
    musician_keys, *_ = run_in_parallel(
        draft.spark,
        lambda: LookupKeys.of(old_memberships.union(new_memberships).select("person")),
        lambda: draft.patch(
            "lineups", diff_to_patch(lineup_changes, _BAND_KEY), _BAND_KEY
        ),
        lambda: _patch_table(
            draft, "seats", old_memberships, new_memberships, ["person", "band"]
        ),
    )

    def compute_links(snapshot: Snapshot) -> DataFrame:
        memberships = stage(snapshot.read("seats", musician_keys), "seats")
        incident_links = find_incident_links(
            memberships, lineup_changes.selectExpr("mbid AS band")
        )
        endpoints = (
            "if(outgoing, band, other) AS src_mbid",
            "if(outgoing, other, band) AS dst_mbid",
        )
        return incident_links.selectExpr(*endpoints, "shared").distinct()

    changes = stage(
        diff_snapshots(compute_links(previous), compute_links(draft), _LINK_KEY),
        "changes",
    )
    report = changes.selectExpr(
        *_LINK_KEY, "change", "old.shared AS old_shared", "new.shared AS new_shared"
    )
    run_in_parallel(
        draft.spark,
        lambda: draft.patch("links", diff_to_patch(changes, _LINK_KEY), _LINK_KEY),
        lambda: draft.replace("link_changes", report),
    )


def apply_updates(draft: Draft, updates: DataFrame) -> None:
    """Apply ``updates`` to every table in a live catalogue's draft.

    The changes are recorded in ``band_changes`` and, if lineage is enabled, ``link_changes``.
    """
    params = BuildParams(**draft.note["parameters"])
    changes = _refresh_profiles(draft, updates, params)
    eligibility_changes, *_ = run_in_parallel(
        draft.spark,
        lambda: _refresh_genres(draft, changes, params) if "spans" in draft else None,
        lambda: draft.patch("bands", diff_to_patch(changes, _BAND_KEY), _BAND_KEY),
        lambda: draft.replace("band_changes", _build_band_change_report(changes)),
    )
    if "links" in draft:
        _refresh_links(
            draft,
            _diff_lineups(
                draft, changes, stage(eligibility_changes, "flipped"), params
            ),
        )


@scratch_scope()
def refresh(store: TableStore, updates: DataFrame) -> Snapshot:
    """Apply ``updates`` to a live catalogue, committing all tables atomically."""
    draft = store.begin()
    apply_updates(draft, updates)
    return draft.commit()
