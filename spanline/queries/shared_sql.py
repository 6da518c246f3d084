"""Shared DuckDB CTEs for the queries' reference SQL.

They implement each rule as directly as possible, without the scalability optimisations of the Spark
operators, which makes them a useful independent cross-check.
"""

from spanline.params import DEFAULT_PARAMS, BuildParams


def compose_sql(*ctes: str, select: str) -> str:
    """Combine CTEs and a final ``select`` into one statement."""
    return f"WITH RECURSIVE {','.join(ctes)} {select}"


def year(date_expr: str) -> str:
    """Return a SQL expression that extracts the year from a date string."""
    return f"nullif(regexp_extract({date_expr}, '^[0-9]{{4}}'), '')::INTEGER"


def date_flags_sql(params: BuildParams = DEFAULT_PARAMS) -> str:
    """Return SQL anomaly flags for ``begin_date`` (year ``b``) and ``end_date`` (year ``e``)."""
    return f"""
        begin_date IS NOT NULL AND b IS NULL AS begin_illegible,
        end_date IS NOT NULL AND e IS NULL AS end_illegible,
        (b > {params.dump_year}) IS TRUE AS begin_future,
        (e > {params.dump_year}) IS TRUE AS end_future,
        (b < {params.min_year}) IS TRUE AS begin_below_min_year,
        (e < {params.min_year}) IS TRUE AS end_below_min_year,
        (e <= {params.dump_year} AND e < b) IS TRUE AS end_before_begin"""


ACCEPTED_CTES = """
artists AS (
    SELECT * EXCLUDE (shard_id) FROM (SELECT DISTINCT * FROM raw_artists WHERE mbid IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY mbid) = 1 AND type IN ('Group', 'Orchestra', 'Choir')
),
releases AS (
    SELECT * EXCLUDE (shard_id)
    FROM (SELECT DISTINCT * FROM raw_release_groups WHERE mbid IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY mbid) = 1
)"""


def render_build_ctes(
    prefix: str = "",
    params: BuildParams = DEFAULT_PARAMS,
    *,
    artists: str = "artists",
    releases: str = "releases",
    corrections: str = "corrections",
) -> str:
    """Return the CTEs for all tables of a build, with ``prefix`` prepended to their names."""
    year_range = f"BETWEEN {params.min_year} AND {params.dump_year}"
    return f"""
{prefix}fixes AS (SELECT mbid, field, max(value) AS value FROM {corrections} GROUP BY ALL),
{prefix}corrected AS (
    SELECT a.* REPLACE (
               if(fb.mbid IS NULL, a.begin_date, fb.value) AS begin_date,
               if(fe.mbid IS NULL, a.end_date, fe.value) AS end_date),
           fb.mbid IS NOT NULL AS begin_corrected, fe.mbid IS NOT NULL AS end_corrected
    FROM {artists} a
    LEFT JOIN {prefix}fixes fb ON fb.mbid = a.mbid AND fb.field = 'begin'
    LEFT JOIN {prefix}fixes fe ON fe.mbid = a.mbid AND fe.field = 'end'
),
{prefix}cleaned AS (
    SELECT mbid, if(b {year_range}, b, NULL) AS y0_declared,
           if(e {year_range} AND (b > e) IS NOT TRUE, e, NULL) AS y_end_declared, {date_flags_sql(params)}
    FROM (SELECT *, {year("begin_date")} AS b, {year("end_date")} AS e FROM {prefix}corrected)
),
{prefix}described AS (
    SELECT mbid AS rg_mbid, title, coalesce(secondary, []) AS secondary,
           {year("release_date")} AS y, list_sort(list_distinct(coalesce(artists, []))) AS credits,
           list_has_all(['Soundtrack', 'Demo'], list_distinct(coalesce(secondary, []))) AS plain
    FROM {releases}
),
{prefix}candidates AS (SELECT * FROM {prefix}described WHERE y {year_range} AND plain),
{prefix}albums AS (
    SELECT credits[1] AS band_mbid, rg_mbid, title, y,
           list_position(secondary, 'Soundtrack') IS NOT NULL AS soundtrack
    FROM {prefix}candidates WHERE len(credits) = 1 AND credits[1] IN (SELECT mbid FROM {artists})
),
{prefix}album_years AS (
    SELECT band_mbid AS mbid, min(y) AS y_first_album, max(y) AS y_last_album, count(*) AS n_albums
    FROM {prefix}albums GROUP BY ALL
),
{prefix}bands AS (
    SELECT mbid, name, type, y0_declared, y_end_declared, ended, country, begin_area,
           y_first_album, y_last_album,
           coalesce(y0_declared, if(
               begin_below_min_year OR y_first_album > y_end_declared, NULL, y_first_album)) AS y0,
           if(y0 IS NULL, NULL, if(y0_declared IS NULL, 'first_album', 'declared')) AS y0_source,
           coalesce(y_end_declared, if(y_last_album < y0_declared, NULL, y_last_album)) AS y_end,
           if(y_end IS NULL, NULL, if(y_end_declared IS NULL, 'last_album', 'declared'))
               AS y_end_source,
           if(y0 IS NULL, NULL, ifnull(y_end, y0)) AS y_presence_end
    FROM {prefix}corrected JOIN {prefix}cleaned USING (mbid) LEFT JOIN {prefix}album_years USING (mbid)
),
{prefix}band_genres AS (
    SELECT mbid, (row_number() OVER (
               PARTITION BY mbid ORDER BY votes DESC NULLS LAST, name NULLS LAST, genre_mbid
           ) - 1)::INTEGER AS position, genre_mbid, name, votes
    FROM (
        SELECT mbid, g.mbid AS genre_mbid, g.name AS name, g.votes AS votes
        FROM (SELECT mbid, unnest(genres) AS g FROM {artists}) WHERE g.mbid IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY mbid, g.mbid ORDER BY g.votes DESC NULLS LAST, g.name NULLS LAST) = 1)
),
{prefix}genre_credits AS (
    SELECT genre_mbid, count(*) AS n, count(*) FILTER (multi) AS n_multi
    FROM (SELECT unnest(credits) AS mbid, len(credits) > 1 AS multi FROM {prefix}candidates)
    JOIN {prefix}band_genres USING (mbid) GROUP BY ALL
),
{prefix}genres AS (
    SELECT genre_mbid, name, n_bands, ifnull(n, 0) AS n_candidate_credits,
           ((2000 * n_multi + n) // (2 * n))::DOUBLE / 10 AS multi_artist_drop_pct,
           (multi_artist_drop_pct >= {params.multi_artist_drop_limit}
               AND n >= {params.min_candidate_credits}) IS NOT TRUE AS density_eligible
    FROM (SELECT genre_mbid, min(name) AS name, count(*) AS n_bands FROM {prefix}band_genres GROUP BY 1)
    LEFT JOIN {prefix}genre_credits USING (genre_mbid)
),
{prefix}group_years AS (
    SELECT mbid, genre_mbid, unnest(generate_series(y0, y_presence_end)) AS year
    FROM {prefix}bands JOIN {prefix}band_genres USING (mbid) WHERE type = 'Group' AND y0 IS NOT NULL
),
{prefix}counted AS (
    SELECT * FROM {prefix}group_years
    WHERE genre_mbid IN (SELECT genre_mbid FROM {prefix}genres WHERE density_eligible)
),
{prefix}density AS (SELECT genre_mbid, year, count(*) AS present FROM {prefix}counted GROUP BY ALL),
{prefix}timeline AS (
    SELECT count(*) OVER (ORDER BY y0, mbid) - 1 AS i, mbid, name, y0::SMALLINT AS y0,
           y_presence_end::SMALLINT AS y1, ended IS TRUE AS ended,
           y_end_declared IS NOT NULL AS y_end_is_declared,
           least(ifnull(n_albums, 0), 255)::SMALLINT AS n_albums
    FROM {prefix}bands LEFT JOIN {prefix}album_years USING (mbid) WHERE mbid IN (SELECT mbid FROM {prefix}counted)
),
{prefix}members AS (
    SELECT DISTINCT mbid AS band_mbid, m.mbid AS person_mbid,
           {year("m.begin_date")} AS y_begin, {year("m.end_date")} AS y_end
    FROM (SELECT mbid, unnest(members) AS m FROM {artists}) WHERE m.mbid IS NOT NULL
),
{prefix}seats AS (
    SELECT DISTINCT i, y0, person_mbid FROM {prefix}timeline JOIN {prefix}members ON band_mbid = mbid
),
{prefix}band_pairs AS (
    SELECT a.i AS src, b.i AS dst, a.y0 <> b.y0 AS oriented, count(*) AS n_shared
    FROM {prefix}seats a JOIN {prefix}seats b USING (person_mbid) WHERE a.i < b.i GROUP BY ALL
),
{prefix}lineage AS (
    SELECT src, dst, least(n_shared, 255)::SMALLINT AS shared FROM {prefix}band_pairs WHERE oriented
)"""


BUILD_CTES = f"{ACCEPTED_CTES},{render_build_ctes()}"
UNCORRECTED_BUILD_CTES = render_build_ctes(
    "plain_", corrections="(SELECT * FROM corrections WHERE false)"
)


def with_build_ctes(select: str) -> str:
    """Prepend the CTEs of the standard build to ``select``."""
    return compose_sql(BUILD_CTES, select=select)


def figures(prefix: str = "") -> str:
    """Return a SELECT of the ten control metrics for the build whose CTEs use ``prefix``."""
    return f"""
    SELECT 'bands' AS metric, count(*) AS value FROM {prefix}bands
    UNION ALL SELECT 'albums', count(*) FROM {prefix}albums
    UNION ALL SELECT 'genres', count(*) FROM {prefix}genres
    UNION ALL SELECT 'density', count(*) FROM {prefix}density
    UNION ALL SELECT 'members', count(*) FROM {prefix}members
    UNION ALL SELECT 'frieze', count(*) FROM {prefix}timeline
    UNION ALL SELECT 'lineage', count(*) FROM {prefix}lineage
    UNION ALL SELECT 'dated_bands', count(y0) FROM {prefix}bands
    UNION ALL SELECT 'density_sum', count(*) FROM {prefix}counted
    UNION ALL SELECT 'strong_links', count(*) FROM {prefix}lineage WHERE shared > 1"""


# DuckDB rejects raw control characters in JSON, so escape tabs inside strings before parsing.
CLASSIFIED_UPDATES_CTES = r"""
feed_lines AS (
    SELECT DISTINCT update_id, entity, deleted, changed_at, entity = 'artist' AS is_artist,
           replace(trim(line, e' \t\n\r\f' || chr(11)), chr(9), '\t') AS line
    FROM dump_updates
),
feed_records AS (SELECT *, try_cast(line AS JSON) AS doc FROM feed_lines),
triaged AS (
    SELECT update_id, entity, changed_at, is_artist, doc,
        CASE
            WHEN starts_with(line, '{') IS NOT TRUE THEN 'noise'
            WHEN doc IS NULL OR if(is_artist,
                json_type(doc, '/genres') NOT IN ('ARRAY', 'NULL')
                    OR json_type(doc, '/relations') NOT IN ('ARRAY', 'NULL')
                    OR json_type(doc, '/life-span') NOT IN ('OBJECT', 'NULL')
                    OR json_type(doc, '/begin-area') NOT IN ('OBJECT', 'NULL'),
                json_type(doc, '/secondary-types') NOT IN ('ARRAY', 'NULL')
                    OR json_type(doc, '/artist-credit') NOT IN ('ARRAY', 'NULL')) THEN 'malformed'
            WHEN (doc ->> '/id') IS NULL THEN 'no_id'
            WHEN deleted THEN 'deleted'
            WHEN if(is_artist, (doc ->> '/type') IN ('Group', 'Orchestra', 'Choir'),
                (doc ->> '/primary-type') = 'Album') IS NOT TRUE THEN 'dropped'
            WHEN is_artist AND list_bool_or([
                g.count IS NULL FOR g IN from_json(doc -> '/genres', '[{"count": "INTEGER"}]')
            ]) THEN 'no_count'
            ELSE 'kept'
        END AS status,
        if(status IN ('noise', 'malformed'), NULL, doc ->> '/id') AS mbid
    FROM feed_records
),
usable AS (SELECT * FROM triaged WHERE status IN ('kept', 'dropped', 'deleted')),
winners AS (
    SELECT DISTINCT ON (is_artist, mbid) * FROM usable ORDER BY changed_at DESC, update_id DESC
)"""

UPSERTED_CTES = """
new_artists AS (
    SELECT *, NULL::BIGINT AS update_id FROM artists
    WHERE mbid NOT IN (SELECT mbid FROM winners WHERE is_artist)
    UNION ALL
    SELECT mbid, doc ->> '/name', doc ->> '/type', doc ->> '/life-span/begin',
           doc ->> '/life-span/end', (doc ->> '/life-span/ended')::BOOLEAN, doc ->> '/country',
           doc ->> '/begin-area/name',
           [{mbid: g.id, name: g.name, votes: g.count} FOR g IN from_json(
               doc -> '/genres', '[{"id": "TEXT", "name": "TEXT", "count": "INTEGER"}]')],
           [{mbid: r.artist.id, begin_date: r."begin", end_date: r."end"} FOR r IN from_json(
               doc -> '/relations',
               '[{"type": "TEXT", "begin": "TEXT", "end": "TEXT", "artist": {"id": "TEXT"}}]')
            IF r.type = 'member of band'],
           update_id
    FROM winners WHERE is_artist AND status = 'kept'
),
new_releases AS (
    SELECT *, NULL::BIGINT AS update_id FROM releases
    WHERE mbid NOT IN (SELECT mbid FROM winners WHERE NOT is_artist)
    UNION ALL
    SELECT mbid, doc ->> '/title', doc ->> '/first-release-date',
           from_json(doc -> '/secondary-types', '["TEXT"]'),
           [c.artist.id FOR c IN from_json(
               doc -> '/artist-credit', '[{"artist": {"id": "TEXT"}}]')],
           update_id
    FROM winners WHERE NOT is_artist AND status = 'kept'
)"""

# CTEs for the standard build and for the build with all feed updates applied (prefix ``new_``).
BEFORE_AND_AFTER_CTES = ",".join(
    [
        BUILD_CTES,
        CLASSIFIED_UPDATES_CTES,
        UPSERTED_CTES,
        render_build_ctes("new_", artists="new_artists", releases="new_releases"),
    ]
)
