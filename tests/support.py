"""Test data builders and helpers for collecting and comparing results."""

import hashlib
import io
import json
import tarfile
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanline.params import DEFAULT_PARAMS
from spanline.plans.build import Build
from spanline.plans.inputs import Inputs
from spanline.schemas import INPUT_TABLES

FEED_START = datetime(2026, 9, 10, tzinfo=UTC)


def arrow_table(schema, records):
    """Build an Arrow table from dicts or tuples. ``schema`` is DDL or an input table's name."""
    spark_schema = StructType.fromDDL(INPUT_TABLES.get(schema, schema))
    columns = spark_schema.names
    rows = [
        r if isinstance(r, dict) else dict(zip(columns, r, strict=False))
        for r in records
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))


def create_df(spark, schema, records):
    return spark.createDataFrame(arrow_table(schema, records))


def row_multiset(df, *columns):
    """Return a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_by_key(df, key, *columns):
    """Map ``key``, which must be unique, to a tuple of ``columns`` (a scalar for one column)."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def to_local_path(uri):
    return Path(uri.removeprefix("file:"))


def read_folder_bytes(folder):
    """Return the contents of every file under ``folder``, keyed by relative path."""
    root = to_local_path(str(folder))
    return {
        p.relative_to(root).as_posix(): p.read_bytes()
        for p in root.rglob("*")
        if p.is_file()
    }


def read_input_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_table(actual, expected):
    """Assert two Arrow tables match, ignoring row order and rounding floats to nine decimals."""

    def to_multiset(table):
        return Counter(
            tuple(round(v, 9) if isinstance(v, float) else v for v in row.values())
            for row in table.to_pylist()
        )

    assert actual.column_names == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)


@contextmanager
def settings(spark, overrides):
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def uuid(number):
    return f"{number:08x}-0000-4000-8000-00000000abcd"


def artist(mbid, begin=None, end=None, genres=(), members=(), **other):
    """Build a raw artist record. Each genre or member may be an ID or a full tuple."""
    genres = [(g, g, 1) if isinstance(g, str) else g for g in genres]
    members = [(m, None, None) if isinstance(m, str) else m for m in members]
    return {
        "mbid": mbid,
        "name": f"band {mbid}",
        "type": "Group",
        "begin_date": begin,
        "end_date": end,
        "genres": genres,
        "members": members,
        "shard_id": 1,
    } | other


def release(mbid, date, *credits, **other):
    return {
        "mbid": mbid,
        "title": f"title {mbid}",
        "release_date": date,
        "secondary": [],
        "artists": list(credits),
        "shard_id": 1,
    } | other


def make_inputs(spark, artists, releases=(), corrections=None):
    return Inputs.of(
        create_df(spark, "raw_artists", artists),
        create_df(spark, "raw_release_groups", releases),
        None if corrections is None else create_df(spark, "corrections", corrections),
    )


def make_build(spark, artists, releases=(), corrections=None, params=DEFAULT_PARAMS):
    return Build.of(make_inputs(spark, artists, releases, corrections), params)


def artist_line(mbid, begin=None, end=None, genres=(), members=(), **other):
    record = {
        "id": mbid,
        "name": f"band {mbid}",
        "type": "Group",
        "life-span": {"begin": begin, "end": end},
        "genres": [{"id": genre, "name": genre, "count": 1} for genre in genres],
        "relations": [{"type": "member of band", "artist": {"id": m}} for m in members],
    }
    return json.dumps(record | other)


def release_line(mbid, date, *credits, **other):
    record = {
        "id": mbid,
        "title": f"title {mbid}",
        "primary-type": "Album",
        "first-release-date": date,
        "artist-credit": [{"artist": {"id": credit}} for credit in credits],
    }
    return json.dumps(record | other)


def update(update_id, entity, line, hour=0, deleted=False):
    changed_at = FEED_START + timedelta(hours=hour)
    return (update_id, entity, deleted, changed_at, changed_at, line)


def deletion(update_id, entity, mbid, hour=0):
    return update(update_id, entity, json.dumps({"id": mbid}), hour, deleted=True)


def tar_xz(members):
    """Build a tar.xz from a name-to-text mapping. ``TarInfo`` values are added unchanged."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:xz", preset=0) as tar:
        for name, content in members.items():
            if isinstance(content, tarfile.TarInfo):
                tar.addfile(content)
            else:
                info = tarfile.TarInfo(name)
                info.size = len(content.encode())
                tar.addfile(info, io.BytesIO(content.encode()))
    return buffer.getvalue()


def archive(file_name, lines, dump="d1"):
    return (file_name, dump, tar_xz({"mbdump/records": "\n".join(lines)}))


def checksum_rows(archives):
    return [
        (k, dump, f"{hashlib.sha256(content).hexdigest()} *{name}")
        for k, (name, dump, content) in enumerate(archives)
    ]
