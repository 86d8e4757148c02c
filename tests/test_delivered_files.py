"""Loading from delivered files equals loading from the feed tables.

The smallest tables are written out the way the feeds arrive: one folder per drop
date with circuits and races as CSV with a header, constructors, drivers and
results as JSON Lines, pit stops as one JSON array, lap times as headerless CSV
parts and qualifying as JSON-array parts.
"""

from __future__ import annotations

import csv
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from paddock.lake import fresh_lake
from paddock.plans import ingest
from paddock.sources.feeds import DATED, FEEDS, FolderFeeds, TableFeeds


def _rows(tables: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def _text(value):
    if value is None:
        return None
    return value.isoformat() if hasattr(value, "isoformat") else value


def _json_value(row: dict, columns: list[str]) -> dict:
    out = {}
    for c in columns:
        v = row.get(c)
        if isinstance(v, dict):
            out[c] = {k: _text(x) for k, x in v.items()}
        elif v is not None:
            out[c] = _text(v)
    return out


def deliver(tables: str, root: str) -> list[str]:
    """Write every feed in its delivered format under ``root``; returns the drop dates."""
    dates = sorted({r["file_date"] for r in _rows(tables, "results")} | {r["file_date"] for r in _rows(tables, "drivers")})
    for name, feed in FEEDS.items():
        rows = _rows(tables, name)
        columns = feed.columns
        if name in DATED:
            groups = {d: [r for r in rows if r["file_date"] == d] for d in dates}
        elif feed.dated:
            groups = {d: rows for d in dates}
        else:
            groups = {None: rows}
        for day, part in groups.items():
            folder = os.path.join(root, day) if day else root
            if feed.fmt in ("csv", "csv_split"):
                chunks = [part] if feed.fmt == "csv" else [part[i::3] for i in range(3)]
                for i, chunk in enumerate(chunks):
                    path = os.path.join(folder, feed.path if feed.fmt == "csv"
                                        else feed.path.replace("*", f"_{i + 1}"))
                    os.makedirs(os.path.dirname(path), exist_ok=True)
                    with open(path, "w", newline="") as f:
                        w = csv.writer(f)
                        if feed.fmt == "csv":
                            w.writerow(columns)
                        w.writerows([["" if r[c] is None else _text(r[c]) for c in columns] for r in chunk])
            elif feed.fmt == "jsonl":
                path = os.path.join(folder, feed.path)
                os.makedirs(os.path.dirname(path), exist_ok=True)
                with open(path, "w") as f:
                    f.write("\n".join(json.dumps(_json_value(r, columns)) for r in part))
            else:
                chunks = [part] if "*" not in feed.path else [part[i::2] for i in range(2)]
                for i, chunk in enumerate(chunks):
                    path = os.path.join(folder, feed.path.replace("*", f"_{i + 1}"))
                    os.makedirs(os.path.dirname(path), exist_ok=True)
                    with open(path, "w") as f:
                        json.dump([_json_value(r, columns) for r in chunk], f, indent=2)
    return dates


@pytest.fixture(scope="module")
def delivered(sf0001):
    root = tempfile.mkdtemp(prefix="delivered-")
    return root, deliver(sf0001, root)


def test_every_feed_reads_back_whole(spark, sf0001, delivered):
    root, dates = delivered
    files, tables = FolderFeeds(spark, root), TableFeeds(spark, sf0001)
    for name, feed in FEEDS.items():
        expected = tables.read(name)
        if name in DATED:
            got = files.read(name).select(*expected.columns)
        elif feed.dated:
            got = files.delivery(name, dates[0])
        else:
            got = files.read(name)
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect())), name


def test_loading_files_equals_loading_tables(spark, sf0001, delivered):
    root, dates = delivered
    by_files, by_tables = fresh_lake(spark, "from_files"), fresh_lake(spark, "from_tables")
    for lake, source in ((by_files, FolderFeeds(spark, root)), (by_tables, TableFeeds(spark, sf0001))):
        report = ingest.ingest_drop(spark, source, lake, "test", dates[-1])
        assert {r.status for r in report.collect()} == {"success"}
    for name in FEEDS:
        a = spark.table(by_files.table("processed", name)).drop("ingestion_date")
        b = spark.table(by_tables.table("processed", name)).drop("ingestion_date")
        assert sorted(map(str, a.collect())) == sorted(map(str, b.collect())), name


def test_raw_layer_counts_delivered_files(spark, delivered):
    from paddock.sources.raw_layer import register_raw_layer

    root, dates = delivered
    lake = fresh_lake(spark, "raw_files")
    tables = register_raw_layer(spark, lake, FolderFeeds(spark, root))
    counts = {t.split(".")[-1]: spark.table(t).count() for t in tables}
    files = FolderFeeds(spark, root)
    for name, feed in FEEDS.items():
        assert counts[name] == files.read(name).count(), name
    assert spark.table(lake.table("raw", "drivers")).select("name.forename").where("forename IS NULL").count() == 0
