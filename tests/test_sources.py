"""Reading delivered files with declared schemas, and the raw layer over them."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from paddock.functions.columns import full_name, lap_time_ms, race_start
from paddock.lake import fresh_lake
from paddock.sources.feeds import FEEDS, FolderFeeds, read_files
from paddock.sources.raw_layer import register_raw_layer


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_json_lines_bad_fields_become_null_and_rows_survive(spark):
    root = tempfile.mkdtemp(prefix="feeds-")
    lines = [
        {"resultId": 1, "raceId": "\\N", "points": 10.0, "positionText": 4},
        {"resultId": 2, "raceId": 7, "points": "218.3", "positionText": "R"},
        {"raceId": 8, "points": 1.0},
    ]
    path = _write(f"{root}/results.json", "\n".join(json.dumps(x) for x in lines))
    rows = read_files(spark, FEEDS["results"], path).orderBy("raceId").collect()
    assert len(rows) == 3
    by_id = {r.resultId: r for r in rows}
    assert by_id[1].raceId is None and by_id[1].points == 10.0
    assert by_id[1].positionText == "4"
    assert by_id[2].points is None
    assert by_id[None].raceId == 8


def test_pretty_printed_json_array_gives_one_row_per_element(spark):
    root = tempfile.mkdtemp(prefix="feeds-")
    stops = [{"raceId": 1, "driverId": 2, "stop": "1", "lap": 10, "duration": "16:44.525"},
             {"raceId": 1, "driverId": 3, "stop": "1", "lap": 12, "duration": "23.456"}]
    path = _write(f"{root}/pit_stops.json", json.dumps(stops, indent=2))
    rows = read_files(spark, FEEDS["pit_stops"], path).collect()
    assert [r.duration for r in rows] == ["16:44.525", "23.456"]


def test_csv_with_header_binds_by_position(spark):
    root = tempfile.mkdtemp(prefix="feeds-")
    _write(f"{root}/2021-03-21/circuits.csv",
           "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
           "1,ring,Ring ,Monbri,Arvelia,1.5,2.5,\\N,http://example.org/ring\n")
    source = FolderFeeds(spark, root)
    row = source.delivery("circuits", "2021-03-21").first()
    assert (row.circuitId, row.name, row.country, row.alt) == (1, "Ring ", "Arvelia", None)


def test_dated_folders_give_file_date(spark):
    root = tempfile.mkdtemp(prefix="feeds-")
    for day, rid in (("2021-03-21", 1), ("2021-03-28", 2)):
        _write(f"{root}/{day}/results.json", json.dumps({"resultId": rid, "raceId": rid}))
    source = FolderFeeds(spark, root)
    rows = sorted((r.resultId, r.file_date) for r in source.read("results").collect())
    assert rows == [(1, "2021-03-21"), (2, "2021-03-28")]
    assert source.deliveries("results", "2021-03-21").count() == 1


def test_split_csv_parts_read_as_one_table(spark):
    root = tempfile.mkdtemp(prefix="feeds-")
    _write(f"{root}/lap_times/lap_times_split_1.csv", "1,2,1,3,1:30.100,90100\n1,2,2,3,1:29.900,89900\n")
    _write(f"{root}/lap_times/lap_times_split_2.csv", "1,3,1,1,1:28.000,88000\n")
    assert FolderFeeds(spark, root).read("lap_times").count() == 3


def test_raw_layer_tables_over_delivered_files(spark):
    root = tempfile.mkdtemp(prefix="feeds-")
    _write(f"{root}/2021-03-21/circuits.csv",
           "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n1,a,A,B,C,1.0,2.0,3,u\n2,b,B,C,D,1.0,2.0,3,u\n")
    _write(f"{root}/2021-03-21/drivers.json",
           json.dumps({"driverId": 1, "name": {"forename": "Hov", "surname": "Tor"}}))
    source = FolderFeeds(spark, root)
    lake = fresh_lake(spark, "rawtest")
    lake.create(spark, "raw")
    from paddock.sources import raw_layer

    for name in ("circuits", "drivers"):
        table = lake.table("raw", name)
        fmt, options = raw_layer._FILE_OPTIONS[FEEDS[name].fmt]
        opts = f"path '{source.location(name)}'" + (f", {options}" if options else "")
        spark.sql(f"CREATE TABLE {table} ({raw_layer._columns(name, False)}) USING {fmt} OPTIONS ({opts})")
    assert spark.table(lake.table("raw", "circuits")).count() == 2
    assert spark.table(lake.table("raw", "drivers")).select("name.surname").first()[0] == "Tor"
    assert register_raw_layer is not None


def test_race_start_never_fails(spark):
    df = spark.createDataFrame(
        [("2019-03-17", t) for t in ("05:10:00", "\\N", "TBC", "14:10", " 14:10:00", None)],
        "d STRING, t STRING",
    ).select(race_start(F.to_date("d"), F.col("t")).alias("ts"))
    values = [r.ts for r in df.collect()]
    assert values[0] is not None and values[0].hour == 5
    assert values[1:] == [None] * 5


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([(("Hov", "Tor"),), (("Yr", None),)], "name STRUCT<forename: STRING, surname: STRING>")
    assert [r[0] for r in df.select(full_name(F.col("name"))).collect()] == ["Hov Tor", None]


def test_lap_time_text_to_milliseconds(spark):
    df = spark.createDataFrame([(t,) for t in ("1:23.456", " 12:03.001 ", "", "\\N", "1:2.3", None)], "t STRING")
    assert [r[0] for r in df.select(lap_time_ms(F.col("t"))).collect()] == [83456, 723001, None, None, None, None]


def test_explore_infers_a_drop_schema(spark):
    root = tempfile.mkdtemp(prefix="feeds-")
    lines = [{"resultId": 1, "raceId": 3, "position": 1}, {"resultId": 2, "raceId": 3, "position": "\\N"}]
    _write(f"{root}/2021-03-28/results.json", "\n".join(json.dumps(x) for x in lines))
    df = FolderFeeds(spark, root).explore("results", "2021-03-28")
    assert df.columns == ["position", "raceId", "resultId"]
    assert dict(df.dtypes)["position"] == "string"
