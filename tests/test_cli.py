"""The command line lists the reports and runs one."""

from __future__ import annotations

import os

from paddock.__main__ import main
from paddock.session import work_folder


def test_next_drop_loads_in_a_new_process(spark, data_dir):
    import subprocess
    import sys

    from pyspark.sql import functions as F

    tables = os.path.join(data_dir, "sf0.001")
    dates = [r[0] for r in spark.read.parquet(f"{tables}/results.parquet").select(F.col("file_date").cast("string"))
             .distinct().orderBy("file_date").collect()]

    def run(*args):
        start = ("import sys; from paddock.session import local_session; from paddock.__main__ import main; "
                 "local_session(4, 4); main(sys.argv[1:])")
        subprocess.run([sys.executable, "-c", start, *args], check=True)

    stepwise, at_once, out = (work_folder(spark, name) for name in ("stepwise", "at_once", "exported"))
    for date in (dates[0], dates[-1]):
        run("load", "--feeds", tables, "--lake", stepwise, "--drop", date)
    main(["load", "--feeds", tables, "--lake", at_once, "--tag", "at_once", "--drop", dates[-1]])
    for name in ("processed/results", "processed/drivers", "processed/races", "processed/lap_times",
                 "presentation/race_results", "presentation/driver_standings", "presentation/calculated_race_results"):
        one, two = (spark.read.parquet(f"{root}/{name}").drop("ingestion_date", "created_date")
                    for root in (stepwise, at_once))
        assert one.count() > 0
        assert one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty(), name
    main(["table", "presentation.dominant_drivers", "--lake", at_once, "--tag", "at_once", "--out", out])
    assert spark.read.parquet(out).columns == ["driver_name", "total_races", "total_points", "avg_points"]
