"""Column expressions for lineage, names, race start times and lap times.

All of them compose built-in ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text pattern of a race start, date and local time read together.
RACE_START_PATTERN = "yyyy-MM-dd HH:mm:ss"

# A lap or session time as delivered: minutes (one or two digits), seconds and thousandths.
LAP_TIME_REGEX = r"^(\d{1,2}):(\d{2})\.(\d{3})$"


def with_lineage(df: DataFrame, data_source: str, file_date: str | None = None) -> DataFrame:
    """Add ``data_source`` and ``file_date`` (unless the rows already carry their own) and ``ingestion_date``.

    ``current_timestamp()`` is evaluated once per query, so every row of one load
    shares the same load time.
    """
    cols = {"data_source": F.lit(data_source)}
    if "file_date" not in df.columns:
        cols["file_date"] = F.lit(file_date).cast("string")
    cols["ingestion_date"] = F.current_timestamp()
    return df.withColumns(cols)


def full_name(name: Column) -> Column:
    """``forename surname``; NULL when either part is NULL (``concat`` keeps NULLs, ``concat_ws`` would not)."""
    return F.concat(name.getField("forename"), F.lit(" "), name.getField("surname"))


def race_start(date: Column, time: Column) -> Column:
    """Start timestamp from a date and a ``HH:mm:ss`` text in the session time zone.

    Anything that does not match the pattern exactly (``\\N``, ``TBC``, ``14:10``, a
    stray space) gives NULL instead of failing the job under ANSI mode.
    """
    text = F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" "), time)
    return F.try_to_timestamp(text, F.lit(RACE_START_PATTERN))


def lap_time_ms(text: Column) -> Column:
    """Milliseconds of an ``M:SS.mmm`` text after trimming; NULL for empty text, ``\\N`` or anything else."""
    t = F.trim(text)
    ok = t.rlike(LAP_TIME_REGEX)
    ms = (
        F.regexp_extract(t, LAP_TIME_REGEX, 1).cast("int") * 60000
        + F.regexp_extract(t, LAP_TIME_REGEX, 2).cast("int") * 1000
        + F.regexp_extract(t, LAP_TIME_REGEX, 3).cast("int")
    )
    return F.when(ok, ms)


def position_points(base: int, position: Column) -> Column:
    """Uniform score of a finish: ``base - position`` (11 or 21 in the reports)."""
    return F.lit(base) - position
