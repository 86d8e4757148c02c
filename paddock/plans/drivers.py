"""Driver deliveries over time: the versioned history and point-in-time snapshots.

Later drops re-send only drivers whose details changed, so the truth about a
driver depends on the date. The history keeps one version per change
(``valid_from`` inclusive, ``valid_to`` exclusive); a result delivered on date D
is matched with the version valid on D.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import full_name

# Delivered driver attributes compared to detect a change (everything but the drop date).
ATTRIBUTES = ["driverRef", "number", "code", "name", "dob", "nationality", "url"]


def driver_history(deliveries: DataFrame) -> DataFrame:
    """One row per version of each driver from delivered driver rows (with ``file_date``).

    Identical repeated rows count once. Deliveries are taken in date order and a
    new version starts when any delivered attribute differs from the previous
    delivery. The windows are partitioned by driver, so a partition holds one
    driver's deliveries (at most one per drop).
    """
    rows = deliveries.dropDuplicates()
    by_driver = Window.partitionBy("driverId").orderBy("file_date")
    same = reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.lag(c).over(by_driver)) for c in ATTRIBUTES],
    )
    starts = rows.withColumn(
        "_new", F.when(F.lag("file_date").over(by_driver).isNull() | ~same, 1).otherwise(0)
    )
    versioned = starts.withColumn("_version", F.sum("_new").over(by_driver))
    firsts = versioned.filter(F.col("_new") == 1).drop("_new", "_version")
    return (
        firsts.withColumn("valid_to", F.lead("file_date").over(by_driver))
        .select(
            F.col("driverId").alias("driver_id"),
            F.col("driverRef").alias("driver_ref"),
            "number",
            "code",
            F.col("name.forename").alias("forename"),
            F.col("name.surname").alias("surname"),
            full_name(F.col("name")).alias("name"),
            "dob",
            "nationality",
            F.col("file_date").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def with_driver_as_of(rows: DataFrame, history: DataFrame, how: str = "inner") -> DataFrame:
    """Rows joined to the driver version valid on their ``file_date``: driver_name, driver_number, driver_nationality.

    Versions of a driver don't overlap, so at most one matches; the dates are checked
    within the join on ``driver_id``.
    """
    versions = history.select(
        F.col("driver_id").alias("_driver"), "valid_from", "valid_to",
        F.col("name").alias("driver_name"), F.col("number").alias("driver_number"), F.col("nationality").alias("driver_nationality"),
    )
    valid = (F.col("valid_from") <= F.col("file_date")) & (F.col("valid_to").isNull() | (F.col("file_date") < F.col("valid_to")))
    return rows.join(versions, (F.col("driver_id") == F.col("_driver")) & valid, how).drop("valid_from", "valid_to")
