"""paddock: batch and streaming analytics for motor-racing data on Apache Spark.

Loads dated deliveries of eight racing feeds into typed, partitioned Parquet tables
with lineage, keeps race results and season standings current drop by drop, and
ranks drivers and teams. Every job is a Spark DataFrame/SQL plan; nothing runs
row by row on the driver.
"""

__version__ = "0.1.0"
