"""Table operators Spark has no single call for: partition replacement, row changes on Parquet, global rank."""
