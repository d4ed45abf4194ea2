"""A Spark data lake for a chain of car repair shops: raw CSV to Parquet to published results."""
