"""Jobs over a folder of stored tables: each takes a SparkSession and the folder."""
