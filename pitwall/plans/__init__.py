"""End-to-end jobs over a folder of raw tables; each takes ``(spark, data_dir)``."""
