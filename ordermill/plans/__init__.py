"""End-to-end jobs: cleaning, star loading, reports and checks over stored tables.

Functions named after a job take a SparkSession and the folder holding the tables
(`<folder>/<table>.parquet`) and return a DataFrame; those that write put their output
in a fresh folder under the session's checkpoint folder.
"""
