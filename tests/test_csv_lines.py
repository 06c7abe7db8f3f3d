from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from ordermill.sources.csv_lines import read_lines_csv, write_lines_csv


def test_long_output_is_dealt_over_files_and_read_back_whole(spark, tmp_path):
    lines = spark.range(450_000).coalesce(1).select(
        F.col("id").alias("export_line"), F.concat(F.lit("two\nlines "), F.col("id")).alias("latest_customer_review"))
    write_lines_csv(lines, str(tmp_path / "lines"))
    back = read_lines_csv(spark, str(tmp_path / "lines"), {"export_line": LongType(), "latest_customer_review": StringType()})
    assert len(back.inputFiles()) == 3  # one task reads a file whole
    assert back.exceptAll(lines).isEmpty() and back.count() == 450_000
