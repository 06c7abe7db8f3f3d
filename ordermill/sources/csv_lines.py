"""Clean lines as a headed CSV folder, written and read back without loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "false",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

MAX_FILE_ROWS = 200_000

# An empty field reads as this mark and so as null, while quoted empty text stays text.
READ_OPTIONS = CSV_OPTIONS | {"emptyValue": "", "nullValue": "\x00null\x00"}


def write_lines_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder, replacing earlier output.

    Empty text is written quoted and null as nothing, so the two stay apart on reading;
    white space is never trimmed, and quotes and newlines inside values are escaped.
    A file with newlines inside values is read by one task, so long output is dealt over more files.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", MAX_FILE_ROWS).csv(path)


def read_lines_csv(spark: SparkSession, path: str, types: dict[str, DataType]) -> DataFrame:
    """Read a CSV folder back by header name and cast each column to its type."""
    raw = spark.read.options(**READ_OPTIONS).option("inferSchema", "false").csv(path)
    missing = [name for name in types if name not in raw.columns]
    if missing:
        raise ValueError(f"CSV folder lacks columns: {', '.join(missing)}")
    cols = []
    for name in types:
        dtype = types[name]
        c = F.col(name)
        if dtype.simpleString() == "timestamp_ntz":
            c = F.to_timestamp_ntz(c, F.lit(CSV_OPTIONS["timestampNTZFormat"]))
        elif dtype.simpleString() != "string":
            c = c.cast(dtype)
        cols.append(c.alias(name))
    return raw.select(*cols)
