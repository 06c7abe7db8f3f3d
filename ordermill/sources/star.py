"""The star schema as a set of Parquet tables in one folder, one sub-folder per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.schemas import STAR_SCHEMAS, STAR_TABLES


@dataclass
class Star:
    """The six tables of the star schema."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_warehouse: DataFrame
    dim_date: DataFrame
    fact_orders: DataFrame
    fact_order_items: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STAR_TABLES}

    def replace(self, **tables: DataFrame) -> Star:
        current = self.tables()
        current.update(tables)
        return Star(**current)


def table_path(folder: str, name: str) -> str:
    """Where a table lives: `<folder>/<name>.parquet` (a file or a folder of part files)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select a star table's columns in stored order, cast to their stored types."""
    schema = STAR_SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_star(spark: SparkSession, folder: str) -> Star:
    """Read the six stored tables of a star folder."""
    return Star(**{name: spark.read.parquet(table_path(folder, name)) for name in STAR_TABLES})


def empty_star(spark: SparkSession) -> Star:
    """A star with six empty tables of the stored types."""
    return Star(**{name: spark.createDataFrame([], schema) for name, schema in STAR_SCHEMAS.items()})


def write_table(df: DataFrame, folder: str, name: str, mode: str = "append") -> None:
    """Write rows of one star table, in its stored column order and types."""
    conform_to_schema(df, name).write.mode(mode).parquet(table_path(folder, name))


def copy_star(star: Star, folder: str) -> None:
    """Write every table of a star to a folder, replacing what is there (tables side by side)."""
    from ordermill.session import run_concurrently

    run_concurrently([lambda name=name, df=df: write_table(df, folder, name, mode="overwrite")
                      for name, df in star.tables().items()])


def register_star_views(star: Star, prefix: str = "") -> None:
    """Register the six tables as temporary views, so reports can be written in SQL."""
    for name, df in star.tables().items():
        df.createOrReplaceTempView(prefix + name)


def query_star(spark: SparkSession, star: Star, sql: str) -> DataFrame:
    """Run SQL (CTEs included) over the star's tables, registered under their names."""
    register_star_views(star)
    return spark.sql(sql)
