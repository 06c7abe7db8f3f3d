"""Export rows as a stream, and the streaming jobs that consume them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.config import CleaningConfig
from ordermill.functions.dates import date_status, parse_mixed_dates
from ordermill.operators import cleaning as C
from ordermill.functions.numbers import to_money
from ordermill.operators import loading as L
from ordermill.operators.validation import export_problems
from ordermill.schemas import EXPORT_LINE, EXPORTED_AT, REVENUE
from ordermill.session import save_table
from ordermill.sources.exports import normalize_exports

BATCH = "batch_id"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob of itself."""
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1]):
        return path.rstrip("/") + "*"
    return path


def read_export_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Export files arriving in a folder (or a single export file), normalised as the batch reader does.

    Files are taken oldest first; with max_files_per_trigger, each micro-batch takes at most
    that many files.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return normalize_exports(reader.parquet(stream_path(spark, path)))


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start a query that processes everything available, then stops; restarts resume from `checkpoint`."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def validate_stream(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Append every problem of every arriving row to a quarantine table (each problem once)."""
    writer = export_problems(stream).writeStream.format("parquet").option("path", output).outputMode("append")
    run_until_caught_up(writer, checkpoint)


def utc_date(ts):
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def late_row_counts_stream(stream: DataFrame, output: str, checkpoint: str, max_days: int = 30,
                           config: CleaningConfig = CleaningConfig()) -> None:
    """Per UTC export day: rows, rows more than `max_days` late, rows with an unusable date.

    A streaming aggregation whose state holds one row per export day; every micro-batch
    rewrites the (small) day table with the complete counts.
    """
    parsed = parse_mixed_dates(F.col("date"), config.date_formats)
    status = date_status(F.col("date"), parsed)
    day = utc_date(F.col(EXPORTED_AT))
    tagged = stream.select(
        day.alias("export_day"),
        (F.datediff(day, F.to_date(parsed)) > max_days).alias("_late"),
        (status != "ok").alias("_bad"),
    )
    counts = tagged.groupBy("export_day").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.coalesce(F.col("_late"), F.lit(False))).cast("long").alias("late_rows"),
        F.count_if(F.col("_bad")).cast("long").alias("bad_dates"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


@dataclass
class CleaningStreamTables:
    """Folders the streaming cleaning keeps, each partitioned by micro-batch id.

    seen: a digest of every distinct usable row so far, for deduplication across batches.
    clean: clean lines. quarantine: rows held back, with a reason.
    changes: what each batch adds to or takes back from the orders and revenue of a customer and
    month (when orders are tracked).
    """

    folder: str

    @property
    def seen(self) -> str:
        return f"{self.folder}/seen_rows"

    @property
    def clean(self) -> str:
        return f"{self.folder}/clean_lines"

    @property
    def quarantine(self) -> str:
        return f"{self.folder}/quarantine"

    @property
    def changes(self) -> str:
        return f"{self.folder}/order_changes"

    def committed(self, spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
        """Rows of earlier micro-batches; a replayed batch never sees its own earlier output."""
        df = _read_or_none(spark, path)
        if df is None or before is None:
            return df
        return df.where(F.col(BATCH) < before)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    # Overwriting exactly this batch's folder makes a replayed batch idempotent.
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def clean_batch(batch: DataFrame, batch_id: int, tables: CleaningStreamTables,
                config: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Clean one micro-batch of normalised export rows against everything seen before it.

    Rows equal (in every column but the export bookkeeping) to a row of an earlier batch are
    dropped, so a copy arriving weeks later is still a duplicate; within the batch the lowest
    export_line is kept. Returns the batch's clean lines (also written to the clean table).
    """
    spark = batch.sparkSession
    dated = C.with_order_dates(batch, config)
    bad_dates = dated.where(F.col("date_status") != "ok").select(
        EXPORT_LINE, "order_id", F.concat(F.col("date_status"), F.lit("_date")).alias("reason"),
        F.col("date").alias("value"))
    deduped = C.deduplicated_rows(batch, config)
    content = [c for c in C.content_columns(deduped) if c != "copies"]
    deduped = deduped.select("*", *C.row_digest(deduped, content))
    seen = tables.committed(spark, tables.seen, before=batch_id)
    if seen is not None:
        # The batch is the small side: history is scanned for its digests, not shuffled.
        deduped = save_table(deduped, "batch-rows")
        known = seen.select(*C.DIGEST).join(deduped.select(*C.DIGEST), list(C.DIGEST), "left_semi").distinct()
        deduped = deduped.join(known, list(C.DIGEST), "left_anti")
    # Stored with the parsed carts, which the clean lines and the quarantine both read.
    tagged = save_table(C.parse_carts(C.reconcile_totals(C.normalize_warehouse(deduped), config),
                                      only_when=F.col("total_check") == C.CONSISTENT), "tagged-rows")
    _write_batch(tagged.select(*C.DIGEST), tables.seen, batch_id)
    stages = C.clean_stages(batch, config, tagged=tagged.drop(*C.DIGEST))
    bad_carts = stages.carts.where(~F.col("cart_valid")).select(
        EXPORT_LINE, "order_id", F.lit("malformed_cart").alias("reason"), F.col("shopping_cart").alias("value"))
    _write_batch(bad_dates.unionByName(bad_carts), tables.quarantine, batch_id)
    _write_batch(stages.clean, tables.clean, batch_id)
    return spark.read.parquet(f"{tables.clean}/{BATCH}={batch_id}")


def clean_stream(stream: DataFrame, tables: CleaningStreamTables, checkpoint: str,
                 config: CleaningConfig = CleaningConfig(), track_orders: bool = False) -> None:
    """Clean arriving exports batch by batch.

    With track_orders, every batch also stores what it changes in the accepted orders (see
    store_order_changes), so revenue is up to date whenever it is read.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = clean_batch(batch, batch_id, tables, config)
        if track_orders:
            store_order_changes(lines, batch_id, tables)

    run_until_caught_up(stream.writeStream.foreachBatch(process), checkpoint)


def store_order_changes(batch_lines: DataFrame, batch_id: int, tables: CleaningStreamTables) -> None:
    """Store how the orders that received lines in this batch change the sums of their customer and month.

    An order's values are the first non-null values over all its clean lines, so a late row can
    complete an order or change its total. Each touched order is therefore screened twice, with and
    without the batch's lines: the former counts, the latter is taken back. Reviews don't matter here.
    """
    batch_lines = batch_lines.drop("latest_customer_review")
    versions = batch_lines.withColumn("_sign", F.lit(1))
    earlier = tables.committed(batch_lines.sparkSession, tables.clean, before=batch_id).drop(BATCH, "latest_customer_review")
    if not earlier.isEmpty():
        touched = L.stored_for_batch(earlier, batch_lines, "order_id")
        versions = versions.unionByName(touched.withColumn("_sign", F.explode(F.array(F.lit(1), F.lit(-1)))))
    orders = L.screen_orders(versions, keys=("order_id", "_sign")).orders.where(F.col("reason").isNull())
    money = to_money(F.col("order_total"))
    changes = orders.groupBy("customer_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("_sign").alias("orders"), F.sum(F.when(F.col("_sign") > 0, money).otherwise(-money)).cast(REVENUE).alias("revenue"))
    _write_batch(changes.where("orders != 0 or revenue != 0"), tables.changes, batch_id)


def revenue_so_far(spark: SparkSession, tables: CleaningStreamTables, *keys: str) -> DataFrame:
    """Orders and exact revenue of all batches per customer_id, or per year and month, as keys say."""
    return spark.read.parquet(tables.changes).groupBy(*keys).agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast(REVENUE).alias("revenue")).where("orders > 0")


def _load_days(rows: DataFrame, star_folder: str, config: CleaningConfig) -> None:
    """Clean the rows of whole export days and load them onto the star, in day order."""
    from ordermill.plans.star_load import plan_daily_load, write_load
    from ordermill.sources.star import read_star

    lines = save_table(C.clean_orders(rows, config), "clean-lines")
    if not lines.isEmpty():
        write_load(plan_daily_load(lines, read_star(rows.sparkSession, star_folder)), star_folder)


def daily_star_load_stream(stream: DataFrame, star_folder: str, work: str, checkpoint: str,
                           config: CleaningConfig = CleaningConfig()) -> None:
    """Load arriving exports into the star one UTC export day at a time, in day order.

    Each day's rows are cleaned with deduplication within the day and loaded incrementally
    onto the star left by the days before (see plan_daily_load). More rows of the latest day may
    still arrive, also after a stop and restart, so that day is held back in a table keyed by
    batch id until a later day begins, or until load_last_day says that it is complete. Loads are
    idempotent — stored members, orders and completed item lines are never added twice — so a
    batch replayed after a stop writes nothing it already wrote.
    """
    from ordermill.plans.star_load import init_star

    spark = stream.sparkSession
    pending = f"{work}/pending"
    init_star(spark, star_folder)

    def process(batch: DataFrame, batch_id: int) -> None:
        held = _read_or_none(spark, pending)
        rows = batch.withColumn("export_day", utc_date(F.col(EXPORTED_AT)))
        if held is not None:
            earlier = held.where(F.col(BATCH) == batch_id - 1).drop(BATCH)
            rows = earlier.unionByName(rows)
        rows = save_table(rows, "arrived-rows")
        last_day = rows.agg(F.max("export_day")).first()[0]
        _write_batch(rows.where(F.col("export_day") == F.lit(last_day)), pending, batch_id)
        _load_days(rows.where(F.col("export_day") < F.lit(last_day)), star_folder, config)

    run_until_caught_up(stream.writeStream.foreachBatch(process), checkpoint)


def load_last_day(spark: SparkSession, star_folder: str, work: str, config: CleaningConfig = CleaningConfig()) -> None:
    """Load the day that the stream still holds back, once no more rows of it can arrive."""
    held = _read_or_none(spark, f"{work}/pending")
    if held is not None:
        last = held.agg(F.max(BATCH)).first()[0]
        _load_days(held.where(F.col(BATCH) == last).drop(BATCH), star_folder, config)
