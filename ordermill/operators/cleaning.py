"""Cleaning raw order exports into clean order lines.

The steps run in a fixed order, because the order changes results: parse dates, fill
missing reviews, drop whole-row duplicates, title-case warehouses, reconcile totals,
parse carts and drop empty ones, explode carts into lines, title-case and alias
product names, convert quantities and keep positive ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.config import CleaningConfig
from ordermill.functions.carts import cart_entries, cart_is_valid
from ordermill.functions.dates import date_status, parse_mixed_dates
from ordermill.functions.numbers import coerce_quantity, expected_total, total_deviation
from ordermill.functions.text import apply_aliases, null_if_token, title_case
from ordermill.schemas import EXPORT_LINE, EXPORTED_AT, KNOWN_EXPORT_NAMES, ORDER_COLUMNS
from ordermill.session import new_work_dir

CONSISTENT = "consistent"
INCONSISTENT = "inconsistent"
UNVERIFIABLE = "unverifiable"
DIGEST = ("_digest_a", "_digest_b")


def with_order_dates(exports: DataFrame, config: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Add order_date (zone-less date-time) and date_status ('ok', 'missing' or 'invalid')."""
    text = null_if_token(F.col("date"), config.null_tokens)
    parsed = exports.withColumn("_text", text).withColumn("_parsed", parse_mixed_dates(F.col("_text"), config.date_formats))
    # A generated row isn't merged into later filters, so each date is parsed once.
    dated = parsed.select(*exports.columns, "_text", F.explode(F.array("_parsed")).alias("order_date"))
    return dated.withColumn("date_status", date_status(F.col("_text"), F.col("order_date"))).drop("_text")


def fill_missing_review(df: DataFrame, config: CleaningConfig = CleaningConfig()) -> DataFrame:
    """A null or null-token review becomes the default text; nothing else is filled."""
    review = null_if_token(F.col("latest_customer_review"), config.null_tokens)
    return df.withColumn("latest_customer_review", F.coalesce(review, F.lit(config.review_default)))


def content_columns(df: DataFrame) -> list[str]:
    """The columns that say whether two rows are copies: all but export_line and exported_at."""
    return [c for c in df.columns if c not in (EXPORT_LINE, EXPORTED_AT)]


def row_digest(df: DataFrame, columns: list[str]) -> list[Column]:
    """Two hashes, named in DIGEST, that agree only for rows equal in all columns; nulls are equal.

    Hashing skips nulls, so their places are hashed too, and the second hash takes the columns in
    reverse, so a collision in one doesn't carry over.
    """
    types = dict(df.dtypes)
    # Adding 0 turns -0.0 into 0.0, which compares equal.
    values = [F.col(c) + F.lit(0).cast(types[c]) if types[c] in ("double", "float") else F.col(c) for c in columns]
    # One short expression for all columns: as one case for each, the generated code is too long to be compiled.
    nulls = F.array_join(F.transform(F.array(*(F.col(c).isNull() for c in columns)),
                                     lambda missing: F.when(missing, "1").otherwise("0")), "")
    return [F.xxhash64(nulls, *values).alias(DIGEST[0]), F.xxhash64(*reversed(values), nulls).alias(DIGEST[1])]


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Keep one row per group of rows equal in every column but export_line and exported_at.

    The kept row is the one with the lowest export_line, which no two rows share; `copies` counts
    the group. Nulls compare equal and text compares exactly. Only digests are shuffled to find the
    groups. Those with copies are stored in the shared folder at once, so that Spark knows their size
    and can leave the rows in place for the join where the groups are few enough to broadcast.
    """
    data_cols = content_columns(df)
    digest = row_digest(df, data_cols)
    repeated = df.select(EXPORT_LINE, *digest).groupBy(*DIGEST).agg(
        F.min(EXPORT_LINE).alias("_first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    stored = new_work_dir(df.sparkSession, "repeated-rows")
    repeated.write.parquet(stored)
    first = F.col("_first").isNull() | (F.col(EXPORT_LINE) == F.col("_first"))
    return df.select("*", *digest).join(df.sparkSession.read.parquet(stored), list(DIGEST), "left").where(first).select(
        EXPORT_LINE, EXPORTED_AT, *data_cols, F.coalesce("copies", F.lit(1)).cast("long").alias("copies"))


def normalize_warehouse(df: DataFrame) -> DataFrame:
    """Title-case nearest_warehouse so letter-case variants agree; nothing is trimmed."""
    return df.withColumn("nearest_warehouse", title_case(F.col("nearest_warehouse")))


def reconcile_totals(df: DataFrame, config: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Add expected_total, pct_diff and total_check: consistent, inconsistent or unverifiable."""
    expected = expected_total(F.col("order_price"), F.col("coupon_discount"), F.col("delivery_charges"))
    out = df.withColumn("expected_total", expected)
    out = out.withColumn("pct_diff", total_deviation(F.col("order_total"), F.col("expected_total")))
    check = (
        F.when(F.col("pct_diff").isNull(), F.lit(UNVERIFIABLE))
        .when(F.col("pct_diff") <= F.lit(config.total_tolerance), F.lit(CONSISTENT))
        .otherwise(F.lit(INCONSISTENT))
    )
    return out.withColumn("total_check", check)


def parse_carts(df: DataFrame, only_when: Column | None = None) -> DataFrame:
    """Add cart_valid and items, the cart's (product_name, quantity) entries in cart order.

    With `only_when`, carts are parsed only on rows meeting it (the others get nulls).
    """
    valid = cart_is_valid(F.col("shopping_cart"))
    if only_when is not None:
        valid = F.when(only_when, valid)
    items = F.when(valid, cart_entries(F.col("shopping_cart")))
    # Only valid carts have entries, if none at times, so a cart is checked once.
    checked = F.col("items").isNotNull()
    if only_when is not None:
        checked = F.when(only_when, checked)
    # A generated row isn't merged into later filters, so each cart is parsed once. It's parsed before that row
    # is generated, where the code for it is compiled.
    parsed = df.withColumn("_parsed", items).select(*df.columns, F.explode(F.array("_parsed")).alias("items"))
    return parsed.select(*df.columns, checked.alias("cart_valid"), "items")


def explode_carts(df: DataFrame) -> DataFrame:
    """One row per cart entry with its 0-based line_pos; repeated products stay separate.

    Rows without entries give no rows. The cart columns are replaced by product_name and
    quantity_text.
    """
    rest = [c for c in df.columns if c not in ("shopping_cart", "items", "cart_valid")]
    exploded = df.select(*rest, F.posexplode("items").alias("line_pos", "item"))
    return exploded.select(
        *rest,
        F.col("line_pos").cast("int").alias("line_pos"),
        F.col("item.product_name").alias("product_name"),
        F.col("item.quantity").alias("quantity_text"),
    )


def finish_lines(lines: DataFrame, config: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Alias product names and convert quantity text to a number."""
    return lines.withColumn("product_name", apply_aliases(F.col("product_name"), config.product_aliases)).withColumn(
        "quantity", coerce_quantity(F.col("quantity_text"))
    )


def extra_columns(df: DataFrame) -> list[str]:
    """Columns the cleaning does not know, in input order; they pass through every step."""
    known = set(KNOWN_EXPORT_NAMES) | {EXPORT_LINE, EXPORTED_AT}
    return [c for c in df.columns if c not in known]


@dataclass
class CleaningStages:
    """The intermediate tables of one cleaning run, all lazy.

    exports: every normalised export row with order_date and date_status.
    deduped: rows with a usable date after deduplication, reconciled, with copies and,
    where the total is consistent, the parsed cart.
    carts: the consistent rows with their parsed carts.
    exploded: one row per entry of valid, non-empty carts, names title-cased, not aliased.
    lines: the exploded entries with aliased names and numeric quantity, before the quantity filter.
    clean: the clean lines.
    """

    exports: DataFrame
    deduped: DataFrame
    carts: DataFrame
    exploded: DataFrame
    lines: DataFrame
    clean: DataFrame
    extras: list[str]

    def quarantine(self) -> DataFrame:
        """Rows held back with a reason: a missing or invalid date, or a malformed cart."""
        bad_dates = self.exports.where(F.col("date_status") != "ok").select(
            EXPORT_LINE,
            "order_id",
            F.concat(F.col("date_status"), F.lit("_date")).alias("reason"),
            F.col("date").alias("value"),
        )
        bad_carts = self.carts.where(~F.col("cart_valid")).select(
            EXPORT_LINE, "order_id", F.lit("malformed_cart").alias("reason"), F.col("shopping_cart").alias("value")
        )
        return bad_dates.unionByName(bad_carts)

    def audit(self) -> DataFrame:
        """One row of counts: what cleaning removed and what it kept.

        All counts come from one aggregation over the raw rows (counted, not parsed again),
        the tagged rows and the lines. Rows with an unusable date are the raw rows that did
        not reach deduplication.
        """
        raw = self.exports.select(F.lit("raw").alias("stage"))
        rows = self.deduped.select(
            F.lit("row").alias("stage"), "copies", "total_check", "cart_valid",
            (F.size("items") == 0).alias("empty_cart"),
        )
        lines = self.lines.select(F.lit("line").alias("stage"), "order_id", "quantity")
        tagged = raw.unionByName(rows, allowMissingColumns=True).unionByName(lines, allowMissingColumns=True)
        stage = F.col("stage")
        is_row = stage == "row"
        is_line = stage == "line"
        consistent = is_row & (F.col("total_check") == CONSISTENT)
        counts = tagged.agg(
            F.count_if(stage == "raw").alias("input_rows"),
            F.coalesce(F.sum(F.when(is_row, F.col("copies"))), F.lit(0)).cast("long").alias("_dated_rows"),
            F.coalesce(F.sum(F.when(is_row, F.col("copies") - 1)), F.lit(0)).cast("long").alias("duplicate_rows"),
            F.count_if(is_row & (F.col("total_check") == INCONSISTENT)).alias("inconsistent_orders"),
            F.count_if(is_row & (F.col("total_check") == UNVERIFIABLE)).alias("unverifiable_orders"),
            F.count_if(consistent & ~F.col("cart_valid")).alias("malformed_carts"),
            F.count_if(consistent & F.col("cart_valid") & F.col("empty_cart")).alias("empty_carts"),
            F.count_if(is_line & (F.col("quantity") <= 0)).alias("invalid_quantity_lines"),
            F.count_if(is_line & F.col("quantity").isNull()).alias("null_quantity_lines"),
            F.count_distinct(F.when(is_line & (F.col("quantity") > 0), F.col("order_id"))).alias("surviving_orders"),
            F.count_if(is_line & (F.col("quantity") > 0)).alias("clean_lines"),
        )
        return counts.select(
            "input_rows", (F.col("input_rows") - F.col("_dated_rows")).alias("quarantined_dates"), "duplicate_rows",
            "inconsistent_orders", "unverifiable_orders", "malformed_carts", "empty_carts", "invalid_quantity_lines",
            "null_quantity_lines", "surviving_orders", "clean_lines",
        )


def clean_line_columns(extras: list[str]) -> list[str]:
    """Columns of a clean line, in output order."""
    return [EXPORT_LINE, "line_pos", EXPORTED_AT, *ORDER_COLUMNS, *extras, "product_name", "quantity"]


def spread_rows(df: DataFrame) -> DataFrame:
    """df, dealt over all cores if its few partitions would leave most of them idle, as those of a single small file do."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() <= cores // 2 else df


def deduplicated_rows(exports: DataFrame, config: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Rows with a usable date, review filled, after whole-row deduplication (with copies).

    `date` holds the parsed date-time from here on.
    """
    dated = with_order_dates(spread_rows(exports), config)
    usable = dated.where(F.col("date_status") == "ok").withColumn("date", F.col("order_date")).drop(
        "order_date", "date_status"
    )
    return dedupe_rows(fill_missing_review(usable, config))


def clean_stages(exports: DataFrame, config: CleaningConfig = CleaningConfig(),
                 tagged: DataFrame | None = None) -> CleaningStages:
    """Build every stage of the cleaning run from normalised exports.

    `tagged` may hold an already materialised copy of tagged_rows(exports), so that the
    clean lines, the quarantine and the audit share one deduplication and one cart parse.
    """
    extras = extra_columns(exports)
    dated = with_order_dates(exports, config)
    if tagged is None:
        tagged = tagged_rows(exports, config)
    carts = tagged.where(F.col("total_check") == CONSISTENT)
    kept = carts.where(F.col("cart_valid") & (F.size("items") > 0))
    exploded = explode_carts(kept)
    lines = finish_lines(exploded, config)
    lines = lines.select(*clean_line_columns(extras), "quantity_text")
    clean = lines.where(F.col("quantity") > 0).select(*clean_line_columns(extras))
    return CleaningStages(exports=dated, deduped=tagged, carts=carts, exploded=exploded, lines=lines,
                          clean=clean, extras=extras)


def reconciled_rows(exports: DataFrame, config: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Deduplicated rows with title-cased warehouse and the total check."""
    return reconcile_totals(normalize_warehouse(deduplicated_rows(exports, config)), config)


def tagged_rows(exports: DataFrame, config: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Reconciled rows, with the cart parsed on rows whose total is consistent."""
    return parse_carts(reconciled_rows(exports, config), only_when=F.col("total_check") == CONSISTENT)


def clean_orders(exports: DataFrame, config: CleaningConfig = CleaningConfig()) -> DataFrame:
    """Clean lines from normalised exports: one row per surviving cart entry."""
    return clean_stages(exports, config).clean


def inconsistent_orders(stages: CleaningStages) -> DataFrame:
    """Deduplicated rows whose stated total deviates from the expected one beyond tolerance."""
    return stages.deduped.where(F.col("total_check") == INCONSISTENT).select(
        EXPORT_LINE, "order_id", "order_price", "coupon_discount", "delivery_charges", "order_total",
        "expected_total", "pct_diff",
    )


def consistent_orders(stages: CleaningStages) -> DataFrame:
    """Deduplicated rows within tolerance; unverifiable rows are dropped without a report."""
    return stages.carts.drop("expected_total", "pct_diff", "total_check", "cart_valid", "items")


def empty_carts(stages: CleaningStages) -> DataFrame:
    """Consistent rows whose cart is valid but has no entries."""
    return stages.carts.where(F.col("cart_valid") & (F.size("items") == 0)).select(EXPORT_LINE, "order_id", "customer_id")


def invalid_quantities(stages: CleaningStages) -> DataFrame:
    """Lines whose quantity is zero or negative, just before they are removed."""
    return stages.lines.where(F.col("quantity") <= 0).select(EXPORT_LINE, "line_pos", "order_id", "product_name", "quantity")

