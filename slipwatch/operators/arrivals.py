"""Arrival times for the four order tables, taken from each row's earliest delivery receipt."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slipwatch.functions.clock import timestamp_ntz_literal
from slipwatch.sources.catalog import Sources

# Join keys between each table and its delivery receipts.
ROW_KEYS = {
    "order_log": ["order_id"],
    "order_edits": ["order_id", "line_no"],
    "med_orders": ["order_id"],
    "proc_orders": ["order_id"],
}


def with_arrival(sources: Sources, table_name: str) -> DataFrame:
    """Return an order table with ``arrival_ts`` added, which is null for rows without a receipt."""
    first_arrival = F.min("arrival_ts").alias("arrival_ts")
    arrivals = (
        _get_receipts(sources, table_name)
        .groupBy(*ROW_KEYS[table_name])
        .agg(first_arrival)
    )
    return sources[table_name].join(arrivals, ROW_KEYS[table_name], "left")


def filter_received_before(sources: Sources, cutoff_date: date) -> Sources:
    """Return the sources with the order tables filtered to rows received before ``cutoff_date``."""
    is_before_cutoff = col("arrival_ts") < timestamp_ntz_literal(cutoff_date)
    return sources.with_frames(
        **{
            table_name: sources[table_name].join(
                _get_receipts(sources, table_name).filter(is_before_cutoff),
                join_keys,
                "left_semi",
            )
            for table_name, join_keys in ROW_KEYS.items()
        }
    )


def _get_receipts(sources: Sources, table_name: str) -> DataFrame:
    return sources["order_deliveries"].filter(col("source_table") == table_name)
