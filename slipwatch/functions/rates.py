"""Event counts and rates for orders with an ``is_event`` flag."""

from pyspark.sql import Column
from pyspark.sql.functions import count, count_if, lit, try_divide, try_multiply

RATE_BASE = 100_000


def count_aggregates() -> list[Column]:
    """Return the ``order_count`` and ``event_count`` aggregate expressions."""
    return [count("*").alias("order_count"), count_if("is_event").alias("event_count")]


def rate(
    events: Column | str = "event_count", exposures: Column | str = "order_count"
) -> Column:
    """Return events per 100,000 exposures, or null if there are no exposures."""
    return try_divide(try_multiply(events, lit(float(RATE_BASE))), exposures)
