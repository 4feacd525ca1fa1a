from datetime import timedelta

import pytest
from pyspark.sql.functions import unix_micros

from slipwatch.functions import clock
from tests.hospital import at


@pytest.mark.parametrize(
    ("start", "end", "minutes", "hours"),
    [
        ("10:00:59", "10:11:00", 11, 0),
        ("10:00:00", "10:10:59.999999", 10, 0),
        ("11:00:00", "10:59:59.500000", -1, -1),
        ("2021-03-14 01:58", "2021-03-14 02:03", 5, 1),
        ("2021-11-07 00:30", "2021-11-07 02:30", 120, 2),
        ("1969-12-31 23:59:30", "1970-01-01 00:00:30", 1, 1),
    ],
)
def test_timestamp_arithmetic_uses_wall_clock_time(spark, start, end, minutes, hours):
    start, end = at(start), at(end)
    start_col = clock.timestamp_ntz_literal(start)
    end_col = clock.timestamp_ntz_literal(end)
    result_df = spark.range(1).select(
        clock.count_minute_boundaries(start_col, end_col),
        clock.count_hour_boundaries(start_col, end_col),
        clock.elapsed_seconds(start_col, end_col),
        clock.shift_timestamp(start_col, end - start),
        clock.hour_start(end_col),
        unix_micros(clock.as_utc_timestamp(end_col)),
    )
    assert tuple(result_df.first()) == (
        minutes,
        hours,
        (end - start).total_seconds(),
        end,
        end.replace(minute=0, second=0, microsecond=0),
        (end - at("1970-01-01 00:00")) // timedelta(microseconds=1),
    )
