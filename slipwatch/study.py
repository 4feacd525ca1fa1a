"""Search configuration: study period, time limits, and site-specific codes and labels."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta


def first_of_next_month(day: date) -> date:
    """Return the first day of the month following ``day``."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before its start on {self.start}"
            )

    def months(self) -> list[date]:
        """Return the first day of every month that overlaps the period."""
        month_starts = []
        month_start = self.start.replace(day=1)
        while month_start < self.end:
            month_starts.append(month_start)
            month_start = first_of_next_month(month_start)
        return month_starts


def default_period(
    today: date, start: date | None = None, end: date | None = None
) -> Period:
    """Build the period for a scheduled run, using defaults for missing dates.

    ``start`` defaults to the first day of last month, and ``end`` to the last day of the start
    month. ``end`` is exclusive, so pass it explicitly to include that last day in the search.
    """
    start = start or (today.replace(day=1) - timedelta(days=1)).replace(day=1)
    return Period(start, end or first_of_next_month(start) - timedelta(days=1))


@dataclass(frozen=True)
class Study:
    """Search settings. The defaults define the standard retract-and-reorder measure.

    Attributes:
        period: Date range of the orders to search. Cancellations are not filtered by date.
        retract_limit: Maximum minute boundaries between an order and its cancellation.
        reorder_limit: Maximum minute boundaries between the cancellation and the reorder.
        order_mode: The only order mode included in the search.
        excluded_descriptions: Free-text orders, excluded as the item does not identify the content.
        ignore_case: Whether site labels are compared case-insensitively.
        background_record_type: The account type of interfaces and other automated senders.
        cancel_action: The edit action code for a cancellation.
        look_back: How much of the user's access log to extract before each reorder.
        look_ahead: How much of the user's access log to extract after each reorder.
    """

    period: Period = Period(date(2021, 1, 1), date(2023, 1, 1))
    retract_limit: int = 10
    reorder_limit: int = 10
    order_mode: str = "Standard"
    excluded_descriptions: tuple[str, ...] = ("NURSING COMMUNICATION",)
    ignore_case: bool = False
    background_record_type: int = 6
    cancel_action: int = 4
    look_back: timedelta = timedelta(days=30)
    look_ahead: timedelta = timedelta(hours=12)

    def __post_init__(self) -> None:
        if self.look_back + self.look_ahead < timedelta(hours=1):
            raise ValueError(
                "access-log windows merge by the hour, so must last at least one"
            )

    def over(self, period: Period) -> Study:
        """Return a copy of these settings with the given period."""
        return replace(self, period=period)


STANDARD = Study()
