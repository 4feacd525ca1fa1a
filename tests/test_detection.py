"""Test the detection rule against hand-traced cases and a pairwise brute-force implementation."""

from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from slipwatch import Outputs, Period, Study
from slipwatch.operators import detection
from slipwatch.plans.search import (
    detect_retract_reorder,
    eligible_orders,
    scheduled_search,
)
from slipwatch.sources.literals import create_local_df
from slipwatch.study import STANDARD, default_period
from tests.hospital import Hospital, at
from tests.support import collect_sorted_rows

# Each case holds one user's orders as "id patient items placed [cancelled]" and the expected
# event as (order ID, reorder ID, minutes to cancel, minutes to reorder), or None.
CASES = {
    "medication": ("1 A M1 10:00 10:03; 2 B M1 10:05", (1, 2, 3, 2)),
    "procedure": ("1 A P1 10:00 10:03; 2 B P1 10:05", (1, 2, 3, 2)),
    "same patient": ("1 A M1 10:00 10:03; 2 A M1 10:05", None),
    "other item": ("1 A M1 10:00 10:03; 2 B M2 10:05", None),
    "same number in the other lane": ("1 A M1 10:00 10:03; 2 B P1 10:05", None),
    "never cancelled": ("1 A M1 10:00; 2 B M1 10:05", None),
    "limits are inclusive": ("1 A M1 10:00 10:10:59; 2 B M1 10:20:59", (1, 2, 10, 10)),
    "cancel crosses 11 boundaries": ("1 A M1 10:00:59 10:11; 2 B M1 10:12", None),
    "reorder crosses 11 boundaries": ("1 A M1 10:00 10:01:59; 2 B M1 10:12", None),
    "reorder at the cancel instant": ("1 A M1 10:00 10:03; 2 B M1 10:03", None),
    "reorder before the cancel": ("1 A M1 10:00 10:03; 2 B M1 10:02", None),
    "reorder at the order instant": ("1 A M1 10:00 09:59; 2 B M1 10:00", None),
    "third patient next": ("1 A M1 10:00 10:03; 2 C M2 10:04; 3 B M1 10:05", None),
    "third patient later": (
        "1 A M1 10:00 10:02; 2 B M2 10:03; 3 C M3 10:04; 4 B M1 10:05",
        (1, 4, 2, 3),
    ),
    "wrong patient again": ("1 A M1 10:00 10:03; 2 A M2 10:01; 3 B M1 10:05", None),
    "cancel stamped early": ("1 A M1 10:00 09:58; 2 B M1 10:05", (1, 2, -2, 7)),
    "batch shares": (
        "1 A M1 10:00 10:02; 2 B M1 10:00 10:02; 3 B M1 10:05",
        (1, 3, 2, 3),
    ),
    "uncancelled peer shares nothing": (
        "1 A M1 10:00 10:02; 2 B M1 10:00; 3 B M1 10:05",
        None,
    ),
    "only candidates share": (
        "1 A M1 10:00 10:02; 2 B M1 10:05; 3 B M1 10:00",
        (1, 2, 2, 3),
    ),
    "ids oppose times": ("2 A M1 10:00 10:03; 1 B M1 10:05", None),
    "medication is reported": (
        "1 A M1+P1 10:00 10:03; 2 B P1 10:05; 3 C M1 11:00",
        (1, 3, 3, 57),
    ),
    "no item": ("1 A - 10:00 10:03; 2 B - 10:05", None),
    "within one minute": ("1 A M1 10:00:05 10:00:20; 2 B M1 10:00:40", (1, 2, 0, 0)),
    "across a clock change": (
        "1 A M1 2021-03-14T01:58 2021-03-14T02:03; 2 B M1 2021-03-14T02:04",
        (1, 2, 5, 1),
    ),
}


@pytest.fixture(scope="module")
def traced_events(spark, tmp_path_factory):
    """Detect events for all cases in a single run, using a separate user for each case."""
    hospital = Hospital()
    for case_index, (case, (orders, _)) in enumerate(CASES.items()):
        for order_id, patient, items, *times in map(str.split, orders.split(";")):
            item_ids_by_type = {
                item[0]: int(item[1:]) for item in items.split("+") if item != "-"
            }
            item_kwargs = {
                "med": item_ids_by_type.get("M"),
                "proc": item_ids_by_type.get("P"),
            }
            hospital.order(
                10 * case_index + int(order_id),
                patient,
                *times,
                **item_kwargs,
                user_id=case
            )
    return detect_retract_reorder(
        spark, hospital.write(tmp_path_factory.mktemp("cases"))
    ).collect()


@pytest.mark.parametrize("case", CASES)
def test_detection_matches_hand_traced_case(traced_events, case):
    actual = [
        (
            event.order_id % 10,
            event.reorder_id % 10,
            event.retract_period,
            event.reorder_period,
        )
        for event in traced_events
        if event.user_id == case
    ]
    expected = CASES[case][1]
    assert actual == ([expected] if expected else [])


def test_each_eligibility_filter_excludes_ineligible_orders(spark, tmp_path):
    hospital = Hospital.with_ward()
    ineligible_cases = [
        {"creator_id": "INTERFACE"},
        {"creator_id": None},
        {"user_id": None},
        {"patient_id": "UNLISTED"},
        {"order_mode": "standard"},
        {"order_mode": " Standard"},
        {"order_mode": None},
        {"order_desc": "NURSING COMMUNICATION  "},
        {"order_desc": None},
        {"order_ts": at("2020-12-31 23:59:59.999999")},
        {"order_ts": at("2023-01-01 00:00")},
    ]
    eligible_cases = [
        {"creator_id": "UNLISTED"},
        {"order_mode": "Standard  "},
        {"order_desc": "Nursing Communication"},
        {"order_ts": at("2021-01-01 00:00")},
    ]
    for order_id, overrides in enumerate(eligible_cases + ineligible_cases):
        hospital.order(order_id, "A", "10:00", **overrides)
    eligible_df = eligible_orders(spark, hospital.write(tmp_path))
    assert collect_sorted_rows(eligible_df, "order_id") == list(
        zip(range(len(eligible_cases)))
    )


def test_null_creator_is_eligible_when_no_background_account_exists(spark, tmp_path):
    hospital = Hospital()
    hospital.order(1, "A", "10:00", creator_id=None)
    assert eligible_orders(spark, hospital.write(tmp_path)).count() == 1


def test_case_insensitive_label_matching(spark, tmp_path):
    hospital = Hospital()
    hospital.order(1, "A", "10:00", order_mode="STANDARD")
    hospital.order(2, "A", "10:00", order_desc="Nursing communication")
    folder = hospital.write(tmp_path)
    assert collect_sorted_rows(
        eligible_orders(spark, folder, Study(ignore_case=True)), "order_id"
    ) == [(1,)]
    study_without_exclusions = Study(ignore_case=True, excluded_descriptions=())
    assert eligible_orders(spark, folder, study_without_exclusions).count() == 2


def test_uses_highest_cancel_line_number_regardless_of_timestamp(spark, tmp_path):
    hospital = Hospital()
    hospital.order(1, "A", "10:00", "10:04")
    hospital.edit(1, 2, "10:03")
    hospital.edit(1, 3, "10:30", action_code=1)
    assert collect_sorted_rows(
        eligible_orders(spark, hospital.write(tmp_path)), "retract_ts"
    ) == [(at("10:03"),)]


def test_next_order_lookup_skips_excluded_orders(spark, tmp_path):
    hospital = Hospital()
    hospital.order(1, "A", "10:00", "10:03")
    hospital.order(2, "C", "10:04", order_mode="Verbal")
    hospital.order(3, "B", "10:05")
    hospital.slip(4, "2022-12-31 23:55", user_id="U2")
    events_df = detect_retract_reorder(spark, hospital.write(tmp_path))
    assert collect_sorted_rows(events_df, "order_id", "reorder_id") == [(1, 3)]


def test_search_accepts_period_and_columns_and_overwrites_output(
    spark, tmp_path, target
):
    hospital = Hospital()
    hospital.slip(1, "2021-06-01 10:00")
    hospital.slip(3, "2021-07-01 10:00")
    folder = hospital.write(tmp_path)
    assert detect_retract_reorder(spark, folder, target=target).count() == 2

    july_study = Study(Period(date(2021, 7, 1), date(2021, 8, 1)))
    events_df = detect_retract_reorder(
        spark, folder, july_study, target, ["patient_id", "order_desc"]
    )
    assert collect_sorted_rows(events_df, "order_id", "patient_id", "order_desc") == [
        (3, "A", "AN ITEM")
    ]
    assert collect_sorted_rows(Outputs(spark, target).matches.read(), "order_id") == [
        (3,)
    ]


@pytest.mark.parametrize(
    ("today", "start", "end", "expected"),
    [
        (date(2022, 7, 15), None, None, Period(date(2022, 6, 1), date(2022, 6, 30))),
        (date(2022, 1, 1), None, None, Period(date(2021, 12, 1), date(2021, 12, 31))),
        (
            date(2025, 5, 5),
            date(2024, 2, 10),
            None,
            Period(date(2024, 2, 10), date(2024, 2, 29)),
        ),
        (
            date(2022, 7, 31),
            None,
            date(2022, 7, 1),
            Period(date(2022, 6, 1), date(2022, 7, 1)),
        ),
    ],
)
def test_default_period(today, start, end, expected):
    assert default_period(today, start, end) == expected


def test_scheduled_search_uses_current_time(spark, tmp_path):
    hospital, started_at = Hospital(), datetime.now()
    hospital.slip(1, started_at.replace(day=1) - timedelta(days=15))
    (event,) = scheduled_search(spark, hospital.write(tmp_path)).collect()
    assert started_at <= event.detected_at <= datetime.now()


class Order(NamedTuple):
    order_id: int
    order_ts: datetime
    user_id: str
    patient_id: str
    dispensable_id: int | None
    proc_id: int | None
    action_code: int | None
    retract_ts: datetime | None


ORDER_DDL = (
    "order_id bigint, order_ts timestamp_ntz, user_id string, patient_id string, "
    "dispensable_id bigint, proc_id bigint, action_code int, retract_ts timestamp_ntz"
)


def minutes(start: datetime, end: datetime) -> int:
    return (end.replace(second=0) - start.replace(second=0)) // timedelta(minutes=1)


def brute_force_events(orders: list[Order]) -> list[tuple[int, int]]:
    item_cols = ("dispensable_id", "proc_id")

    def filter_matching(order, others, *columns):
        return [
            o
            for o in others
            if all(getattr(o, c) == getattr(order, c) for c in columns)
        ]

    def get_next_patient(order):
        user_orders = sorted(
            filter_matching(order, orders, "user_id"),
            key=lambda o: (o.order_ts, o.order_id),
        )
        return next(
            (o.patient_id for o in user_orders[user_orders.index(order) + 1 :]), None
        )

    def find_successor(order, item_col):
        later_orders = [
            o
            for o in filter_matching(order, orders, "user_id", item_col)
            if o.order_id > order.order_id
        ]
        return (
            min(later_orders)
            if later_orders and order.action_code and getattr(order, item_col)
            else None
        )

    def is_correction(order, reorder):
        return (
            reorder
            and order.retract_ts
            and minutes(order.order_ts, order.retract_ts) <= 10
            and order.patient_id != reorder.patient_id == get_next_patient(order)
            and order.order_ts != reorder.order_ts > order.retract_ts
            and minutes(order.retract_ts, reorder.order_ts) <= 10
        )

    candidates = [
        o
        for o in orders
        if get_next_patient(o) and any(find_successor(o, c) for c in item_cols)
    ]
    events = []
    for order in candidates:
        reorders = [
            find_successor(
                max(
                    filter_matching(order, candidates, "user_id", "order_ts", item_col)
                ),
                item_col,
            )
            for item_col in item_cols
        ]
        if any(is_correction(order, reorder) for reorder in reorders):
            events.append((order.order_id, (reorders[0] or reorders[1]).order_id))
    return sorted(events)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(rng=st.randoms(use_true_random=True), sliced=st.booleans())
def test_detection_matches_brute_force(spark, slicing_spark, rng, sliced):
    orders = []
    for order_id in rng.sample(range(150), 150):
        order_ts = at("10:00") + timedelta(
            seconds=40 * (order_id // 2 + rng.randrange(3))
        )
        cancelled = rng.random() < 0.7
        delay = timedelta(seconds=rng.choice([-700, -50, 0, 20, 20, 40, 640]))
        user_and_patient = (rng.choice("XXXY"), rng.choice("ABC"))
        item_ids = (rng.choice([None, 1, 1, 2]), rng.choice([None, 1, 2]))
        retraction = (
            (4, rng.choice([None, *[order_ts + delay] * 9]))
            if cancelled
            else (None, None)
        )
        orders.append(
            Order(order_id, order_ts, *user_and_patient, *item_ids, *retraction)
        )

    cohort_df = create_local_df(slicing_spark if sliced else spark, ORDER_DDL, orders)
    hot_keys = detection.busy_users(cohort_df)
    assert hot_keys.found == sliced
    events_df = detection.find_events(cohort_df, hot_keys, STANDARD)
    assert collect_sorted_rows(
        events_df, "order_id", "reorder_id"
    ) == brute_force_events(orders)
