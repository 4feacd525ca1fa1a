"""Small source tables for tests. All people, orders and log entries are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from slipwatch.sources.layouts import INPUTS, TableSpec

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(16,6)": pa.decimal128(16, 6),
}


def at(clock: str | datetime | None) -> datetime | None:
    """Parse an ISO timestamp, or a time of day on 1 June 2021. Non-strings pass through."""
    if not isinstance(clock, str):
        return clock
    return datetime.fromisoformat(clock if "-" in clock else f"2021-06-01 {clock}")


def write_rows(rows: list[dict], spec: TableSpec, path: Path) -> None:
    schema = pa.schema([(field.name, ARROW_TYPES[field.type]) for field in spec.fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def deliver(rows: list[dict], spec: TableSpec, folder: Path) -> None:
    """Write the rows to a new Parquet file in a feed folder."""
    write_rows(rows, spec, folder / f"{uuid4().hex}.parquet")


class Hospital:
    """Test data builder for the source tables. Omitted columns default to null."""

    def __init__(self) -> None:
        self.tables: dict[str, list[dict]] = {name: [] for name in INPUTS}

    @classmethod
    def with_ward(cls) -> Hospital:
        """Create a hospital with one interface account and the default department for orders."""
        hospital = cls()
        hospital.add("user_accounts", user_id="INTERFACE", record_type=6)
        hospital.add(
            "departments", dept_id=1, dept_name="WARD", has_flags=True, loc_name="Ward"
        )
        return hospital

    def add(self, table: str, **row: object) -> None:
        self.tables[table].append(row)

    def order(
        self,
        order_id,
        patient,
        placed_at,
        cancelled_at=None,
        med=1,
        proc=None,
        **columns,
    ) -> None:
        """Add an order, eligible by default. ``columns`` overrides its log and record values."""
        row = {
            "order_id": order_id,
            "order_ts": at(placed_at),
            "patient_id": patient,
            "user_id": "U1",
            "creator_id": "U1",
            "order_mode": "Standard",
            "order_desc": "AN ITEM",
            "dept_id": 1,
            **columns,
        }
        self.add("order_log", **row)
        self.add("valid_patients", patient_id=patient)
        if med:
            self.add(
                "med_orders", **{"dispensable_id": med, "medication_id": med, **row}
            )
        if proc:
            self.add("proc_orders", **{"proc_id": proc, **row})
        if cancelled_at:
            self.edit(order_id, 1, cancelled_at)

    def edit(
        self, order_id: int, line_no: int, edited_at, action_code: int | None = 4
    ) -> None:
        row = {"order_id": order_id, "line_no": line_no, "action_code": action_code}
        self.add("order_edits", **row, edit_ts=at(edited_at))

    def slip(self, order_id: int, placed_at, **columns: object) -> None:
        """Add an event: an order cancelled at +3 minutes and reordered under the next id at +5."""
        start = at(placed_at)
        minute = timedelta(minutes=1)
        self.order(order_id, "A", start, start + 3 * minute, **columns)
        self.order(order_id + 1, "B", start + 5 * minute, **columns)

    def access(self, accessed_at, user: str | None = "U1", **columns: object) -> None:
        row = {
            "access_instant": Decimal(1),
            "process_id": "P1",
            "metric_id": 1,
            **columns,
        }
        self.add("access_log", access_time=at(accessed_at), user_id=user, **row)

    def add_receipts(
        self, late_arrivals: dict[tuple[str, int], datetime] | None = None
    ) -> None:
        """Add delivery records for the rows of the order tables.

        Arrival time is the event time, unless ``late_arrivals`` overrides it by (table, order id).
        """
        order_ts_by_id = {
            row["order_id"]: row.get("order_ts") for row in self.tables["order_log"]
        }
        for name in ("order_log", "order_edits", "med_orders", "proc_orders"):
            for row in self.tables[name]:
                event_ts = row.get("edit_ts") or order_ts_by_id.get(row["order_id"])
                if arrival_ts := (late_arrivals or {}).get(
                    (name, row["order_id"]), event_ts
                ):
                    self.add(
                        "order_deliveries",
                        **row,
                        source_table=name,
                        arrival_ts=arrival_ts,
                    )

    def write(self, folder: Path) -> str:
        for name, rows in self.tables.items():
            write_rows(rows, INPUTS[name], folder / f"{name}.parquet")
        return str(folder)


# Work shifts that span study, month and year boundaries, and both DST transitions.
_SHIFTS = [
    at("2020-12-31 23:00"),
    at("2021-01-31 11:00"),
    at("2021-03-14 01:00"),
    at("2021-04-13 01:30"),
    at("2021-05-31 23:00"),
    at("2021-11-07 00:30"),
    at("2021-12-31 23:00"),
    at("2022-03-13 01:00"),
    at("2022-06-29 23:00"),
    at("2022-06-30 23:00"),
    at("2022-09-15 12:00"),
    at("2022-12-31 23:00"),
]
_USERS = [
    "SHARED",
    "SHARED",
    "SHARED",
    "U10",
    "U2",
    "Ü3",
    "u2",
    "A-USER-ID-THAT-IS-TOO-LONG",
]
_PATIENTS = ["Z0", "Z0", "Z0", "Z1", "Z1", "Z2", "Z1 ", "", "𝒵" * 18, "TEST"]
_LABELS = [
    "Nurse",
    "Nurse  ",
    "nurse",
    "",
    None,
    "Emergency Medicine",
    "Emergency Medicine ",
]


def generate_dense_hospital(seed: int) -> Hospital:
    """Generate busy shifts with few users, patients and items, to produce ties and near matches.

    Nullable columns contain occasional nulls, and rows are duplicated and shuffled.
    """
    hospital, rng = Hospital(), random.Random(seed)
    _add_lookup_tables(hospital, rng)
    for index, shift_start in enumerate(_SHIFTS):
        _add_orders(hospital, rng, shift_start, first_id=(index - 3) * 10**15)
        _add_accesses(hospital, rng, shift_start, with_conflicts=index % 3 == 0)
    for name, rows in hospital.tables.items():
        if name in ("order_log", "order_edits", "access_log", "valid_patients"):
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    hospital.add_receipts(
        {
            (name, row["order_id"]): rng.choice(_SHIFTS)
            for name in ("order_log", "order_edits", "med_orders")
            for row in hospital.tables[name][::10]
        }
    )
    return hospital


def _drop_random_fields(rng: random.Random, **columns: object) -> dict:
    return {name: value for name, value in columns.items() if rng.random() > 0.03}


def _add_lookup_tables(hospital: Hospital, rng: random.Random) -> None:
    for patient in sorted({*_PATIENTS} - {"TEST"}) + [f"Z{n}" for n in range(3, 300)]:
        hospital.add("valid_patients", patient_id=patient)
    hospital.add("user_accounts", user_id="INTERFACE", record_type=6)
    for user in sorted({*_USERS} - {"u2"}):
        attrs = _drop_random_fields(
            rng, class_id=rng.randint(1, 5), template_id=rng.choice(_USERS)
        )
        hospital.add(
            "user_accounts",
            user_id=user,
            record_type=1,
            user_name=user.title(),
            **attrs,
        )
    for key in range(1, 9):
        provider = {"user_id": rng.choice(_USERS), "provider_type": rng.choice(_LABELS)}
        hospital.add("providers", provider_id=f"R{key}", **provider)
        codes = _drop_random_fields(
            rng, enc_type_code=rng.randint(1, 5), service_code=rng.randint(1, 5)
        )
        hospital.add("encounters", encounter_id=key, **codes)
        label_columns = (
            "dept_name",
            "specialty",
            "loc_name",
            "loc_specialty",
            "pos_type",
        )
        labels = {name: rng.choice(_LABELS) for name in label_columns}
        icu_yn = rng.choice(["Y", "Y ", "y", "N", None])
        hospital.add(
            "departments", dept_id=key, has_flags=key > 1, icu_yn=icu_yn, **labels
        )
    for code_set in (
        "encounter_type",
        "service",
        "user_class",
        "medication",
        "procedure",
    ):
        for code, name in enumerate([code_set, None, f"{code_set} ", "other"], start=1):
            hospital.add("code_names", code=code, code_set=code_set, code_name=name)
    for day in (date(2021, 1, 2) + timedelta(days) for days in range(720)):
        sunday = datetime.combine(
            day - timedelta(day.isoweekday() % 7), datetime.min.time()
        )
        week = {"week_begin": sunday, "week_begin_str": f"{sunday:%m/%d/%Y}"}
        hospital.add(
            "calendar_days", calendar_date=day, day_of_week=f"{day:%A}", **week
        )


def _add_orders(
    hospital: Hospital, rng: random.Random, shift_start: datetime, first_id: int
) -> None:
    timestamps = sorted(
        shift_start + timedelta(seconds=30 * rng.randrange(240)) for _ in range(260)
    )
    ids = sorted(
        range(first_id, first_id + 260), key=lambda n: n - first_id + rng.gauss(0, 2)
    )
    for order_id, placed_at in zip(ids, timestamps, strict=True):
        user = rng.choice(_USERS if shift_start.month == 3 else _USERS[:-1])
        patient = (
            rng.choice(_PATIENTS) if user == "SHARED" else f"Z{rng.randrange(300)}"
        )
        log_fields = _drop_random_fields(
            rng,
            order_ts=placed_at
            + timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1])),
            patient_id=patient,
            user_id=user,
            provider_id=f"R{rng.randint(1, 9)}",
            encounter_id=rng.randint(1, 9),
            session_key=rng.choice(
                ["S1", "S1", "S1 ", "é" * (255 if shift_start.month == 9 else 254)]
            ),
            order_mode=rng.choices(["Standard", "Standard  ", "standard"], [30, 5, 1])[
                0
            ],
            order_desc=rng.choices(
                ["AN ITEM", "", "NURSING COMMUNICATION "], [30, 5, 1]
            )[0],
        )
        hospital.add("order_log", order_id=order_id, **log_fields)
        for table, probability in (("med_orders", 0.75), ("proc_orders", 0.6)):
            if rng.random() < probability:
                hospital.add(
                    table, order_id=order_id, **_make_order_record(rng, patient)
                )
        for line_no in rng.sample(range(1, 4), rng.randint(0, 3)):
            delay = timedelta(
                seconds=rng.choice([-90, 0, 1, 30, 30, 60, 120, 600, 659, 660, 4000])
            )
            edit = _drop_random_fields(
                rng, action_code=rng.choice([4, 4, 1]), edit_ts=placed_at + delay
            )
            hospital.add("order_edits", order_id=order_id, line_no=line_no, **edit)


def _make_order_record(rng: random.Random, patient: str) -> dict:
    return _drop_random_fields(
        rng,
        medication_id=rng.randint(1, 30),
        dispensable_id=rng.randint(1, 2),
        proc_id=rng.randint(1, 3),
        patient_id=rng.choice([patient, patient, "ANOTHER"]),
        encounter_id=rng.randint(1, 9),
        dept_id=rng.randint(1, 9),
        creator_id=rng.choice([*_USERS, *_USERS, *_USERS, "INTERFACE"]),
        authorizer_id="R1",
        biller_id="R2",
    )


def _add_accesses(
    hospital: Hospital, rng: random.Random, shift_start: datetime, with_conflicts: bool
) -> None:
    for index in range(500):
        offset_hours = rng.choice(
            [0, 0, 0, 0, 0, 0, 12, -24, -7 * 24, -30 * 24, -45 * 24]
        )
        accessed_at = shift_start + timedelta(
            hours=offset_hours, seconds=30 * rng.randrange(240)
        )
        key = {
            "access_time": accessed_at,
            "process_id": rng.choice(["P1", "P2"]),
            "access_instant": Decimal(rng.randrange(6) if with_conflicts else index)
            / 10**6,
        }
        if with_conflicts and rng.random() < 0.01:
            key["process_id"] = "P" * 255
        action = _drop_random_fields(
            rng,
            metric_id=rng.randint(1, 5),
            user_id=rng.choice(_USERS),
            workstation_id=f"W{rng.randint(1, 4)}",
            patient_id=rng.choice([*_PATIENTS, None]),
            encounter_id=1,
            action_code=1,
        )
        hospital.add("access_log", **key, **action)
        if rng.random() < 0.05:
            hospital.add(
                "access_log", **key, **action, audit_session_id="ANOTHER SIGN-IN"
            )
