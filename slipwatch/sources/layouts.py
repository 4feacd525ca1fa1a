"""Schema definitions for all input and output tables."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple


class Field(NamedTuple):
    """A column definition, with the constraints that stored values must satisfy."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and physical file layout.

    Attributes:
        cluster_by: Columns by which each write sorts its rows across files.
        skip_by: A numeric column that increases with the sort order, used for data skipping
            based on file statistics. Spark ignores statistics for ``timestamp_ntz`` columns.
    """

    fields: tuple[Field, ...]
    cluster_by: tuple[str, ...] = ()
    skip_by: str | None = None

    @classmethod
    def of(
        cls, ddl: str, cluster_by: tuple[str, ...] = (), skip_by: str | None = None
    ) -> TableSpec:
        """Build a spec without constraints from a DDL string such as ``"name type, name type"``."""
        fields = tuple(Field(*column.split()) for column in ddl.split(", "))
        return cls(fields, cluster_by, skip_by)

    def plus(self, ddl: str) -> TableSpec:
        """Return a copy with the columns in ``ddl`` appended."""
        return replace(self, fields=self.fields + TableSpec.of(ddl).fields)

    def quarantine(self) -> TableSpec:
        """Return the spec for rejected rows, with no constraints and an added ``reason`` column."""
        return TableSpec.of(self.ddl, skip_by=self.skip_by).plus("reason string")

    def clustered(self, *columns: str) -> TableSpec:
        """Return a copy clustered by ``columns``, using the first one for data skipping."""
        return replace(self, cluster_by=columns, skip_by=columns[0])

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


SOURCES = {
    "order_log": TableSpec.of(
        "order_id bigint, order_ts timestamp_ntz, patient_id string, user_id string, "
        "provider_id string, encounter_id bigint, session_key string, order_mode string, "
        "order_desc string"
    ),
    "order_edits": TableSpec.of(
        "order_id bigint, line_no int, action_code int, edit_ts timestamp_ntz"
    ),
    "med_orders": TableSpec.of(
        "order_id bigint, medication_id bigint, dispensable_id bigint, patient_id string, "
        "encounter_id bigint, dept_id bigint, creator_id string, authorizer_id string"
    ),
    "proc_orders": TableSpec.of(
        "order_id bigint, proc_id bigint, patient_id string, encounter_id bigint, "
        "dept_id bigint, creator_id string, authorizer_id string, biller_id string"
    ),
    "access_log": TableSpec.of(
        "access_instant decimal(16,6), process_id string, access_time timestamp_ntz, "
        "metric_id bigint, user_id string, workstation_id string, patient_id string, "
        "encounter_id bigint, action_code int, deployment_id string, audit_session_id string"
    ),
    "valid_patients": TableSpec.of("patient_id string"),
    "encounters": TableSpec.of(
        "encounter_id bigint, enc_type_code bigint, service_code bigint"
    ),
    "user_accounts": TableSpec.of(
        "user_id string, record_type int, user_name string, class_id bigint, "
        "template_id string, segment string"
    ),
    "providers": TableSpec.of(
        "provider_id string, user_id string, provider_type string"
    ),
    "departments": TableSpec.of(
        "dept_id bigint, dept_name string, specialty string, has_flags boolean, icu_yn string, "
        "loc_name string, loc_specialty string, pos_type string"
    ),
    "code_names": TableSpec.of("code bigint, code_set string, code_name string"),
    "calendar_days": TableSpec.of(
        "calendar_date date, week_begin timestamp_ntz, week_begin_str string, day_of_week string"
    ),
}

# The arrival log is only required by jobs that replay deliveries.
INPUTS = SOURCES | {
    "order_deliveries": TableSpec.of(
        "order_id bigint, source_table string, line_no int, arrival_ts timestamp_ntz"
    )
}

# The event-time column used to filter each log by date, and the column that stores that date.
EVENT_TIME_COLUMNS = {"order_log": "order_ts", "access_log": "access_time"}
ROW_DATE_COL = "row_date"

MATCHES = TableSpec.of(
    "order_id bigint, user_id string, order_ts timestamp_ntz, retract_ts timestamp_ntz, "
    "retract_period int, reorder_id bigint, reorder_ts timestamp_ntz, reorder_period int, "
    "user_role string, service string, session_key string"
)

REVIEW = MATCHES.plus(
    "enc_type_code bigint, enc_type string, order_type string, order_name string, dept_name string"
)

DETAIL = MATCHES.plus(
    "patient_id string, encounter_id bigint, order_kind string, dept_id bigint, "
    "creator_id string, biller_id string, authorizer_id string, dept_name string, icu_yn string, "
    "specialty string, reorder_dept_id bigint, reorder_encounter_id bigint"
)

# String length limits match the downstream research database for the events and the extract.
EVENTS = TableSpec(
    (
        Field("order_id", "bigint", required=True),
        Field("enc_type", "string", 254),
        Field("user_id", "string", 18),
        Field("patient_id", "string", 18),
        Field("encounter_id", "bigint"),
        Field("order_ts", "timestamp_ntz"),
        Field("retract_ts", "timestamp_ntz"),
        Field("retract_period", "int"),
        Field("reorder_id", "bigint"),
        Field("reorder_enc_type", "string", 254),
        Field("reorder_ts", "timestamp_ntz"),
        Field("reorder_period", "int"),
        Field("user_role", "string", 66),
        Field("creator_class", "string", 80),
        Field("creator_template", "string", 160),
        Field("creator_provider_type", "string", 66),
        Field("service", "string", 254),
        Field("session_key", "string", 254),
        Field("order_kind", "string", 16, required=True),
        Field("week_begin", "timestamp_ntz"),
        Field("week_begin_str", "string", 10),
        Field("day_of_week", "string", 18),
        Field("window_start", "timestamp_ntz"),
        Field("window_stop", "timestamp_ntz"),
        Field("order_dept_name", "string", 254),
        Field("order_dept_specialty", "string", 254),
        Field("order_pos_type", "string", 254),
        Field("reorder_dept_name", "string", 254),
        Field("reorder_dept_specialty", "string", 254),
        Field("reorder_pos_type", "string", 254),
        Field("dept_match_yn", "string", 1, required=True),
    ),
    cluster_by=("order_ts",),
)

INTERVALS = TableSpec.of(
    "interval_id bigint, user_id string, seq bigint, start_ts timestamp_ntz, stop_ts timestamp_ntz"
)

WORKLIST = INTERVALS.plus(
    "status int, error_number int, error_message string, rows_loaded bigint, old_interval_id bigint"
)

ACCESS_KEY = ("access_time", "process_id", "access_instant")

ACCESS = TableSpec(
    (
        Field("access_instant", "decimal(16,6)", required=True),
        Field("process_id", "string", 254, required=True),
        Field("access_time", "timestamp_ntz", required=True),
        Field("metric_id", "bigint"),
        Field("user_id", "string", 18),
        Field("patient_id", "string", 18),
        Field("encounter_id", "bigint"),
        Field("action_code", "int"),
    ),
    cluster_by=ACCESS_KEY,
    skip_by="access_instant",
)

MASKS = TableSpec.of("kind string, subject_id string, masked_id string")
