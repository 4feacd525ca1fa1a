"""Small corpora for tests. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from slipwatch.definitions import build_definition_sql
from tests.support import assert_same_rows, collect_sorted_rows

# Names that the operators use for their output and intermediate columns.
COLLIDING_COLUMNS = (
    "kept component_id count host row_key words spans start length ids label score document node "
    "copy failed lot turn item digest n_tokens rule verdict path _salt _word"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "One",
    "one  TWO\tthree",
    "12 + 34 = 46 !!!",
    "İstanbul ΣΑΣ Straße naïve　東京 🙂\x00 \x85\nend.",
    "it's <|endoftext|> they're,\n\n\n  indented\r\n",
    "x" * 70_000,
    "again and " * 20_000,
]


def generate_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def replace_random_words(
    rng: random.Random, words: Sequence[str], num_changes: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_changes`` randomly chosen words replaced."""
    modified = list(words)
    for index in rng.sample(range(len(words)), num_changes):
        modified[index] = f"new{rng.randrange(10**9)}"
    return modified


def table(rows: Iterable[tuple], **columns: list) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text)`` rows. Language and source default to null."""
    rows = list(rows)
    nulls = [None] * len(rows)
    base_columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array(columns.pop("lang", nulls), pa.string()),
        "source": pa.array(columns.pop("source", nulls), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for _, text in rows], pa.int64()
        ),
    }
    return pa.table(base_columns | columns)


def documents(spark: SparkSession, rows: Iterable[tuple], **columns: list) -> DataFrame:
    """Build a documents DataFrame, adding ``COLLIDING_COLUMNS`` to expose name collisions."""
    docs = spark.createDataFrame(table(rows, **columns)).coalesce(3)
    return docs.selectExpr("*", *(f"'extra' AS {name}" for name in COLLIDING_COLUMNS))


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Number the texts from 0 and add edge cases, a duplicate row, a duplicate id and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under a used id"),
        (None, rows[0][1]),
        (None, None),
    ]


def write(folder: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def assert_equals_definition(
    result: DataFrame, folder: str, source: str, name: str
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/{source}.parquet").create_view(source)
        expected = connection.sql(build_definition_sql(name))
        assert result.columns == expected.columns
        assert_same_rows(collect_sorted_rows(result), expected.fetchall())
