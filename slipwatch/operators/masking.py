"""Pseudonymize person ids with random masks. A ``kind`` such as ``user`` maps to ``user_id``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, uuid

from slipwatch.sources.scratch import stage_result


def get_distinct_subjects(rows: DataFrame, *kinds: str) -> DataFrame:
    """Return the distinct non-null person ids in ``rows``, as ``kind`` and ``subject_id``."""
    ids = rows.selectExpr(*(f"{kind}_id AS `{kind}`" for kind in kinds))
    return ids.unpivot([], list(kinds), "kind", "subject_id").dropna().distinct()


def generate_masks(subjects: DataFrame, masks: DataFrame) -> DataFrame:
    """Generate a random GUID for each subject without a mask. Store the result before using it."""
    unmasked = subjects.join(masks, ["kind", "subject_id"], "left_anti")
    return unmasked.withColumn("masked_id", uuid())


def apply_masks(rows: DataFrame, masks: DataFrame, *kinds: str) -> DataFrame:
    """Replace each ``<kind>_id`` column with ``masked_<kind>_id``.

    Each kind's masks are staged separately, so that Spark can tell the small staff lookups from
    the large patient lookup and broadcast them. List the highest-cardinality kind first, so that
    its shuffle includes no other mask columns.
    """
    for kind in kinds:
        id_col = f"{kind}_id"
        lookup = masks.filter(col("kind") == kind).selectExpr(
            f"subject_id AS {id_col}", f"masked_id AS masked_{id_col}"
        )
        rows = rows.join(stage_result(lookup, "masks"), id_col, "left").drop(id_col)
    return rows
