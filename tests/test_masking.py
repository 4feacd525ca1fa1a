"""Masking shuffles rows only for subject kinds whose mask mapping is too large to broadcast."""

import re

from slipwatch.operators.masking import apply_masks
from slipwatch.sources.scratch import stage_result


def test_masking_shuffles_only_for_mappings_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    ids_df = session.range(20_000)
    masks_df = ids_df.selectExpr(
        "if(id < 10, 'user', 'patient') AS kind",
        "string(id) AS subject_id",
        "md5(string(id)) AS masked_id",
    )
    df = ids_df.selectExpr(
        "id", "string(id % 10) AS user_id", "string(id) AS patient_id"
    )
    masked_df = apply_masks(df, stage_result(masks_df, "map"), "patient", "user")
    plan = masked_df._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)", plan)) == {"patient_id"}
    valid_df = masked_df.filter("masked_user_id = md5(string(id % 10))")
    assert (
        valid_df.filter(
            "masked_patient_id <=> if(id < 10, NULL, md5(string(id)))"
        ).count()
        == 20_000
    )
