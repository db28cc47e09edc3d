"""What an edit of a question means for the submissions made to it.

New test cases make every verdict stale, so all submissions to the question run again.
New limits alone don't: the outputs were compared with the same cases, so verdicts that
rest on right outputs follow from the memory and time that are stored with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from practicelab.functions import json as J
from practicelab.operators import grading as G
from practicelab.schemas import ACCEPTED, GRADED, MEMORY_LIMIT, TIME_LIMIT, WAITING


def changed_questions(before: DataFrame, after: DataFrame) -> DataFrame:
    """``questionId, casesChanged, configBad, timeLimit, memoryLimit`` of questions whose cases or limits differ.

    Values are compared, not their JSON text. Text without a case list differs from any
    list, but not from other text without one; absent limits are null and equal each other.
    """
    texts = ["judgeCase", "judgeConfig"]
    old = before.select("id", *[F.col(c).alias(f"{c}Before") for c in texts])
    touched = after.select("id", *texts).join(old, "id").where(
        ~(F.col("judgeCase").eqNullSafe(F.col("judgeCaseBefore")) & F.col("judgeConfig").eqNullSafe(F.col("judgeConfigBefore")))
    )
    config, config_before = J.parse("judgeConfig"), J.parse("judgeConfigBefore")
    same_cases = J.case_list(J.parse("judgeCase")).eqNullSafe(J.case_list(J.parse("judgeCaseBefore")))
    limits = {name: J.integer_field(config, name) for name in ("timeLimit", "memoryLimit")}
    same_limits = [limit.eqNullSafe(J.integer_field(config_before, name)) for name, limit in limits.items()]
    return touched.select(
        F.col("id").alias("questionId"),
        (~same_cases).alias("casesChanged"),
        (~(same_limits[0] & same_limits[1])).alias("limitsChanged"),
        (F.col("judgeConfig").isNotNull() & J.as_object(config).isNull()).alias("configBad"),
        *[limit.alias(name) for name, limit in limits.items()],
    ).where("casesChanged or limitsChanged").drop("limitsChanged")


def rejudged(submissions: DataFrame, changed: DataFrame) -> DataFrame:
    """Submissions with what becomes of them: ``affected, runAgain, oldMessage, newMessage, newStatus, newInfo, rejectCode, reason``.

    Live rows to a changed question are affected. ``rejectCode`` and ``reason`` tell why new limits
    gave no verdict; the old one stays then. Joins on the question, so source code is not shuffled
    unless very many questions changed.
    """
    message, memory, time = G.info_fields("judgeInfo")
    rows = submissions.join(changed, "questionId", "left").select("*", message.alias("oldMessage"), memory.alias("memory"), time.alias("time"))
    rows, memory, time, allowance = G.under_policy(rows)
    affected = (F.col("isDelete") == 0) & F.col("casesChanged").isNotNull()
    again = affected & F.col("casesChanged")
    outputs_right = affected & ~again & (F.col("status") == GRADED) & F.col("oldMessage").isin(ACCEPTED, MEMORY_LIMIT, TIME_LIMIT)
    limited = F.when(outputs_right, G.limit_verdict(F.col("configBad"), memory, time, F.col("memoryLimit"), F.col("timeLimit"), allowance))
    rows = rows.withColumns({
        "affected": affected, "runAgain": F.coalesce(again, F.lit(False)), "verdict": limited, "usedMemory": memory, "usedTime": time,
    })
    new_message = F.when(~F.col("runAgain"), F.coalesce("verdict.message", "oldMessage"))
    new_info = F.to_json(F.struct(new_message.alias("message"), F.col("usedMemory").alias("memory"), F.col("usedTime").alias("time")))
    return rows.select(
        *submissions.columns, "affected", "runAgain", "oldMessage", new_message.alias("newMessage"),
        F.when(F.col("runAgain"), F.lit(WAITING)).otherwise(F.col("status")).alias("newStatus"),
        F.when(F.col("runAgain"), F.lit("{}"))
        .when(F.col("verdict.message") != F.col("oldMessage"), new_info)
        .otherwise(F.col("judgeInfo")).alias("newInfo"),
        F.col("verdict.code").alias("rejectCode"), "verdict.reason",
    )


def rejudged_snapshot(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The submission table after :func:`rejudged`; rows whose status or verdict changed are updated now."""
    touched = F.col("runAgain") | ~F.col("newInfo").eqNullSafe(F.col("judgeInfo"))
    new = {
        "status": F.col("newStatus"),
        "judgeInfo": F.col("newInfo"),
        "updateTime": F.when(touched, F.current_timestamp()).otherwise(F.col("updateTime")),
    }
    return rows.select(*[new.get(c, F.col(c)).alias(c) for c in columns])
