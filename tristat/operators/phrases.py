"""Continue contexts into phrases by taking the most probable next word again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tristat.operators.joins import broadcast_checked
from tristat.workspace import materialize, new_work_dir


def best_next_word(model: DataFrame) -> DataFrame:
    """``context, next``: each context's most probable ``w3``, ties to the smallest in UTF-8 bytes."""
    best = F.min(F.struct((-F.col("probability")).alias("neg"), F.col("w3").alias("w3")))
    return model.groupBy("context").agg(best["w3"].alias("next"))


def complete_phrases(requests: DataFrame, model: DataFrame, words: int = 5) -> DataFrame:
    """``request_id, phrase, added``: each request's context followed by up to ``words`` next words.

    A phrase ends early at a context that the model lacks.  Requests with a null
    context have no row.  All requests for a context share one walk, and each
    step looks up only the distinct contexts that walks have reached, so a
    context where many walks meet is one row of the join with the model.
    """
    work = new_work_dir(requests.sparkSession, "phrases")
    following = materialize(best_next_word(model), f"{work}/next")
    asked = requests.where(F.col("context").isNotNull())
    walks = asked.select("context").distinct().select(
        "context", F.col("context").alias("at"), F.col("context").alias("phrase"), F.lit(0).alias("added")
    )
    walks = materialize(walks, f"{work}/0")
    for step in range(1, words + 1):
        reached = broadcast_checked(walks.where(F.col("at").isNotNull()).select("at").distinct())
        found = broadcast_checked(following.join(reached, F.col("context") == F.col("at")).select("at", "next"))
        goes_on = F.col("next").isNotNull()
        walks = walks.join(found, "at", "left").select(
            "context",
            F.when(goes_on, F.concat_ws(" ", F.substring_index("at", " ", -1), F.col("next"))).alias("at"),
            F.concat_ws(" ", "phrase", "next").alias("phrase"),
            (F.col("added") + goes_on.cast("int")).alias("added"),
        )
        walks = materialize(walks, f"{work}/{step}")
    return asked.select("request_id", "context").join(broadcast_checked(walks), "context").select("request_id", "phrase", "added")
