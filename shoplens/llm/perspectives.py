"""Turn multi-party conversations into training dialogues, one for each speaker.

In a speaker's rendering that speaker is the assistant, all others are named
users, and only the assistant's words are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONTEXT_ROLES = ("system", "tool")


def speaker_views(turns: DataFrame, max_turns: int = 256, context_roles: tuple[str, ...] = CONTEXT_ROLES) -> DataFrame:
    """Render every conversation from the view of each of its speakers.

    ``turns`` needs conv_id, turn, role (the speaker) and text; other columns
    are ignored.  Returns conv_id, part, speaker, messages (role, name,
    content, trained), and segments: pieces of rendered text with a mask
    that is true where the model learns.  Joined in order, the segments are
    the whole rendering.

    A long conversation is rendered in parts of ``max_turns`` turn numbers, which only
    bounds the size of a row: a speaker's parts joined in order are the rendering of the whole
    conversation.  Messages of ``context_roles`` stay as they are.
    Exact repeats of a row count once; different rows of one turn follow in
    order of speaker and text.  A missing turn number comes first, a missing
    speaker is called "unknown", and a missing text is empty.
    """
    row = F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), F.coalesce("role", F.lit("unknown")).alias("speaker"),
                   F.coalesce("text", F.lit("")).alias("content"))
    rows = turns.select("conv_id", row.alias("message"), F.floor(
        F.greatest(F.coalesce("turn", F.lit(0)), F.lit(0)) / max_turns).alias("part"))
    speakers = (rows.select(F.col("conv_id").alias("conv"), F.col("message.speaker").alias("speaker"))
                .where(~F.col("speaker").isin(*context_roles)).distinct())
    views = (rows.groupBy("conv_id", "part").agg(F.sort_array(F.collect_set("message")).alias("said"))
             .join(speakers, F.col("conv_id").eqNullSafe(F.col("conv"))).select("conv_id", "part", "said", "speaker"))
    me = F.col("speaker")
    messages = F.transform("said", lambda m: F.struct(
        F.when(m["speaker"] == me, "assistant").when(m["speaker"].isin(*context_roles), m["speaker"])
        .otherwise("user").alias("role"),
        F.when((m["speaker"] != me) & ~m["speaker"].isin(*context_roles), m["speaker"]).alias("name"),
        m["content"].alias("content"), (m["speaker"] == me).alias("trained")))
    views = views.select("conv_id", "part", "speaker", messages.alias("messages"))

    def head(m: Column) -> Column:
        return F.concat(F.lit("<|im_start|>"), m["role"],
                        F.coalesce(F.concat(F.lit(" name="), m["name"]), F.lit("")), F.lit("\n"))

    # The end mark is learned with the assistant's words, so that the model learns to stop.
    segments = F.flatten(F.transform("messages", lambda m: F.array(
        F.struct(head(m).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(m["content"], F.lit("<|im_end|>")).alias("text"), m["trained"].alias("trained")),
        F.struct(F.lit("\n").alias("text"), F.lit(False).alias("trained")))))
    return views.withColumn("segments", segments)


def conversation_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All conversations from the view of each speaker."""
    return speaker_views(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
