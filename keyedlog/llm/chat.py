"""Chat formatting from every participant's point of view.

A dialogue teaches as many roles as it has speakers.  For each participant the
whole dialogue is rendered once with that speaker as the assistant and all
others as named users; the mask marks what the speaker said, which is what a
model is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Roles that frame a dialogue rather than take part in it.
FRAMING = ("system",)


def _escaped(text: Column) -> Column:
    """Text without control marks, so that no message can open or close another."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >")


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                        role: str = "role", text: str = "text",
                        part_turns: int | None = None) -> DataFrame:
    """One row per conversation and participant, with the whole dialogue.

    With ``part_turns``, there is one row for each part of so many turn numbers.
    Columns: the conversation, ``speaker``, ``part``, ``n_turns``, ``rendered``
    and ``mask``, run lengths (length, train) in code points that add up to the
    rendered text.  A null role speaks as ``unknown``, a null text is empty and
    a null turn stands at the start.  Turns that are repeated as a whole count
    once.  Conversations with framing turns only have no participant and no row.
    """
    rows = turns.select(
        F.col(conversation).alias("c"),
        (F.coalesce(F.floor(F.col(turn) / part_turns), F.lit(0)) if part_turns else F.lit(0)).cast("long")
        .alias("part"),
        F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("unknown")).alias("who"),
                 _escaped(F.col(text)).alias("said")).alias("message")).distinct()
    speakers = (rows.where(~F.col("message.who").isin(*FRAMING))
                .select(F.col("c").alias("sc"), F.col("message.who").alias("speaker")).distinct())
    parts = rows.groupBy("c", "part").agg(F.array_sort(F.collect_list("message")).alias("messages"))

    def header(m: Column) -> Column:
        own = m["who"] == F.col("speaker")
        name = (F.when(own, "assistant").when(m["who"].isin(*FRAMING), m["who"])
                # a name stays within its line and opens no turn
                .otherwise(F.concat(F.lit("user name="), F.translate(_escaped(m["who"]), "\r\n", "  "))))
        return F.concat(F.lit(OPEN), name, F.lit("\n"))

    body = lambda m: F.concat(m["said"], F.lit(CLOSE))
    run = lambda length, train: F.struct(length.alias("length"), train.alias("train"))
    return (parts.join(speakers, F.col("c").eqNullSafe(F.col("sc"))).select(
        F.col("c").alias(conversation), "speaker", "part",
        F.size("messages").cast("long").alias("n_turns"),
        F.array_join(F.transform("messages", lambda m: F.concat(header(m), body(m))), "")
        .alias("rendered"),
        F.flatten(F.transform("messages", lambda m: F.array(
            run(F.length(header(m)), F.lit(False)),
            run(F.length(body(m)), m["who"] == F.col("speaker"))))).alias("mask")))
