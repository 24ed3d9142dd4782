"""Chat training texts from every participant's point of view.

For each participant of a conversation, the dialogue is rendered with that
speaker as the assistant and all others as named users. Only what the assistant
says is learned from; its places in the text are returned with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Speakers who give instructions and are no participants.
SYSTEM = "system"
#: Turns in one text. A longer conversation goes on in further segments, so
#: that no row grows without bound.
SEGMENT_TURNS = 256


def rotate_perspectives(turns: DataFrame, segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """Render each conversation once for every participant.

    Takes ``conv_id, turn, role`` (the speaker) and ``text``. Returns per
    conversation, segment and participant: ``conv_id, segment, assistant,
    n_turns, n_learned`` (turns of the assistant), ``text``, and ``learned``,
    the spans of the text (first and end character) that the loss covers: what
    the assistant says and the end mark after it.

    A null speaker is called ``unknown``, a null text is empty, and a null turn
    comes first in segment 0. Repeated rows stay. A null ``conv_id`` belongs to
    no conversation and is left out; so are conversations where only the system
    speaks.
    """
    said = turns.where("conv_id is not null").select(
        "conv_id",
        F.floor(F.coalesce("turn", F.lit(0)) / segment_turns).alias("segment"),
        F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("speaker"), F.coalesce("text", F.lit("")).alias("text")).alias("said"),
    )
    speakers = said.where(F.col("said.speaker") != SYSTEM).select("conv_id", F.col("said.speaker").alias("assistant")).distinct()
    segments = said.groupBy("conv_id", "segment").agg(F.sort_array(F.collect_list("said")).alias("dialogue"))

    def heading(turn):
        return (
            F.when(turn["speaker"] == F.col("assistant"), "<|assistant|>\n")
            .when(turn["speaker"] == SYSTEM, "<|system|>\n")
            .otherwise(F.concat(F.lit("<|user name="), turn["speaker"], F.lit("|>\n")))
        )

    pieces = F.transform(
        "dialogue",
        lambda t: F.struct(
            F.concat(heading(t), t["text"], F.lit("<|end|>\n")).alias("text"),
            F.length(heading(t)).cast("long").alias("head"),
            (F.length(t["text"]) + len("<|end|>")).cast("long").alias("body"),
            (t["speaker"] == F.col("assistant")).alias("learned"),
        ),
    )
    empty = F.struct(F.lit(0).cast("long").alias("at"), F.expr("cast(array() as array<struct<first: bigint, end: bigint>>)").alias("spans"))

    def place(done, piece):
        first = done["at"] + piece["head"]
        span = F.struct(first.alias("first"), (first + piece["body"]).alias("end"))
        return F.struct(
            (first + piece["body"] + 1).alias("at"),
            F.when(piece["learned"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"),
        )

    return (
        segments.join(speakers, "conv_id")
        .withColumn("pieces", pieces)
        .select(
            "conv_id",
            "segment",
            "assistant",
            F.size("dialogue").cast("long").alias("n_turns"),
            F.size(F.filter("pieces", lambda p: p["learned"])).cast("long").alias("n_learned"),
            F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("text"),
            F.aggregate("pieces", empty, place)["spans"].alias("learned"),
        )
    )
