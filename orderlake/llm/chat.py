"""Chat examples from dialogues, seen through the eyes of each participant.

A dialogue of several parties teaches a model more than one side: for every
participant it is rendered once with that speaker as the assistant and all
others as named users. Only the assistant's words are to be learned, so each
example comes with the spans of text that carry loss.

Everything is built from DataFrame functions. Turns are grouped by dialogue and
stretch of turn numbers, never a whole dialogue at once, so a dialogue with a
large share of all rows is spread over many tasks. Later stretches begin with
the dialogue's instructions and the turns just before them, as context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns per example; a longer dialogue gives several examples, in order. Each of them
#: repeats the turns of so many numbers before it.
EXAMPLE_TURNS, CONTEXT_TURNS = 64, 16
#: Pieces into which turns without a number are spread; they have no place in the order.
LOOSE_PIECES = 1 << 20

#: Marks around each message. They are taken out of the messages themselves.
START, END = "<|im_start|>", "<|im_end|>"


def _head(speaker: Column, participant: Column, instructions: str) -> Column:
    """The first line of a message: its part in this example, with a name for other speakers."""
    return (
        F.when(speaker == participant, F.lit("assistant"))
        .when(speaker == instructions, F.lit("system"))
        .when(speaker.isNull(), F.lit("user"))
        .otherwise(F.concat(F.lit("user name="), speaker))
    )


def _without_marks(text: Column) -> Column:
    """A text that can't end its message early, also once a mark inside a mark is gone."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(?=im_(?:start|end)\|>)", "< |")


def render_perspectives(
    turns: DataFrame,
    dialogue: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    instructions: str = "system",
) -> DataFrame:
    """One example per dialogue, stretch of turns and participant of the dialogue.

    Columns: the dialogue's id, ``part`` (number of the stretch, from turn
    numbers), ``participant``, ``n_turns``, ``context_chars``, ``rendered`` and
    ``loss_spans``, the [start, end) character spans of the participant's
    messages with their end marks. A part begins with context: all earlier
    instructions and the last turns before it. Context carries no loss and takes
    up the first ``context_chars`` characters; without them, a participant's
    parts join up to the whole dialogue. ``n_turns`` counts without it too.
    Turns are ordered by number, then speaker and text. A turn that
    is repeated exactly counts once. Messages of the speaker ``instructions``
    stay instructions and get no example of their own; nor do those without a
    speaker, who is shown as an unnamed user. Line breaks and marks in a name
    become blanks. A NULL text is an empty message.
    A turn without a number stands alone in a part below zero, behind all
    numbered instructions. Turns without a dialogue id belong together under
    NULL. Other columns are dropped.
    """
    number, words = F.col(turn).cast("long"), _without_marks(F.col(text))
    loose = -1 - F.pmod(F.xxhash64(speaker, text), F.lit(LOOSE_PIECES))
    messages = turns.select(
        F.col(dialogue).alias("dialogue"),
        F.coalesce(F.floor(number / EXAMPLE_TURNS), loose).alias("part"),
        F.struct(
            number.alias("turn"),
            F.regexp_replace(F.col(speaker).cast("string"), r"[\r\n<>|]+", " ").alias("speaker"),
            words.alias("text"),
        ).alias("message"),
    )
    said_by, at = F.col("message.speaker"), F.col("message.turn")
    instructs = F.coalesce(said_by == instructions, F.lit(False))
    # The last turns of a stretch also go to the next one; instructions reach all later ones below.
    late = ~instructs & (F.pmod(at, F.lit(EXAMPLE_TURNS)) >= EXAMPLE_TURNS - CONTEXT_TURNS)
    ahead = F.when(late, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    own = F.col("ahead") == 0
    placed = messages.withColumn("ahead", F.explode(ahead)).select(
        "dialogue",
        (F.col("part") + F.col("ahead")).alias("part"),
        F.when(own, F.col("message")).alias("own"),
        F.when(~own, F.col("message")).alias("before"),
    )
    # What every part needs to know of its dialogue joins the part's own messages as one
    # more row, so that texts are shuffled only once.
    dialogues = (
        messages.groupBy("dialogue")
        .agg(
            F.collect_set("part").alias("parts"),
            F.collect_set(F.when(~instructs, said_by)).alias("participants"),
            F.collect_set(F.when(instructs & at.isNotNull(), F.col("message"))).alias("instructions"),
        )
        .select("dialogue", F.explode("parts").alias("part"), "participants", "instructions")
    )
    stretches = (
        placed.unionByName(dialogues, allowMissingColumns=True)
        .groupBy("dialogue", "part")
        .agg(
            F.array_sort(F.collect_set("own")).alias("own"),
            F.collect_set("before").alias("before"),
            F.first("participants", ignorenulls=True).alias("participants"),
            F.first("instructions", ignorenulls=True).alias("instructions"),
        )
        .where(F.size("own") > 0)
    )
    first = F.col("own")[0]["turn"]
    earlier = F.filter(
        "instructions",
        lambda m: first.isNull() | (m["turn"] < F.col("part") * EXAMPLE_TURNS),
    )
    each = stretches.withColumn("context", F.array_sort(F.concat(earlier, "before"))).select(
        "dialogue",
        "part",
        F.size("own").alias("n_turns"),
        F.size("context").alias("n_context"),
        F.concat("context", "own").alias("messages"),
        F.explode("participants").alias("participant"),
    )
    me = F.col("participant")
    heads = F.transform(
        "messages",
        lambda m: F.concat(F.lit(START), _head(m["speaker"], me, instructions), F.lit("\n")),
    )
    bodies = F.transform("messages", lambda m: F.concat(m["text"], F.lit(END)))
    sized = each.withColumns({"heads": heads, "bodies": bodies})
    # Where each message's own words begin: all that stands before them, summed up.
    before = F.aggregate(
        F.arrays_zip("heads", "bodies"),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")),
        lambda done, m: F.struct(
            (done["at"] + F.length(m["heads"]) + F.length(m["bodies"]) + 1).alias("at"),
            F.array_append(done["starts"], done["at"] + F.length(m["heads"])).alias("starts"),
        ),
    )["starts"]
    context_chars = F.col("starts")[F.col("n_context")] - F.length(F.col("heads")[F.col("n_context")])
    spans = F.transform(
        F.filter(
            F.arrays_zip(F.col("messages.speaker").alias("speaker"), "bodies", "starts"),
            lambda m, i: (m["speaker"] == me) & (i >= F.col("n_context")),
        ),
        lambda m: F.struct(
            m["starts"].alias("start"), (m["starts"] + F.length(m["bodies"])).alias("end")
        ),
    )
    return sized.withColumn("starts", before).select(
        F.col("dialogue").alias(dialogue),
        "part",
        "participant",
        "n_turns",
        context_chars.alias("context_chars"),
        F.concat(
            F.array_join(F.zip_with("heads", "bodies", lambda h, b: F.concat(h, b)), "\n"), F.lit("\n")
        ).alias("rendered"),
        spans.alias("loss_spans"),
    )
