"""Chats rebuilt from their event logs, and rendered for training.

A log holds what a chat service wrote: whole messages, streamed pieces of them, edits, and
regenerated answers.  Folding it gives the messages a reader saw last.  The rendered chat marks
each turn with control strings; texts that hold such a string get one backslash inside it,
which reading back takes away again.  A mask says which characters an assistant wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A turn is START role \n text END.
START, END = "<|turn|>", "<|end|>\n"
#: First characters of control strings, of this template and of other common ones, and what
#: follows them: <| </s> <s> [INST] [/INST] <<SYS>> <</SYS>>, each with any number of backslashes inside.
_ESCAPE = r"([<\[])(\\*)(?=\||/?s>|/?INST\]|</?SYS>)"
_UNESCAPE = r"([<\[])\\(\\*)(?=\||/?s>|/?INST\]|</?SYS>)"

#: Kinds of events that begin a message's text anew; a delta adds to it.
RESETS = ("message", "edit", "regenerate")


def escape(text: Column) -> Column:
    """``text`` with one more backslash inside everything that looks like a control string."""
    return F.regexp_replace(text, _ESCAPE, r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, _UNESCAPE, "$1$2")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, turn, role, text) of ``events`` (conv_id, seq, turn, kind, role, text, any others).

    Events of a conversation apply in order of seq.  A "message", "edit" or "regenerate" event
    begins the text of its turn anew, and a "delta" adds to it.  An edit or regeneration also
    takes away all later turns written before it.  role is that of the turn's first event
    still in force.  A null text counts as empty, and a null kind as a whole message.  Events
    with equal seq apply in order of role and text.  Null conversation ids form one conversation; an empty log
    gives no messages.
    """
    kind = F.coalesce("kind", F.lit("message"))
    rows = events.select("conv_id", "seq", "turn", kind.alias("kind"), "role", F.coalesce("text", F.lit("")).alias("text"))
    turns = Window.partitionBy("conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    replaced = F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))).over(turns)
    begun = F.max(F.when(F.col("kind").isin(*RESETS), F.col("seq"))).over(Window.partitionBy("conv_id", "turn"))
    live = rows.withColumns({"_replaced": replaced, "_begun": begun}).where(
        "(_replaced IS NULL OR seq > _replaced) AND (_begun IS NULL OR seq >= _begun)"
    )
    pieces = F.array_sort(F.collect_list(F.struct("seq", F.coalesce("role", F.lit("")).alias("role"), "text")))
    folded = live.groupBy("conv_id", "turn").agg(pieces.alias("pieces"))
    return folded.select("conv_id", "turn", F.col("pieces")[0]["role"].alias("role"), F.array_join("pieces.text", "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation of ``messages`` (conv_id, turn, role, text): conv_id, formatted, loss_spans.

    loss_spans lists (start, length) in characters of ``formatted`` for every assistant text.
    """
    head = F.concat(F.lit(START), escape(F.coalesce("role", F.lit(""))), F.lit("\n"))
    parts = messages.withColumns({"_head": head, "_body": escape(F.coalesce("text", F.lit("")))})
    parts = parts.withColumn("_whole", F.concat("_head", "_body", F.lit(END)))
    before = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.char_length("_whole")).over(before), F.lit(0)) + F.char_length("_head")
    parts = parts.withColumn("_span", F.struct(start.alias("start"), F.char_length("_body").cast("long").alias("length")))
    turns = F.array_sort(F.collect_list(F.struct("turn", "_whole", "role", "_span")))
    chats = parts.groupBy("conv_id").agg(turns.alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["_span"])
    return chats.select("conv_id", F.array_join("turns._whole", "").alias("formatted"), spans.alias("loss_spans"))


def read_back(chats: DataFrame) -> DataFrame:
    """``chats`` as rendered, with turns (role, text) and loss_text taken from the formatted string and its mask."""
    marked = F.slice(F.split("formatted", r"<\|turn\|>"), 2, 1_000_000_000)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.char_length(role) + 2, F.char_length(part) - F.char_length(role) - 1 - len(END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    masked = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return chats.withColumns({"turns": F.transform(marked, turn), "loss_text": F.array_join(masked, "")})


def as_events(conversations: DataFrame) -> DataFrame:
    """Finished conversations (conv_id, turn, role, text) as a log of whole messages, in order of turn, role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select("conv_id", F.row_number().over(order).cast("long").alias("seq"), "role", "text").withColumns(
        {"turn": F.col("seq"), "kind": F.lit("message")}
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` and give the digests of what is read back from each formatted chat."""
    chats = read_back(render(fold_events(as_events(conversations))))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
