"""Chat logs folded into conversations, and conversations rendered for training.

A log holds what happened, not what the conversation is: streamed parts of a
message, edits and regenerations. Everything here is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
# What tokenizers of chat models take for control tokens: names between bars, sentence ends, instruction brackets.
CONTROL = r"\|\w+\|>|/?s>|/?INST\]"


def escaped(text: Column) -> Column:
    """Control strings get a backslash after their first character, one more if they had some."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The inverse of :func:`escaped`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", "$1$2$3")


def final_messages(log: DataFrame) -> DataFrame:
    """``conv_id``, ``message_id``, ``place``, ``role`` and ``text`` of every message as it was in the end.

    ``log`` has ``conv_id``, ``message_id``, ``place`` (order within the conversation), ``role``,
    ``seq``, ``action`` and ``text``. By ``seq``, a ``delta`` adds its text to the message, an
    ``edit`` replaces it, and a ``regenerate`` drops it so that later deltas start afresh.
    Other actions count as deltas. Null texts and roles are empty; events of equal ``seq``
    apply in order of action and text. Events without a ``conv_id`` belong to one conversation
    without an id. A message stands where its last event places it.
    """
    event = F.struct("seq", "action", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"), "place")
    events = log.repartition("conv_id").groupBy("conv_id", "message_id").agg(F.sort_array(F.collect_list(event)).alias("events"))
    reset = F.array_max(F.transform("events", lambda e, i: F.when(e.action.isin("edit", "regenerate"), i)))
    start = F.coalesce(reset, F.lit(0))
    lasting = F.transform(F.slice("events", start + 1, F.size("events")), lambda e: F.when(e.action == "regenerate", "").otherwise(e.text))
    last = F.element_at("events", -1)
    return events.select("conv_id", "message_id", last.place.alias("place"), last.role.alias("role"), F.array_join(lasting, "").alias("text"))


def formatted(log: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` text, and ``loss``, the parts that a model learns.

    Each turn is rendered as ``<|turn|>role<|text|>text<|end|>``, with control strings in roles
    and texts escaped, so a message can't pass for markup. ``loss`` lists the texts of
    ``learned_role``: number of the ``turn``, ``offset`` within it, ``start`` within the whole
    text, and ``length``, in characters and from zero. Turns follow ``place``, then role,
    text and ``message_id``. One shuffle brings a conversation together, which its single
    output value needs in any case. An empty log gives no rows.
    """
    turns = final_messages(log).select("*", escaped(F.col("role")).alias("head"), escaped(F.col("text")).alias("body"))
    order = Window.partitionBy("conv_id").orderBy("place", "role", "text", "message_id")
    size = F.length("head") + F.length("body") + len(OPEN + MIDDLE + CLOSE)
    before = F.coalesce(F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offset = F.length("head") + len(OPEN + MIDDLE)
    turns = turns.select("*", (F.row_number().over(order) - 1).alias("turn"), offset.alias("offset"), (before + offset).alias("start"))
    piece = F.concat(F.lit(OPEN), "head", F.lit(MIDDLE), "body", F.lit(CLOSE))
    pieces = F.sort_array(F.collect_list(F.struct("turn", piece.alias("piece"))))
    learned = F.when(F.col("role") == learned_role, F.struct("turn", "offset", "start", F.length("body").alias("length")))
    return turns.groupBy("conv_id").agg(F.array_join(F.transform(pieces, lambda p: p.piece), "").alias("formatted"), F.sort_array(F.collect_list(learned)).alias("loss"))


def read_back(conversations: DataFrame) -> DataFrame:
    """Add ``turns`` (role and text) and ``learned``, the texts under the loss mask, to what :func:`formatted` returns."""
    # No turn holds a closing mark inside, so splitting at it is exact; what follows the last one is empty.
    split = conversations.select("conv_id", "formatted", "loss", F.split("formatted", CLOSE.replace("|", r"\|")).alias("parts"))
    rows = split.select("conv_id", "formatted", "loss", F.slice("parts", 1, F.size("parts") - 1).alias("parts"))

    def turn(part: Column) -> Column:
        at = F.instr(part, MIDDLE)
        return F.struct(
            unescaped(part.substr(F.lit(len(OPEN) + 1), at - len(OPEN) - 1)).alias("role"),
            unescaped(part.substr(at + len(MIDDLE), F.length(part))).alias("text"),
        )

    masked = lambda l: unescaped(F.get("parts", l.turn).substr(l.offset + 1, l.length))
    return rows.select("conv_id", "formatted", "loss", F.transform("parts", turn).alias("turns"), F.transform("loss", masked).alias("learned"))
