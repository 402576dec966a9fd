"""Chat formatting with a loss mask, from a declarative template.

A finite-state machine over the roles of a conversation checks the order of
its turns. The conversation becomes a list of text segments, each marked as
trained on or not. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around turns, the roles trained on, and the allowed turn order.

    ``order`` maps a state to the roles that may follow; the role is the next
    state. ``ends`` holds the roles a conversation may end with. Marks begin
    with ``<|``, which never occurs in an escaped text.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    ends: tuple[str, ...] = ("user", "assistant")


def escape(text: Column) -> Column:
    """Text in which no mark can occur: a backslash splits every ``<|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_chats(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per ``conv_id`` from rows of (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first, and among equal ones by role and
    text; repeated rows stay. Null roles and texts are empty. Returns
    ``segments``, an array of (text, loss) in which the texts of trained roles
    have ``loss`` true, ``formatted``, all segments in one string, and
    ``valid``, whether the turn order is allowed. Invalid conversations are
    formatted all the same. A conversation is one row, so it has to fit in one;
    other columns are ignored.
    """
    template = template or ChatTemplate()
    rows = turns.select(
        "conv_id",
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("row"),
    )
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    allowed = [F.lit(f"{state}>{role}") for state, roles in template.order.items() for role in roles]

    def step(state: Column, row: Column) -> Column:
        # "!" is the state after a turn that was not allowed; nothing follows it.
        return F.when(F.concat(state, F.lit(">"), row["role"]).isin(*allowed), row["role"]).otherwise("!")

    def segments(row: Column) -> Column:
        role = F.replace(escape(row["role"]), F.lit("\n"), F.lit("\\\n"))
        head = F.concat(F.lit(template.start), role, F.lit("\n"))
        parts = ((head, F.lit(False)), (escape(row["text"]), row["role"].isin(*template.trained)), (F.lit(f"{template.end}\n"), F.lit(False)))
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    return chats.select(
        "conv_id",
        F.aggregate("rows", F.lit(""), step).isin(*template.ends).alias("valid"),
        F.flatten(F.transform("rows", segments)).alias("segments"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_back(chats: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Recover the turns from the output of ``format_chats``: ``turns``, an array
    of (role, text) parsed from ``formatted``, and ``trained_text``, the original
    text of all segments with loss, in order."""
    template = template or ChatTemplate()
    pieces = F.split("formatted", f"\\Q{template.end}\n\\E", -1)
    role = rf"(?s)^\Q{template.start}\E((?:[^\\\n]|\\.)*+)\n(.*)$"
    turns = F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda piece: F.struct(
            unescape(F.regexp_extract(piece, role, 1)).alias("role"), unescape(F.regexp_extract(piece, role, 2)).alias("text")
        ),
    )
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return chats.withColumn("turns", turns).withColumn("trained_text", F.array_join(trained, ""))
