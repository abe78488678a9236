r"""Conversations written as training text, with a mask of what the model learns.

A template declares how turns look, which roles may follow which, and whose
texts count towards the loss. The order of turns is checked by a finite-state
machine: each role moves the conversation from one state to the next, and a
role that a state has no entry for ends in ``INVALID``. Marks of the template
that occur inside a text get a backslash after their first character, one more
than they may already have there, so no text can end its own turn and the
original can always be restored.
"""

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INVALID = "invalid"
TURNS_AT_ONCE = 512


@dataclass(frozen=True)
class ChatTemplate:
    """``header`` opens a turn and is followed by its role; ``end`` closes it."""
    header: str = "### "
    after_role: str = ": "
    end: str = "</turn>\n"
    marks: tuple[str, ...] = ("### ", "</turn>")
    learned: tuple[str, ...] = ("assistant",)
    start: str = "start"
    moves: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "opened", "user": "asked"},
        "opened": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    })
    final: tuple[str, ...] = ("answered",)


CHAT = ChatTemplate()


def escape(text: Column, template: ChatTemplate = CHAT) -> Column:
    for mark in template.marks:
        first, rest = re.escape(mark[0]), re.escape(mark[1:])
        text = F.regexp_replace(text, rf"({first})(\\*)(?={rest})", r"$1\\$2")
    return text


def unescape(text: Column, template: ChatTemplate = CHAT) -> Column:
    for mark in reversed(template.marks):
        first, rest = re.escape(mark[0]), re.escape(mark[1:])
        text = F.regexp_replace(text, rf"({first})\\(\\*)(?={rest})", "$1$2")
    return text


def _end_state(roles: Column, template: ChatTemplate) -> Column:
    moves = [(f"{state}>{role}", to) for state, out in template.moves.items() for role, to in out.items()]
    table = F.create_map(*[F.lit(x) for pair in moves for x in pair])
    return F.aggregate(roles, F.lit(template.start), lambda state, role: F.coalesce(
        F.try_element_at(table, F.concat(state, F.lit(">"), role)), F.lit(INVALID)))


def format_conversations(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (conv_id, turn, role, text).

    ``segments`` holds, in order, the pieces of the formatted text, each with
    its ``loss`` flag; ``valid`` tells whether the roles followed the template
    up to a final state. Invalid conversations are formatted all the same. A
    null role or text counts as empty. Turns of equal number are ordered by
    role and text, and those without a number come first. Rows without a
    conversation id form one conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    learned = role.isin(*template.learned)
    piece = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    header = F.concat(F.lit(template.header), F.url_encode(role), F.lit(template.after_role))
    rows = turns.select(
        "conv_id", F.floor(F.col("turn") / TURNS_AT_ONCE).alias("block"),
        F.struct("turn", role.alias("role"), text.alias("text"), F.array(
            piece(header, F.lit(False)), piece(escape(text, template), learned),
            piece(F.lit(template.end), F.lit(False))).alias("pieces")).alias("turn"))
    # Long conversations are put together from blocks of turns.
    blocks = (rows.groupBy("conv_id", "block").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
              .select("conv_id", F.struct("block", F.transform("turns", lambda t: t["role"]).alias("roles"),
                                          F.flatten(F.transform("turns", lambda t: t["pieces"])).alias("pieces"))
                      .alias("block")))
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list("block")).alias("blocks"))
    state = _end_state(F.flatten(F.transform("blocks", lambda b: b["roles"])), template)
    return whole.select("conv_id", state.isin(*template.final).alias("valid"),
                        F.flatten(F.transform("blocks", lambda b: b["pieces"])).alias("segments"))


def read_turns(formatted: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.split(formatted, re.escape(template.end))
    split = lambda p: F.instr(p, template.after_role)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(
        F.url_decode(F.substring(p, F.lit(len(template.header) + 1), split(p) - len(template.header) - 1)).alias("role"),
        unescape(F.substring(p, split(p) + len(template.after_role), F.length(p)), template).alias("text")))


def conversation_digests(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Per conversation, digests of its turns and of the learned text, both read back from the format."""
    joined = lambda pieces: F.array_join(pieces, "")
    out = format_conversations(turns, template).select(
        "conv_id", "valid", joined(F.transform("segments", lambda s: s["text"])).alias("formatted"),
        joined(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"], template)))
        .alias("learned"))
    out = out.withColumn("turns", read_turns(F.col("formatted"), template))
    told = joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return out.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                      F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                      F.length("formatted").cast("long").alias("formatted_chars"), "valid")
