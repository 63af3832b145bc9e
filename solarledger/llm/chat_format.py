"""Writes conversations in chat markup, with a flag on each segment that says whether a model is trained on it."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What every control string begins with.  Texts never hold it once they are escaped.
OPENING = "<|"
NO_ROLE = ""


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which of them are trained on, and which role may follow which.

    `follow` maps the role of the latest turn (NO_ROLE before the first) to the roles that may come
    next; a conversation is complete after a turn of one of the `final` roles.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    final: tuple[str, ...] = ("assistant",)
    follow: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        NO_ROLE: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def __post_init__(self):
        if not (self.turn_start.startswith(OPENING) and self.turn_end.startswith(OPENING)):
            raise ValueError(f"control strings must begin with {OPENING}")


CHAT = ChatTemplate()


def escaped(text: Column) -> Column:
    """Text without any OPENING: a backslash goes between its two characters, one more if there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def first_misplaced(roles: Column, template: ChatTemplate) -> Column:
    """Position, from 1, of the first turn that may not stand where it does; one past the end where a turn is missing; else NULL.

    The roles run through a finite-state machine whose state is the role of the latest turn.
    """
    state = F.struct(F.lit(NO_ROLE).alias("role"), F.lit(0).alias("seen"), F.lit(None).cast("int").alias("wrong"))

    def step(at: Column, role: Column) -> Column:
        allowed = F.lit(False)
        for before, after in template.follow.items():
            allowed = allowed | ((at["role"] == before) & role.isin(*after))
        here = at["seen"] + 1
        return F.struct(role.alias("role"), here.alias("seen"), F.coalesce(at["wrong"], F.when(~allowed, here)).alias("wrong"))

    def finish(at: Column) -> Column:
        return F.coalesce(at["wrong"], F.when(~at["role"].isin(*template.final), at["seen"] + 1))

    return F.aggregate(roles, state, step, finish)


def formatted_chats(conversations: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """One row per conversation: conv_id, segments (text, loss) and misplaced, the first turn out of order or NULL.

    The segments' texts, joined, are the formatted conversation; `loss` marks those that a model is
    trained on.  Turns are ordered by number (NULL first), then role and text.  A NULL role or text
    counts as empty, repeated rows as turns of their own, and other columns are ignored.  Every
    conversation is formatted, also one out of order: the caller decides what to do with it.  A
    conversation is one training sequence, so its turns meet in one row.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def marked(t: Column) -> Column:
        head = F.concat(F.lit(template.turn_start), F.url_encode(t["role"]), F.lit("\n"))
        return F.array(segment(head, F.lit(False)), segment(escaped(t["text"]), t["role"].isin(*template.trained)),
                       segment(F.lit(template.turn_end), F.lit(False)))

    return chats.select("conv_id", F.flatten(F.transform("turns", marked)).alias("segments"),
                        first_misplaced(F.col("turns.role"), template).alias("misplaced"))


def turns_of(formatted: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns (role, text) read back from the text of a formatted conversation."""
    pieces = F.split(formatted, rf"\Q{template.turn_start}\E")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        n_text = F.length(piece) - F.length(role) - 1 - len(template.turn_end)
        return F.struct(F.url_decode(role).alias("role"), unescaped(F.substring(piece, F.length(role) + 2, n_text)).alias("text"))

    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def chat_summary(conversations: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """Per conversation what its formatted text says when it is read back: turns, trained text and size.

    Columns conv_id, n_turns, turns_sha256 (of role and text of every turn, each ended by a line
    feed), loss_chars and loss_sha256 (of the trained texts, joined), formatted_chars and misplaced.
    """
    chats = formatted_chats(conversations, template).select(
        "conv_id", "misplaced", F.array_join("segments.text", "").alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "").alias("trained"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.withColumn("turns", turns_of(F.col("formatted"), template)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "misplaced")
