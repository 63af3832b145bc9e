"""Repairs the turn order of damaged conversations at least cost, by an auction algorithm for shortest paths."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarledger.llm.common import SPACE

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
# States of a repaired conversation: nothing yet, a system turn, then user and assistant turns in alternation.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = 4
# Where the next turn leads, by the initial of its role.  A conversation may end at the start or after an assistant.
MOVES = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ENDS = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
# Rows between two origins of the auction: a fault raises prices no further back than this.
STRIDE = 16


@lru_cache(maxsize=10_000)
def edits(row: str, state: int) -> tuple[tuple[int, str, int], ...]:
    """Edits possible before a row in a state: cost, initial and how far on the node lies that each leads to.

    A node is numbered row * STATES + state.  `row` is the initial of the row's role and `x` if it
    must go, `t` if it is truncated, `.` if it is sound; it is empty after the last row.
    """
    moves = MOVES[state]
    written = next(role for role in moves if role in ROLES)
    found = [(INSERT, "I", moves[written] - state)]
    if not row:
        return (*found, (0, "", STATES - state)) if state in ENDS else tuple(found)
    role, fault = row
    found.append((DELETE, "D", STATES))
    if fault != "x":
        extra = TRUNCATED if fault == "t" else 0
        found.append((REROLE + extra, "R", STATES + moves[written] - state))
        if role in moves:
            found.append((KEEP + extra, "K", STATES + moves[role] - state))
    return tuple(sorted(found, key=lambda edit: edit[1]))


def arcs(shape: str, node: int) -> list[tuple[int, str, int]]:
    """The edits possible at a node, by initial, with the nodes they lead to; `shape` has two characters per row."""
    row, state = divmod(node, STATES)
    return [(cost, initial, node + on) for cost, initial, on in edits(shape[2 * row:2 * row + 2], state)]


def node_prices(shape: str) -> list[int]:
    """Dual prices after an auction from every STRIDE-th row, the last one first.

    A path grows from its origin along the arc with the least cost plus price at its far end.  Where
    that is more than the price of the path's last node, the price rises to it and the path gives up
    that node.  No price ever exceeds an arc's cost plus the price it leads to, so a path that
    reaches the end is shortest, and the price of its origin is the cost from there.  Prices carry
    over to the origins before, whose paths end as soon as they reach one already settled; rows in
    between start at the least settled price, so the work grows with the rows and not with the cost.
    """
    rows = len(shape) // 2
    found = [edits(shape[2 * row:2 * row + 2], state) for row in range(rows + 1) for state in range(STATES)]
    prices = [0] * ((rows + 2) * STATES)
    settled = {(rows + 1) * STATES + state for state in range(STATES)}
    for row in range(rows - rows % STRIDE, -1, -STRIDE):
        origins = [row * STATES + state for state in (range(STATES) if row else (START,))]
        for origin in origins:
            path = [origin]
            while path[-1] not in settled:
                last = path[-1]
                least, after = min([(cost + prices[last + on], last + on) for cost, _, on in found[last]])
                if prices[last] < least:
                    prices[last] = least
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(after)
            settled.add(origin)
        start, stop = max(row - STRIDE, 0) * STATES, row * STATES
        prices[start:stop] = [min(prices[stop:stop + STATES])] * (stop - start)
    return prices


@lru_cache(maxsize=100_000)
def cheapest_edits(shape: str) -> tuple[int, str, tuple[int, ...], tuple[str, ...]]:
    """Cost and initials of the cheapest edits, ASCII-least among equals, and what they leave.

    That is, per turn of the repaired conversation, the row it comes from (-1 for an inserted one)
    and the role written to it ('' for its own).  All cheapest ways consist of tight arcs, whose cost
    is the difference of their ends' prices; the first by initials that reaches the end is taken.
    """
    prices = node_prices(shape)
    end = (len(shape) // 2 + 1) * STATES
    trail: list[tuple[str, int]] = [("", START)]
    choices = [tight(shape, prices, START)]
    barren = set()
    while trail[-1][1] < end:
        step = next(((initial, to) for initial, to in choices[-1] if to not in barren), None)
        if step is None:
            choices.pop()
            barren.add(trail.pop()[1])
        else:
            trail.append(step)
            choices.append(tight(shape, prices, step[1]) if step[1] < end else iter(()))
    rows, roles = [], []
    for (initial, node), (_, before) in zip(trail[1:], trail, strict=False):
        if initial in ("K", "R", "I"):
            rows.append(-1 if initial == "I" else before // STATES)
            roles.append("" if initial == "K" else "user" if node % STATES == USER else "assistant")
    return prices[START], "".join(initial for initial, _ in trail), tuple(rows), tuple(roles)


def tight(shape: str, prices: list[int], node: int) -> Iterator[tuple[str, int]]:
    return ((initial, to) for cost, initial, to in arcs(shape, node) if prices[node] == cost + prices[to])


def repair_plans(shapes: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_edits(shape) for shape in shapes], columns=["cost", "audit", "rows", "roles"])


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation with its faults, its cheapest repair and the repaired turns.

    Turns are ordered by number (NULL first), then role and text; NULL roles and texts count as one
    space.  A turn's first fault counts: blank, duplicate (role and text seen earlier) or truncated
    (no `.`, `!` or `?` at its end).  Blank and duplicate turns are deleted; others are kept,
    given the role user or assistant or deleted, and empty turns inserted, so that an optional system
    turn is followed by pairs of user and assistant.  Columns: conv_id, gaps (missing turn numbers),
    blank, duplicate, truncated, illegal (neighbours out of order), cost, audit (the edits' initials)
    and turns (role, text).  Conversations without rows have no row here.  The search for the repair
    sees two characters per turn; texts stay in the JVM.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    # The grouping below reuses this shuffle by conversation.
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    last = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "b").when(F.col("seen") > 1, "d")
             .when(~last.isin(".", "!", "?"), "t").otherwise("."))
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1))
    marked = rows.repartition("conv_id").withColumn("seen", seen).select(
        "conv_id", "turn", F.struct("turn", "role", "text", "seen", fault.alias("fault"), initial.alias("initial")).alias("row"))
    chats = marked.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("row")).alias("row"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    must_go = F.transform("row", lambda r: F.concat(r["initial"], F.when(r["fault"].isin("b", "d"), "x").otherwise(r["fault"])))

    def with_fault(letter: str) -> Column:
        return F.size(F.filter("row", lambda r: r["fault"] == letter))

    n_pairs = F.greatest(F.size("row") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("row.initial", 1, n_pairs), F.slice("row.initial", 2, n_pairs), lambda a, b: F.concat(a, b))
    repair_plan = F.pandas_udf(repair_plans, "cost long, audit string, rows array<int>, roles array<string>")
    planned = chats.select(
        "conv_id", "gaps", with_fault("b").alias("blank"), with_fault("d").alias("duplicate"), with_fault("t").alias("truncated"),
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).alias("illegal"), "row", repair_plan(F.array_join(must_go, "")).alias("plan"))

    def turn(at: Column, role: Column) -> Column:
        own = F.get("row", F.when(at >= 0, at))
        return F.struct(F.when(role == "", own["role"]).otherwise(role).alias("role"), F.coalesce(own["text"], F.lit("")).alias("text"))

    return planned.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.cost", "plan.audit",
                          F.zip_with("plan.rows", "plan.roles", turn).alias("turns"))


def repair_summary(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, cost, edits and a digest of the repaired turns for every conversation of `conv_ids`.

    Those without a row in `conversations` have zeros, no edits and the digest of an empty text.
    """
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    repaired = repaired_conversations(conversations).withColumn("repaired", text).drop("turns")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return conv_ids.select("conv_id").distinct().join(repaired, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256"))
