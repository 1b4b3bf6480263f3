"""Conversations as chat-template training windows of a token budget, with DataFrame functions only.

Each window opens with the conversation's system turn, repeats a limited
stretch of the turns before it as history, and goes on with new turns while the
running token sum stays within the budget.  Windows begin and end at turns.
The loss mask covers the texts of new assistant turns alone, so a turn that is
repeated as history is never a target twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
_ROLE_CODES = [("%", "%25"), ("\n", "%0A"), ("<", "%3C")]


def escape_text(text: Column) -> Column:
    """Put a backslash into every ``<|``, so no text can hold a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escape_role(role: Column) -> Column:
    for plain, code in _ROLE_CODES:
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def unescape_role(role: Column) -> Column:
    for plain, code in reversed(_ROLE_CODES):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def estimated_tokens(text: Column) -> Column:
    """A cautious token count: one per two bytes and four for the turn's markers."""
    return F.ceil(F.octet_length(text) / 2).cast("long") + 4


def _windows(sums: Column, lead: Column, budget: int, history: int) -> Column:
    """Spans of the turns after the system turn: (first, fresh, last), counted from 1.

    ``sums[k - 1]`` is the token sum of the first k turns, of which ``lead`` (0 or
    1) are the system turn.  Turns ``first`` to ``fresh - 1`` are repeated history.
    A turn over budget has its own window.
    """
    before = lambda k: F.when(k > 0, F.get(sums, k - 1)).otherwise(F.lit(0).cast("long"))
    cost = lambda a, b: before(b) - before(a - 1)  # tokens of turns a to b
    span = lambda first, fresh, last: F.struct(first.alias("first"), fresh.alias("fresh"), last.alias("last"))
    room = F.lit(budget) - before(lead)
    state = lambda done, current: F.struct(done.alias("done"), current.alias("current"))

    def add(state_: Column, k: Column) -> Column:
        done, now = state_["done"], state_["current"]
        # Every turn takes a token at least, so no more than ``history`` turns fit.
        earlier = F.filter(F.sequence(F.greatest(lead + 1, k - history), k), lambda f: (f == k) | (
            (cost(f, k - 1) <= history) & (cost(f, k) <= room)))
        return F.when(cost(now["first"], k) <= room, state(done, span(now["first"], now["fresh"], k))).otherwise(
            state(F.concat(done, F.array(now)), span(F.array_min(earlier), k, k)))

    turns, start = F.size(sums), lead + 1
    later = F.when(turns > start, F.sequence(start + 1, turns)).otherwise(F.array().cast("array<int>"))
    none = F.array().cast("array<struct<first:int,fresh:int,last:int>>")
    return F.aggregate(later, state(none, span(start, start, F.least(start, turns))), add,
                       lambda s: F.concat(s["done"], F.array(s["current"])))


def chat_windows(turns: DataFrame, budget: int = 1024, history: int = 256,
                 tokens: Callable[[Column], Column] = estimated_tokens) -> DataFrame:
    """Format rows (conv_id, turn, role, text) as windows.

    Returns conv_id, window (from 0), formatted, repeated (how many of its
    turns an earlier window already held) and loss_spans (start and length in
    characters of ``formatted``).  Turns with equal numbers are ordered by role
    and text; repeated rows stay repeated; NULL role or text is empty; rows
    with a NULL conv_id form one conversation.  ``tokens`` counts at least one
    token for any text.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy("turn", role, text)
    rows = turns.select(
        "conv_id", F.row_number().over(order).alias("n"), (role == "system").alias("system"), (role == "assistant").alias("target"),
        F.concat(F.lit(OPEN), escape_role(role), F.lit("\n")).alias("head"), escape_text(text).alias("body"),
        F.sum(tokens(text)).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("sum"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("n", "system", "target", "head", "body"))).alias("rows"),
                                        F.sort_array(F.collect_list("sum")).alias("sums"))
    lead = F.get("rows", F.lit(0))["system"].cast("int")

    def window(span: Column, i: Column) -> Column:
        part = lambda rows, new: F.transform(rows, lambda r: F.struct((r["target"] & new(r)).alias("target"), r["head"], r["body"]))
        shown = F.concat(part(F.slice("rows", 1, lead), lambda r: i == 0),
                         part(F.slice("rows", span["first"], span["last"] - span["first"] + 1), lambda r: r["n"] >= span["fresh"]))
        repeated = span["fresh"] - span["first"] + F.when(i > 0, lead).otherwise(0)
        return F.struct(i.alias("window"), repeated.alias("repeated"), shown.alias("shown"))

    # The outer explode keeps Spark from testing the windows' number first, which would build them twice.
    windows = talks.select("conv_id", F.explode_outer(F.transform(_windows(F.col("sums"), lead, budget, history), window)).alias("w"))
    windows = windows.select("conv_id", "w.*")
    marked = F.expr(f"""aggregate(shown, struct(0L as at, cast(array() as array<struct<start:bigint,length:bigint>>) as spans),
        (s, r) -> struct(s.at + char_length(r.head) + char_length(r.body) + {len(CLOSE)} as at,
                         if(r.target, concat(s.spans, array(struct(s.at + char_length(r.head) as start,
                                                                   cast(char_length(r.body) as bigint) as length))), s.spans) as spans),
        s -> s.spans)""")
    formatted = F.array_join(F.transform("shown", lambda r: F.concat(r["head"], r["body"], F.lit(CLOSE))), "")
    return windows.select("conv_id", "window", formatted.alias("formatted"), "repeated", marked.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted window holds."""
    parts = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)
    return F.transform(parts, lambda p: F.struct(
        unescape_role(F.substring_index(p, "\n", 1)).alias("role"),
        unescape_text(F.substr(p, F.char_length(F.substring_index(p, "\n", 1)) + 2,
                               F.char_length(p) - F.char_length(F.substring_index(p, "\n", 1)) - 1 - len(CLOSE))).alias("text")))


def read_targets(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask."""
    return F.transform(loss_spans, lambda s: unescape_text(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))


def conversation_digests(turns: DataFrame, **options) -> DataFrame:
    """Format all conversations and read back, from the windows alone, what each one holds and trains on."""
    windows = chat_windows(turns, **options).select(
        "conv_id", "window", F.char_length("formatted").alias("chars"),
        F.expr("repeated").alias("repeated"), read_turns(F.col("formatted")).alias("turns"),
        read_targets(F.col("formatted"), F.col("loss_spans")).alias("targets"))
    new = F.expr("slice(turns, repeated + 1, size(turns))")
    windows = windows.select("conv_id", F.struct("window", new.alias("turns"), "targets", "chars").alias("w"))
    whole = windows.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"))
    every = F.flatten(F.col("w.turns"))
    loss = F.array_join(F.flatten(F.col("w.targets")), "")
    text = F.array_join(F.transform(every, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select(
        "conv_id", F.size(every).cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
        F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.aggregate(F.col("w.chars"), F.lit(0).cast("long"), lambda a, c: a + c).alias("formatted_chars"))
