"""Repair the structure of conversations at the least cost.

A repaired conversation is empty, or has an optional system turn followed by pairs of a user and an assistant turn.
Roles count by their first letter.  The edits of a turn, by letter, with their costs:

    K  keep it                                   0, and 5 more if the text is truncated
    R  give it the role user or assistant        1, and 5 more if the text is truncated
    D  delete it                                 2, the only choice for blank and repeated turns
    I  insert an empty user or assistant turn    5

The edits are a path through a lattice whose nodes are (turns passed, part of the pattern reached).  An auction finds
the shortest one: every node has a price, never above the cost from there to the end.  A path grows from its origin
along the arc whose cost and far price are least.  Where that sum exceeds the price of the path's last node, the price
rises to it and the path steps back.  Once the prices have converged, the arcs whose cost equals the difference of
their two prices are those of the cheapest paths; following the least letter gives the first of the cheapest edit
strings in ASCII order.

Turns stream through a task from the last to the first, a few at a time, with the prices of the later turns as the
costs of leaving; a second pass follows the cheapest arcs from the start.  Both hold one Arrow batch of narrow rows,
without texts, so a conversation may be of any length.

Rows are ordered by turn (null first), then role, then a digest of the text.  A null role or text counts as one space,
so such a text is blank; null conversation ids form a conversation.  Identical rows are repeats of the first.  Columns
besides the four named ones are ignored.  An empty table gives empty results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import land, map_batches

#: turns that one auction prices together
STRETCH = 16
#: rows whose edits are joined to one string before a conversation's strings are joined
AUDIT_ROWS = 4096
SPACES = r"\x20\x09-\x0D"
INSERT, DELETE, REROLE, TRUNCATED = 5, 2, 1, 5
#: parts of the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn
START, SYSTEM, USER, ASSISTANT = range(4)
#: the user or assistant turn that may follow each part
NEXT = (USER, USER, ASSISTANT, USER)
#: the cost of ending a conversation in each part; None where it cannot end
AT_END = (0, None, None, 0)


def turn_arcs(kind: str, part: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next part) of the ways past one turn.

    ``kind`` is x for turns to delete, else s, u, a or o (any other role), as a capital if the text is truncated.
    """
    arcs = [("D", DELETE, part)]
    if kind != "x":
        extra = TRUNCATED if kind.isupper() else 0
        role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(kind.lower())
        if role == NEXT[part] or (role == SYSTEM and part == START):
            arcs.append(("K", extra, role))
        arcs.append(("R", REROLE + extra, NEXT[part]))
    return arcs


@lru_cache(maxsize=100_000)
def price_stretch(kinds: str, leaving: tuple[int | None, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, ...], ...]]:
    """Prices at the start of a stretch of turns, and per turn and part the edits that lead past it.

    ``leaving`` holds the price of each part after the stretch.  Edits are written as letter and next part, such as
    ``I2K3``.
    """
    n, last, end = len(kinds), None in leaving, (-1, -1)

    def arcs(node: tuple[int, int]) -> list[tuple[str, int, tuple[int, int]]]:
        at, part = node
        found = []
        if at < n:
            found = [(edit, cost, (at + 1, to)) for edit, cost, to in turn_arcs(kinds[at], part)]
        elif leaving[part] is not None:
            found = [("", leaving[part], end)]
        if at < n or last:  # an insertion after a stretch belongs to the next one
            found.append(("I", INSERT, (at, NEXT[part])))
        return sorted(found)

    out = {(at, part): arcs((at, part)) for at in range(n + 1) for part in range(4)}
    price = dict.fromkeys(out, 0) | {end: 0}
    for origin in out:
        path = [origin]
        while path[-1] != end:
            node = path[-1]
            least, to = min((cost + price[to], to) for _, cost, to in out[node])
            if price[node] < least:
                price[node] = least
                if node != origin:
                    path.pop()
            else:
                path.append(to)

    def edits(at: int, part: int) -> str:
        done, node = "", (at, part)
        while node != end and (node[0] == at or at == n - 1):
            edit, to = next((edit, to) for edit, cost, to in out[node] if price[node] == cost + price[to])
            done += f"{edit}{to[1]}" if edit else ""
            node = to
        return done

    start = [price[0, part] for part in range(4)]
    return tuple(p - min(start) for p in start), tuple(tuple(edits(at, part) for part in range(4)) for at in range(n))


def _price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to rows sorted from the last turn to the first their edits for each part of the pattern."""
    current, leaving = object(), AT_END
    for batch in batches:
        ids, kinds = batch.column("conv_id").to_pylist(), batch.column("kind").to_pylist()
        routes, at = [], 0
        while at < len(ids):
            if ids[at] != current:
                current, leaving = ids[at], AT_END
            stop = at + 1
            while stop < min(len(ids), at + STRETCH) and ids[stop] == current:
                stop += 1
            leaving, found = price_stretch("".join(reversed(kinds[at:stop])), leaving)
            routes.extend(reversed(found))
            at = stop
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(routes, pa.list_(pa.string()))],
                                         names=[*batch.schema.names, "routes"])


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Choose among the routes of rows sorted from the first turn to the last; ``step`` counts a conversation's edits."""
    current, part, step = object(), START, 0
    for batch in batches:
        chosen, steps = [], []
        for conv, routes in zip(batch.column("conv_id").to_pylist(), batch.column("routes").to_pylist(), strict=True):
            if conv != current:
                current, part, step = conv, START, 0
            chosen.append(routes[part])
            steps.append(step)
            part, step = int(chosen[-1][-1]), step + len(chosen[-1]) // 2
        kept = [k for k, name in enumerate(batch.schema.names) if name != "routes"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(k) for k in kept), pa.array(chosen, pa.string()), pa.array(steps, pa.int64())],
            names=[*(batch.schema.names[k] for k in kept), "edits", "step"])


def _plain(turns: DataFrame) -> DataFrame:
    """The four columns without null roles and texts, and a digest of the text."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))


def audit_turns(turns: DataFrame) -> DataFrame:
    """Every turn (conv_id, turn, role, text) with its first fault and its edits, written to the work area.

    Returns conv_id, pos (from 1), turn, role, digest, fault (blank, duplicate, truncated or null), illegal (its role
    cannot follow the one before), new_turn (first row of its turn number), edits (letter and part reached, with
    insertions before it, or after the last turn) and step (edits before it).
    """
    marked = _plain(turns).select(
        "conv_id", "turn", "role", "digest", (~F.col("text").rlike(f"[^{SPACES}]")).alias("blank"),
        (~F.col("text").rlike(rf"[.!?][{SPACES}]*\z")).alias("cut"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "digest")
    letter = F.substring("role", 1, 1)
    before, pair = F.lag("turn").over(order), F.concat(F.lag(letter).over(order), letter)
    placed = marked.select("*", F.row_number().over(order).alias("pos"), (~pair.isin("su", "ua", "au")).alias("illegal"),
                           (F.col("turn").isNotNull() & ~before.eqNullSafe(F.col("turn"))).alias("new_turn"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("pos")) > 1
    fault = F.when(F.col("blank"), "blank").when(again, "duplicate").when(F.col("cut"), "truncated")
    known = F.when(letter.isin("s", "u", "a"), letter).otherwise("o")
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known))
            .otherwise(known))
    rows = placed.withColumn("fault", fault).select(
        "conv_id", "pos", "turn", "role", "digest", "fault", F.coalesce("illegal", F.lit(False)).alias("illegal"),
        "new_turn", kind.alias("kind"))
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    priced = map_batches(rows.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("pos")), _price,
                         f"{columns}, routes array<string>")
    # both passes see the same partitions, so the second needs no exchange
    followed = map_batches(priced.sortWithinPartitions("conv_id", "pos"), _follow, f"{columns}, edits string, step bigint")
    return land(followed.drop("kind"), "audited-turns")


def summarise_audit(audited: DataFrame) -> DataFrame:
    """Per conversation: counts of gaps, faults and illegal neighbours, the cost of its edits, and their letters in order."""
    letters = F.regexp_replace("edits", "[0-9]", "")

    def count(condition) -> F.Column:
        return F.sum(F.when(condition, 1).otherwise(0))

    def times(letter: str) -> F.Column:
        return F.length("edits") - F.length(F.replace("edits", F.lit(letter)))

    cost = (DELETE * times("D") + REROLE * times("R") + INSERT * times("I")
            + F.when((F.col("fault") == "truncated") & ~F.col("edits").contains("D"), TRUNCATED).otherwise(0))
    # two levels, so that a long conversation is not gathered turn by turn
    parts = audited.groupBy("conv_id", F.floor(F.col("pos") / AUDIT_ROWS).alias("part")).agg(
        F.max("turn").alias("high"), F.min("turn").alias("low"), count(F.col("new_turn")).alias("turns"),
        *(count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        count(F.col("illegal")).alias("illegal"), F.sum(cost).alias("cost"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", letters.alias("e")))), lambda x: x["e"]), "")
        .alias("audit"))
    return parts.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).cast("bigint").alias("gaps"),
        *(F.sum(c).cast("bigint").alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "audit"))), lambda x: x["audit"]), "")
        .alias("audit"))


def repaired_turns(turns: DataFrame, audited: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, step (their order), role and text."""
    edit = F.posexplode(F.expr("regexp_extract_all(edits, '[A-Z][0-9]', 0)")).alias("k", "edit")
    steps = audited.select("conv_id", "role", "digest", "step", edit).where("edit not like 'D%'").withColumn(
        "step", F.col("step") + F.col("k"))
    given = F.when(F.col("edit").endswith(str(USER)), "user").otherwise("assistant")
    inserted = steps.where("edit like 'I%'").select("conv_id", "step", given.alias("role"), F.lit("").alias("text"))
    # of turns with one role and text only the first is left, so any of them has its text; a struct equals another
    # with the same null inside
    whose = F.struct("conv_id").alias("whose")
    texts = _plain(turns).select(whose, "role", "digest", "text").dropDuplicates(["whose", "role", "digest"])
    kept = steps.where("edit not like 'I%'").select(whose, "role", "digest", "step", "edit", given.alias("given"))
    return kept.join(texts, ["whose", "role", "digest"]).select(
        "whose.conv_id", "step", F.when(F.col("edit").startswith("R"), F.col("given")).otherwise(F.col("role")).alias("role"),
        "text").unionByName(inserted)
