"""Conversation repair and the prefix trie against plain restatements; all turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tessella.llm.conversation_repair import audit_turns, repaired_turns, summarise_audit
from tessella.llm.conversation_trie import last_nodes, prefix_members, prefix_trie, subtree_sums
from tessella.llm.digests import digest_in_order

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, edits int, node string"
ROLES = ("system", "user", "assistant", "user", "assistant", "tool", "", None)
TEXTS = ("Yes.", "Why?", "cut short", "Go on!\n", " \n", "", None, "No. ", "Zwölf Äpfel.", "half a")


def made_up(seed: int, conversations: int, most: int = 7) -> list[tuple]:
    """(conv_id, turn, role, text) with nulls, blanks, repeats, gaps and equal turns."""
    draw = random.Random(seed)
    rows = [(conv, draw.choice((k, k, k, k, k + 1, None)), draw.choice(ROLES), draw.choice(TEXTS))
            for conv in [*range(conversations), None] for k in range(draw.randint(1, most))]
    return [*rows, rows[0], rows[0]]


def by_conversation(rows: list[tuple], null: str, digested: str = "{text}") -> dict:
    """Ordered (turn, role, text) of each conversation; equal turns by role, then by a digest."""
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        found[conv].append((turn, null if role is None else role, null if text is None else text))
    for turns in found.values():
        turns.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), hashlib.sha256(
            digested.format(length=len(r[1]), role=r[1], text=r[2]).encode()).digest()))
    return found


def cheapest(turns: list[tuple]) -> tuple:
    """(blank, duplicate, truncated, cost, audit, repaired turns) by trying edit strings in order of cost, then ASCII."""
    faults, seen = [], set()
    for _, role, text in turns:
        plain = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not plain else "duplicate" if (role, text) in seen else
                      "truncated" if plain[-1] not in ".!?" else None)
        seen.add((role, text))
    heap = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, roles, done = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return *(faults.count(f) for f in ("blank", "duplicate", "truncated")), cost, audit, list(done)
        ways = [(5, "I", at, r, "") for r in ("user", "assistant")]
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles, done))
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 * (faults[at] == "truncated")
                ways += [(1 + extra, "R", at + 1, r, text) for r in ("user", "assistant")] + [(extra, "K", at + 1, role, text)]
        for more, edit, to, role, text in ways:
            if role and re.fullmatch("s?(ua)*u?", roles + role[0]):
                heapq.heappush(heap, (cost + more, audit + edit, to, roles + role[0], (*done, (role, text))))


def turn_table(spark, rows):
    """The turns with extra columns whose names the operators also use inside."""
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)


def test_repairs_are_the_cheapest(spark):
    rows = made_up(1, 150)
    turns = turn_table(spark, rows)
    audited = audit_turns(turns)
    repaired = defaultdict(list)
    for r in sorted(repaired_turns(turns, audited).collect(), key=lambda r: r.step):
        repaired[r.conv_id].append((r.role, r.text))
    got = {r.conv_id: r for r in summarise_audit(audited).collect()}
    want = by_conversation(rows, " ")
    assert got.keys() == want.keys()
    for conv, expected in want.items():
        r = got[conv]
        assert (r.blank, r.duplicate, r.truncated, r.cost, r.audit, repaired[conv]) == cheapest(expected)
        known = {t for t, _, _ in expected if t is not None}
        assert r.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(expected, expected[1:])]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_long_conversations_are_priced_across_stretches(spark):
    roles = ["system", *["user", "assistant"] * 150, "user"]
    del roles[77], roles[201]
    rows = [(7, k, role, f"Turn {k}.") for k, role in enumerate(roles)]
    r = summarise_audit(audit_turns(turn_table(spark, rows))).collect()[0]
    # what follows a missing turn is mended by deleting its neighbour, which leaves an even number of turns
    assert (r.cost, len(r.audit), r.audit.count("D")) == (2 * r.audit.count("D"), len(roles), len(roles) - r.audit.count("K"))
    assert r.cost <= 8


def plain_trie(convs: dict) -> list[tuple]:
    members, kids = defaultdict(list), defaultdict(list)
    for conv in sorted(convs):
        for depth in range(len(convs[conv]) + 1):
            members[convs[conv][:depth]].append(conv)
    for node in members:
        if node:
            kids[node[:-1]].append(node)
    total = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        total[node] = (sum(total[k][0] for k in kids[node]) or 1, own + sum(total[k][1] for k in kids[node]))
    return sorted((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), len(kids[n]), *total[n],
                   ",".join(str(c) for c in m if len(convs[c]) == len(n))) for n, m in members.items())


def test_trie_equals_a_plain_one(spark):
    rows = [r for r in made_up(1, 120, 9) if r[0] is not None]
    # every third conversation is a longer copy of another: chains of nodes where conversations end
    for conv in range(0, 120, 3):
        rows += [(1000 + conv + k, *r[1:]) for r in rows if r[0] == conv for k in range(1 + conv % 4)]
        rows.append((1000 + conv, 99, "user", "more"))
    members = prefix_members(turn_table(spark, rows), spark.createDataFrame([(5000,), (3,)], "conv_id bigint"))
    ends = {bytes(r.node): [] for r in members.select("node").distinct().collect()}
    for r in sorted(last_nodes(members).collect(), key=lambda r: r.conv_id):
        ends[bytes(r.node)].append(str(r.conv_id))
    got = sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children,
                  r.n_leaves, r.saved_tokens, ",".join(ends[bytes(r.node)])) for r in prefix_trie(members).collect())
    convs = {c: tuple((role, text) for _, role, text in turns) for c, turns in by_conversation(rows, "", "{length}:{role}{text}").items()}
    assert got == plain_trie(convs | {5000: ()})


def test_subtree_sums_of_chains_and_stars(spark):
    """A long chain with leaves on it, and a node with many children."""
    tree = {0: None} | {k: k - 1 for k in range(1, 60)} | {100 + k: k for k in range(0, 60, 5)} | {200 + k: 59 for k in range(300)}
    depth = {}
    for node, parent in tree.items():
        depth[node] = 0 if parent is None else depth[parent] + 1
    want = {node: node + 1 for node in tree}
    for node in sorted(tree, key=depth.get, reverse=True):
        if tree[node] is not None:
            want[tree[node]] += want[node]
    nodes = spark.createDataFrame([(n, p, depth[n], n + 1) for n, p in tree.items()], "node bigint, parent bigint, depth bigint, v bigint")
    assert {r.node: r.v for r in subtree_sums(nodes, ["v"]).collect()} == want


def test_digests_join_pieces_in_order(spark):
    rows = [(k % 3 or None, k, f"é{k}" if k % 5 else None) for k in range(40)]
    got = digest_in_order(spark.createDataFrame(rows, "k int, at int, s string"), "k", "at", F.col("s"), ",", "h").collect()
    want = {key: hashlib.sha256(",".join(s or "" for k, _, s in rows if k == key).encode()).hexdigest() for key in (None, 1, 2)}
    assert {r.k: r.h for r in got} == want


def test_no_conversations(spark):
    none = turn_table(spark, [])
    audited = audit_turns(none)
    assert summarise_audit(audited).count() == repaired_turns(none, audited).count() == 0
    assert prefix_trie(prefix_members(none)).count() == 0
