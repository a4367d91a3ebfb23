import hashlib
import random
import re
import zlib

import pytest

from reviewrec.llm.conversation_trie import conversation_trie, subtree_totals

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, node int"


def brute_force(rows):
    original = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            original.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {conv: [t[2:] for t in sorted(found)] for conv, found in original.items()}
    rebuilt = {}
    for conv, own in turns.items():
        h = zlib.crc32(str(conv).encode()) % 4
        rebuilt[conv] = turns.get(conv - conv % 20, [])[:h] + own[h:]
    members = {}
    for conv, path in rebuilt.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv)
    expected = {}
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = {other for other in below if len(other) == len(node) + 1}
        saved = sum((len(members[o]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", o[-1][1])) for o in below if o)
        leaves = sum(not any(len(x) == len(o) + 1 and x[: len(o)] == o for x in below) for o in below)
        ends = ",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        expected[min(convs), len(node)] = (parent, len(convs), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
    return expected


def chats(seed):
    """Made-up chats of few distinct turns, so that beginnings are shared, with odd ones among them."""
    draw = random.Random(seed)
    rows = []
    for conv in draw.sample(range(130), 70):
        for turn in range(draw.randrange(1, 8)):
            rows.append((conv, turn, draw.choice(["user", "bot"]) if turn > 2 else "user", draw.choice(["a b", "c", "d e f"])))
    rows += [(200, None, None, None), (200, 1, "user", ""), (None, 1, "user", "lost"), (-0, 9, "", "x\x0by\x1cz")]
    rows += [(300, turn, "user", f"long {turn}") for turn in range(60)] + [(301, turn, "user", f"long {turn}") for turn in range(55)]
    rows += [(21, 0, "user", "one")] * 2
    return rows


@pytest.mark.parametrize("task_nodes", [5, 10_000])
def test_equals_brute_force(spark, task_nodes):
    rows = chats(3)
    df = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(5)
    found = conversation_trie(df, task_nodes).collect()
    expected = brute_force(rows)
    assert len(found) == len(expected)
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == expected


def test_conversation_without_turns_left(spark):
    # Each would begin with turns of a conversation that doesn't exist.
    alone = next(c for c in range(21, 40) if zlib.crc32(str(c).encode()) % 4 == 3)
    rows = [(alone, 0, "user", "a b"), (alone, 1, "bot", "c")]
    df = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    assert [tuple(r) for r in conversation_trie(df).collect()] == [(alone, 0, None, 1, 0, 1, 0, hashlib.sha256(str(alone).encode()).hexdigest())]


def test_empty_table(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_totals_of_chains_stars_and_random_trees():
    draw = random.Random(1)
    trees = [[-1, *range(5000)], [-1] + [0] * 5000, [-1, -1, 0, 1, 2], [-1] + [draw.randrange(max(0, i - 5), i) for i in range(1, 3000)]]
    for parents in trees:
        values = [draw.randrange(100) for _ in parents]
        expected = values[:]
        for node in range(len(parents) - 1, 0, -1):
            if parents[node] >= 0:
                expected[parents[node]] += expected[node]
        assert subtree_totals(parents, values) == expected


def test_long_conversations_share_their_beginning(spark):
    same = [(conv, turn, "user", f"w {turn % 7}") for conv in (300, 301) for turn in range(2100)]
    df = spark.createDataFrame([(*row, "x", 1) for row in same + [(300, 9999, "user", "end"), (301, 9999, "user", "other end")]], SCHEMA)
    found = {(r.conv_id, r.depth): r for r in conversation_trie(df, 500).collect()}
    assert len(found) == 2103
    assert all(found[300, depth].n_convs == 2 for depth in range(2101))
    assert {(r.conv_id, r.n_leaves) for r in found.values() if r.depth == 2101} == {(300, 1), (301, 1)}
    assert [found[300, depth].saved_tokens for depth in (0, 1, 2100)] == [4200, 4200, 2]
