"""The prefix trie against one built conversation by conversation, on small made-up chats."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from basketry.llm import conversation_trie


def rebuilt(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(ts)] for c, ts in turns.items()}
    result = {}
    for c in turns:
        h = zlib.crc32(str(c).encode()) % 9
        result[c] = tuple(turns.get(c - c % 5, [])[:h] + turns[c][h:])
    return result


def expected(rows):
    convs = rebuilt(rows)
    members, children, below = defaultdict(list), defaultdict(set), {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        under = [below[child] for child in children[node]]
        below[node] = (sum(u[0] for u in under) or 1, saved + sum(u[1] for u in under))
    return sorted(
        (
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), *below[node],
            hashlib.sha256(",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node)).encode()).hexdigest(),
        )
        for node, ids in members.items()
    )


def chats():
    """Made-up chats: few different texts, repeated and unnumbered turns, missing values, one very long chat."""
    rnd = random.Random(3)
    rows = []
    for conv in range(60):
        for turn in range(rnd.choice([0, 1, 2, 3, 5, 8, 13])):
            text = rnd.choice(["hello", "hello", "how are you", "", None, "grüß dich"])
            rows.append((conv, rnd.choice([turn, turn, turn, None]), rnd.choice(["user", "assistant", None]) if turn else "user", text))
    rows += [(70, turn, "user", "again") for turn in range(300)]
    rows += [(71, turn, "user", "again" if turn != 150 else "enough") for turn in range(299)]
    return rows + rows[:20] + [(None, 1, "user", "nobody")]


@pytest.mark.parametrize("rows", [chats(), [(5, None, None, None)], []], ids=["many", "one", "none"])
def test_nodes_match_a_trie_built_by_hand(spark, scratch, rows):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, name string, at int")
    table.repartition(7).write.parquet(f"{scratch}/conversations.parquet")
    found = conversation_trie.shared_conversation_prefixes(spark, scratch).collect()
    assert sorted(map(tuple, found), key=lambda r: tuple((v is not None, v) for v in r)) == sorted(
        expected(rows), key=lambda r: tuple((v is not None, v) for v in r)
    )


def test_long_lists_of_ends_are_hashed_whole(spark, scratch):
    # Made-up chats that all say the same, more of them than one text of joined ids holds.
    spark.range(10_000).selectExpr("id AS conv_id", "0 AS turn", "'user' AS role", "'hi' AS text").write.parquet(f"{scratch}/conversations.parquet")
    found = conversation_trie.shared_conversation_prefixes(spark, scratch).collect()
    rows = [(c, 0, "user", "hi") for c in range(10_000)]
    assert sorted(r.ends_sha256 for r in found) == sorted(r[-1] for r in expected(rows))
