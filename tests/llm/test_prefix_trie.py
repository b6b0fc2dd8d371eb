"""The trie of shared openings against one built turn by turn."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tagtally.llm.prefix_trie import Inbox, prefix_trie


def plain_trie(talks):
    """Rows of the trie of {conversation: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in sorted(talks.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in below if n}
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        children = sum(len(n) == len(node) + 1 for n in below)
        parent = members[node[:-1]][0] if node else None
        leaves = sum(n not in parents for n in below)
        rows.add((convs[0], len(node), parent, len(convs), children, leaves, saved, sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard_conversations", [10_000, 3])
def test_trie_matches_plain_version(spark, shard_conversations):
    # Made-up chats that share openings; some are copies, one has no turns.
    rng = random.Random(3)
    said = [("user", "hi there"), ("bot", "hello"), ("user", ""), ("", "one two three")]
    talks = {i * 3: [said[int(rng.random() ** 2 * 4)] for _ in range(rng.randint(1, 6))] for i in range(60)}
    talks[1000], talks[7] = talks[3] * 4, []
    # A null turn comes first.
    rows = [(c, None if i == 0 else i, r or None, t or None, 1, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1, "x")], "conv_id long, turn long, role string, text string, depth int, shard string")
    named = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = prefix_trie(turns, named, shard_conversations=shard_conversations).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_trie(talks)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_messages_survive_spilling():
    rng = random.Random(1)
    sent = [(rng.randint(-3, 0), rng.randint(0, 5), 1, rng.randint(0, 9), rng.randint(0, 99)) for _ in range(500)]
    inbox = Inbox(room=7)
    for message in sent:
        inbox.send(*message)
    for address in sorted({m[:2] for m in sent}):
        mine = [m for m in sent if m[:2] == address]
        assert inbox.take(*address) == tuple(sum(column) for column in list(zip(*mine))[2:])
    assert inbox.take(1, 1) == (0, 0, 0)
