"""The conversation trie against a plain dictionary of beginnings. The turns
are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pyarrow as pa

from clickweave.llm.prefix_trie import MessageQueue, build_prefix_trie, digest_turns, pass_totals_up

KIND = "conv_id long, turn long, role string, text string, depth int, n_convs string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        units = (len(own) - 1) * len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += units
            leaves[node[:depth]] += not children[node]
    return {
        (own[0], len(node), members[node[:-1]][0] if node else None, len(own), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
        for node, own in members.items()
    }


def test_trie_matches_plain_beginnings(spark):
    chooser = random.Random(4)
    conversations: dict[int, list[tuple[str, str]]] = {}
    for conv_id in range(400):
        start = conversations[chooser.choice(sorted(conversations))] if conv_id and chooser.random() < 0.8 else []
        own = [(chooser.choice(["user", "assistant", ""]), chooser.choice(["", "ja", "nein é", "🙂"])) for _ in range(chooser.randrange(1, 6))]
        conversations[conv_id] = start[: chooser.randrange(9)] + own
    conversations |= {1000 + at: [("user", "hello"), ("assistant", "hello")] for at in range(300)}  # one conversation again and again
    conversations[2000] = [("user", str(at)) for at in range(90)]
    rows = []
    for conv_id, turns in conversations.items():
        for turn, (role, text) in enumerate(turns):
            rows.append((conv_id, turn if turn else None, role or None, text or None, 1, "x"))
    rows.append((None, 0, "user", "lost", 1, "x"))
    chooser.shuffle(rows)
    ids = spark.createDataFrame([(3000,), (3001,), (0,), (None,)], "conv_id long")
    conversations |= {3000: [], 3001: []}
    found = build_prefix_trie(digest_turns(spark.createDataFrame(rows, KIND)), ids).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == plain_trie(conversations)


def test_no_conversation_gives_no_node(spark):
    assert build_prefix_trie(digest_turns(spark.createDataFrame([], KIND))).count() == 0


def test_messages_come_back_in_order_from_files():
    queue = MessageQueue(size=50)
    messages = [(at % 7, at, 0, at) for at in range(2000)]
    random.Random(1).shuffle(messages)
    for message in messages:
        queue.push(message)
    assert queue.runs and len(queue.near) <= 50
    assert [message for key in sorted({m[:3] for m in messages}) for message in queue.pop_for(key)] == sorted(messages)


def test_a_shard_with_a_tiny_queue_finds_the_same_totals():
    # 500 nodes below the root, each with a leaf of its own below it.
    rows = [(-2, at, 0, 999 - at, 0, 1, 1, at) for at in range(500)]
    rows += [(-1, at, 0, 0, 0, 1, 0, 1) for at in range(500, 1000)] + [(0, 0, 0, 0, 0, 1, 0, 0)]
    batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=list("abcdefgh"))
    found = [row for part in pass_totals_up(iter([batch]), MessageQueue(size=20)) for row in part.to_pylist()]
    assert found[-1] == {"depth": 0, "path_1": 0, "path_2": 0, "n_children": 500, "n_leaves": 500, "saved_units": sum(range(500)) + 500}
