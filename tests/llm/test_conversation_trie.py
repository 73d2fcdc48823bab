"""The trie of conversations against nested lists. All chat turns are made up for the tests."""

import collections
import hashlib
import random

import pytest

from racelens.llm import conversation_trie


def plain_trie(conversations):
    """One tuple per node, from every conversation's list of (role, text)."""
    members = collections.defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = collections.defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def totals(path):
        below = [totals(child) for child in children[path]]
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        return sum(b[0] for b in below) or 1, own + sum(b[1] for b in below)

    ends = lambda path: ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
    return collections.Counter((min(m), len(path), min(members[path[:-1]]) if path else None, len(m), len(children[path]),
                                *totals(path), hashlib.sha256(ends(path).encode()).hexdigest()) for path, m in members.items())


@pytest.mark.parametrize("shard_convs", [1000, 20, 1])
def test_trie_equals_nested_lists(spark, monkeypatch, shard_convs):
    monkeypatch.setattr(conversation_trie, "SHARD_CONVS", shard_convs)
    draw = random.Random(10)
    said = [("user", "hi"), ("user", "hé 😀"), ("assistant", "hi"), (None, None), ("", ""), ("user:", "x"), ("user", ":x")]
    turns = {c: draw.choices(said, k=draw.randrange(1, 7)) for c in range(150)}
    turns |= {c: [said[0], said[2]] for c in range(150, 250)}           # a third of all are the same
    turns[250] = [("user", "again")] * 400
    rows = [(c, None if i == 0 and c % 3 else i, role, text, "x") for c, t in turns.items() for i, (role, text) in enumerate(t)]
    rows += [(None, 1, "user", "of no conversation", "x")]
    draw.shuffle(rows)
    schema = "conv_id long, turn int, role string, text string, depth string"
    ids = spark.createDataFrame([(7,), (900,), (901,), (901,), (None,)], "conv_id long")
    found = conversation_trie.conversation_trie(spark.createDataFrame(rows, schema), ids)
    filled = {c: [(role or "", text or "") for role, text in t] for c, t in turns.items()} | {900: [], 901: []}
    assert collections.Counter(map(tuple, found.collect())) == plain_trie(filled)


def test_repeated_rows_count_as_turns_and_no_rows_give_no_nodes(spark):
    schema = "conv_id long, turn int, role string, text string"
    twice = conversation_trie.conversation_trie(spark.createDataFrame([(1, 1, "user", "hi")] * 2, schema))
    assert sorted((r.depth, r.n_convs, r.n_leaves) for r in twice.collect()) == [(0, 1, 1), (1, 1, 1), (2, 1, 1)]
    assert conversation_trie.conversation_trie(spark.createDataFrame([], schema)).count() == 0
