"""The conversation trie against one built in plain Python."""

import hashlib
import random
import re

import pytest

from tidewater.llm.prefix_trie import prefix_nodes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, ids):
    convs = {c: [] for c in ids}
    for c, turn, role, text in rows:
        if c is not None:
            convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    nodes, ends = {}, {}
    for c, turns in convs.items():
        path = tuple((role, text) for _, _, role, text in sorted(turns))
        for d in range(len(path) + 1):
            nodes.setdefault(path[:d], []).append(c)
        ends.setdefault(path, []).append(c)
    out = []
    for path, members in nodes.items():
        under = [p for p in nodes if p[:len(path)] == path]
        leaves = sum(not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in nodes) for p in under)
        saved = sum((len(nodes[p]) - 1) * len(WORD.findall(p[-1][1])) for p in under if p)
        ids_here = ",".join(map(str, sorted(ends.get(path, []))))
        out.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
                    sum(len(p) == len(path) + 1 for p in under), leaves, saved, hashlib.sha256(ids_here.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("few_turns", [0, 60, 10_000])
def test_nodes_match_brute_force(spark, few_turns):
    # Invented chat turns: few distinct ones, so that conversations share prefixes.
    r = random.Random(3)
    rows = [(c, t, r.choice(["user", "bot"]), r.choice(["hi", "how are\tyou", "\n", ""])) for c in range(40)
            for t in range(r.randrange(6))]
    rows += [(100, t, "user", f"turn {t}") for t in range(12)] + [(101, t, "user", f"turn {t}") for t in range(9)]
    rows += [(102, None, None, None), (102, 0, "user", "hi"), (102, 0, "user", "hi"), (None, 0, "user", "hi")]
    ids = {7, 300, 2_000_000} | {c for c, *_ in rows if c is not None}
    turns = spark.createDataFrame([(*row, 9) for row in rows], "conv_id long, turn long, role string, text string, n_convs int")
    found = prefix_nodes(turns, spark.createDataFrame([(c,) for c in ids], "conv_id long"), few_turns)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows, ids)


def test_no_conversations(spark):
    assert prefix_nodes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()
