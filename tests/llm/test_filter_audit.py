"""The filter audit against a plain recount of all documents, fed file by file."""

import random
import re
from itertools import permutations

import pytest

from tidewater.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(docs, labels):
    fails = {}
    for k, (i, t, _) in enumerate(docs):
        t = t or ""
        w = WORD.findall(t)
        smaller = any(i is not None and j is not None and j < i and (u or "") == t for j, u, _ in docs)
        fails[k] = {f for f, bad in zip("ABCDE", (
            len(w) < 200, 100 * len(set(w)) < 50 * len(w), 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
            re.search("[#$%&*|]", t), smaller)) if bad}
    out = set()
    parts = {s or "" for *_, s in docs}
    removed = {}
    for order in map("".join, permutations("ABCDE")):
        left = set(fails)
        for step, f in enumerate(order, 1):
            gone = {k for k in left if f in fails[k]}
            for p in parts:
                own = {k for k in fails if (docs[k][2] or "") == p}
                lost = [labels.get(docs[k][0], (0, 0)) for k in gone & own]
                removed[p, f] = removed.get((p, f), 0) + len(lost)
                out.add((p, order, step, len(own & left - gone), len(lost), sum(f in fails[k] for k in own - left),
                         sum(fails[k] == {f} for k in own), sum(q == 1 for q, _ in lost), sum(t == 1 for _, t in lost)))
            left -= gone
    return {(*row, removed[row[0], row[1][row[2] - 1]]) for row in out}


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_audit_matches_a_recount(spark, tmp_path, files_per_batch):
    r = random.Random(1)
    texts = [None, "", "short", *(" ".join(r.choice([f"w{r.randrange(900)}", "UP", "of"][:k]) for _ in range(250)) + end
                                  for k in (1, 2, 3) for end in ("", " #", " é"))]
    docs = [(i, r.choice(texts), r.choice(["a", "b", None, ""])) for i in range(60)]
    docs += [(0, docs[0][1], "b"), docs[5], (None, texts[3], "a"), (None, None, None)]
    labels = {i: (r.randrange(2), r.choice([0, 1, None])) for i in range(0, 60, 2)}
    r.shuffle(docs)
    schema = "doc_id long, text string, source string"
    for k in range(6):  # smaller ids arrive later as well
        spark.createDataFrame(docs[k::6], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "docs"))
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(str(tmp_path / "docs"))
    found = filter_audit.audit(filter_audit.count_failures(stream, marks, str(tmp_path / "out"))).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley").collect()
    assert len(found) == 3 * 600 and set(map(tuple, found)) == brute_force(docs, labels)
