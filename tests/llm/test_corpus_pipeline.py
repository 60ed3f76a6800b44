"""The corpus pipeline on documents whose fate is known."""

import random
from collections import Counter

import corpus_pipeline


def _prose(seed, n=120):
    r = random.Random(seed)
    return " ".join(r.choice("the of and to in was".split()) if r.random() < 0.3 else f"w{chr(97 + r.randrange(26))}{r.randrange(900)}" for _ in range(n))


def test_each_stage_takes_effect(spark, tmp_path):
    item = _prose(900, 40)
    # Made-up documents and address.
    texts = {i: _prose(i) for i in range(20)}
    texts |= {20: texts[3], 21: texts[4] + " end", 22: "too short", 23: "same line\n" * 90, 24: None, 25: f"{_prose(25)} {item} {_prose(26)}",
              26: f"{_prose(27)} write to jane.roe@example.org today"}
    docs = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept, docs = [], spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).persist()
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.collect()})
    good = {*range(20), 26}
    assert kept[0] == {*good, 20, 21, 25}  # short, repetitive and empty texts go
    assert len(kept[1]) == len(good) + 1 and len(kept[1] & {3, 20}) == len(kept[1] & {4, 21}) == 1
    assert kept[2] == kept[3] == kept[1] - {25}
    hidden = {r.doc_id: r.text for r in docs.collect()}
    assert "jane.roe@example.org" not in hidden[26] and hidden[7] == texts[7]

    mixed = Counter(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert mixed and set(mixed) <= kept[3]
