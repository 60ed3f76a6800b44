"""Corpus operators against brute-force versions and exact round trips, on small invented rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import (class_lm, decontamination, jaccard_join, licenses, mixing, pii, quality_rules,
                           url_filter, warc)
from tidewater.llm.components import connected_components
from tidewater.llm.storage import new_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n):
    r = random.Random(seed)
    return [r.choice("the of and to in was ".split()) if r.random() < 0.3 else f"w{r.randrange(4000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Plain texts, copies, edited copies, and odd rows: null, empty, blank, short and very long texts."""
    rows = [" ".join(prose(i, 120)) for i in range(12)]
    rows += [rows[0], rows[1].upper()]
    for k, share in enumerate([0.01, 0.02, 0.03, 0.2]):
        r = random.Random(k)
        rows.append(" ".join(w if r.random() > share else "changed" for w in rows[2].split()))
    return [*rows, None, "", " \n\t ", "two words", "two words", " ".join(prose(99, 5000)), "x" * 50_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with a repeated row, a row without an id, and extra columns named like the operators' own."""
    rows = [(i, t, "a" if i % 3 else None, "doc", 0.5) for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[4], None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key string, n double").repartition(3).cache()


def test_components_of_a_path_a_star_and_a_ring(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, k) for k in range(101, 120)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{k: 100 for k in range(100, 120)}, 200: 200, 201: 200, 202: 200}


def test_jaccard_groups_match_all_pairs(docs, texts):
    def shingles(t):
        w = WORD.findall((t or "").lower())
        return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}
    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    rows = jaccard_join.jaccard_groups(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), group[r.doc_id])
    kept = jaccard_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(group))


def test_quality_measures_match_plain_counts(docs, texts):
    def measures(t):
        t = t or ""
        w, lines = WORD.findall(t), [x for x in t.split("\n") if WORD.search(x)]
        seen = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        twice = {k for i in range(len(w) - 7) if seen[tuple(w[i:i + 8])] > 1 for k in range(i, i + 8)}
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(twice)
    extra = ["a b c d e f g h i a b c d e f g h i\n" * 3, "é* <b> | x\nx\nx\n\n"]
    more = docs.sparkSession.createDataFrame([(1000 + i, t) for i, t in enumerate(extra)], "doc_id long, text string")
    by_id = dict(enumerate(texts)) | {1000 + i: t for i, t in enumerate(extra)} | {None: texts[4]}
    for r in quality_rules.quality_report(docs.select("doc_id", "text").union(more)).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(by_id[r.doc_id])
    good = quality_rules.keep_good(docs)
    assert good.columns == docs.columns and {0, 5, 11} <= {r.doc_id for r in good.collect()}


def test_personal_data_spans_match_regular_expressions(spark):
    # Invented addresses and numbers; the card number is the usual test number.
    texts = ["a@b.c_x@d.e f@g", None, "", "x@a." + "a." * 2000 + "b 1.2.3.4.5.6.7.8 999.1.1.1", "7" * 20_000,
             "+1 (017) 555-7713, 4111 1111 1111 1111 é 4111-1111-1111-1112", *[f"Zorblax w{i} met bob@corp.com, w{i * 7}" for i in range(5)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in pii.personal_data_report(docs).collect()}
    spans = ["email:0:5,email:5:11", "", "", "email:0:4005,ip:4006:4013,ip:4014:4021", "", "card:19:38,phone:0:17"]
    for i, s in enumerate(spans):
        assert rows[i].spans == s and rows[i].base_sha256 == hashlib.sha256(s.encode()).hexdigest()
    hidden = {r.doc_id: r.text for r in pii.hide_personal_data(docs).collect()}
    assert hidden[5] == "[phone], [card] é 4111-1111-1111-1112"
    assert "bob" not in hidden[7] and "Zorblax" not in hidden[7]  # the name occurs only beside the address


def test_benchmark_items_found_within_the_edit_budget(spark):
    item = " ".join(prose(5, 40))
    few, many = list(item), list(item)
    few[20], few[90] = "#", "#"
    for i in range(0, len(item), 8):
        many[i] = "#"
    texts = [f"before {item} after", "x " + "".join(few), "".join(many), None, "", " ".join(prose(6, 300)), item.upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "the")], "item_id long, text string")
    by_chance = {(i, 3, 0) for i, t in enumerate(texts) if re.search(r"\bthe\b", t or "", re.I)}  # a short item, found as a word
    assert {(r.doc_id, r.item_id, r.edits) for r in decontamination.leaks(docs, items).collect()} == {(0, 1, 0), (1, 1, 2), (6, 1, 0)} | by_chance
    assert [r.doc_id for r in decontamination.drop_leaks(docs, items).orderBy("doc_id").collect()] == [2, 3, 4, 5]
    assert decontamination.leaks(docs, items.limit(0)).count() == 0


def test_bit_parallel_distance_matches_dynamic_programming():
    r = random.Random(1)
    for _ in range(200):
        a, b = ("".join(r.choice("ab") for _ in range(r.randrange(lo, 12))) for lo in (1, 0))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        masks = {c: sum(1 << i for i, x in enumerate(a) if x == c) for c in a}
        assert decontamination.nearest(masks, len(a), b)[0] == min(row)


def test_mix_reaches_target_weights(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "'t' as text", "if(id % 4 = 0, 'rare', 'common') as source", "1 as copy_no")
    mixed = {r.source: r["count"] for r in mixing.mix_sources(docs, {"rare": 3, "common": 1}).groupBy("source").count().collect()}
    assert abs(mixed["rare"] - 15_000) < 600 and abs(mixed["common"] - 5_000) < 400
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_url_list_is_exact_over_its_universe(spark):
    pages = spark.range(3000).selectExpr("id as page_id", "concat('https://H', id % 700, '.example.xyz/p', id, '?q') as url")
    pages = pages.union(spark.createDataFrame(
        [(-1, None), (-2, "no scheme"), (-3, "http://a.EXAMPLE.net/en/x"), (-4, "http://net"), (-5, "http://b.net/de")], pages.schema))
    listed = spark.range(0, 3000, 7).selectExpr("concat('h', id % 700, '.example.xyz/p', id) as key")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, listed).collect()}
    assert all(rows[i].listed == (i % 7 == 0) and rows[i].host == f"h{i % 700}.example.xyz" for i in range(3000))
    assert [(rows[-k].rule, rows[-k].verdict) for k in range(1, 6)] == [
        (None, "allow"), (None, "allow"), ("example.net/en/", "allow"), (None, "allow"), ("net/", "block")]


def test_archives_round_trip_in_global_order(spark):
    big = "é" * 600
    rows = [(i, f"http://h{i % 5}.org/{i}", big if i % 4 == 0 else f"page {i}\r\n\r\nWARC/1.1\r\n") for i in range(40)]
    rows += [(None, None, None), (50, "http://a b/\n", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    found = warc.archive_and_index(pages, new_path(spark, "archives")).orderBy("range", "place").collect()
    assert len(found) == len(rows)
    html = {r[0]: (r[2] or "").encode() for r in rows}
    for r in found:
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page_id]), hashlib.sha1(html[r.page_id]).hexdigest())
        again = r.page_id is not None and r.page_id < 36 and r.page_id % 4 == 0
        assert (r.record_type, r.refers_to) == (("revisit", 36) if again else ("response", None))
    keys = [(r.url_key, r.timestamp, -1 if r.page_id is None else r.page_id) for r in found]
    assert keys == sorted(keys)


def test_loser_tree_merges_any_number_of_runs():
    r = random.Random(2)
    for k in range(1, 9):
        runs = [sorted(r.randrange(50) for _ in range(r.randrange(6))) for _ in range(k)]
        assert [runs[a][b] for a, b in warc.LoserTree(runs)] == sorted(x for run in runs for x in run)


def test_class_model_beats_word_counts_on_held_out_texts(spark):
    r = random.Random(3)  # nouns follow articles and verbs follow nouns
    texts = [" ".join(f"the n{r.randrange(40)} v{r.randrange(40)}" for _ in range(40)) for _ in range(200)] + [None, "New words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens = {i: [*WORD.findall((t or "").lower()), None] for i, t in enumerate(texts)}
    train = Counter(w for i, ws in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in ws)
    n, v = sum(train.values()), len(train)
    rows = class_lm.class_model_scores(docs, classes=4).collect()
    for row in rows:
        want = sum(math.log10((train[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens[row.doc_id])
        assert math.isclose(row.base_score, want, rel_tol=1e-9) and row.train_tokens == n
        assert row.n_known == sum(w in train for w in tokens[row.doc_id])
    held = [row for row in rows if row.held_out]
    assert sum(row.score for row in held) > sum(row.base_score for row in held) + 10 * len(held)
    assert class_lm.class_model_scores(docs.limit(0)).count() == 0


def test_benchmark_items_match_brute_force(spark):
    """Every item within its edit budget is found, with its least distance; short ones word for word."""
    r = random.Random(6)
    items = ["".join(r.choice("abcd ") for _ in range(n)).strip() + "x" for n in (40, 60, 90)] + ["who wrote it in 1601?", "東京は何県"]
    texts = [None, "", "İİİİİ Who wrote\tit in 1601?", "xwho wrote it in 1601?", "これは東京は何県ですか"]
    for item in items[:3] * 8:
        edited = list(item)
        for _ in range(r.randrange(8)):
            edited[r.randrange(len(edited))] = r.choice(["", "e", "ab"])
        texts.append("dcba" * r.randrange(9) + "".join(edited) + "abcd " * r.randrange(9))

    def least(item, text):  # distance to any part of the text
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        return min(row)

    want = {(2, 3, 0, 27, 21), (4, 4, 0, 8, 5)}
    found = {tuple(x) for x in decontamination.leaks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()}
    assert {x for x in found if x[1] > 2} == want
    distances = {(i, k, least(item, t or "")) for i, t in enumerate(texts) for k, item in enumerate(items[:3])}
    assert {x[:3] for x in found if x[1] < 3} == {(i, k, d) for i, k, d in distances if d <= len(items[k]) * 6 // 100}


def test_licences_are_named_and_other_talk_is_unknown(spark):
    texts = [" ".join(prose(i, 60)) for i in range(60)]
    texts[3] += "\nReleased under the MIT License."
    texts[4] += "\nLicensed under the Apache License, Version 2.0."
    texts[5] += "\nthe driver lost a license on w12 street"
    docs = spark.createDataFrame([*enumerate(texts), (60, None), (61, "")], "doc_id long, text string")
    assert {r.doc_id: r.family for r in licenses.scan_licenses(docs).collect()} == {3: "mit", 4: "apache-2.0", 5: "unknown"}


def test_notices_without_a_licensing_word_are_named(spark):
    texts = [" ".join(prose(i, 60)) for i in range(60)]
    texts[3] += "\nAll rights reserved."
    texts[4] += "\nPublished under CC BY 4.0"
    texts[5] += "\nthe rights of w12 and all w7"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.family for r in licenses.scan_licenses(docs).collect()} == {3: "all-rights-reserved", 4: "cc-by"}


def test_notices_wrapped_over_lines_are_named(spark):
    header = [" * This program is free software: you can redistribute it and/or modify",
              " * it under the terms of the GNU General Public License as published by", " * the Free Software Foundation."]
    texts = [" ".join(prose(i, 60)) for i in range(60)]
    texts[3] = "\n".join(["/* w1 w2", *header, " */", texts[3]])
    texts[4] += "\nCopyright w5. All rights reserved.\n\nRedistribution and use in source and\nbinary forms, with or without\nmodification, are permitted"
    texts[5] += "\nReleased under the MIT License.\nw3 lost a license on w12 street"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.line): r.family for r in licenses.scan_licenses(docs).collect()} == {
        (3, 1): "gpl", (3, 2): "gpl", (4, 1): "all-rights-reserved", (4, 3): "bsd", (4, 4): "bsd", (4, 5): "bsd",
        (5, 1): "mit", (5, 2): "unknown"}


def test_disclosing_terms_are_hidden_wherever_they_stand(spark):
    # Invented names and addresses.
    texts = [f"Zorblax w{i} met bob@corp.com, w{i * 7}. {'x ' * 60}Then ZORBLAX left, Zorblaxian." for i in range(30)]
    texts += ["Only zorblax himself, zorblax.", None, *[" ".join([*prose(i, 30), "Zorblaxian"]) for i in range(300)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hidden = {r.doc_id: r.text for r in pii.hide_personal_data(docs).collect()}
    assert all(re.findall("(?i)zorblax[a-z]*", hidden[i]) == ["Zorblaxian"] for i in range(30))
    assert "zorblax" not in hidden[30] and hidden[30].startswith("Only ") and hidden[40] == texts[40]


def test_names_in_footers_and_far_from_the_value_are_hidden(spark):
    # Invented names and addresses.
    def text(i, tail):
        return " ".join(prose(i, 60)) + tail
    footer = [text(i, "\nWritten by Zorblax, bob@corp.com") for i in range(20)]
    far = [text(i, f" Quimby spoke. {'the of and ' * 20} ann@corp.com") for i in range(20, 40)]
    family = " ".join([*(f"rare{k}" for k in range(200)), "eve@corp.com"])  # near copies of one text
    copies = [family.replace(f"rare{k * 7} ", f"new{k} ") for k in range(12)] + [family] * 5
    plain = [text(i, "") for i in range(40, 400)]
    docs = spark.createDataFrame(list(enumerate([*footer, *far, *copies, *plain])), "doc_id long, text string")
    hidden = [r.text for r in pii.hide_personal_data(docs).orderBy("doc_id").collect()]
    assert not any(name in t for t in hidden for name in ("Zorblax", "Quimby", "@"))
    assert all(t == p for t, p in zip(hidden[57:], plain))
    assert hidden[40:57] == [c.replace("eve@corp.com", "[email]") for c in copies]
    assert all(t.startswith(" ".join(prose(i, 60))) for i, t in enumerate(hidden[:40]))
    everywhere = spark.range(5).selectExpr("id as doc_id", "concat('far ', id, ' 1.1.1.1 2.2.2.2 3.3.3.3 bob@corp.com', if(id > 2, ' far', '')) as text")
    assert all("far" in r.text and "bob" not in r.text for r in pii.hide_personal_data(everywhere).collect())


def test_words_beyond_the_exchanged_ones_get_classes(spark, monkeypatch):
    r = random.Random(3)  # nouns follow articles and verbs follow nouns
    texts = [" ".join(f"the n{r.randrange(40)} v{r.randrange(40)}" for _ in range(40)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = sum(row.score for row in class_lm.class_model_scores(docs, classes=4).collect() if row.held_out)
    monkeypatch.setattr(class_lm, "EXCHANGE_WORDS", 30)
    monkeypatch.setattr(class_lm, "HEAD_WORDS", 50)
    few = sum(row.score for row in class_lm.class_model_scores(docs, classes=4).collect() if row.held_out)
    assert few > 1.02 * whole  # scores are negative
    monkeypatch.setattr(class_lm, "HEAD_WORDS", 3)  # the end of a text is rarer than the words that fit
    one = spark.createDataFrame([(None, "a a b b c d e f g")], "doc_id long, text string")
    assert [(row.n_known, row.n_tokens) for row in class_lm.class_model_scores(one, classes=4).collect()] == [(10, 10)]
