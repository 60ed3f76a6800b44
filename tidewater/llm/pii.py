"""Find and remove personal data, and the words around it that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. The corpus then tells
which neighbouring terms disclose a value: for value v and term t, the pointwise mutual information
of their co-occurrence over the information content of v. At 1 the term occurs only with the value,
so whoever reads it can name the value; such terms are removed, and weaker ones are generalised.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import sent_if_small, store

# Each pattern starts only where a run of its characters starts or the last match ended, and never
# gives characters back, so a very long run costs one pass.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
VALID = {
    "email": "true",
    "ip": "forall(split(x.value, '[.]'), p -> coalesce(try_cast(p as int), 256) <= 255)",
    "card": """length(translate(x.value, ' -', '')) between 13 and 19 and aggregate(
        transform(sequence(1, length(translate(x.value, ' -', ''))),
                  i -> cast(substr(translate(x.value, ' -', ''), -i, 1) as int) * if(i % 2 = 0, 2, 1)),
        0, (s, d) -> s + if(d > 9, d - 9, d)) % 10 = 0""",
    "phone": "length(translate(x.value, '+ ().-', '')) between 9 and 15",
}
NEAR = 2           # values before and after a term that it can disclose, however far away
SUPPORT = 3        # unrelated texts in which a term must stand by a value
UNRELATED = 0.25   # least share of unrelated texts among those; near copies of one text stay below it
GENERALISE = 0.8   # disclosure from which a term is generalised
REMOVE = 0.95      # disclosure from which it is removed


def _quoted(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _matches(text: str, pattern: str) -> Column:
    """[(start, end, value)] of the leftmost non-overlapping matches, in code points from 0.

    ``pattern`` is an SQL expression. The text between matches and the matches themselves, in turn,
    add up to each match's place.
    """
    return F.expr(f"""aggregate(
        arrays_zip(split({text}, {pattern}, -1), regexp_extract_all({text}, {pattern}, 0)),
        struct(0 as at, cast(array() as array<struct<start int, end int, value string>>) as found),
        (a, x) -> if(x.`1` is null, a, struct(
            a.at + length(x.`0`) + length(x.`1`) as at,
            concat(a.found, array(struct(a.at + length(x.`0`) as start,
                a.at + length(x.`0`) + length(x.`1`) as end, x.`1` as value))) as found))).found""")


def with_values(docs: DataFrame) -> DataFrame:
    """(doc, text, row_key, base): ``base`` lists (kind, start, end, value) by kind, then start."""
    d = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"),
                    F.xxhash64("doc_id", "text").alias("row_key"))
    hints = {"email": "@", "ip": ".", "phone": "+"}
    for kind, pattern in PATTERNS.items():
        likely = F.col("text").contains(hints[kind]) if kind in hints else F.col("text").rlike("[0-9]")
        d = d.withColumn(kind, F.when(likely, _matches("text", _quoted(pattern))))
    every = ", ".join(f"""transform(filter(coalesce({kind}, array()), x -> {VALID[kind]}),
        x -> struct('{kind}' as kind, x.start as start, x.end as end, x.value as value))""" for kind in PATTERNS)
    # A one-element generator keeps filters on ``base`` from being pushed down and repeating the search.
    return d.select("doc", "text", "row_key", F.explode(F.array(F.expr(f"concat({every})"))).alias("base"))


def _surroundings(values: DataFrame) -> DataFrame:
    """(text_key, copies, kin, parts): every different text that holds a value, cut at its values.

    Each part has its text and the NEAR values before and after it. ``kin`` is the least hash of three
    neighbouring words: texts that are nearly equal mostly share it, unrelated ones rarely do.
    """
    cut = F.expr("""array_sort(transform(base, b -> struct(
        b.start as start, b.end as end, xxhash64(b.kind, lower(b.value)) as entity)))""")
    parts = F.expr(f"""transform(sequence(0, size(cuts)), i -> struct(
        transform(slice(cuts, greatest(i - {NEAR - 1}, 1), least(i, {NEAR}) + {NEAR}), c -> c.entity) as near,
        coalesce(greatest(get(cuts, i - 1).end, get(cuts, i - 2).end), 0) as low,
        coalesce(get(cuts, i).start, length(text)) as high))""")
    parts = F.transform(parts, lambda x: F.struct(
        x.near.alias("near"), F.substring(F.col("text"), x.low + 1, F.greatest(x.high - x.low, F.lit(0))).alias("part")))
    kin = F.expr("array_min(transform(w, (x, i) -> xxhash64(x, get(w, i + 1), get(w, i + 2))))")
    return (values.where("size(base) > 0").withColumn("cuts", cut).withColumn("w", _terms("text"))
            .select(F.xxhash64("text").alias("text_key"), kin.alias("kin"), parts.alias("parts"))
            .groupBy("text_key").agg(F.count("*").alias("copies"), F.any_value("kin").alias("kin"), F.any_value("parts").alias("parts")))


def _terms(text: str) -> Column:
    return F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+")


def disclosing_terms(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """(entity, term, disclosure) of the terms that disclose a value to GENERALISE or more.

    ``texts`` comes from :func:`_surroundings`. A term counts wherever it stands between the value and
    the next ones, and also if the same lines repeat in many texts, such as a footer. Copies and
    near copies of one text say nothing new about its words, so SUPPORT unrelated texts are needed.
    Words that meet a value by chance are left out: the evidence, in bits, bounds the chance of so many
    meetings, and has to outweigh the number of pairs that could meet.
    """
    seen = texts.select("text_key", "copies", F.explode(F.array_distinct(F.flatten("parts.near"))).alias("entity"))
    entities = store(seen.groupBy("entity").agg(F.sum("copies").alias("n_entity"), F.count("*").alias("texts"))
                     .where(F.col("texts") >= SUPPORT).select("entity", "n_entity"), "entities")
    near = (texts.select("text_key", "copies", "kin", F.explode("parts").alias("x"))
            .select("text_key", "copies", "kin", "x.part", F.explode("x.near").alias("entity"))
            .join(sent_if_small(entities.select("entity")), "entity"))
    pairs = (near.select("text_key", "copies", "kin", "entity", F.explode(F.array_distinct(_terms("part"))).alias("w"))
             .where("w != ''").select("text_key", "copies", "kin", "entity", F.xxhash64("w").alias("term")).distinct()
             .groupBy("entity", "term")
             .agg(F.sum("copies").alias("n_both"), F.count("*").alias("texts"), F.count_distinct("kin").alias("unrelated"))
             .where((F.col("unrelated") >= SUPPORT) & (F.col("unrelated") >= UNRELATED * F.col("texts"))))
    words = docs.select(F.explode(F.array_distinct(_terms("text"))).alias("w"))
    terms = store(words.groupBy(F.xxhash64("w").alias("term")).agg(F.count("*").alias("n_term"))
                  .where(F.col("n_term") >= SUPPORT), "term-counts")
    tests = math.log2(max(terms.count(), 1)) + math.log2(max(entities.count(), 1))
    return (pairs.join(entities, "entity").join(terms, "term").withColumn("n", docs.agg(F.count("*")).scalar())
            .withColumn("shared", F.expr("log2(n_both * n / (n_entity * n_term))"))
            .withColumn("apart", F.expr("""if(n_term > n_both, (n_term - n_both) / n_both
                * log2((1 - n_both / n_term) / greatest(1 - n_entity / n, 1e-9)), 0)"""))
            .withColumn("evidence", F.expr("unrelated * (shared + apart)"))
            .withColumn("disclosure", F.expr("shared / greatest(log2(n / n_entity), 1e-9)"))
            .where((F.col("disclosure") >= GENERALISE) & (F.col("evidence") > tests)).select("entity", "term", "disclosure"))


def _telling_words(docs: DataFrame, telling: DataFrame) -> DataFrame:
    """(k, words): by row key, the disclosing terms of every whole text as written there, and if each is removed."""
    terms = sent_if_small(store(telling.groupBy("term").agg((F.max("disclosure") >= REMOVE).alias("removed")), "telling"))
    words = docs.select(F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("k"),
                        F.explode(F.array_distinct(F.split("text", r"[^\p{L}\p{M}\p{N}]+"))).alias("word"))
    return (words.where("word != ''").withColumn("term", F.xxhash64(F.lower("word"))).join(terms, "term")
            .groupBy("k").agg(F.collect_set(F.struct("word", "removed")).alias("words")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc, text, base, spans): the input row as a struct, its text, and what to hide in it.

    ``base`` has the values and ``spans`` these and the disclosing terms, each as (kind, start, end,
    value), by kind (e-mail, ip, card, phone, then terms: name, number, removed, word) and start. A term
    that discloses a value anywhere is hidden wherever it stands, in texts without the value too. A
    null text is empty; repeated rows get equal spans; any column may be null.
    """
    values = with_values(docs)
    texts = store(_surroundings(values), "surroundings")
    found = store(_telling_words(docs, store(disclosing_terms(docs, texts), "terms")), "found")
    pattern = r"concat('(?<![\\p{L}\\p{M}\\p{N}])(?:', array_join(words.word, '|'), ')(?![\\p{L}\\p{M}\\p{N}])')"
    terms = F.expr("""array_sort(transform(
        filter(places, t -> not exists(base, b -> t.start < b.end and t.end > b.start)),
        t -> struct(case when exists(words, w -> w.removed and w.word = t.value) then 'removed'
                         when t.value rlike '[0-9]' then 'number' when t.value rlike '^[\\\\p{Lu}]' then 'name'
                         else 'word' end as kind, t.start as start, t.end as end, cast(null as string) as value)))""")
    return (values.join(found, values["row_key"] == found["k"], "left")
            .withColumn("places", F.when(F.col("words").isNotNull(), _matches("text", pattern)))
            .select("doc", "text", "base", F.concat("base", F.coalesce(terms, F.array())).alias("spans")))


def _listed(spans: str) -> Column:
    return F.expr(f"array_join(transform({spans}, x -> concat(x.kind, ':', x.start, ':', x.end)), ',')")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """doc_id, values per kind, a digest of their spans, and all spans as kind:start:end text."""
    found = find_personal_data(docs.select("doc_id", "text"))
    counts = [F.expr(f"cast(size(filter(base, x -> x.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc.doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))


def hide_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every value replaced by its kind in brackets, as [email], and telling terms too.

    Removed terms leave nothing; generalised ones leave what they are: [name] for capitalised words,
    [number] for those with a digit, else [word]. Overlapping spans are replaced once,
    by the first. Columns are unchanged, but for an n_chars column, which is counted anew.
    """
    clean = F.expr("""if(size(spans) = 0, doc.text, array_join(aggregate(
        array_sort(transform(spans, x -> struct(x.start as start, x.end as end, x.kind as kind))),
        struct(0 as at, cast(array() as array<string>) as parts),
        (a, x) -> if(x.end <= a.at, a, struct(x.end as at, concat(a.parts, array(
            substring(text, a.at + 1, greatest(x.start - a.at, 0)),
            if(x.start < a.at or x.kind = 'removed', '', concat('[', x.kind, ']')))) as parts)),
        a -> concat(a.parts, array(substring(text, a.at + 1)))), ''))""")
    out = find_personal_data(docs).select("doc", clean.alias("clean"))
    def column(c: str) -> Column:
        if c == "text":
            return F.col("clean").alias(c)
        if c == "n_chars":
            return F.length("clean").cast(docs.schema[c].dataType).alias(c)
        return F.col(f"doc.`{c}`").alias(c)
    return out.select(*[column(c) for c in docs.columns])
