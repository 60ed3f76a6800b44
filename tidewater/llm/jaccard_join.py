"""Exact Jaccard self-join of documents on word n-grams, reported as groups of similar texts.

Documents whose sets share at least ``percent`` of their union are linked. The join never lists
every pair of a group:

1. Each document becomes the set of its distinct n-grams. Equal sets count as one from here on.
2. Two similar sets must share several of their smallest-hashed n-grams. Counting those drops
   nearly all documents after shuffling about three tenths of the n-grams.
3. The rest are ordered rarest n-gram first. Similar sets share an n-gram of their prefixes in that
   order, so sets are joined on prefix n-grams, each to the least set that has the n-gram.
4. Joined sets form candidate groups, cut into blocks by length. Each pair of blocks that the
   length filter allows is compared once, in one task: a bound from the prefixes and what follows
   them rules pairs out, and the others are counted exactly.

Blocks are small however large a group is, so a common passage or a large family of near copies
spreads over many tasks. A task reports each set's links as one row, not one row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.storage import sent_if_small, store
from tidewater.llm.words import hash_windows, hash_words, mix

BLOCK = 128  # sets in a block; a comparison task reads two blocks


def _least_overlap(n, percent: int):
    """Smallest overlap that a set of ``n`` can have with a similar one."""
    return (percent * n + 99) // 100


def _prefix(n, percent: int):
    return n - _least_overlap(n, percent) + 1


def _shared(n, percent: int):
    """How many sampled n-grams two similar sets of at least ``n`` must share."""
    return (_prefix(n, percent) + 1) // 2


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text in ascending order, joined, and each text's bounds.

    A text of fewer than ``size`` words gives its whole word sequence as one n-gram; one without
    words gives none.
    """
    words, first = hash_words(texts)
    counts = np.diff(first)
    text_of = np.repeat(np.arange(len(counts)), counts)
    windows = hash_windows(words, size)
    whole = text_of[:len(windows)] == text_of[size - 1:] if len(windows) else np.zeros(0, bool)
    keys, owner = windows[whole], text_of[:len(windows)][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        extra = [hash_windows(words[first[i]:first[i + 1]], int(counts[i]))[0] ^ np.uint64(counts[i]) for i in short]
        keys, owner = np.concatenate([keys, np.array(extra, np.uint64)]), np.concatenate([owner, short])
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    keys, owner = keys[fresh], owner[fresh]
    return keys, np.searchsorted(owner, np.arange(len(counts) + 1))


def _set_ids(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit id per set, equal for equal sets."""
    total = np.zeros(len(keys) + 1, np.uint64)
    np.cumsum(mix(keys ^ np.uint64(0x5851F42D4C957F2D)), out=total[1:])
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _lists(keys: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(keys.view(np.int64)))


def _sampled(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, bounds = shingle_sets(batch["text"], size)
            n = np.diff(bounds)
            take = np.minimum(n, _prefix(n, percent) + _shared(n, percent) - 1)
            ends = np.concatenate([[0], np.cumsum(take)])
            at = np.repeat(bounds[:-1] - ends[:-1], take) + np.arange(ends[-1])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(_set_ids(keys, bounds)), pa.array(n), _lists(keys[at], ends)],
                names=["doc_id", "text_key", "set_id", "n_shingles", "sample"])
    return run


def _full(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, bounds = shingle_sets(batch["text"], size)
            yield pa.RecordBatch.from_arrays([pa.array(_set_ids(keys, bounds)), _lists(keys, bounds)],
                                             names=["set_id", "keys"])
    return run


def _survivors(sets: DataFrame, percent: int) -> DataFrame:
    """One document of each set whose sampled n-grams are often enough found in other documents."""
    rows = sets.select("row", F.explode("sample").alias("key"))
    common = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    partner = f"({percent} * n_shingles + 99) div 100"  # no similar set is smaller
    need = F.expr(f"({partner} - ({percent} * ({partner}) + 99) div 100 + 2) div 2")
    return (rows.join(common, "key").groupBy("row").agg(F.count("*").alias("common"))
            .join(sets.drop("sample"), "row").where(F.col("common") >= need)
            .groupBy("set_id").agg(F.min(F.struct("doc_id", "text_key")).alias("d")).select("d.*"))


def _compare(percent: int):
    """Links among the sets of one or two blocks: one row per set, with the set that it joins."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["keys"].map(len).to_numpy()
        n, prefix = rows["n"].to_numpy(), rows["prefix"].to_numpy()
        side = rows["side"].to_numpy()
        keys = np.concatenate(rows["keys"].to_list())
        owner = np.repeat(np.arange(len(rows)), lengths)
        place = np.arange(len(keys)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        _, column, times = np.unique(keys, return_inverse=True, return_counts=True)
        column = (np.cumsum(times > 1) - 1)[column] * (times[column] > 1) - (times[column] == 1)

        def overlap(chosen: np.ndarray) -> np.ndarray:
            total = np.zeros((len(rows), len(rows)), np.float32)
            chosen = chosen & (column >= 0)
            c, o = column[chosen], owner[chosen]
            for low in range(0, int(c.max()) + 1 if len(c) else 0, 8192):
                part = (c >= low) & (c < low + 8192)
                grid = np.zeros((len(rows), 8192), np.float32)
                grid[o[part], c[part] - low] = 1
                total += grid @ grid.T
            return total

        need = -(-percent * (n[:, None] + n[None, :]) // (100 + percent))
        wanted = (np.minimum(n[:, None], n[None, :]) >= need)  # length filter
        if side.any():
            wanted &= side[:, None] != side[None, :]
        # Positional bound: beyond the n-grams shared by both prefixes, no more can be
        # shared than follow the prefix of one of the two.
        early = overlap(place < np.repeat(prefix, lengths))
        rest = lengths - np.minimum(prefix, lengths)
        wanted &= (early > 0) & (early + np.maximum(rest[:, None], rest[None, :]) >= need)
        np.fill_diagonal(wanted, False)
        linked = wanted & (overlap(np.ones(len(keys), bool)) >= need) if wanted.any() else wanted
        ids = rows["set_id"].to_numpy()
        label = np.arange(len(rows))
        while True:  # spread the least row number along the links
            least = np.minimum(label, np.where(linked, label[None, :], len(rows)).min(axis=1))
            least = np.minimum(least, least[least])
            if (least == label).all():
                break
            label = least
        out = pd.DataFrame({"a": ids, "b": ids[label], "links": linked.sum(axis=1)})
        return out[out["links"] > 0]
    return run


def similar_sets(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b, links) rows whose a-b links connect exactly the similar sets."""
    survivors = store(_survivors(sets, percent), "survivors")
    keyed = docs.join(sent_if_small(survivors.withColumnsRenamed({"doc_id": "i", "text_key": "k"})),
                      F.col("doc_id").eqNullSafe(F.col("i")) & (F.col("text_key") == F.col("k")), "left_semi")
    full = store(keyed.select("text").mapInArrow(_full(size), "set_id long, keys array<long>")
                 .groupBy("set_id").agg(F.first("keys").alias("keys")), "shingles")
    rows = full.select("set_id", F.size("keys").alias("n"), F.explode("keys").alias("key"))
    counts = rows.groupBy("key").agg(F.count("*").alias("df")).where("df > 1")
    ranked = (rows.join(counts, "key").groupBy("set_id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("df", "key"))).alias("ranked"))
              # n-grams of this set alone come first in its order, and join nothing
              .withColumn("prefix", F.expr(f"n - ({percent} * n + 99) div 100 + 1 - (n - size(ranked))"))
              .where("prefix > 0").select("set_id", "n", F.col("prefix").cast("int").alias("prefix"),
                                          F.expr("ranked.key").alias("keys")))
    ranked = store(ranked, "ranked")
    prefixes = ranked.select("set_id", F.explode(F.expr("slice(keys, 1, prefix)")).alias("key"))
    stars = prefixes.groupBy("key").agg(F.min("set_id").alias("b"))
    groups = connected_components(prefixes.join(stars, "key").select(F.col("set_id").alias("a"), "b"))

    # Similar sets lie in the same band of lengths or in neighbouring ones.
    banded = (ranked.join(groups.withColumnRenamed("node", "set_id"), "set_id")
              .withColumn("band", F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100.0 / percent)) + 1e-9)))
    sizes = (banded.groupBy("component", "band").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    after = sizes.select("component", (F.col("band") - 1).alias("band"), F.col("blocks").alias("blocks_after"))
    before = sizes.select("component", (F.col("band") + 1).alias("band"), F.col("blocks").alias("blocks_before"))
    sizes = sizes.join(after, ["component", "band"], "left").join(before, ["component", "band"], "left")
    mine = F.expr("pmod(xxhash64(set_id), blocks)")
    units = F.expr("""concat(
        transform(sequence(0, blocks - 1), j -> struct(band as band_a, least(j, block) as i, band as band_b,
            greatest(j, block) as j, if(j = block, 0, if(block < j, 1, 2)) as side)),
        if(blocks_after is null, array(), transform(sequence(0, blocks_after - 1), j ->
            struct(band as band_a, block as i, band + 1 as band_b, j as j, 1 as side))),
        if(blocks_before is null, array(), transform(sequence(0, blocks_before - 1), j ->
            struct(band - 1 as band_a, j as i, band as band_b, block as j, 2 as side))))""")
    work = (banded.join(sizes, ["component", "band"]).withColumn("block", mine)
            .select("component", "set_id", "n", "prefix", "keys", F.explode(units).alias("u"))
            .select("component", "set_id", "n", "prefix", "keys", "u.*"))
    return (work.groupBy("component", "band_a", "i", "band_b", "j")
            .applyInPandas(_compare(percent), "a long, b long, links long"))


def jaccard_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs doc_id (integer) and text; other columns are ignored. Returns one row per input
    row: doc_id, n_shingles, component_id (least doc_id reachable over links, its own included) and
    n_links (other distinct sets that it is linked with). Rows of equal sets share a group, except
    that a null, empty or blank text has no n-grams and is linked with nothing. A null doc_id takes
    part but is never a group's id; a group without any id has a null component_id. Sets are told
    apart by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    sets = store(docs.mapInArrow(
        _sampled(size, percent),
        "doc_id long, text_key long, set_id long, n_shingles long, sample array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "sets")
    links = store(similar_sets(docs, sets, size, percent), "links")
    classes = connected_components(links)
    members = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    labelled = (members.join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
                .withColumn("component", F.coalesce("component", "set_id")))
    least = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    n_links = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("n_links"))
    found = store(labelled.join(least, "component").join(n_links, "set_id", "left")
                  .select("set_id", "component_id", "n_links"), "groups")
    return (sets.join(found, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def keep_one_per_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of :func:`jaccard_groups`: that with the least doc_id.

    Columns are unchanged. Of rows that repeat a doc_id one stays; rows without a doc_id all stay.
    """
    groups = jaccard_groups(docs, size, percent)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_kept_id")).distinct()
    named = docs.where("doc_id is not null").join(kept, F.col("doc_id") == F.col("_kept_id"), "left_semi")
    return named.dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))
