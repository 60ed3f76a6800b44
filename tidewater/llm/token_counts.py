"""Exact token counts of texts of any length.

Texts up to ``chunk`` bytes are counted in the task that reads them. A tokenizer that drops white space
never joins what stands on either side of it, so such texts are taken apart at blanks, and each distinct
piece of a partition is encoded once.

Longer texts are cut into chunks that overlap, and the chunks are dealt out over all tasks. Each chunk is
encoded with the offsets of its tokens. Where two neighbours overlap, both list the token bounds that no
text further away could move: those after a blank, and those between a letter and a sign. The first bound
on both lists is where the two are spliced: the tokens after it on the left and before it on the right are
taken off the sum. If a pair has no common bound, its text is encoded again with wider overlaps.

A null text counts as empty. Rows that repeat, and rows without an id, keep a row each.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.storage import store
from tidewater.llm.words import hash_spans, text_buffers

CHUNK = 50_000
OVERLAP = 400
BLANKS = " \t\n\v\f\r"
_SLICE = 16 << 20  # bytes of text whose pieces are told apart at once
_JOINED = 20_000  # pieces encoded in one call

_CHUNK_SCHEMA = "digest string, chunk long, text string, start long, length long"
_ENCODED_SCHEMA = ("digest string, chunk long, n_tokens long, left_at array<long>, left_before array<long>, "
                   "right_at array<long>, right_after array<long>")


def drops_blanks(tokenizer: Tokenizer) -> bool:
    """Whether blanks only part words for this tokenizer and never become part of a token."""
    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids
    return not ids(BLANKS) and ids("of a.\nthe") == ids("of") + ids("a.") + ids("the")


def _signs_in_special_tokens(tokenizer: Tokenizer) -> set[str]:
    """Signs that follow a letter inside an added token, such as the second | of <|end|>."""
    return {b for t in tokenizer.get_added_tokens_decoder().values()
            for a, b in zip(t.content, t.content[1:]) if a.isalpha() and not b.isalpha()}


class _PieceCounter:
    """Tokens of texts whose pieces can be encoded on their own; remembers every distinct piece."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.known, self.tokens = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        kinds = np.zeros(256, np.uint8)  # 1: ASCII letter, 2: a sign or digit that starts a piece after one
        kinds[[ord(c) for c in map(chr, range(33, 127)) if c not in _signs_in_special_tokens(tokenizer)]] = 2
        kinds[65:91] = kinds[97:123] = 1
        self.kinds = kinds

    def count(self, texts: pa.Array) -> np.ndarray:
        raw, bounds = text_buffers(texts)
        inside = (raw != 32) & ((raw < 9) | (raw > 13))
        kind = self.kinds[raw]
        cut = np.zeros(len(raw) + 1, dtype=bool)  # a piece ends or starts here
        cut[1:-1] = (inside[1:] != inside[:-1]) | ((kind[:-1] == 1) & (kind[1:] == 2))
        cut[bounds] = True
        at = np.flatnonzero(cut)
        starts, ends = at[:-1], at[1:]
        starts, ends = starts[inside[starts]], ends[inside[starts]]
        keys, first, which = np.unique(hash_spans(raw, starts, ends, fold=False), return_index=True, return_inverse=True)
        new = ~np.isin(keys, self.known, assume_unique=True)
        spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
        self._learn(keys[new], [raw[s:e].tobytes().decode() for s, e in spans])
        total = np.zeros(len(starts) + 1, np.int64)
        np.cumsum(self.tokens[np.searchsorted(self.known, keys)][which], out=total[1:])
        return np.diff(total[np.searchsorted(starts, bounds)])

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        found = []
        for i in range(0, len(pieces), _JOINED):
            some = pieces[i:i + _JOINED]
            begins = np.cumsum([0, *(len(p) + 1 for p in some)])
            at = self.tokenizer.encode(" ".join(some), add_special_tokens=False).offsets
            tokens = np.fromiter((s for s, _ in at), np.int64, len(at))
            found.append(np.diff(np.searchsorted(tokens, begins)))
        known = np.concatenate([self.known, keys])
        order = np.argsort(known)
        self.known, self.tokens = known[order], np.concatenate([self.tokens, *found])[order]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about _SLICE bytes of text each, one row at least."""
    _, bounds = text_buffers(batch.column("text"))
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _SLICE, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def _stable(text: str, at: int) -> bool:
    """Whether every encoding has a token bound here, given that this one has."""
    before, after = text[at - 1], text[at]
    return before in BLANKS or before.isalpha() and not after.isalpha() and unicodedata.category(after)[0] != "M"


def _cut(chunk: int, overlap: int):
    """Task function: rows of (digest, text) to chunks that reach ``overlap`` characters into their neighbours."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(batch.column("digest").to_pylist(), batch.column("text")):
                text = text.as_py()
                for i in range(max(1, -(-len(text) // chunk))):
                    start = max(0, i * chunk - overlap)
                    part = text[start:(i + 1) * chunk + overlap]
                    yield pa.RecordBatch.from_pydict({"digest": [digest], "chunk": [i], "text": [part], "start": [start],
                                                      "length": [len(text)]})
    return cut


def _bounds(text: str, start: int, tokens: np.ndarray, lo: int, hi: int) -> np.ndarray:
    """Stable token bounds of a chunk between two positions of its document."""
    at = np.unique(tokens[(tokens > max(lo - start, 0)) & (tokens < hi - start)])
    return np.array([p for p in at.tolist() if _stable(text, p)], np.int64)


def _encode(spec, chunk: int, overlap: int):
    """Task function: tokens of each chunk, and its bounds in the overlaps on either side."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(spec.value)
        for batch in batches:
            for row in batch.to_pylist():
                offsets = tokenizer.encode(row["text"], add_special_tokens=False).offsets
                tokens = np.fromiter((s for s, _ in offsets), np.int64, len(offsets))
                i, start, out = row["chunk"], row["start"], {"n_tokens": len(tokens)}
                left = _bounds(row["text"], start, tokens, i * chunk - overlap, i * chunk + overlap) if i else []
                right = _bounds(row["text"], start, tokens, (i + 1) * chunk - overlap, (i + 1) * chunk + overlap)
                out |= {"left_at": [p + start for p in left], "left_before": np.searchsorted(tokens, left),
                        "right_at": right + start, "right_after": len(tokens) - np.searchsorted(tokens, right)}
                yield pa.RecordBatch.from_pydict(
                    {"digest": [row["digest"]], "chunk": [i]}
                    | {k: pa.array([v], pa.int64() if k == "n_tokens" else pa.list_(pa.int64())) for k, v in out.items()})
    return encode


def _spliced(encoded: DataFrame) -> DataFrame:
    """(digest, n_tokens): chunks summed up, less what neighbours have counted twice; null if a pair has no common bound."""
    left = encoded.where("chunk > 0").select("digest", "chunk", "left_at", "left_before")
    right = encoded.select("digest", (F.col("chunk") + 1).alias("chunk"), "right_at", "right_after")
    at = F.try_element_at(F.array_intersect("left_at", "right_at"), F.lit(1))
    twice = (F.element_at("left_before", F.array_position("left_at", at).cast("int"))
             + F.element_at("right_after", F.array_position("right_at", at).cast("int")))
    pairs = (left.join(right, ["digest", "chunk"]).withColumn("at", at)
             .groupBy("digest").agg(F.sum(F.when(F.col("at").isNotNull(), twice)).alias("twice"),
                                    F.bool_or(F.col("at").isNull()).alias("failed")))
    total = F.col("n") - F.coalesce("twice", F.lit(0))
    return (encoded.groupBy("digest").agg(F.sum("n_tokens").alias("n")).join(pairs, "digest", "left")
            .select("digest", F.when(~F.coalesce("failed", F.lit(False)), total).alias("n_tokens")))


def long_text_tokens(texts: DataFrame, spec, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """(digest, n_tokens) of each distinct text among rows of (digest, text), by splicing overlapping chunks.

    A text without any common bound ends up in a single chunk, as overlaps and chunks widen fourfold.
    """
    done = []
    while True:
        chunks = texts.mapInArrow(_cut(chunk, overlap), _CHUNK_SCHEMA).dropDuplicates(["digest", "chunk"])
        counted = store(_spliced(store(chunks.mapInArrow(_encode(spec, chunk, overlap), _ENCODED_SCHEMA), "chunks")),
                        "spliced")
        done.append(counted.where("n_tokens is not null"))
        failed = counted.where("n_tokens is null").select("digest")
        if failed.isEmpty():
            return reduce(DataFrame.union, done)
        texts = texts.join(failed, "digest", "left_semi")
        overlap *= 4
        chunk = max(chunk * 4, 4 * overlap)


def count_tokens(docs: DataFrame, tokenizer_file: str, chunk: int = CHUNK, overlap: int = OVERLAP,
                 limit: int = 2048) -> DataFrame:
    """Size and exact number of tokens of every text, as ``tokenizer_file`` (a tokenizers JSON) gives them.

    Columns: doc_id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens). Begin and end
    tokens are not added; special strings in a text count as the library counts them by default.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def short(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many tasks as there are cores
        tokenizer = Tokenizer.from_str(spec.value)
        pieces = _PieceCounter(tokenizer) if drops_blanks(tokenizer) else None
        for batch in batches:
            for part in _slices(batch):
                texts = part.column("text")
                counts = pieces.count(texts) if pieces else [
                    len(e) for e in tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "n_bytes": part.column("n_bytes"),
                                                  "n_tokens": pa.array(counts, pa.int64())})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = F.octet_length("text").cast("long")
    few = (rows.where(size <= chunk).withColumn("n_bytes", size)
           .mapInArrow(short, "doc_id long, n_bytes long, n_tokens long"))
    many = rows.where(size > chunk).withColumn("digest", F.sha2("text", 256))
    counts = long_text_tokens(many.select("digest", "text"), spec, chunk, overlap)
    spliced = many.select("doc_id", size.alias("n_bytes"), "digest").join(counts, "digest").drop("digest")
    return few.unionByName(spliced).withColumn("over_limit", F.col("n_tokens") > limit)
