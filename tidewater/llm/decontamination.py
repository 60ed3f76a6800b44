"""Find benchmark items in documents within an edit budget, by pieces and bit-parallel distance.

An item of m characters may differ by e edits. Cut into e + 1 pieces, at least one piece occurs
unchanged wherever the item does. One automaton looks for all pieces of a block of items in a single
pass over each whole text, and Myers' bit-parallel search settles each place that a piece points to.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDITS_PERCENT = 6
SHORT_CHARS = 32  # shorter items have to stand word for word, between word bounds
LEAST_DROPPED = 16  # documents aren't dropped for items shorter than this, which occur by chance
BLOCK_CHARS = 4_000_000  # benchmark text sent to the tasks at once


def plain(text: str | None) -> str:
    """Lower case, each kind of blank a space; every character keeps its place."""
    text = text or ""
    low = text.lower()
    if len(low) != len(text):  # a few letters have two characters in lower case
        low = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
    return low.replace("\n", " ").replace("\t", " ").replace("\r", " ").replace("ς", "σ")


def _parted(text: str, at: int) -> bool:
    """Whether a word may start or end here; scripts from U+2E80 on are written without spaces."""
    return not (0 < at < len(text) and all(c.isalnum() and c < "\u2e80" for c in text[at - 1:at + 1]))


def nearest(masks: dict[str, int], m: int, text: str) -> tuple[int, int]:
    """Least edit distance between a pattern and any part of ``text``, and where that part ends."""
    ones = (1 << m) - 1
    top = 1 << (m - 1)
    plus, minus, score = ones, 0, m
    best, end = m, 0
    for i, c in enumerate(text, 1):
        eq = masks.get(c, 0)
        x = eq | minus
        d = ((((eq & plus) + plus) ^ plus) | x) & ones
        up, down = minus | (ones & ~(d | plus)), plus & d
        if up & top:
            score += 1
        elif down & top:
            score -= 1
        up, down = (up << 1) & ones, (down << 1) & ones
        plus, minus = down | (ones & ~(d | up)), up & d
        if score < best:
            best, end = score, i
    return best, end


class Finder:
    """All pieces of some items in one automaton."""

    def __init__(self, items: list[tuple[int, str]], percent: int):
        import ahocorasick

        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            edits = len(text) * percent // 100 if len(text) >= SHORT_CHARS else 0
            masks: dict[str, int] = {}
            for i, c in enumerate(text):
                masks[c] = masks.get(c, 0) | 1 << i
            cuts = [len(text) * k // (edits + 1) for k in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((len(self.items), b))
            self.items.append((item_id, text, edits, masks))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """item_id -> (least distance, end in the text) of every item found."""
        found: dict[int, tuple[int, int]] = {}
        tried = set()
        for last, places in self.automaton.iter(text) if self.items else ():
            for k, after in places:
                begin = last + 1 - after
                item_id, item, edits, masks = self.items[k]
                if (k, begin) in tried or found.get(item_id, (1,))[0] == 0:
                    continue
                tried.add((k, begin))
                if len(item) < SHORT_CHARS:
                    if _parted(text, begin) and _parted(text, last + 1):
                        found[item_id] = 0, last + 1
                    continue
                if text.startswith(item, max(begin, 0)):
                    found[item_id] = 0, max(begin, 0) + len(item)
                    continue
                low = max(0, begin - edits)
                distance, end = nearest(masks, len(item), text[low:begin + len(item) + edits])
                if distance <= edits and distance < found.get(item_id, (edits + 1,))[0]:
                    found[item_id] = distance, low + end
        return found


def item_blocks(benchmark: DataFrame, least_chars: int = 1) -> list[list[tuple[int, str]]]:
    """The items of ``least_chars`` or more, in blocks of bounded size; each block is one pass over the documents."""
    texts = (benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
             .withColumn("chars", F.length("text")))
    total = texts.agg(F.sum("chars")).first()[0] or 0
    n = -(-total // BLOCK_CHARS)
    blocks = []
    for k in range(n):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).orderBy("item_id", "text").collect()
        items = [(r["item_id"], plain(r["text"])) for r in rows]
        blocks.append([x for x in items if x[1].strip() and len(x[1]) >= least_chars])
    return [b for b in blocks if b]


def leaks(docs: DataFrame, benchmark: DataFrame, percent: int = EDITS_PERCENT) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, edits, end_char, item_chars.

    ``edits`` is the least edit distance (at most ``percent`` of the item's length), end_char where that
    occurrence ends in the text, and item_chars the item's length. Case and the kind of blank don't count. Items
    under SHORT_CHARS are found word for word only; the shorter, the likelier by chance. Null texts hold nothing;
    null or blank items are never found; repeated rows are each reported.
    """
    def run(items):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = Finder(items, percent)
            chars = {i: len(t) for i, t in items}
            for batch in batches:
                rows = [(d.as_py(), i, *hit, chars[i]) for d, t in zip(batch["doc_id"], batch["text"])
                        for i, hit in finder.find(plain(t.as_py())).items()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], pa.int64()) for k in range(5)],
                    names=["doc_id", "item_id", "edits", "end_char", "item_chars"])
        return find

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, edits long, end_char long, item_chars long"
    out = docs.sparkSession.createDataFrame([], schema)
    for items in item_blocks(benchmark):
        out = out.union(texts.mapInArrow(run(items), schema))
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = EDITS_PERCENT) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item of LEAST_DROPPED characters or more.

    Columns are unchanged. Documents with a null or empty text stay; without documents or items nothing changes.
    """
    def run(items):
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = Finder(items, percent)
            for batch in batches:
                yield batch.filter(pa.array([not finder.find(plain(t.as_py())) for t in batch["text"]], pa.bool_()))
        return clean

    for items in item_blocks(benchmark, LEAST_DROPPED):
        docs = docs.mapInArrow(run(items), docs.schema)
    return docs
