"""Token counts against the tokenizer library on whole texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tidewater.llm import token_counts


@pytest.fixture(scope="module")
def texts():
    """Prose, and odd texts: null, empty, unspaced, accents apart from their letters, and special strings."""
    r = random.Random(5)
    parts = ["the", "Over.", "it's", "don't,", "Straße", "été", "東京都は、", "x1y22", "<|endoftext|>", "a<|endoftext|>b",
             "<|ENDOFTEXT|>", "🙂🙂", " ", "...", "'Tis", "#$%", "\t", "\n\n", "é—à,", "naïve!", "ΣΑΣ", "<|end", "oftext|>"]
    rows = ["".join(r.choice(parts) + r.choice(["", " ", " ", "  ", "\n"]) for _ in range(n)) for n in (3, 40, 400, 4000, 9000)]
    return [*rows, rows[3], None, "", "  \n", "x" * 7000, "東京" * 3000, "東京。" * 2000, "ab, " * 4000, "<|endoftext|>" * 900]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_the_library(spark, texts, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)] + [(None, "no id", None)],
                                 "doc_id long, text string, n_tokens string").repartition(3)
    rows = token_counts.count_tokens(docs, path, chunk=1500, overlap=40, limit=1000).collect()
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in rows}
    want = {}
    for i, t in [*enumerate(texts), (None, "no id")]:
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        want[i] = (len((t or "").encode()), n, n > 1000)
    assert len(rows) == len(texts) + 1 and got == want


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).isEmpty()
