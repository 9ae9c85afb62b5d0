"""Encoding with merge trees against the tokenizers library. All texts are
made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from clickweave.llm import merge_tree

TEXTS = [
    None, "", " ", "I'll DON'T 've '", "  a   b \n\n c\t\td  ", "a" * 5000, " " * 3000, "\x1c\x1d a\x1cb\x85c", "日本語" * 400, "é̈ñ 🙂🙂 ½²①",
    "<|endoftext|>", "a<|endoftext|>  b <|endoftext|><|endoftex", "word " * 20_000, "x" * 66 + " " + "ab" * 33,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_and_texts_match_the_library(spark, path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    chooser = random.Random(1)
    texts = TEXTS + ["".join(chooser.choice("ab \n'sre1é\x85.\t") for _ in range(50)) for _ in range(300)]
    rows = spark.createDataFrame([(at, text, "x") for at, text in enumerate(texts)], "doc_id long, text string, token_ids string")
    vocabulary = merge_tree.read_merges(path)
    plain = {row.doc_id: row for row in merge_tree.encode_with_merges(rows, vocabulary, decoded=True).collect()}
    packed = {row.doc_id: row.token_ids for row in merge_tree.encode_with_merges(rows, vocabulary, packed=True).collect()}
    assert len(plain) == len(texts)
    for at, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert plain[at].token_ids == ids
        assert plain[at].decoded == library.decode(ids, skip_special_tokens=False) == (text or "")
        assert np.frombuffer(packed[at], "<u4").tolist() == ids
    assert merge_tree.encode_with_merges(rows.limit(0), vocabulary).count() == 0


def test_trees_side_by_side_merge_as_one_tree_does(path):
    vocabulary = merge_tree.read_merges(path)
    encoder = merge_tree.TreeEncoder(vocabulary)
    chooser = random.Random(2)
    pieces = ["".join(chooser.choice("aehlort ") for _ in range(chooser.randrange(1, 90))) for _ in range(2000)]
    data, counts = encoder.encode_pieces(pieces)
    ids = np.split(np.frombuffer(data, "<u4"), np.cumsum(counts)[:-1])
    for piece, found in zip(pieces, ids):
        assert merge_tree.merge_symbols([vocabulary.byte_ids[b] for b in piece.encode()], vocabulary.merges, vocabulary.merged_ids) == found.tolist()


def test_recent_words_stay_within_their_bound(path, monkeypatch):
    monkeypatch.setattr(merge_tree, "CACHED_BYTES", 100_000)
    encoder = merge_tree.TreeEncoder(merge_tree.read_merges(path))
    for start in range(0, 5000, 50):
        encoder.encode(["日" * 200 + str(start + at) for at in range(50)])
        assert encoder.held < 100_000 + 50 * 3000
