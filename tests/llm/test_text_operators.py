"""Text operators against the libraries they agree with, brute force and
held-out labels. All texts here are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from clickweave.llm import byte_bpe, html_text, jaccard_join, language, packing, quality, token_counts, toxicity
from clickweave.llm.labelled import score_texts

ODD_TEXTS = [
    None, "", " ", "a", "  a   b \n\n c\t\td  ", "I'll DON'T 've '", "aaaaaaaaaaaaaaa" * 9, "\x1c\x1d a\x1cb", "日本語 テスト  x",
    "é̈ñ 🙂🙂🙂 x", "ΑΣ ΣΑΣ İx", "1234 56 ½ ²³", "<|endoftext|> hi <|startoftext|><|endoftext|>x<|endoftex", "___ -- ==\r\n\r\n", "word " * 20_000,
]
WORDS = ["river", "stone", "lamp", "green", "walk", "paper", "cloud", "seven", "bread", "house", "quiet", "north"]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(chooser, words):
    return " ".join(chooser.choice(WORDS) + str(chooser.randrange(40)) for _ in range(words))


def rows_of(spark, texts):
    """Documents with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, -1, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int, score double")


def test_byte_bpe_matches_tiktoken_and_round_trips(spark):
    import tiktoken

    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    chooser = random.Random(1)
    texts = ODD_TEXTS + ["".join(chooser.choice("ab \n'sre1é\x85.\t") for _ in range(50)) for _ in range(300)]
    got = {r.doc_id: r for r in byte_bpe.encode_texts(rows_of(spark, texts), ranks, decoded=True).collect()}
    assert len(got) == len(texts)
    for at, text in enumerate(texts):
        assert got[at].token_ids == library.encode_ordinary(text or "")
        assert bytes(got[at].decoded) == (text or "").encode()


def test_token_counts_match_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_text_tokens(rows_of(spark, ODD_TEXTS), token_counts.read_vocabulary(path)).collect()}
    for at, text in enumerate(ODD_TEXTS):
        assert got[at] == (len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False).ids))


def test_kept_words_stay_under_their_bound(monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHED_BYTES", 100_000)
    monkeypatch.setattr(token_counts, "CACHED_BYTES", 100_000)
    encoder = byte_bpe.Encoder(byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))
    counter = token_counts.TokenCounter(token_counts.read_vocabulary(tokenizer_file("word_bpe_49k.json")))
    chooser = random.Random(2)
    for _ in range(30):  # lines without spaces, each a word of its own
        lines = ["".join(chooser.choice("山川空海森") for _ in range(200)) for _ in range(20)]
        encoder.encode(lines)
        counter.count(lines)
        assert sum(map(len, encoder.words.values())) < encoder.held < 200_000
        assert 4 * sum(map(len, [*counter.words, *counter.pieces])) < counter.held < 200_000


def test_packing_keeps_every_token_once(spark):
    lengths = [(1, 10_000), (2, 0), (3, None), (4, 700), (4, 700), (5, 512), (None, 30), (6, 4096)] + [(i, i % 900) for i in range(10, 400)]
    bins = packing.pack_documents(spark.createDataFrame(lengths, "doc_id long, n_tokens long")).collect()
    placed = {}
    for row in bins:
        assert row.n_tokens == sum(row.lengths) <= row.capacity
        assert all(row.n_tokens > smaller for smaller in packing.CAPACITIES if smaller < row.capacity)
        for doc, start, length in zip(row.doc_ids, row.starts, row.lengths):
            placed.setdefault(doc, []).append((start, length))
    assert len({row.bin_id for row in bins}) == len(bins)
    for doc in {doc for doc, _ in lengths}:
        assert sum(length for _, length in placed[doc]) == sum(n or 0 for other, n in lengths if other == doc)
    assert sum(row.n_tokens for row in bins) > 0.95 * sum(row.capacity for row in bins)
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0


def test_similar_texts_match_brute_force(spark):
    chooser = random.Random(2)
    texts = [None, "", "?!", "one two", "One, two!", "one two three"]
    for _ in range(25):
        base = prose(chooser, chooser.choice([30, 120, 400])).split()
        for copy in range(chooser.choice([1, 2, 6])):
            words = list(base)
            for _ in range(copy):
                words[chooser.randrange(len(words))] = f"new{chooser.randrange(10**6)}"
            texts.append(" ".join(words))
    texts += [texts[-1]] * 30
    sets = []
    for text in texts:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    links = [[j for j in range(len(texts)) if i != j and sets[i] and 10 * len(sets[i] & sets[j]) >= 8 * len(sets[i] | sets[j])] for i in range(len(texts))]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i], *(group[j] for j in links[i])]) for i in range(len(texts))]
    got = {r.doc_id: (r.class_id, r.n_links) for r in jaccard_join.join_similar_texts(rows_of(spark, texts)).collect()}
    assert got == {i: (group[i], len(links[i])) for i in range(len(texts))}
    kept = jaccard_join.keep_one_of_each(rows_of(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == ["doc_id", "text", "n_tokens", "score"]


def test_a_bucket_larger_than_a_block_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 8)
    base = prose(random.Random(3), 300).split()
    texts = [" ".join([*base[:at], f"new{at}", *base[at + 1 :]]) for at in range(0, 300, 6)]
    got = jaccard_join.join_similar_texts(rows_of(spark, texts)).collect()
    assert all(r.class_id == 0 and r.n_links == len(texts) - 1 for r in got)


def test_toxic_words_are_learned_and_located():
    chooser = random.Random(4)
    texts, labels = [], []
    for at in range(400):
        words = prose(chooser, 60).split()
        if at % 3 == 0:
            for _ in range(3):  # made-up insults: one fixed word, one with changing ends
                words.insert(chooser.randrange(len(words)), chooser.choice(["blorgh", f"snarfle{chooser.randrange(999)}"]))
        texts.append(" ".join(words))
        labels.append(int(at % 3 == 0))
    model = toxicity.fit_toxicity(texts[:300], np.array(labels[:300]))
    scores, _ = toxicity.tag_texts(model, texts[300:])
    assert ((scores >= 0.5) == np.array(labels[300:])).mean() > 0.97
    scores, spans = toxicity.tag_texts(model, [None, "", "river1 İ Blorgh lamp2"])
    assert scores[:2].tolist() == [0, 0] and scores[2] > 0.5 and spans[2] == [{"start": 9, "end": 15}]
    assert toxicity.tag_texts(toxicity.fit_toxicity([], np.array([])), ["blorgh"])[0][0] < 0.5


def test_toxic_words_of_the_last_texts_are_learned():
    chooser = random.Random(8)
    texts = [prose(chooser, 1000) for _ in range(500)]
    for at in range(0, 500, 2):  # made-up insults, another one in the last texts
        texts[at] += " blorgh" if at < 400 else " snarfle"
    model = toxicity.fit_toxicity(texts, np.arange(500) % 2 == 0)
    assert (toxicity.tag_texts(model, ["river1 blorgh lamp2", "river1 snarfle lamp2", "river1 lamp2"])[0] > 0.5).tolist() == [True, True, False]


def test_marginals_match_enumeration():
    from itertools import product

    model = toxicity.ToxicityModel(np.zeros(0, dtype=np.uint64), np.zeros(1), 0.0, -1.2, 0.7, 1.1)
    evidence = np.array([0.3, -0.8, 1.5, -0.2, 0.9])
    first = np.array([True, False, False, True, False])
    weight = {(0, 0): 0.0, (0, 1): model.to_toxic, (1, 0): model.to_clean, (1, 1): model.stay_toxic}
    chances = np.zeros(5)
    total = 0.0
    for states in product((0, 1), repeat=5):
        value = np.exp(sum(e * s for e, s in zip(evidence, states)) + sum(weight[states[k - 1], states[k]] for k in range(1, 5) if not first[k]))
        total += value
        chances += value * np.array(states)
    odds, _, _ = toxicity.marginals(evidence, first, model)
    assert np.allclose(1 / (1 + np.exp(-odds)), chances / total)


def test_quality_tells_prose_from_junk():
    chooser = random.Random(5)
    good = [prose(chooser, chooser.choice([5, 50, 200])) + "." for _ in range(200)]
    junk = [" ".join(f"{w}{chooser.choice(['***', '$$$'])}" for w in prose(chooser, 50).split()) for _ in range(100)] + [prose(chooser, 40).upper() for _ in range(100)]
    texts, labels = good[:150] + junk[::2], np.array([1] * 150 + [0] * 100)
    model = quality.fit_quality(texts, labels)
    assert (quality.rate_texts(model, good[150:]) >= 0.3).mean() > 0.95 and (quality.rate_texts(model, junk[1::2]) < 0.3).mean() > 0.95
    assert quality.rate_texts(model, [None, "", " \n"]).tolist() == [0.6] * 3


def test_words_of_the_last_texts_get_context_vectors():
    texts = [" ".join(WORDS * 5000)] * 20 + ["a violet lantern glows"]
    model = quality.fit_quality(texts, np.arange(21) % 2)
    unit = quality.text_units(["lantern"])[0][0]
    own = quality.random_vectors()[unit]
    assert np.linalg.norm(model.vectors[unit] - own / np.linalg.norm(own)) == pytest.approx(1, abs=1e-3)


def test_language_of_held_out_texts():
    chooser = random.Random(6)
    parts = {"xa": ["the", "ing", "wh", "and"], "xb": ["sch", "ung", "ein", "ü"], "xc": ["eau", "oi", "é", "que"]}
    texts = [(name, " ".join("".join(chooser.choices(own, k=3)) for _ in range(40))) for _ in range(120) for name, own in parts.items()]
    model = language.fit_language([t for _, t in texts[:240]], np.array([name for name, _ in texts[:240]]))
    names, scores = language.name_languages(model, [t for _, t in texts[240:]])
    assert np.mean([a == b for a, (b, _) in zip(names, texts[240:])]) > 0.95 and ((scores > 0) & (scores <= 1)).all()
    assert language.name_languages(model, [None, "", "12 !"])[0] == ["und"] * 3


def test_language_is_learned_from_whole_texts():
    chooser = random.Random(9)
    parts = {"xa": ["the", "ing", "wh", "and"], "xb": ["sch", "ung", "ein", "ü"]}
    texts = [(name, " ".join("".join(chooser.choices(own, k=3)) for _ in range(200))) for _ in range(60) for name, own in parts.items()]
    opening = "Licence: all may use it. " * 40
    model = language.fit_language([opening + t for _, t in texts[:80]], np.array([name for name, _ in texts[:80]]))
    names, _ = language.name_languages(model, [t for _, t in texts[80:]])
    assert np.mean([a == b for a, (b, _) in zip(names, texts[80:])]) > 0.95


PAGE = """<html><head><title>x</title><style>p{}</style></head><body><header><div>A long slogan of this web site that goes on and on</div></header>
<div id="cookie-notice">We use cookies and other things to make this site better for you.</div>
<div class="sidebar"><p>A long teaser in the side bar which is no article text at all.</p></div>
<div class="content"><h1>Title</h1><p>First &eacute; with <a href="#">link</a> text
and more of it, long enough to stand out.<p>Ok.</p><div class="ad">Buy now, really buy this now, it is so cheap today!</div><ul><li>One</li></ul></div>
<form><label>Your name please enter it here</label></form><section class="comments"><p>Great article, I liked it very much!</p></section>
<footer>&copy; all rights reserved by some company</footer></body></html>"""


@pytest.mark.parametrize("page,text", [
    (PAGE, "Title\nFirst é with link text and more of it, long enough to stand out.\nOk.\nOne"),
    (None, ""), ("", ""), ("<p>Hi", "Hi"), ("a < b &amp; c", "a < b & c"), ("<script>var a = '<p>x</p>';</script>", ""),
])
def test_main_text_of_pages(page, text):
    assert html_text.main_text(page) == text


LONG = "A paragraph that is long enough to stand out as main text."


@pytest.mark.parametrize("name", ["has-sidebar", "content no-sidebar", "with-comments", "ad-free", "page--has-sidebar", "sidebar-right", "comments-area"])
def test_a_wrapper_around_the_article_is_no_aside(name):
    boxes = '<div class="sidebar"><p>Other posts</p></div><div class="comments"><article><p>Nice!</p></article></div>'
    page = f'<div class="{name}"><article><h1>Title</h1><p>{LONG}</p></article>{boxes}</div><div>Imprint</div>'
    assert html_text.main_text(page) == f"Title\n{LONG}"
    assert html_text.main_text(f"<main>{page}</main>").startswith(f"Title\n{LONG}")
    if "comments-area" not in name:
        assert html_text.main_text(page.replace("article>", "div>")).startswith(f"Title\n{LONG}")


def test_articles_in_asides_do_not_replace_the_main_text():
    page = f'<div><p>{LONG}</p></div><div class="related"><article><p>Another post</p></article></div>'
    assert html_text.main_text(page) == LONG
    comments = f'<div id="comments"><article><p>{LONG} {LONG}</p></article></div>'
    assert html_text.main_text(f"<article><p>{LONG}</p></article>{comments}") == LONG
    assert html_text.main_text(f'<form id="page"><div><p>{LONG}</p></div></form>') == LONG


@pytest.mark.parametrize("box", ["", '<div class="related"><p>One</p><p>Two</p><p>Three</p><p>Four</p></div>'])
def test_no_block_of_an_article_is_lost(box):
    links = "".join(f'<li><a href="#">Link {at}</a></li>' for at in range(4))
    article = f'<h1><a href="#">Title</a></h1>{box}<p>{LONG}</p><ul>{links}</ul>{box}<p>Short.</p>{box}<p><a href="#">Source</a></p>'
    text = f"Title\n{LONG}\nLink 0\nLink 1\nLink 2\nLink 3\nShort.\nSource"
    assert html_text.main_text(f"<p>Slogan</p><article>{article}</article><p>Imprint</p>") == text
    assert html_text.main_text('<article><p><a href="#">Source</a></p></article>') == "Source"
    # Without an article element, links alone neither begin nor end the main text.
    assert html_text.main_text(f"<div><p>{LONG}</p><ul>{links}</ul>{box}<p>Short.</p></div><ul>{links}</ul>") == f"{LONG}\nLink 0\nLink 1\nLink 2\nLink 3\nShort."


def test_scores_for_empty_tables(spark):
    empty = rows_of(spark, [])
    assert jaccard_join.join_similar_texts(empty).count() == 0
    assert byte_bpe.encode_texts(empty, {bytes([b]): b for b in range(256)}).count() == 0
    assert score_texts(empty, None, lambda model, texts: [], [], ["doc_id"]).count() == 0
