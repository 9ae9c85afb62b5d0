"""Long labelled texts, repeated ids and careless markup. All texts are made up
for the tests."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from clickweave.llm import html_text, jaccard_join, labelled, language, quality, toxicity
from tests.llm.test_text_operators import LONG, prose


@pytest.fixture(scope="module")
def long_texts(spark):
    """Texts of 50,000 characters or more: every third toxic, every second of
    poor quality, in two languages."""
    chooser = random.Random(3)
    rows, labels = [], []
    for at in range(90):
        words = prose(chooser, 7500).split()
        if at % 3 == 0:
            for _ in range(5):
                words.insert(chooser.randrange(len(words)), "blorgh")
        if at % 2 == 0:
            words = [word + chooser.choice(["***", "$$$"]) for word in words]
        if at % 5 < 2:
            words = ["sch" + word + "ung" for word in words]
        rows.append((at, " ".join(words), "xb" if at % 5 < 2 else "xa"))
        labels.append((at, at % 2, int(at % 3 == 0)))
    assert min(len(text) for _, text, _ in rows) > 45_000
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(8), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_classifiers_learn_from_long_texts(long_texts):
    docs, labels = long_texts
    toxic = {row.doc_id: row.score >= 0.5 for row in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    good = {row.doc_id: row.score >= 0.3 for row in quality.score_quality(docs, quality.learn_quality(docs, labels)).collect()}
    named = {row.doc_id: row.lang_pred for row in language.identify_languages(docs, language.learn_languages(docs)).collect()}
    assert sum(toxic[at] == (at % 3 == 0) for at in range(90)) > 85
    assert sum(good[at] == (at % 2 == 1) for at in range(90)) > 85
    assert sum(named[at] == ("xb" if at % 5 < 2 else "xa") for at in range(90)) > 85


def test_a_sample_ends_at_its_length(long_texts):
    docs, labels = long_texts
    texts, kinds = labelled.sample_texts(docs, labels, "quality", 1000, characters=200_000)
    assert all(2 <= sum(kinds == kind) <= 5 for kind in (0, 1))
    assert all(len(text) > 45_000 for text in texts)
    assert len(labelled.sample_texts(docs, labels, "quality", 3)[0]) == 6


def test_number_signs_are_no_letters():
    model = language.fit_language(["the ing wh and"] * 20 + ["sch ung ein"] * 20, np.array(["xa"] * 20 + ["xb"] * 20))
    assert language.name_languages(model, ["½ ² ①", "²a"])[0][0] == "und" != language.name_languages(model, ["²a"])[0][0]


def test_texts_that_repeat_an_id(spark):
    chooser = random.Random(7)
    one, two, three = (prose(chooser, 60) for _ in range(3))
    rows = [(5, None, 1), (5, one, 2), (5, two, 3), (6, two + " end", 4), (7, three, 5), (7, three, 6), (None, one, 7), (4, "", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    found = sorted(map(tuple, jaccard_join.join_similar_texts(docs).collect()), key=str)
    assert found == sorted([(5, 5, 0), (5, 5, 0), (5, 5, 1), (6, 5, 1), (7, 7, 1), (7, 7, 1), (None, None, 0), (4, 4, 0)], key=str)
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    left = {row.row for row in kept.collect()}
    assert left in ({1, 2, 3, 5, 7, 8}, {1, 2, 3, 6, 7, 8})


@pytest.mark.parametrize("page,text", [
    (f'<article><h2 id="search">Search</h2><p>{LONG}</p><h2 id="related-work" class="menu">Related work</h2></article>', f"Search\n{LONG}\nRelated work"),
    (f'<article><p>{LONG}</p><section id="related-work"><p>Others did this.</p></section><section id="comments"><p>Nice!</p></section></article>', f"{LONG}\nOthers did this."),
    (f"<div><p>{LONG}</p><p>Ok.</p></div><div>Imprint</div><div>Copyright 2020</div><div>© All rights reserved.</div>", f"{LONG}\nOk."),
    (f"<div>Home</div><p>{LONG}</p><h2>Why</h2><p>{LONG}</p><a x", f"Home\n{LONG}\nWhy\n{LONG}\n<a x"),
    (f"<p>{LONG}</p><!-- never closed", LONG),
])
def test_headings_stay_and_small_print_goes(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("piece", ["<a x ", "<div>", "<b></i>", '<a x="', "<!-- "])
def test_broken_markup_takes_time_in_proportion(piece):
    start = time.process_time()
    html_text.main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 20
