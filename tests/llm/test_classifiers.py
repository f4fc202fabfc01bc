"""Toxicity and language are learned well enough for texts that taught nothing."""

import os
import random

import numpy as np

from valorem.llm.language import classify_language, fit_dictionaries, run_classify_language
from valorem.llm.toxicity import Restorer, count_letters, run_score_toxicity, spaced_letters


def held_out_rows(spark, run, table):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    known = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
    return run(spark, root).where("held_out").join(known, "doc_id").collect()


def test_held_out_toxicity(spark):
    rows = [r for r in held_out_rows(spark, run_score_toxicity, "labels") if r.toxic in (0, 1)]
    toxic = [r.score for r in rows if r.toxic == 1]
    clean = [r.score for r in rows if r.toxic == 0]
    above = np.mean([[a > b for b in clean] for a in toxic])
    assert len(toxic) > 50 and above > 0.9, above
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_held_out_language(spark):
    rows = [r for r in held_out_rows(spark, run_classify_language, "documents")
            if r.lang and r.text and len(r.text) > 40]
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.95


def test_disguised_words_are_restored(spark):
    # An invented word, used often enough to be known to the letter model.
    rng = random.Random(1)
    plain = ["grombal", "stone", "river", "window", "letters", "market"]
    rows = [(" ".join(rng.choices(plain, k=50)),) for _ in range(60)]
    restorer = Restorer(count_letters(spark.createDataFrame(rows, "text string")))
    for disguised in ("gr0mbal", "gromb4l", "groooombal", "g.r.o.m.b.a.l", "gr*mbal"):
        assert restorer.word(disguised) == "grombal", disguised
    assert spaced_letters(b"such g r o m b a l here") == {"grombal"}


def test_spaced_words_are_restored(spark):
    # Invented words in made-up texts.
    rng = random.Random(2)
    plain = ["grombal", "stone", "river", "window", "you", "are", "a"]
    rows = [(" ".join(rng.choices(plain, k=50)),) for _ in range(60)]
    restorer = Restorer(count_letters(spark.createDataFrame(rows, "text string")))
    for text, words in {
        "you are a g r o m b a l": {"you", "are", "a", "grombal"},
        "g r o m b a l s t o n e": {"grombal", "stone"},
        "y o u a r e a g r o m b a l": {"you", "are", "a", "grombal"},
        "window g  r  o  m  b  a  l": {"window", "grombal"},
        "g     r     o     m     b     a     l": {"grombal"},
        "a gro mb al": {"a", "grombal"},
        "ag rom bal": {"a", "grombal"},
        "a_g_r_0_m_b_4_l": {"a", "grombal"},
    }.items():
        assert words <= restorer.words(text.encode()), text


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, None), (2, ""), (3, "12 34 !"), (4, "ab cd")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in classify_language(docs, {"xx": b"ab cd ef"}).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "xx"}
    nothing = fit_dictionaries(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in classify_language(docs, nothing).collect()} == {"und"}
