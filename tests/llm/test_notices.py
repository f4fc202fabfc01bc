"""Licence notices: exact phrases everywhere, wording with errors as well."""

from tests.llm.conftest import texts_of
from tests.llm.test_contamination import words_of
from valorem.llm.notices import EXACT_NOTICES, notice_places


def test_exact_phrases_equal_brute_force(docs):
    for row in notice_places(docs).collect():
        words = words_of(row.text)
        expected = sorted((at, label) for phrase, label in EXACT_NOTICES.items()
                          for at in range(len(words))
                          if words[at:at + len(phrase.split())] == phrase.encode().split())
        assert row.n_words == len(words)
        assert sorted((n.word, n.label) for n in row.notices if n.exact) == expected
    assert len(texts_of(docs)) == docs.count()


def found_in(spark, text):
    [row] = notice_places(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    return row.notices


def test_errors_are_tolerated_and_spans_reported(spark):
    text = "Étude. Licensd under the Apache-License, Version 2.0!  The rest."
    [notice] = found_in(spark, text)
    assert (notice.label, notice.errors, notice.exact, notice.word) == ("apache-2.0", 1, False, 1)
    assert text[notice.start:notice.end] == "Licensd under the Apache-License, Version 2.0"


def test_every_place_counts(spark):
    notices = found_in(spark, "CC BY cc-by. All rights reserved; all rights reserved")
    assert [(n.label, n.word) for n in notices if n.exact] == [
        ("cc-by", 0), ("cc-by", 2), ("reserved", 4), ("reserved", 7)]


def test_other_words_are_no_notice(spark):
    assert found_in(spark, "the licensed driver released the brake under the apache helicopter") == []
