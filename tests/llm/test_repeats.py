"""Repeated passages are removed exactly as a comparison of all byte strings says."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.conftest import texts_of
from valorem.llm.repeats import PASSAGE_BYTES, longest_previous_factors, remove_repeats


def brute_force(texts: dict, keep_first: bool) -> dict[int, bytes]:
    size, counts, first = PASSAGE_BYTES, Counter(), {}
    raws = {key: (text or "").encode() for key, text in sorted(texts.items())}
    for key, raw in raws.items():
        for at in range(len(raw) - size + 1):
            passage = raw[at:at + size]
            counts[passage] += 1
            first.setdefault(passage, (key, at))
    left = {}
    for key, raw in raws.items():
        gone = bytearray(len(raw))
        for at in range(len(raw) - size + 1):
            passage = raw[at:at + size]
            if counts[passage] > 1 and not (keep_first and first[passage] == (key, at)):
                gone[at:at + size] = b"\1" * size
        left[key] = bytes(b for b, cut in zip(raw, gone) if not cut)
    return left


@pytest.mark.parametrize("keep_first,max_contexts", [(False, 10_000), (True, 10_000), (False, 2), (True, 2)])
def test_equals_brute_force(docs, keep_first, max_contexts):
    found = remove_repeats(docs, keep_first=keep_first, max_contexts=max_contexts).collect()
    expected = brute_force(texts_of(docs), keep_first)
    assert len(found) == len(expected)
    wrong = [row.doc_id for row in found if bytes(row.kept) != expected[row.doc_id]]
    assert not wrong
    for row in found:
        removed = sum(span.end - span.start for span in row.removed)
        assert removed + len(row.kept) == len((row.text or "").encode())


@pytest.mark.parametrize("size", [8, 11, 16, 30])
def test_longest_previous_factors(size):
    rng = random.Random(size)
    for letters in (b"a", b"ab", b"ab\0"):
        data = bytes(rng.choices(letters, k=90))
        places = np.array([at for at in range(len(data) - size + 1) if rng.random() < 0.8])
        lengths, sources = longest_previous_factors(data, places, size)
        for k, place in enumerate(places):
            matches = [next((n for n in range(size) if data[place + n] != data[before + n]), size)
                       for before in places[:k]]
            assert lengths[k] == max(matches, default=0)
            if lengths[k]:
                assert matches[list(places).index(sources[k])] == lengths[k]


def test_whole_characters_stay(spark):
    passage = "é" * 150
    rows = [(1, "a" + passage), (2, "bb" + passage), (3, "x" + passage[:120])]
    for row in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), whole=True).collect():
        assert bytes(row.kept).decode() is not None
