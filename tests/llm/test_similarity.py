"""Groups of similar documents equal those of a comparison of all pairs."""

import random
import re
from itertools import combinations

import pytest

from tests.llm.conftest import texts_of
from valorem.llm.similarity import similar_components


def shingles(text: str | None, size: int) -> set[tuple]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def brute_force(texts: dict, size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {key: shingles(text, size) for key, text in texts.items()}
    group = {key: key for key in texts}

    def root(key):
        while group[key] != key:
            key = group[key]
        return key

    for a, b in combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return {key: (len(sets[key]), root(key)) for key in texts}


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80), (2, 50)])
def test_equals_all_pairs(docs, words, percent):
    found = similar_components(docs, words=words, min_percent=percent).collect()
    expected = brute_force(texts_of(docs), words, percent)
    assert len(found) == len(expected)
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == expected


def test_chain_of_small_changes_is_one_group(spark):
    words = [f"w{i}" for i in range(60)]
    rows = []
    for step in range(40):  # neighbours are similar, the ends are not
        rows.append((100 - step, " ".join(words)))
        words[step] = f"changed{step}"
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = similar_components(docs, words=4, min_percent=85).collect()
    assert {row.component_id for row in found} == {61}


def test_many_edits_of_two_texts_equal_all_pairs(spark):
    """Made-up copies, some near the common text and some far from it, none of them unedited."""
    rng = random.Random(3)
    texts = {}
    for key in range(400):
        words = [f"{'ab'[key % 4 == 0]}{i if i > 12 else 0}{i}" for i in range(70)]
        for _ in range(rng.choice([1, 1, 2, 3, 5])):
            words[rng.randrange(70)] = f"edit{rng.randrange(30)}"
        texts[key] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = similar_components(docs, words=4, min_percent=85).collect()
    expected = brute_force(texts, 4, 85)
    assert len({root for _, root in expected.values()}) > 10
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == expected
