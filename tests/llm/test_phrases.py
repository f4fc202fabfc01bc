"""Ranked phrases equal those of a plain count over all texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from valorem.llm import phrases
from valorem.llm.phrases import top_phrases
from valorem.llm.shared import map_batches


def brute_force(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    counts, n_words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            n_words[lang] += len(words)
            for size in (1, 2, 3, 4):
                counts[lang].update(words[i:i + size] for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = defaultdict(int)
        for phrase, a in frequent.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    covered[phrase[i:i + size]] = max(covered[phrase[i:i + size]], a)
        ranked = []
        for phrase, a in frequent.items():
            if 100 * covered[phrase] < 80 * a:
                score, _, l, r = min((2000000 * a // (f[phrase[:k]] + f[phrase[k:]]), k,
                                      f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n_words[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def phrase_rows():
    """Random sentences over few words, invented for the test, with odd separators."""
    rng = random.Random(3)
    words = ["New", "york", "the", "old", "é", "漢字", "x'y", "a-b", "\x00", "of", "And"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ! ", "\xa0"]
    text = lambda n: "".join(rng.choice(words) + rng.choice(marks) for _ in range(n))
    rows = [(rng.choice(["en", "fr", None]), text(rng.randint(0, 60))) for _ in range(150)]
    rows += [("en", "one two three four five")] * 40 + [("en", text(20000))]
    return rows + [(None, None), ("en", None), ("fr", ""), ("de", " .. "), ("de", "rare words")]


@pytest.mark.parametrize("min_count, top", [(1, 10**6), (7, 10**6), (30, 25)])
def test_phrases_equal_brute_force(spark, phrase_rows, min_count, top):
    docs = spark.createDataFrame(phrase_rows, "lang string, text string").repartition(5)
    found = top_phrases(docs, min_count=min_count, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(phrase_rows, min_count, top)


def test_odd_tables(spark):
    schema = "lang int, text string, phrase string, part int, `group` string, n int, size int"
    assert top_phrases(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, "hello there", "own", 1, "own", 2, 3)] * 30 + [(None, None, None, None, None, None, None)]
    found = top_phrases(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(row) for row in found] == [("1", 1, "hello there", 30, 30, 30, 60, 1000000)]


def test_few_tasks_spell_out_a_frequent_phrase(spark, monkeypatch):
    made = []

    def keep(*args):
        made.append(map_batches(*args))
        return made[-1]

    monkeypatch.setattr(phrases, "map_batches", keep)
    words = " ".join(f"w{i}" for i in range(50))
    rows = [("en", f"{words}. {i}") for i in range(40)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(20)
    found = phrases.frequent_phrases(docs, "lang", 30).where("phrase is not null").count()
    assert found == 50 + 49 + 48 + 47
    # Few tasks name each phrase, though all 20 hold it. Each task adds a row for its words.
    assert made[-1].count() < 5 * found
