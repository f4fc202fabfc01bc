"""Rule counts equal a plain count; hosts are judged by their documents."""

import re
from collections import Counter

from valorem.llm.hosts import apply_host_rules, measure_text


def brute_force(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered), failed)


def test_counts_equal_brute_force(docs):
    for row in measure_text(docs).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words,
                row.base_failed) == brute_force(row.text), row.doc_id


def test_bad_hosts_lose_their_good_pages(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [("bad", "short")] * 40 + [("bad", good)] * 2 + [("good", good)] * 200
    rows += [("small", "short"), ("small", good), (None, good), (None, None)]
    judged = apply_host_rules(spark.createDataFrame(rows, "source string, text string")).collect()
    assert len(judged) == len(rows)
    kept = Counter((row.source, row.kept) for row in judged if row.text == good)
    assert kept == {("bad", False): 2, ("good", True): 200, ("small", True): 1, (None, True): 1}
    assert not any(row.kept for row in judged if row.text != good)
