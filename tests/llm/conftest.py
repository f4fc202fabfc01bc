"""Small corpora for the text operators: a made-up one with odd rows, and a sample table."""

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts() -> list[str | None]:
    """Random words, invented for the tests, with copies, shared passages and odd texts."""
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyzéß"
    words = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage = prose(60)
    texts: list[str | None] = [prose(rng.randint(5, 200)) for _ in range(60)]
    texts += texts[:10] * 3
    for base in texts[10:30]:  # near copies
        changed = base.split()
        changed[len(changed) // 2] = "changed"
        texts += [" ".join(changed), base.upper() + "  end"]
    texts += [f"{prose(30)} {passage}\n{prose(20)}" for _ in range(8)]
    texts += [f"{passage} {passage[:300]}", passage[50:280], "ab" * 700, "line one\n" * 40]
    texts += [None, None, "", "", " \n\t ", "word", "word", "a b c", "...!!", "漢字 かな é", "x" * 5000]
    texts += [f"{prose(9000)}\n{passage}\n{prose(9000)}"]
    return texts


@pytest.fixture(scope="session")
def made_up_docs(spark):
    rows = [(7 * i + 1, text, ["en", "de", None][i % 3], "hot" if i % 3 else ["a", None][i % 2],
             None if text is None else len(text)) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def sample_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session", params=["made up", "sample"])
def docs(request, spark, made_up_docs, sample_root):
    """Documents to compare with a brute-force count."""
    if request.param == "made up":
        return made_up_docs
    return spark.read.parquet(os.path.join(sample_root, "documents.parquet"))


def texts_of(docs) -> dict[int, str | None]:
    return {row.doc_id: row.text for row in docs.select("doc_id", "text").collect()}
