"""Toxicity scores of text whose words may be disguised."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valorem.llm.shared import (
    bounded_sample,
    fold_of,
    keeping,
    map_batches,
    read_documents,
    store,
    text_slices,
    without,
)

# The classifier is fitted on at most so many labelled texts per label.
SAMPLE_TEXTS = 3000
MIN_TEXTS_PER_WORD = 5
# Standard errors by which a word's share among toxic texts must differ to be used.
MIN_EVIDENCE = 4.0

# Letters that a digit or symbol may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
    "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou",
}
# Costs of the noisy channel in nats.
SWAP_COST, DROP_COST, REPEAT_COST = 1.0, 2.0, 0.2
# A gap between lone letters is rarely a word's end, and an end without a gap is rarer still.
END_COST, SPLIT_COST = 1.0, 5.0

# Letters are 1 to 26, non-ASCII bytes 27, everything else 0.
SYMBOLS = 28
LETTER_TABLE = bytes(
    b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 27 if b >= 128 else 0
    for b in range(256))
LONE_TABLE = bytes(
    1 if chr(b).isalpha() and b < 128 or b < 128 and chr(b) in LOOKALIKES else 0
    for b in range(256))
PUNCTUATION = ".,;:?\"'`´()[]{}<>/\\~^=-_%&#"
SAME_TAIL = re.compile(r"([^\w\s])\1+$|^([^\w\s])\2+")
LETTER_RUNS = re.compile(r"[^\W\d_]+")
TRIPLED = re.compile(r"(.)\1\1+")
# Neighbouring tokens of at most three characters: a word may be written in such parts.
SIGNS = r"\w@$!|+(€*"
GAPS = re.compile(rf"[^{SIGNS}]+")
SHORT_RUNS = re.compile(
    rf"(?<![{SIGNS}])[{SIGNS}]{{1,3}}(?:[^{SIGNS}]+[{SIGNS}]{{1,3}}(?![{SIGNS}]))+")
# Lengths of word beginnings that are judged beside whole words.
STEM_LETTERS = (4, 5)
# Strength of the pull of all weights towards zero.
PENALTY = 0.1
# Restored words that a task remembers.
MEMORY_WORDS = 100_000
MEMORY_LETTERS = 40


def count_letters(docs: DataFrame) -> np.ndarray:
    """How often each four letters follow one another in all texts.

    Every task adds up its own texts, so the result is one small array however many
    documents there are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** 4, np.int64)
        for _, texts in text_slices(batches):
            codes = np.frombuffer(b"  ".join([b"", *texts, b""]).translate(LETTER_TABLE), np.uint8)
            pairs = codes[:-1].astype(np.int32) * SYMBOLS + codes[1:]
            total += np.bincount(pairs[:-2] * SYMBOLS ** 2 + pairs[2:], minlength=SYMBOLS ** 4)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["code", "n"])

    counts = np.zeros(SYMBOLS ** 4)
    for row in (docs.select("text").transform(map_batches, count, "code long, n long")
                .groupBy("code").agg(F.sum("n").alias("n")).collect()):
        counts[row["code"]] = row["n"]
    return counts.reshape([SYMBOLS] * 4)


class Restorer:
    """Finds the most likely plain words behind disguised ones.

    The observed characters span a lattice: each may stand for itself, for letters
    it looks like, or for nothing. In a run of short tokens a gap may be a word's end
    or nothing, and words may also end where no gap is. The Viterbi search keeps the
    cheapest way to every three last letters, adding the costs of the disguise to
    those of the letters under the language model.
    """

    def __init__(self, counts: np.ndarray) -> None:
        shorter = counts.sum(axis=0) + 0.1
        smoothed = counts + shorter / shorter.sum(axis=2, keepdims=True)
        self.costs = (-np.log(smoothed / smoothed.sum(axis=3, keepdims=True))).ravel().tolist()
        self.known: dict[str, str] = {}

    def word(self, token: str) -> str:
        found = self.known.get(token)
        if found is None:
            if len(self.known) >= MEMORY_WORDS:
                self.known.clear()
            found = self.decode(self.choices(token))
            if len(token) <= MEMORY_LETTERS:
                self.known[token] = found
        return found

    @staticmethod
    def choices(token: str) -> list[list[tuple[str, float]]]:
        """For every observed character, what it may stand for and at which cost."""
        lattice = []
        for match in re.finditer(r"(.)\1*", token, re.DOTALL):
            char, times = match[1], len(match[0])
            options = [(char, 0.0)] if char.isalpha() else [("", DROP_COST)]
            options += [(letter, SWAP_COST) for letter in LOOKALIKES.get(char, "")]
            lattice.append(options)
            if times == 2:
                lattice.append([*options, ("", DROP_COST * 2)])
            elif times > 2:  # a stretched letter: one or two of it are meant
                lattice.append([("", 0.0), *((o, c + REPEAT_COST) for o, c in options if o)])
        return lattice

    @classmethod
    def run_choices(cls, run: str) -> list[list[tuple[str, float]]]:
        """The same for short tokens with one space, or two for a wider gap, between them."""
        lattice: list[list[tuple[str, float]]] = []
        wide, before = False, ""
        for token in run.split(" "):
            if not token:
                wide = True
                continue
            if before:
                drop, end = DROP_COST, 0.0
                if len(before) == len(token) == 1:
                    drop, end = (END_COST, 0.0) if wide else (0.0, END_COST)
                lattice.append([("", drop), (" ", end)])
            for at, options in enumerate(cls.choices(token)):
                if at:
                    lattice.append([("", 0.0), (" ", SPLIT_COST)])
                lattice.append(options)
            wide, before = False, token
        return lattice

    def decode(self, lattice: list[list[tuple[str, float]]]) -> str:
        costs, kept = self.costs, SYMBOLS ** 2
        # From the last three letters to the cost so far and the letters so far.
        paths: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
        for options in lattice:
            following: dict[int, tuple[float, tuple]] = {}
            for last, (cost, letters) in paths.items():
                for letter, price in options:
                    if letter:
                        code = ord(letter) - 96 if "a" <= letter <= "z" else 0 if letter == " " else 27
                        total = cost + price + costs[last * SYMBOLS + code]
                        state, path = last % kept * SYMBOLS + code, (letters, letter)
                    else:
                        state, total, path = last, cost + price, letters
                    if state not in following or total < following[state][0]:
                        following[state] = (total, path)
            paths = following
        _, path = min(((cost + costs[last * SYMBOLS], path) for last, (cost, path) in paths.items()),
                      key=lambda end: end[0])
        letters = []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters))

    def run_words(self, run: str) -> list[str]:
        """Words behind neighbouring short tokens, which may be parts of longer ones."""
        run = GAPS.sub(lambda gap: " " if len(gap[0]) == 1 else "  ", run)
        found = self.known.get(run)
        if found is None:
            found = self.decode(self.run_choices(run))
            if len(run) <= MEMORY_LETTERS:
                self.known[run] = found
        return found.split()

    def words(self, raw: bytes) -> set[str]:
        """Distinct words of a text, each plain or restored."""
        text = raw.decode("utf-8", "replace").lower()
        tokens = {token.strip(PUNCTUATION) for token in set(text.split())}
        codes = np.frombuffer(raw.translate(LETTER_TABLE), np.uint8)
        stretched = bool(((codes[2:] == codes[1:-1]) & (codes[1:-1] == codes[:-2])
                          & (codes[2:] > 0)).any())
        odd = {token for token in tokens
               if not token.isalpha() or stretched and TRIPLED.search(token)}
        words = tokens - odd
        for token in odd:
            core = SAME_TAIL.sub("", token).strip(PUNCTUATION)
            runs = LETTER_RUNS.findall(core)
            words.update(runs)
            if core and (len(runs) != 1 or runs[0] != core or TRIPLED.search(core)):
                words.add(self.word(core))
        words.update(self.word(joined) for joined in spaced_letters(raw))
        for run in set(SHORT_RUNS.findall(text.replace("_", " "))):
            if any(map(str.isalpha, run)):
                words.update(self.run_words(run))
        words.discard("")
        return words


def spaced_letters(raw: bytes) -> set[str]:
    """Words written letter by letter, with one separator between letters."""
    letters = np.frombuffer(raw.translate(LONE_TABLE), np.uint8)
    if len(letters) < 5:
        return set()
    edged = np.concatenate(([0], letters, [0]))
    alone = np.flatnonzero(edged[1:-1] & ~edged[:-2] & ~edged[2:] & 1)
    if len(alone) < 3:
        return set()
    breaks = np.flatnonzero(np.diff(alone) != 2) + 1
    return {bytes(raw[at] for at in run).decode("latin-1").lower()
            for run in np.split(alone, breaks) if len(run) >= 3}


def with_stems(words: set[str]) -> set[str]:
    """Add the first letters of every longer word, since inflected forms share them."""
    return words | {f"{word[:size]}-" for word in words for size in STEM_LETTERS if len(word) > size}


def telling_words(examples: DataFrame, toxic: int, clean: int) -> DataFrame:
    """Words whose share among toxic texts clearly differs from that among clean ones."""
    pooled = (F.col("a") + F.col("b") + 1) / (toxic + clean + 2)
    error = F.sqrt(pooled * (1 - pooled) * (1 / toxic + 1 / clean))
    return (
        examples.select(F.explode("words").alias("word"), "toxic").groupBy("word")
        .agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))
        .where((F.col("a") + F.col("b") >= MIN_TEXTS_PER_WORD)
               & (F.abs(F.col("a") / toxic - F.col("b") / clean) > MIN_EVIDENCE * error))
        .select("word"))


def fit_logistic(labels: np.ndarray, rows: np.ndarray, columns: np.ndarray, size: int) -> np.ndarray:
    """Weights of ``size`` binary features and, last, the intercept.

    Example ``rows[i]`` has feature ``columns[i]``.
    """
    weights = np.append(np.zeros(size), math.log(labels.mean() / (1 - labels.mean())))
    moment, power = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, 501):
        logits = np.bincount(rows, weights[columns], len(labels)) + weights[-1]
        wrong = 1 / (1 + np.exp(-logits)) - labels
        slope = np.append(np.bincount(columns, wrong[rows], size) + PENALTY * weights[:-1], wrong.sum())
        moment = 0.9 * moment + 0.1 * slope
        power = 0.999 * power + 0.001 * slope ** 2
        weights -= 0.05 * (moment / (1 - 0.9 ** step)) / (np.sqrt(power / (1 - 0.999 ** step)) + 1e-8)
    return weights


def train_toxicity(docs: DataFrame, labels: DataFrame, counts: np.ndarray,
                   key: str = "doc_id", per_label: int = SAMPLE_TEXTS) -> dict[str, float]:
    """Fit word weights on a bounded sample of the labelled texts.

    The weight of "" is the intercept. It is shifted to the share of toxic texts among
    all labelled ones, which the balanced sample does not show. Labels other than 0 and
    1, and labels without a document, are ignored. Copies of a text count once. Without
    examples of both labels every text gets the prior.
    """
    known = labels.where("toxic in (0, 1)").select(key, "toxic")
    shares = {row["toxic"]: row["n"] for row in
              known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    chosen = bounded_sample(known, "toxic", key, per_label)
    examples = docs.select(key, "text").join(F.broadcast(chosen), key)  # 2 * per_label rows

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(counts)
        for batch, texts in text_slices(batches):
            words = [sorted(with_stems(restorer.words(raw))) for raw in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.list_(pa.string())), batch.column("toxic").cast(pa.int32())],
                ["words", "toxic"])

    restored = store(
        examples.select("text", "toxic").transform(map_batches, restore, "words array<string>, toxic int")
        .withColumn("example", F.xxhash64("words", "toxic")).dropDuplicates(["example"]),
        "toxicity", "examples")
    prior = shares.get(1, 0) / max(1, sum(shares.values()))
    odds = math.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
    found = restored.select("example", "toxic").orderBy("example").toArrow()
    marks = found["toxic"].to_numpy().astype(float)
    toxic, clean = int(marks.sum()), int(len(marks) - marks.sum())
    if not toxic or not clean:
        return {"": odds}
    telling = telling_words(restored, toxic, clean)
    uses = (restored.select("example", F.explode("words").alias("word"))
            .join(F.broadcast(telling), "word").orderBy("example", "word").toArrow())
    words = uses["word"].combine_chunks().dictionary_encode()
    vocabulary = words.dictionary.to_pylist()
    weights = fit_logistic(marks, np.searchsorted(found["example"].to_numpy(), uses["example"].to_numpy()),
                           words.indices.to_numpy(), len(vocabulary))
    return {"": float(weights[-1]) - math.log(toxic / clean) + odds,
            **dict(zip(vocabulary, weights[:-1].tolist()))}


def score_toxicity(docs: DataFrame, counts: np.ndarray, weights: dict[str, float]) -> DataFrame:
    """Add ``score``, the chance that a text is toxic, judged by its restored words.

    An input column of this name is replaced. A null or empty text, or one without
    telling words, gets the score of a text of which nothing is known.
    """
    source = docs.select(F.struct(*without(docs, ["score"])).alias("row"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, telling = Restorer(counts), weights.keys()
        for batch, texts in text_slices(batches):
            logits = [weights[""] + sum(
                weights[w] for w in sorted(with_stems(restorer.words(raw)) & telling))
                      for raw in texts]
            scores = 1 / (1 + np.exp(-np.clip(logits, -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(scores)], ["row", "score"])

    return source.transform(map_batches, score, keeping(source, "row", "score double")).select("row.*", "score")


def learn_and_score(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Score ``docs`` by what those of their labels outside the held-out fold teach."""
    counts = count_letters(docs)
    weights = train_toxicity(docs, labels.where(fold_of(key, 5) != 0), counts, key)
    return score_toxicity(docs, counts, weights)


def run_score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels never teach it."""
    docs = read_documents(spark, root).select("doc_id", "text")
    scored = learn_and_score(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return scored.select("doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
