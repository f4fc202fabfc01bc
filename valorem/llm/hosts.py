"""Quality rules judged per document and per host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valorem.llm.shared import read_documents, store, without

MIN_WORDS = 10
REPEAT_WORDS = 5
MAX_REPEAT_PERCENT = 20
# A host is rejected if more than this share of its documents is expected to fail.
MAX_HOST_FAILURE = 0.5
# Keys over which the documents of one host are spread.
HOST_SHARES = 32

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more.

    ``windows`` holds hash and position of every window, sorted. Equal windows are
    neighbours there; their positions, sorted again, each cover as many words as lie
    before the next one, at most a whole window.
    """
    same = lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"]))
    tail = F.slice(windows, 2, F.size(windows))
    pairs = F.filter(F.zip_with(windows, tail, same), lambda pair: pair.isNotNull())
    return F.array_sort(F.array_distinct(F.flatten(pairs)))


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use, and ``base_failed``.

    ``n_words`` (separated by white space), ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` (words in windows of five that the text holds twice or
    more). A null or empty text has zeros and fails for having too few words. Input
    columns of these names are replaced. No Python runs: all counts are built-in
    functions on arrays of one row.
    """
    kept = without(docs, [*MEASURES, "base_failed"])
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.trim(line, F.lit(" \t\x0b\x0c\r"))) > 0)
    split = docs.select(
        F.struct(*kept).alias("row"), body.alias("body"),
        F.array_remove(F.split(body, WHITE_SPACE), "").alias("words"), lines.alias("lines"))
    hashed = split.select(
        "row", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("body") - F.length(F.regexp_replace("body", SYMBOLS, ""))).cast("long")
        .alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    shifted = [F.slice("hashes", k + 1, F.greatest(F.size("hashes") - (REPEAT_WORDS - 1), F.lit(0)))
               for k in range(REPEAT_WORDS)]
    windows = hashed.withColumn(
        "windows", F.transform(F.arrays_zip(*shifted), lambda window: F.xxhash64(window)))
    # Sorting positions is only worth it where some window occurs twice.
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    placed = F.transform("windows", lambda hash, at: F.struct(hash.alias("hash"), at.alias("at")))
    found = windows.withColumn(
        "sorted", F.when(repeats, F.array_sort(placed))).withColumn(
        "at", F.when(F.col("sorted").isNotNull(), repeated_words(F.col("sorted"))))
    reach = F.zip_with("at", F.slice("at", 2, F.size("at")),
                       lambda a, b: F.least(F.coalesce(b - a, F.lit(REPEAT_WORDS)),
                                            F.lit(REPEAT_WORDS)))
    covered = F.aggregate(reach, F.lit(0), lambda total, n: total + n)
    counted = found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return counted.select("row.*", *MEASURES, failed.alias("base_failed"))


def host_verdicts(measured: DataFrame, host: str) -> DataFrame:
    """Expected failure rate of every host, pulled towards the rate of all hosts.

    The rates of the hosts are taken as draws from a beta distribution whose mean
    and spread are matched to the observed ones, so a host with few documents needs
    more than one bad page to be rejected. Returns ``host, expected_failure``.
    """
    failed = F.col("base_failed").cast("int")
    hosts = (measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
             .agg(F.count("*").alias("n"), F.sum(failed).alias("bad")))
    rate = F.col("bad") / F.col("n")
    prior = hosts.agg(
        (F.sum("bad") / F.sum("n")).alias("mean"), F.var_pop(rate).alias("spread"),
        F.avg(1 / F.col("n")).alias("noise")).first()
    mean = prior["mean"] or 0.0
    chance = mean * (1 - mean)
    # What the spread exceeds sampling noise by, and never more than one document's worth.
    excess = max((prior["spread"] or 0.0) - chance * (prior["noise"] or 0.0), 1e-6)
    strength = max(chance / excess - 1, 1.0)
    return hosts.select(
        "host", ((F.col("bad") + mean * strength) / (F.col("n") + strength))
        .alias("expected_failure"))


def judge_hosts(measured: DataFrame, host: str = "source",
                limit: float = MAX_HOST_FAILURE) -> DataFrame:
    """Add ``kept`` to documents that :func:`measure_text` has measured.

    A document is kept if it passes the rules itself and its host's expected failure
    rate is at most ``limit``. Documents without a host are judged alone. An input
    column ``kept`` is replaced. All columns are stored once, so drop long texts before
    if they aren't needed. Counts per host are combined before they are shuffled, and the
    rows of a host are spread over ``HOST_SHARES`` keys when they meet its verdict.
    """
    rows = store(measured.select(F.struct(*without(measured, ["kept"])).alias("row"),
                                 F.col(host).alias("host"), "base_failed"), "host-rules", "measured")
    rejected = (host_verdicts(rows, "host").where(F.col("expected_failure") > limit)
                .select("host", F.explode(F.sequence(F.lit(0), F.lit(HOST_SHARES - 1))).alias("share"),
                        F.lit(True).alias("host_failed")))
    spread = rows.withColumn("share", (F.monotonically_increasing_id() % HOST_SHARES).cast("int"))
    keep = ~F.col("base_failed") & F.col("host_failed").isNull()
    return spread.join(rejected, ["host", "share"], "left").select("row.*", keep.alias("kept"))


def apply_host_rules(docs: DataFrame, host: str = "source",
                     limit: float = MAX_HOST_FAILURE) -> DataFrame:
    """Measure every document, judge its host, and say whether it is ``kept``.

    Adds the columns of :func:`measure_text` and :func:`judge_hosts`, replacing input
    columns of these names.
    """
    return judge_hosts(measure_text(docs), host, limit)


def run_apply_host_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdicts of every document, with its source as the host."""
    measured = measure_text(read_documents(spark, root).select("doc_id", "source", "text"))
    return judge_hosts(measured.drop("text")).select("doc_id", *MEASURES, "base_failed", "kept")
