"""Language identification by compression."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valorem.llm.shared import (
    bounded_sample,
    fold_of,
    keeping,
    map_batches,
    read_documents,
    text_slices,
    without,
)

# The classifier is fitted on at most so many whole texts per language.
SAMPLE_TEXTS = 40
# Texts are compressed in blocks, so that a long text keeps leaning on the
# dictionary instead of on its own beginning.
BLOCK_BYTES = 4096
LEVEL = 6
# The best language must save this share of the runner-up's size to be accepted.
NARROW_MARGIN = 0.01


def fit_dictionaries(examples: DataFrame, label: str = "lang", key: str = "doc_id",
                     texts: int = SAMPLE_TEXTS) -> dict[str, bytes]:
    """A raw dictionary per language from a bounded sample of labelled texts.

    Rows without a language or text are ignored. The order of the sample is fixed
    by a hash, so the same table gives the same dictionaries.
    """
    usable = examples.select(
        F.col(label).alias("label"), F.col(key).alias("key"),
        "text").where("label is not null and text is not null and text != ''")
    chosen = bounded_sample(usable, "label", "key", texts).collect()
    found = defaultdict(set)
    for row in chosen:
        found[row["label"]].add(row["text"])
    return {name: "\n".join(sorted(texts)).lower().encode() for name, texts in found.items()}


def classify_language(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """The language whose dictionary compresses each whole text best.

    Adds ``lang_pred``, ``score`` (share of the runner-up's size that the best
    saves, scaled to 0 to 1) and ``accepted`` (false if the margin is narrow);
    input columns of these names are replaced. A null text, one without a letter,
    and any text if there are no dictionaries is ``und`` with score 0 and not
    accepted. Ties go to the first language in alphabetical order.
    """
    kept = without(docs, ["lang_pred", "score", "accepted"])
    source = docs.select(F.struct(*kept).alias("row"))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = []
        for name in sorted(dictionaries):
            data = zstandard.ZstdCompressionDict(
                dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            coders.append((name, zstandard.ZstdCompressor(
                level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)))
        for batch, texts in text_slices(batches):
            found = [best_language(raw, coders) for raw in texts]
            names, scores, accepted = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(accepted, pa.bool_())], ["row", "lang_pred", "score", "accepted"])

    return source.transform(
        map_batches, classify, keeping(source, "row", "lang_pred string, score double, accepted boolean"),
    ).select("row.*", "lang_pred", "score", "accepted")


def best_language(raw: bytes, coders: list) -> tuple[str, float, bool]:
    text = raw.decode("utf-8", "replace").lower()
    if not coders or not any(map(str.isalpha, text)):
        return "und", 0.0, False
    data = text.encode()
    blocks = [data[at:at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
    sizes = sorted((sum(len(coder.compress(block)) for block in blocks), name)
                   for name, coder in coders)
    best, name = sizes[0]
    margin = 1 - best / sizes[1][0] if len(sizes) > 1 else 1.0
    return name, min(1.0, 0.5 + 2 * margin), margin >= NARROW_MARGIN


def run_classify_language(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a third of them never teach it."""
    docs = read_documents(spark, root)
    held_out = fold_of("doc_id", 3) == 1
    dictionaries = fit_dictionaries(docs.where(~held_out))
    return classify_language(
        docs.select("doc_id", "text", held_out.alias("held_out")), dictionaries,
    ).select("doc_id", "held_out", "lang_pred", "score", "accepted")
