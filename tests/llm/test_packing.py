"""Packed windows hold every token once, with little padding."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.llm.conftest import texts_of
from valorem.llm.packing import default_ranks_file, pack_documents


def load_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_spelled_out_end_mark_is_one_token(spark):
    # Made-up texts.
    texts = ["<|endoftext|>", "one  <|endoftext|>  two", "a<|endoftext|><|endoftext|>\n\n b",
             "<|endoftext|", "<|ENDOFTEXT|> <|end|>", "don<|endoftext|>'t"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.ids for row in pack_documents(docs, default_ranks_file()).collect()}
    tokenizer = load_tokenizer()
    assert found == {key: [*tokenizer.encode(text).ids, 0] for key, text in enumerate(texts)}
    assert found[0] == [50256, 0]


def test_windows_hold_every_token(docs):
    tokenizer = load_tokenizer()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(docs, default_ranks_file()).collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    texts = texts_of(docs)
    assert pieces.keys() == texts.keys()
    total = 0
    for key, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        total += len(ids)
        own = sorted(pieces[key], key=lambda row: row.start)
        assert [i for row in own for i in row.ids] == ids
        for row in own:
            part = np.array(ids[row.start:row.start + row.length], "<u4")
            assert (row.length, row.doc_tokens, row.ids_crc32) == (
                len(part), len(ids), zlib.crc32(part.tobytes()))
    for rows in sequences.values():
        end = 0
        for row in sorted(rows, key=lambda row: row.offset):
            assert row.offset == end
            end += row.length
        assert end <= 1024
    assert len(sequences) <= total / 1024 * 1.1 + 2
