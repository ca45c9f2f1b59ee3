"""Encoding by distinct pieces against the tokenizers library on whole texts."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from trafficlab.llm import pretokens
from trafficlab.llm.corpus import tokenizer_path

# Case pairs of unusual length, combining marks, all kinds of space, punctuation and special tokens.
PARTS = [*"abZ İıſßΣσς.,;:!?'\"<|>\n\t\r\x00\x1c\x85\xa0 　éÉ́̊中カ\U0001d4b37٣_-", "  ", "<|endoftext|>",
         "<|ENDOFTEXT|>", "<|startoftext|>", "'s", "'LL", " '", "BELEDİYESİ.", "x" * 60]


@pytest.mark.parametrize("name, cut", [("word_bpe_49k.json", pretokens.spaceless_pieces),
                                       ("byte_bpe_50k.json", pretokens.byte_level_pieces)])
def test_ids_and_counts_equal_the_library(name, cut, monkeypatch):
    monkeypatch.setattr(pretokens, "MAX_PIECES", 4_000)   # so that later blocks meet pieces that are not remembered
    with open(tokenizer_path(name), encoding="utf-8") as file:
        definition = file.read()
    library, encoder, rng = Tokenizer.from_str(definition), pretokens.PieceEncoder(definition), random.Random(8)
    for _ in range(12):
        texts = ["", *("".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(1_000))]
        want = [code.ids for code in library.encode_batch(texts, add_special_tokens=False)]
        pieces = cut(pa.array(texts))
        assert [ids.tolist() for ids in encoder.encode(pieces)] == want
        assert encoder.counts(pieces).tolist() == [len(ids) for ids in want]
