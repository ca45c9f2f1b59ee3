"""SentencePiece encoding and decoding with one automaton pass per word.

An Aho-Corasick automaton over the vocabulary reports, at every position of a
text, all pieces that end there (it follows its output links).  One pass from
left to right relaxes the best total score at each position, so the result is
the segmentation with the highest sum of piece scores.  A character that no
piece covers falls back to its UTF-8 bytes.  Decoding gives the text back
exactly, whatever it contains, and the library decodes the ids alike.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from trafficlab.llm.corpus import id_and_text, read, text_slices, tokenizer_path

SPACE = "▁"
MAX_WORDS = 1_500_000
# No piece holds a space mark after another character, so words are independent.
_WORD = re.compile(" +[^ ]*")


class Vocabulary:
    """The pieces, log scores and byte ids of a SentencePiece model, ready to ship to tasks.

    A unigram model carries log probabilities.  A merge model carries only the
    order of its merges; the score of its ``r``-th piece is then ``-log(r + 2)``,
    the shape of word frequencies, up to a constant.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = range(model.get_piece_size())
        self.bytes_at = {int(model.id_to_piece(i)[3:5], 16): i for i in size if model.is_byte(i)}
        kept = [i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        raw = {i: model.get_score(i) for i in kept}
        ranked = all(score == int(score) for score in raw.values())
        self.pieces = {model.id_to_piece(i): (i, -math.log(2 + min(-raw[i], 1e9)) if ranked else raw[i])
                       for i in kept}
        if len(self.bytes_at) != 256:
            raise ValueError("the vocabulary has no byte pieces, so it cannot hold every text")
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError("the vocabulary has pieces that span words")


class Codec:
    """Encodes and decodes texts; remembers the ids of words it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.automaton = ahocorasick.Automaton()
        for piece, (number, score) in vocabulary.pieces.items():
            self.automaton.add_word(piece, (len(piece), score, number))
        self.automaton.make_automaton()
        self.byte_ids = vocabulary.bytes_at
        self.fallback = min(score for _, score in vocabulary.pieces.values()) - 10
        self.words: dict[str, bytes] = {}
        raw = {number: piece.replace(SPACE, " ").encode() for piece, (number, _) in vocabulary.pieces.items()}
        raw |= {number: bytes([value]) for value, number in self.byte_ids.items()}
        self.raw = [raw.get(i, b"") for i in range(max(raw) + 1)]

    def segment(self, word: str) -> list[int]:
        """Ids of one word with its leading spaces, by the best total score."""
        # A space mark that the text itself holds must not come back as a space.
        marked = word.replace(SPACE, "\x00").replace(" ", SPACE)
        best = [0.0] + [-math.inf] * len(marked)
        step: list[tuple[int, int]] = [(0, 0)] * (len(marked) + 1)
        done = 0

        def bridge(end: int) -> None:
            """Settle positions up to ``end``, by byte fallback where no piece ends."""
            nonlocal done
            while done < end:
                done += 1
                if best[done - 1] + self.fallback > best[done]:
                    best[done], step[done] = best[done - 1] + self.fallback, (1, -1)

        for last, (length, score, number) in self.automaton.iter(marked):
            if last > done:
                bridge(last)
            total = best[last + 1 - length] + score
            if total > best[last + 1]:
                best[last + 1], step[last + 1] = total, (length, number)
        bridge(len(marked))
        ids: list[int] = []
        at = len(marked)
        while at:
            length, number = step[at]
            if number < 0:
                ids.extend(self.byte_ids[b] for b in reversed(word[at - 1].encode()))
            else:
                ids.append(number)
            at -= length
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """Native-order unsigned 32-bit ids of ``text``; an empty text has none."""
        if not text:
            return b""
        if len(self.words) > MAX_WORDS:
            self.words = {}
        pieces = _WORD.findall(" " + text)
        codes = list(map(self.words.get, pieces))
        if None in codes:
            for word in {word for word, code in zip(pieces, codes) if code is None}:
                self.words[word] = array("I", self.segment(word)).tobytes()
            codes = map(self.words.__getitem__, pieces)
        return b"".join(codes)

    def decode(self, ids: bytes) -> str:
        """The text of ids that ``encode`` gave."""
        return b"".join(map(self.raw.__getitem__, memoryview(ids).cast("I")))[1:].decode()


_CODECS: dict[tuple, Codec] = {}


def _codec(vocabulary: Vocabulary) -> Codec:
    key = (len(vocabulary.pieces), hash(frozenset(vocabulary.pieces.items())))
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = Codec(vocabulary)
    return _CODECS[key]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_tokens, ids, exact``: the piece ids of every whole text.

    ``exact`` tells whether decoding the ids gave the same text.  Null and
    empty texts have no ids.  Rows that repeat a ``doc_id`` are encoded each.
    """
    vocabulary = Vocabulary(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            codes = [codec.encode(text) for text in texts]
            sizes = np.array([len(code) // 4 for code in codes], np.int64)
            flat = np.frombuffer(b"".join(codes), np.int32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array(sizes),
                "ids": pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.array(flat)),
                "exact": pa.array([codec.decode(code) == text for code, text in zip(codes, texts)])})

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_tokens long, ids array<int>, exact boolean")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, each checked by decoding it."""
    return encode_documents(read(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
