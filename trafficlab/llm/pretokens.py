"""Tokenizing word by word, with a bounded memory of words already encoded.

Byte-pair encoding of a whole text costs about a microsecond per byte, and most
words of a corpus occur again and again.  The library's own rules never join
text across certain places, so a text can be cut there, every distinct piece of
a block is encoded by the library once, and the ids of a text are those of its
pieces in order.  The results equal the library's on the whole text.

Cutting, finding the distinct pieces and putting ids together are steps over
whole Arrow and numpy columns; Python sees only the pieces that are new.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from trafficlab.llm.corpus import text_slices

# Blocks of about this many bytes of text share the encoding of their pieces.
BLOCK_BYTES = 8_000_000
# A worker remembers this many pieces of at most so many bytes, about 50 bytes each.
MAX_PIECES = 2_000_000
MAX_PIECE_BYTES = 40
# The library encodes so many new pieces at a time.
GROUP = 500

# Byte-level vocabularies write visible bytes as themselves and the others, in order, as the characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [byte for byte in range(256) if byte not in _VISIBLE]
BYTE_CHARACTERS = [chr(byte if byte in _VISIBLE else 256 + _OTHERS.index(byte)) for byte in range(256)]

# Stands between pieces while a text is cut; UTF-8 never uses it.
_CUT = b"\xff"


class Pieces(NamedTuple):
    """A block of texts: the distinct pieces, the number of each occurrence, and the occurrences up to each text's end."""

    distinct: pa.Array
    number: np.ndarray
    text_ends: np.ndarray


def _cut(text: pa.Array) -> Pieces:
    lists = pc.split_pattern(text, _CUT)
    coded = pc.list_flatten(lists).dictionary_encode()
    return Pieces(coded.dictionary, coded.indices.to_numpy(), np.cumsum(pc.list_value_length(lists).to_numpy()))


def byte_level_pieces(text: pa.Array) -> Pieces:
    """Pieces of texts for a byte-level vocabulary.

    A space before a visible character always starts a new pre-token and belongs
    to it, and closing punctuation never joins a letter before it.  Bytes that
    can begin a space character other than the plain one start no piece.
    """
    text = pc.replace_substring_regex(text.cast(pa.large_binary()), r" ([!-~\xC3-\xE0\xE4-\xF4])", _CUT + b" \\1")
    return _cut(pc.replace_substring_regex(text, r"([A-Za-z])([.,;:!?])", b"\\1" + _CUT + b"\\2"))


def spaceless_pieces(text: pa.Array) -> Pieces:
    """Pieces of texts for a vocabulary that lower-cases and drops white space between words.

    Spaces and line breaks separate pre-tokens, and so does the end of a plain
    letter before closing punctuation.  Plain letters are lower-cased here, so
    that "The" and "the" are one piece, unless a special token might come about.
    Everything else is left to the library.
    """
    if not pc.any(pc.match_substring(text, "<|")).as_py():
        text = pc.ascii_lower(text)
    text = pc.replace_substring_regex(text.cast(pa.large_binary()), "[ \n]+", _CUT)
    return _cut(pc.replace_substring_regex(text, r"([A-Za-z])([.,;:!?])", b"\\1" + _CUT + b"\\2"))


def _is_plain_word(piece: str) -> bool:
    """Small letters up to U+024F only: a single pre-token that no normalization changes."""
    return piece.isalpha() and max(piece) < "ɐ" and piece == piece.lower()


class PieceEncoder:
    """Ids of pieces under a tokenizer, and the pieces met first, which are the frequent ones."""

    def __init__(self, definition: str, mark: str = "<|endoftext|>"):
        self.tokenizer = Tokenizer.from_str(definition)
        # The special token that separates pieces sent to the library together.
        self.mark, self.mark_id = mark, self.tokenizer.token_to_id(mark)
        self.known = pa.array([], pa.large_binary())
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _plain_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_library``, for plain words: they go straight to the library's merges."""
        merge = self.tokenizer.model.tokenize
        found = [[token.id for token in merge(
            word if word.isascii() else "".join(map(BYTE_CHARACTERS.__getitem__, word.encode())))] for word in words]
        return np.array([len(ids) for ids in found], np.int64), np.array([*chain.from_iterable(found)], np.uint32)

    def _library(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each piece, and all ids back to back."""
        sizes, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        encode = lambda text: np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        for start in range(0, len(pieces), GROUP):
            group = pieces[start:start + GROUP]
            if any(self.mark in piece for piece in group):
                for piece in group:
                    ids.append(encode(piece))
                    sizes.append(np.array([len(ids[-1])]))
            else:
                found = encode(self.mark.join([*group, ""]))
                marks = found == self.mark_id
                sizes.append(np.diff(np.flatnonzero(marks), prepend=-1) - 1)
                ids.append(found[~marks])
        return np.concatenate(sizes), np.concatenate(ids)

    def look_up(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``start`` and ``size`` of every piece's ids in the third array."""
        place = pc.index_in(distinct, value_set=self.known)
        new = distinct.filter(place.is_null())
        place = pc.fill_null(place, -1).to_numpy().astype(np.int64)
        pieces = new.cast(pa.large_string()).to_pylist()
        plain = np.array([_is_plain_word(piece) for piece in pieces], bool)
        order = np.argsort(~plain, kind="stable")     # plain words first
        new, pieces = new.take(pa.array(order)), [pieces[i] for i in order]
        place[np.flatnonzero(place < 0)[order]] = len(self.known) + np.arange(len(new))
        encoded = self._plain_words(pieces[:plain.sum()]), self._library(pieces[plain.sum():])
        new_sizes, new_ids = map(np.concatenate, zip(*encoded))
        sizes, ids = np.concatenate([self.sizes, new_sizes]), np.concatenate([self.ids, new_ids])
        start = np.cumsum(sizes) - sizes
        if len(new) and len(self.known) < MAX_PIECES:
            short = pc.less_equal(pc.binary_length(new), MAX_PIECE_BYTES).to_numpy(zero_copy_only=False)
            self.known = pa.concat_arrays([self.known, new.filter(pa.array(short))])
            self.ids = np.concatenate([self.ids, new_ids[np.repeat(short, new_sizes)]])
            self.sizes = np.concatenate([self.sizes, new_sizes[short]])
        return start[place], sizes[place], ids

    def counts(self, pieces: Pieces) -> np.ndarray:
        """Number of ids of every text, from those of its pieces."""
        _, size, _ = self.look_up(pieces.distinct)
        return np.diff(np.r_[0, np.cumsum(size[pieces.number])][pieces.text_ends], prepend=0)

    def encode(self, pieces: Pieces) -> list[np.ndarray]:
        """Unsigned 32-bit ids of every text."""
        start, size, ids = self.look_up(pieces.distinct)
        size = size[pieces.number]
        ends = np.r_[0, np.cumsum(size)]
        # Where each piece's ids lie, less where they go.
        shift = np.repeat(start[pieces.number] - ends[:-1], size)
        return np.split(ids[np.arange(ends[-1]) + shift], ends[pieces.text_ends][:-1])


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in blocks to encode; what a block took is given back before the next."""
    for block in text_slices(batches, BLOCK_BYTES):
        yield block
        pa.default_memory_pool().release_unused()


_ENCODERS: dict[str, PieceEncoder] = {}


def shared_encoder(definition: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer definition, kept between tasks."""
    if definition not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[definition] = PieceEncoder(definition)
    return _ENCODERS[definition]
