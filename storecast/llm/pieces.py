"""Tokenizing each distinct word once rather than each of its occurrences.

A tokenizer first splits a text into words that it encodes apart. Cutting the text at places where
it would split anyway gives short pieces, most of which a worker has met before.
"""

import os
import string
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from tokenizers import Tokenizer

from storecast.llm.tasks import to_list_array, lengths_to_offsets

CACHE_BYTES = 48 << 20
PIECES_PER_CALL = 5000
PIECES_PER_TEXT = 32
# A word of one byte, and so of one token, that texts hardly ever hold.
PIECE_SEPARATOR = "\x01"

# The first bytes of the white-space characters beyond ASCII.
WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
STARTS_WORD = np.array(
    [byte > ord(" ") and byte not in WHITESPACE_LEAD_BYTES for byte in range(256)]
)
IS_LETTER = np.array([chr(byte) in string.ascii_letters for byte in range(256)])
IS_PUNCTUATION = np.array([chr(byte) in ".,!?;:" for byte in range(256)])

# Holds every kind of place at which `cut` cuts.
PROBE_TEXT = (
    "So, it's  up.\nIs it?\n\n12 (a.b) \t é!! c; 'd \u0301e: f,\u0338 \n ... g\n- h"
)


def split_into_pieces(texts: pa.Array) -> pa.ListArray:
    """Each text in pieces, without copying it.

    A piece starts at the last space or line feed before a word, and at a punctuation mark that
    follows a letter.
    """
    texts = texts.cast(pa.string())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]

    opens = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    opens[spaces] = STARTS_WORD[data[spaces + 1]]
    # The word after a text's last byte belongs to the next text.
    opens[bounds[bounds > 0] - 1] = False
    marks = 1 + np.flatnonzero((data[1:] > ord(" ")) & (data[1:] < ord("A")))
    opens[marks] = IS_PUNCTUATION[data[marks]] & IS_LETTER[data[marks - 1]]
    opens[bounds] = True

    starts = np.flatnonzero(opens).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return to_list_array(np.searchsorted(starts, bounds), pieces)


def pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """The normalized words into which a tokenizer splits a text before it encodes them."""
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is None:
        return [text]
    return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def supports_splitting(tokenizer: Tokenizer) -> bool:
    """Whether `cut` splits none of a tokenizer's words and added tokens."""
    added = tokenizer.get_added_tokens_decoder().values()
    probe, *others = split_into_pieces(
        pa.array([PROBE_TEXT, *(f"a{token.content}a" for token in added)])
    ).to_pylist()
    apart = [word for piece in probe for word in pre_tokenize(tokenizer, piece)]
    return (
        apart == pre_tokenize(tokenizer, PROBE_TEXT)
        and all(len(pieces) == 1 for pieces in others)
        and not any(token.lstrip or token.rstrip for token in added)
    )


class PieceCache:
    """Applies `convert`, which returns a list per piece, to texts, remembering up to `max_bytes`.

    For a tokenizer that doesn't tolerate cuts, each text is one piece.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        convert: Callable[[list[str]], pa.ListArray],
        max_bytes: int = CACHE_BYTES,
    ):
        self.cuts = supports_splitting(tokenizer)
        self.convert = convert
        self.max_bytes = max_bytes
        self.known = pa.array([], pa.string())
        self.results = convert([])

    def pieces(self, texts: pa.Array) -> pa.ListArray:
        """The pieces of each text."""
        if self.cuts:
            return split_into_pieces(texts)
        return to_list_array(np.arange(len(texts) + 1), texts.cast(pa.string()))

    def by_piece(self, pieces: pa.Array) -> pa.ListArray:
        """The result of each piece."""
        if self.known.nbytes + self.results.nbytes > self.max_bytes:
            # The pieces met first are the most frequent ones.
            kept = len(self.known) // 2
            self.known, self.results = self.known[:kept], self.results[:kept]

        coded = pieces.dictionary_encode()
        found = pc.index_in(self.known, coded.dictionary).fill_null(-1).to_numpy()
        places = np.full(len(coded.dictionary), -1, np.int32)
        places[found[found >= 0]] = np.flatnonzero(found >= 0)

        new = coded.dictionary.filter(places < 0)
        places[places < 0] = len(self.known) + np.arange(len(new))
        converted = [
            self.convert(new[first : first + PIECES_PER_CALL].to_pylist())
            for first in range(0, len(new), PIECES_PER_CALL)
        ]
        self.known = pa.concat_arrays([self.known, new])
        self.results = pa.concat_arrays([self.results, *converted])
        return self.results.take(places).take(coded.indices)

    def by_text(self, texts: pa.Array) -> pa.ListArray:
        """The results of each text's pieces, concatenated."""
        pieces = self.pieces(texts)
        results = self.by_piece(pieces.values)
        return pa.ListArray.from_arrays(
            results.offsets.take(pieces.offsets), results.values
        )


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, set to encode whole texts without padding."""
    # A task has one core, so the library's own threads would only get in each other's way.
    if TaskContext.get() is not None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class LibraryEncoder:
    """The ids that the `tokenizers` library gives texts, without adding special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.gap_id = _get_separator_id(self.tokenizer)
        self.cache = PieceCache(self.tokenizer, self._encode_pieces)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        return self.cache.by_text(texts)

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        if self.gap_id is not None:
            # Pieces joined by gaps cost the library a third less than each on its own.
            firsts = range(0, len(pieces), PIECES_PER_TEXT)
            groups = (pieces[first : first + PIECES_PER_TEXT] for first in firsts)
            texts = [
                PIECE_SEPARATOR,
                *(f" {PIECE_SEPARATOR} ".join([*group, ""]) for group in groups),
            ]
            ids = np.fromiter(chain(*self._ids(texts)), np.int32)
            gaps = np.flatnonzero(ids == self.gap_id)
            if len(gaps) == len(pieces) + 1:
                return to_list_array(gaps - np.arange(len(gaps)), np.delete(ids, gaps))
        ids = self._ids(pieces)
        return to_list_array(
            lengths_to_offsets(list(map(len, ids))), np.fromiter(chain(*ids), np.int32)
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            it.ids
            for it in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]


def _get_separator_id(tokenizer: Tokenizer) -> int | None:
    """The token of `GAP`, if a tokenizer drops spaces so that gaps leave the pieces as they are."""
    drops_spaces = pre_tokenize(tokenizer, f" {PIECE_SEPARATOR} ") == pre_tokenize(
        tokenizer, PIECE_SEPARATOR
    )
    ids = tokenizer.encode(PIECE_SEPARATOR, add_special_tokens=False).ids
    return (
        ids[0]
        if drops_spaces and len(ids) == 1 and supports_splitting(tokenizer)
        else None
    )
