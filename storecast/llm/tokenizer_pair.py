"""Encode texts with both a byte-level BPE and a SentencePiece BPE, and map token ids to bytes."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from storecast.llm.pieces import PROBE_TEXT, PieceCache, load_tokenizer
from storecast.llm.tasks import to_list_array, lengths_to_offsets

# Appending this protobuf fragment to a serialized model disables `normalizer_spec.add_dummy_prefix`.
NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
SPACE_MARK = "▁"
# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 onward.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """Return the bytes of each token in a byte-level vocabulary, indexed by token id."""
    non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        tokens[token_id] = token.translate(byte_decoder).encode("latin-1", "replace")
    return tokens


def sentence_piece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    """Return the bytes of each token in a SentencePiece model, indexed by token id."""
    pieces = enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )
        for token_id, piece in pieces
    ]


class TokenizerPair(PieceCache):
    """A pair of tokenizers: A from `tokenizers` JSON, and B from a serialized SentencePiece model.

    Neither adds a prefix or special tokens, and both treat special token strings as plain text.
    They share one cache that maps each piece to A's ids followed by the bitwise complements of B's.
    """

    def __init__(self, a_json: str, b_model: bytes):
        self.a = load_tokenizer(json.dumps({**json.loads(a_json), "added_tokens": []}))
        self.b = SentencePieceProcessor(model_proto=b_model + NO_DUMMY_PREFIX)
        b_tokens = sentence_piece_tokens(self.b)
        self.a_bytes = pa.array(byte_level_tokens(self.a.get_vocab()), pa.binary())
        self.b_bytes = pa.array(b_tokens, pa.binary())

        self.joined_in_b = np.zeros((256, 256), bool)
        for first, second in {
            pair for token in b_tokens for pair in zip(token, token[1:])
        }:
            self.joined_in_b[first, second] = True
        super().__init__(self.a, self._encode_pieces)

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each text's token ids from tokenizer A and from tokenizer B."""
        combined = self.by_text(texts)
        ids = combined.values.to_numpy()
        offsets = combined.offsets.to_numpy()
        a_indices = np.flatnonzero(ids >= 0)
        b_indices = np.flatnonzero(ids < 0)
        return (
            to_list_array(np.searchsorted(a_indices, offsets), ids[a_indices]),
            to_list_array(np.searchsorted(b_indices, offsets), ~ids[b_indices]),
        )

    def is_lossless(self) -> bool:
        """Check that both tokenizers round-trip a sample text, preserving case and whitespace."""
        encodings = zip(
            (self.a_bytes, self.b_bytes), self.encode(pa.array([PROBE_TEXT]))
        )
        decoded = [
            b"".join(tokens.take(ids.values).to_pylist()) for tokens, ids in encodings
        ]
        return decoded == 2 * [PROBE_TEXT.encode()]

    def pieces(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize with A, merging pieces whose boundary byte pair occurs in a token of B."""
        pieces = super().pieces(texts)
        _, offsets_buffer, data_buffer = pieces.values.buffers()
        starts = np.frombuffer(
            offsets_buffer, np.int32, len(pieces.values) + 1, 4 * pieces.values.offset
        )
        data = np.frombuffer(data_buffer, np.uint8)
        inner_starts = starts[1:-1]

        is_boundary = np.ones(len(starts), bool)
        is_boundary[1:-1] = ~self.joined_in_b[
            data[inner_starts - 1], data[inner_starts]
        ]
        is_boundary[pieces.offsets.to_numpy()] = True
        boundaries = np.flatnonzero(is_boundary)
        merged = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(starts[boundaries]), data_buffer
        )
        return to_list_array(
            np.searchsorted(boundaries, pieces.offsets.to_numpy()), merged
        )

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        a_ids = [
            enc.ids
            for enc in self.a.encode_batch_fast(pieces, add_special_tokens=False)
        ]
        interleaved = list(
            chain.from_iterable(zip(a_ids, self.b.encode(pieces, num_threads=1)))
        )
        sizes = np.fromiter(map(len, interleaved), np.int64, len(interleaved))
        ids = np.fromiter(chain.from_iterable(interleaved), np.int32)
        ids ^= np.tile(np.int32([0, -1]), len(pieces)).repeat(sizes)
        return to_list_array(lengths_to_offsets(sizes)[::2], ids)
