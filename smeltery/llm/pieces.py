"""SentencePiece encoding and decoding for BPE models, matching the library's token ids exactly.

A token sequence is the BPE encoding of a text if and only if re-encoding each adjacent pair from
its characters yields the same two tokens. Text can therefore be encoded from left to right: take
the longest piece compatible with the previous token, and backtrack if there is none.
"""

import math
import re
from array import array
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from smeltery.llm.arrays import (
    binary_rows,
    flatten,
    flatten_lists,
    list_rows,
    to_python_list,
)
from smeltery.llm.documents import doc_id, sanitize_text
from smeltery.llm.piece_model import (
    SPACE_MARK,
    PieceType,
    Piece,
    PieceModel,
    read_model,
)
from smeltery.llm.tasks import Columns, map_chunks
from smeltery.llm.word_cache import WordCache
from smeltery.llm.words import SPACE

# Neither byte occurs in valid UTF-8. 0xFF is a sentinel for control pieces, which produce no text
# but terminate a run of byte pieces. The actual 0xFF byte piece is remapped to 0xFE.
_CONTROL_BYTE, _INVALID_BYTE = b"\xff", b"\xfe"
_ESCAPED_BYTE = re.compile("[\udc80-\udcfe]")


def encode(docs: DataFrame, model_file: str, add_end: bool = True) -> DataFrame:
    """Return `doc_id` and token `ids` for each input row, without a shuffle.

    Null or empty text yields only the EOS id, if `add_end` is set. Out-of-vocabulary characters
    fall back to byte pieces. Runtime is linear in text length, even without spaces. Null and
    duplicate doc ids pass through; other columns are ignored. `model_file` is read on the driver.
    """
    model = _read_validated_model(model_file)

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        return {
            "doc_id": chunk["doc_id"],
            "ids": _get_codec(model).encode(chunk["text"], add_end),
        }

    return map_chunks(
        docs.select(doc_id(), sanitize_text()),
        encode_chunk,
        "doc_id bigint, ids array<int>",
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Return `doc_id` and `text` for each row of `doc_id` and `ids`.

    Null or empty `ids` decode to an empty string. Control pieces produce no text, and each invalid
    UTF-8 byte becomes U+FFFD. A null or out-of-vocabulary token id raises an error.
    """
    model = _read_validated_model(model_file)

    def decode_chunk(chunk: pa.RecordBatch) -> Columns:
        return {
            "doc_id": chunk["doc_id"],
            "text": _get_codec(model).decode(chunk["ids"]),
        }

    return map_chunks(
        encoded.select(doc_id(), "ids"), decode_chunk, "doc_id bigint, text string"
    )


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Return `doc_id`, the `ids` from `encode` and their `decoded` text, in a single pass."""
    model = _read_validated_model(model_file)

    def round_trip_chunk(chunk: pa.RecordBatch) -> Columns:
        ids = _get_codec(model).encode(chunk["text"], add_end=True)
        return {
            "doc_id": chunk["doc_id"],
            "ids": ids,
            "decoded": _get_codec(model).decode(ids),
        }

    schema = "doc_id bigint, ids array<int>, decoded string"
    return map_chunks(docs.select(doc_id(), sanitize_text()), round_trip_chunk, schema)


class BacktrackingEncoder:
    """Tokenizes words by longest match with backtracking instead of running BPE merges on them."""

    def __init__(self, model: PieceModel):
        indexed_pieces = list(enumerate(model.pieces))
        self._texts = [piece.text for piece in model.pieces]
        self._scores = {
            p.text: p.score for p in model.pieces if p.kind is PieceType.NORMAL
        }
        self._byte_ids = {
            p.byte: token for token, p in indexed_pieces if p.kind is PieceType.BYTE
        }
        self._unknown = next(
            token for token, p in indexed_pieces if p.kind is PieceType.UNKNOWN
        )
        self._lengths = [
            len(p.text) if p.kind is PieceType.NORMAL else 1 for p in model.pieces
        ]
        self._compatible = lru_cache(maxsize=1 << 18)(self._survive_merging)

        reachable = {
            piece.text: token
            for token, piece in indexed_pieces
            if piece.kind is PieceType.NORMAL
            and self._merge(piece.text) == [piece.text]
        }
        self._shorter = {
            token: _longest_prefix(text, reachable) for text, token in reachable.items()
        }
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, token in reachable.items():
            self._automaton.add_word(text, token)
        self._automaton.make_automaton()

        self.characters = set().union(*self._scores)
        self._separator = next(
            c for c in map(chr, range(1, 0xD800)) if c not in self.characters
        )

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Return the token ids of each word as int32 bytes."""
        text = self._separator.join(words)
        longest_matches = self._longest_matches(text)
        failed_bitmap = bytearray(len(text) // 8 + 1)
        encoded, start = [], 0
        for word in words:
            tokens = self._backtrack(
                longest_matches, failed_bitmap, start, start + len(word)
            )
            if self._unknown in tokens:
                tokens = self._with_byte_pieces(tokens, word)
            encoded.append(array("i", tokens).tobytes())
            start += len(word) + 1
        return encoded

    def _longest_matches(self, text: str) -> list[int]:
        """Return the id of the longest piece starting at each position, or the unknown id."""
        matches = np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int64)
        end_indices, tokens = matches[0::2], matches[1::2]
        lengths = np.array(self._lengths)[tokens]
        best = np.full(len(text) + 1, self._unknown)
        np.maximum.at(best, end_indices + 1 - lengths, lengths << 32 | tokens)
        return (best & 0xFFFFFFFF).tolist()

    def _backtrack(
        self, longest_matches: list[int], failed_bitmap: bytearray, pos: int, end: int
    ) -> list[int]:
        """Encode one word. `failed_bitmap` marks positions at which no token can end.

        Only one valid sequence leads to any position, so failures are safe to memoize.
        """
        lengths = self._lengths
        prefix_tokens = self._shorter
        is_compatible = self._compatible
        tokens: list[int] = []
        token = longest_matches[pos]
        while pos < end:
            token_end = pos + lengths[token]
            has_failed = failed_bitmap[token_end >> 3] >> (token_end & 7) & 1
            if not has_failed and (not tokens or is_compatible(tokens[-1], token)):
                tokens.append(token)
                pos, token = token_end, longest_matches[token_end]
            elif prefix_tokens[token] is not None:
                token = prefix_tokens[token]
            else:
                failed_bitmap[pos >> 3] |= 1 << (pos & 7)
                token = tokens.pop()
                pos -= lengths[token]
        return tokens

    def _survive_merging(self, left: int, right: int) -> bool:
        if self._unknown in (left, right):
            return True
        pair = [self._texts[left], self._texts[right]]
        return self._merge("".join(pair)) == pair

    def _merge(self, text: str) -> list[str]:
        """Apply BPE merges to `text`, highest score first, breaking ties by leftmost position."""
        parts = list(text)
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(parts)
            ]
            best_score = max(scores)
            if best_score == -math.inf:
                break
            pos = scores.index(best_score)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts

    def _with_byte_pieces(self, tokens: list[int], word: str) -> list[int]:
        expanded_tokens, pos = [], 0
        for token in tokens:
            if token == self._unknown:
                expanded_tokens.extend(
                    self._byte_ids[byte] for byte in word[pos].encode()
                )
            else:
                expanded_tokens.append(token)
            pos += self._lengths[token]
        return expanded_tokens


class PieceCodec:
    """Encodes and decodes batches of texts with one model."""

    def __init__(self, model: PieceModel):
        encoder = BacktrackingEncoder(model)
        self._model = model
        self._words = WordCache(encoder.encode_words)
        self._stands_alone = np.array(
            [byte < 0x80 and chr(byte) not in encoder.characters for byte in range(256)]
        )
        self._surfaces = pa.array(
            [self._surface(p) for p in model.pieces], pa.large_binary()
        )

    def encode(self, texts: pa.Array, add_end: bool) -> pa.ListArray:
        data, text_offsets = flatten(self._normalized(texts))
        # Split before runs of spaces and around out-of-vocabulary ASCII characters, since no piece
        # can span those boundaries.
        is_space = data == SPACE
        is_oov = self._stands_alone[data]
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | is_oov[1:] | is_oov[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        ids, word_offsets = self._words.ids(binary_rows(data, boundaries))
        offsets = word_offsets[np.searchsorted(boundaries, text_offsets)]
        if add_end:
            ids = np.insert(ids, offsets[1:], self._model.end_id)
            offsets = offsets + np.arange(len(offsets))
        return list_rows(ids, offsets)

    def decode(self, encoded: pa.ListArray) -> list[str]:
        ids, offsets = flatten_lists(encoded)
        data, piece_offsets = flatten(self._surfaces.take(ids))
        contents = to_python_list(binary_rows(data, piece_offsets[offsets]))
        return [
            _decode_utf8(content)[1 if self._has_dummy_prefix(ids[start:stop]) else 0 :]
            for content, (start, stop) in zip(contents, pairwise(offsets), strict=True)
        ]

    def _normalized(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if not self._model.dummy_prefix:
            return texts
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )

    def _has_dummy_prefix(self, ids: np.ndarray) -> bool:
        for token in ids:
            piece = self._model.pieces[token]
            if piece.kind is not PieceType.CONTROL:
                return self._model.dummy_prefix and piece.text.startswith(" ")
        return False

    def _surface(self, piece: Piece) -> bytes:
        match piece.kind:
            case PieceType.CONTROL:
                return _CONTROL_BYTE
            case PieceType.BYTE:
                return min(bytes([piece.byte]), _INVALID_BYTE)
            case PieceType.UNKNOWN:
                return self._model.unknown_text.encode()
            case _:
                return piece.text.encode()


def _longest_prefix(text: str, vocab: dict[str, int]) -> int | None:
    prefixes = (text[:length] for length in range(len(text) - 1, 0, -1))
    return next((vocab[prefix] for prefix in prefixes if prefix in vocab), None)


def _decode_utf8(content: bytes) -> str:
    try:
        return content.strip(_CONTROL_BYTE).decode()
    except UnicodeDecodeError:
        segments = (
            part.decode(errors="surrogateescape")
            for part in content.split(_CONTROL_BYTE)
        )
        return _ESCAPED_BYTE.sub("�", "".join(segments))


def _read_validated_model(model_file: str) -> bytes:
    """Read and validate a model file, so an unsupported model fails before any task starts."""
    content = Path(model_file).read_bytes()
    read_model(content)
    return content


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> PieceCodec:
    """Build a model's codec once per worker process."""
    return PieceCodec(read_model(model))
