"""SentencePiece BPE encoding and decoding from a ``.model`` file, matching the output of the SentencePiece library."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakemap.llm.backtracking import UNKNOWN_TOKEN, BacktrackingEncoder
from wakemap.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARKER,
    Piece,
    PieceModel,
    read_model,
)
from wakemap.llm.segments import ENCODE_BATCH_BYTES, TokenCache, map_in_batches
from wakemap.llm.shipping import BroadcastObject
from wakemap.llm.word_arrays import concat_text_bytes, iter_text_slices

# Sentinel for control pieces, which decode to nothing but end a run of byte pieces. It never occurs in valid UTF-8.
_SEPARATOR_BYTE = b"\xff"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class PieceCodec:
    """Encodes and decodes Arrow arrays. The model's space marker is represented internally as a plain space."""

    def __init__(self, model: PieceModel) -> None:
        normal_pieces = {
            token: piece
            for token, piece in enumerate(model.pieces)
            if piece.kind == NORMAL
        }
        vocab = {
            piece.text.replace(SPACE_MARKER, " "): token
            for token, piece in normal_pieces.items()
        }
        self._encoder = BacktrackingEncoder(
            vocab, {text: normal_pieces[token].score for text, token in vocab.items()}
        )
        self._characters = frozenset("".join(vocab))
        self._byte_ids = {
            _parse_byte_piece(piece): token
            for token, piece in enumerate(model.pieces)
            if piece.kind == BYTE
        }
        self._dummy_prefix = model.dummy_prefix
        self._words_stay_apart = not any(" " in text.lstrip(" ") for text in vocab)
        self._words = TokenCache()

        surfaces = [_get_surface_bytes(piece, model) for piece in model.pieces]
        leading_surfaces = [
            (
                surface.removeprefix(b" ")
                if model.dummy_prefix and token in normal_pieces
                else surface
            )
            for token, surface in enumerate(surfaces)
        ]
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.binary())
        self._is_visible = np.array([piece.kind != CONTROL for piece in model.pieces])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. If no piece spans a word boundary, each distinct word is encoded only once."""
        data, offsets = concat_text_bytes(
            pc.replace_substring(texts, SPACE_MARKER, " ")
        )
        if self._dummy_prefix:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
            offsets = offsets + np.concatenate([[0], np.cumsum(is_nonempty)])
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._words_stay_apart:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(bounds) - 1,
            [None, pa.py_buffer(bounds), pa.py_buffer(data)],
        )
        word_lists = pa.ListArray.from_arrays(
            np.searchsorted(bounds, offsets).astype(np.int32), words
        )
        return self._words.encode_lists(
            word_lists, lambda uncached: map_in_batches(self._encode_words, uncached)
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text, or to null if the list is null or contains a null or out-of-range id."""
        vocab_size = len(self._is_visible)
        offsets = np.array(ids.offsets)
        flat_ids = np.array(ids.values.fill_null(-1))
        is_invalid = (flat_ids < 0) | (flat_ids >= vocab_size)
        flat_ids[is_invalid] = 0
        visible_positions = np.append(
            np.flatnonzero(self._is_visible[flat_ids]), len(flat_ids)
        )
        leading_positions = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        flat_ids[leading_positions[leading_positions < offsets[1:]]] += vocab_size
        surfaces = self._surfaces.take(pa.array(flat_ids, mask=is_invalid))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces, mask=ids.is_null()), b""
        )
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            runs = (
                None if data is None else data.split(_SEPARATOR_BYTE)
                for data in joined.to_pylist()
            )
            return pa.array(
                [parts and "".join(map(_decode_utf8, parts)) for parts in runs],
                pa.string(),
            )

    def _encode_words(self, words: list[bytes]) -> list[list[int]]:
        return [
            self._with_fallback(word, self._encoder.encode(word))
            for word in map(_decode_utf8, words)
        ]

    def _with_fallback(self, word: str, tokens: list[int]) -> list[int]:
        if UNKNOWN_TOKEN not in tokens:
            return tokens
        fallback_ids = (
            map(self._byte_ids.get, char.encode())
            for char in word
            if char not in self._characters
        )
        return [
            token_id
            for token in tokens
            for token_id in (next(fallback_ids) if token == UNKNOWN_TOKEN else (token,))
        ]


def encode_pieces(
    docs: DataFrame, model_file: str, text_column: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column encoding each full text, without BOS or EOS ids. No shuffle is needed.

    A null or empty text gives an empty list. Strings such as ``<s>`` are plain text, out-of-vocabulary characters use
    byte fallback, and merges with equal scores are applied leftmost first. A text may be a single long word.
    """
    codec = _broadcast_codec(docs, model_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(codec.value.encode, iter_text_slices(batches, ENCODE_BATCH_BYTES))

    return docs.withColumn("token_ids", encode(text_column))


def decode_pieces(
    df: DataFrame, model_file: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of each list of token ids.

    BOS and EOS ids decode to nothing, and each byte piece outside a valid UTF-8 sequence decodes to U+FFFD. The result
    is null if the list is null or contains a null or out-of-range id.
    """
    codec = _broadcast_codec(df, model_file)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.value.decode(ids)

    return df.withColumn("decoded", decode(ids_column))


def round_trip(
    docs: DataFrame, model_file: str, text_column: str = "text"
) -> DataFrame:
    """Combine ``encode_pieces`` and ``decode_pieces`` in one Python worker. Only U+2581 is lossy: it becomes a space."""
    codec = _broadcast_codec(docs, model_file)

    @F.arrow_udf("token_ids array<int>, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(
            codec.value.encode, iter_text_slices(batches, ENCODE_BATCH_BYTES)
        ):
            yield pa.StructArray.from_arrays(
                [ids, codec.value.decode(ids)], ["token_ids", "decoded"]
            )

    result = encode_and_decode(text_column)
    return docs.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


def _broadcast_codec(df: DataFrame, model_file: str) -> BroadcastObject[PieceCodec]:
    return BroadcastObject(df.sparkSession, PieceCodec(read_model(model_file)))


def _parse_byte_piece(piece: Piece) -> int:
    return int(piece.text.strip("<>"), 16)


def _get_surface_bytes(piece: Piece, model: PieceModel) -> bytes:
    if piece.kind == BYTE:
        return bytes([_parse_byte_piece(piece)]).replace(_SEPARATOR_BYTE, "�".encode())
    if piece.kind == CONTROL:
        return _SEPARATOR_BYTE
    return (
        piece.text.replace(SPACE_MARKER, " ")
        if piece.kind == NORMAL
        else model.unknown_surface
    ).encode()


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8 with one U+FFFD per invalid byte, whereas Python would emit one per truncated sequence."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
