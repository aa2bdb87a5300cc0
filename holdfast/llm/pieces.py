"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

Pieces never cross word boundaries, so each distinct word in an Arrow batch is encoded only once.
The sentencepiece library loads the model, normalises the text and validates a sample of every batch.
Any mismatch fails the job rather than writing ids that differ from the library's.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from holdfast.llm.batches import (
    SLICE_SIZE,
    Kernel,
    lengths_to_offsets,
    buffers,
    flatten_lists,
    build_list_array,
    split_text,
    iter_column_slices,
    texts_from_buffers,
    sanitise_text,
    with_computed_columns,
)
from holdfast.llm.inputs import read_vocabulary
from holdfast.llm.merges import MergeRules

DEFAULT_MODEL = "piece_bpe_32k.model"
CHECK_EVERY = 64

# Normalisation replaces spaces with this marker.
MARK = "▁"

# Encoding and decoding a slice takes about fifty times its size in working memory.
_ENCODED_AT_ONCE = 1 << 20

_WORD_BORDER = re.compile(f"(?<!{MARK}){MARK}")
_STRAY_BYTE = re.compile("[\udc80-\udcff]")


class PieceCodec:
    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(
            model_proto=model, num_threads=1
        )
        ids = list(range(processor.get_piece_size()))
        pieces = processor.id_to_piece(ids)
        self._silent = np.array(processor.is_control(ids))
        is_byte = np.array(processor.is_byte(ids))
        is_normal = ~(self._silent | is_byte | np.array(processor.is_unknown(ids)))
        piece_ids = {
            pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(is_normal).tolist()
        }
        if is_byte.sum() != 256 or not piece_ids.keys() >= set("".join(piece_ids)):
            raise ValueError(
                "the model must have byte fallback, and a piece for each character of its pieces"
            )
        if any(MARK in piece.lstrip(MARK) for piece in piece_ids):
            raise ValueError("the model has pieces that span several words")

        self._rules = MergeRules(piece_ids, processor.get_score(ids))
        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        characters = [piece for piece in piece_ids if len(piece) == 1]
        self._character_ids = np.full(0x110000, -1, np.int32)
        self._character_ids[list(map(ord, characters))] = [
            piece_ids[character] for character in characters
        ]

        surfaces = [piece.replace(MARK, " ").encode() for piece in pieces]
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())
        adds_prefix = processor.normalize("a").startswith(MARK)
        self._has_prefix = np.array(
            [adds_prefix and piece.startswith(MARK) for piece in pieces]
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        chunks_per_text = [
            list(split_text(self._library.normalize(text), _WORD_BORDER, SLICE_SIZE))
            for text in texts
        ]
        all_chunks = pa.array(
            [chunk for chunks in chunks_per_text for chunk in chunks], pa.large_string()
        )
        encoded = pa.concat_arrays(
            [
                self._encode_normalised(all_chunks[rows])
                for rows in iter_column_slices(all_chunks, 2 * SLICE_SIZE)
            ]
        )
        ids, offsets = flatten_lists(encoded)
        return build_list_array(
            ids,
            offsets[lengths_to_offsets([len(chunks) for chunks in chunks_per_text])],
        )

    def decode(self, encoded: pa.ListArray) -> list[str]:
        ids, offsets = flatten_lists(encoded)
        ids = np.where(
            (ids >= 0) & (ids < len(self._silent)), ids, self._library.unk_id()
        ).astype(np.int32)
        non_control = ~self._silent[ids]
        if not non_control.all():
            ids = ids[non_control]
            offsets = lengths_to_offsets(non_control)[offsets]
        data, byte_offsets = buffers(self._surfaces.take(ids))
        starts = byte_offsets[offsets[:-1]]
        ends = byte_offsets[offsets[1:]]
        non_empty = ends > starts
        starts[non_empty] += self._has_prefix[ids[offsets[:-1][non_empty]]]
        return [
            _decode_utf8(data[start:end].tobytes()) for start, end in zip(starts, ends)
        ]

    def check_encoding(
        self, texts: list[str], encoded: pa.ListArray, every: int
    ) -> None:
        for row in range(0, len(texts), every):
            text = texts[row]
            ids = encoded[row].values.to_numpy()
            if len(text) <= SLICE_SIZE and ids.tolist() != self._library.encode(text):
                raise ValueError(
                    "the sentencepiece library encodes a text otherwise; is the model of type BPE?"
                )

    def check_decoding(
        self, encoded: pa.ListArray, texts: list[str], every: int
    ) -> None:
        for row in range(0, len(texts), every):
            ids, _ = flatten_lists(encoded[row : row + 1])
            is_comparable = (
                len(ids) <= SLICE_SIZE
                and ((ids >= 0) & (ids < len(self._silent))).all()
            )
            if is_comparable and texts[row] != self._library.decode(
                ids[~self._silent[ids]].tolist()
            ):
                raise ValueError(
                    "the sentencepiece library decodes a list of ids otherwise"
                )

    def _encode_normalised(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = buffers(texts)
        first, second, third = MARK.encode()
        marker_positions = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[marker_positions[np.diff(marker_positions, prepend=0) != 3]] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = texts_from_buffers(data, word_offsets).dictionary_encode()
        merged = build_list_array(*self._rules.merge(*self._symbols(words.dictionary)))
        ids, id_offsets = flatten_lists(merged.take(words.indices))
        return build_list_array(
            ids, id_offsets[word_offsets.searchsorted(text_offsets)]
        )

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Map each character to a symbol id, falling back to one id per byte for out-of-vocabulary characters."""
        data, offsets = buffers(words)
        is_lead_byte = (data & 0xC0) != 0x80
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        ids = self._character_ids[code_points][np.cumsum(is_lead_byte) - 1]
        is_unknown = ids < 0
        ids[is_unknown] = self._byte_ids[data[is_unknown]]
        return (
            ids[is_lead_byte | is_unknown],
            lengths_to_offsets(is_lead_byte | is_unknown)[offsets],
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _STRAY_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )


def encode_pieces(
    documents: DataFrame,
    model_file: str | None = None,
    round_trip: bool = False,
    check_every: int = CHECK_EVERY,
) -> DataFrame:
    """Tokenise the full ``text`` into an ``ids`` column, without BOS or EOS. With ``round_trip``, also add ``decoded``.

    The library validates the first row of each batch and every ``check_every``-th row after it; 1 validates all rows.

    Null and empty texts produce empty lists. Very long texts are encoded in chunks split at word boundaries, and are
    too large to validate. Rows are encoded independently, including duplicates. Existing columns with the output
    names are replaced; all others pass through unchanged. Empty input returns an empty result.
    """
    model = read_vocabulary(model_file, DEFAULT_MODEL)

    def make_kernel() -> Kernel:
        codec = PieceCodec(model)

        def encode(column: pa.Array) -> list:
            texts = column.to_pylist()
            ids = codec.encode(texts)
            codec.check_encoding(texts, ids, check_every)
            if not round_trip:
                return [ids]
            decoded = codec.decode(ids)
            codec.check_decoding(ids, decoded, check_every)
            return [ids, decoded]

        return encode

    output_schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return with_computed_columns(
        documents, sanitise_text(), make_kernel, output_schema, _ENCODED_AT_ONCE
    )


def decode_pieces(
    encoded: DataFrame, model_file: str | None = None, check_every: int = CHECK_EVERY
) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, replacing any existing column with that name.

    Null and empty lists decode to an empty string. Control ids are skipped, null and out-of-vocabulary ids
    decode as the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    model = read_vocabulary(model_file, DEFAULT_MODEL)

    def make_kernel() -> Kernel:
        codec = PieceCodec(model)

        def decode(ids: pa.Array) -> list:
            decoded = codec.decode(ids)
            codec.check_decoding(ids, decoded, check_every)
            return [decoded]

        return decode

    return with_computed_columns(encoded, F.col("ids"), make_kernel, "decoded string")
