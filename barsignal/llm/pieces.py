"""Encode documents as SentencePiece token ids and decode them back to text.

The ids are computed by ``piece_lattice`` and match the SentencePiece library's. No piece can span two characters
that are never adjacent in the vocabulary, so texts are first split at those boundaries. The fragments are
deduplicated within each batch so that each is segmented only once.
"""

from functools import cached_property, lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from barsignal.functions.sql import quoted
from barsignal.llm.arrays import lengths_to_offsets, shift_right
from barsignal.llm.batches import add_text_columns
from barsignal.llm.piece_lattice import PieceLattice
from barsignal.llm.piece_vocabulary import SPACE_MARK, Vocabulary
from barsignal.llm.shipping import ship_library
from barsignal.llm.tables import get_tokenizer_path
from barsignal.llm.words import decoded

DEFAULT_MODEL = "piece_bpe_32k.model"

_CHUNK_BYTES = 4 << 20


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    verify: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Add ``token_ids`` and, if ``verify`` is set, ``round_trip``: whether the ids decode to the exact input.

    The model file only needs to exist on the driver; it defaults to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``.
    A model with byte fallback and no normalisation round-trips every valid text, except that SentencePiece
    treats its own whitespace marker U+2581 as a space.

    Null and empty texts have no tokens. Ties between segmentations go to the longer last piece. Texts are never
    truncated, and duplicate rows get the same ids. Empty input yields empty output; added columns overwrite
    existing columns of the same name.
    """
    schema = "token_ids array<int>" + (", round_trip boolean" if verify else "")
    return add_text_columns(
        docs,
        text_col,
        schema,
        partial(_encode_batch, _broadcast_tokenizer(docs, model_path), verify),
        _CHUNK_BYTES,
    )


def decode(
    df: DataFrame, model_path: str | None = None, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids into ``decoded_text``, overwriting any existing column of that name.

    A null array decodes to an empty string. Control ids are skipped, null or out-of-range ids are treated as the
    unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """
    tokenizer_bc = _broadcast_tokenizer(df, model_path)

    @F.arrow_udf("string")
    def decode_ids(token_ids: pa.Array) -> pa.Array:
        return pa.array(map(decoded, tokenizer_bc.value.decode(token_ids)), pa.string())

    ids = F.expr(f"coalesce(try_cast({quoted(ids_col)} AS array<int>), array())")
    return ship_library(df).withColumn("decoded_text", decode_ids(ids))


class Tokenizer:
    """Encodes and decodes batches of texts with one model."""

    def __init__(self, serialized_model: bytes):
        self._vocabulary = Vocabulary(serialized_model)
        self._lattice = PieceLattice(self._vocabulary)
        self._surfaces = pa.array(self._vocabulary.surfaces, pa.binary())
        # Valid split points, indexed by the bytes on either side. 0x80 to 0xBF are UTF-8 continuation bytes.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for left_byte, right_byte in {
            pair for piece in self._vocabulary.ids for pair in pairwise(piece.encode())
        }:
            self._may_cut[left_byte, right_byte] = False

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Return the token ids of each text."""
        normalized = [self._normalized(decoded(text)).encode() for text in texts]
        text_starts = lengths_to_offsets(list(map(len, normalized)))
        data = np.frombuffer(b"".join(normalized), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        fragments = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        fragments = fragments.dictionary_encode()

        segmented = self._lattice.segment(fragments.dictionary).take(fragments.indices)
        tokens = np.asarray(segmented.values)
        offsets = np.asarray(segmented.offsets)[boundaries.searchsorted(text_starts)]
        if not len(self._vocabulary.byte_ids):
            # Collapse consecutive out-of-vocabulary characters into a single unknown token.
            is_unknown = np.append(tokens == self._vocabulary.unknown_id, False)
            keep_mask = ~(is_unknown & shift_right(is_unknown, False))
            keep_mask[offsets] = True
            tokens = tokens[keep_mask[:-1]]
            offsets = lengths_to_offsets(keep_mask)[offsets]
        return pa.ListArray.from_arrays(offsets, tokens)

    def decode(self, token_ids: pa.ListArray) -> list[bytes]:
        """Decode each list of token ids to bytes."""
        ids = np.asarray(token_ids.flatten().fill_null(-1))
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._vocabulary.unknown_id
        )
        surfaces = pa.ListArray.from_arrays(
            lengths_to_offsets(np.asarray(token_ids.value_lengths())),
            self._surfaces.take(ids),
        )
        prefix = b" " if self._vocabulary.adds_space else b""
        return [
            text.removeprefix(prefix)
            for text in pc.binary_join(surfaces, b"").to_pylist()
        ]

    def _normalized(self, text: str) -> str:
        if self._vocabulary.rewrites_text:
            text = self._normalizer.normalize(text)
        elif text and self._vocabulary.adds_space:
            text = " " + text
        return text.replace(SPACE_MARK, " ")

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._vocabulary.serialized)


_get_tokenizer = lru_cache(maxsize=2)(Tokenizer)


def _broadcast_tokenizer(df: DataFrame, model_path: str | None) -> Broadcast:
    serialized_model = Path(
        model_path or get_tokenizer_path(DEFAULT_MODEL)
    ).read_bytes()
    return df.sparkSession.sparkContext.broadcast(_get_tokenizer(serialized_model))


def _encode_batch(tokenizer: Broadcast, verify: bool, texts: list[bytes]) -> list:
    token_ids = tokenizer.value.encode(texts)
    if not verify:
        return [token_ids]
    return [
        token_ids,
        [
            decoded_text == text
            for decoded_text, text in zip(tokenizer.value.decode(token_ids), texts)
        ],
    ]
