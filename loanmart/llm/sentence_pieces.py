"""SentencePiece encoding and decoding of documents. Each runs in a single pass with no shuffle."""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.llm.character_map import CharacterMap
from loanmart.llm.documents import text_or_empty
from loanmart.llm.piece_model import PieceModel
from loanmart.llm.piece_transducer import SPACE_MARK, TEXT_START, PieceTransducer
from loanmart.llm.tasks import Batches, flatten_text_bytes, map_batches, split_batches
from loanmart.llm.word_memo import WordTokenCache

_BYTES_PER_BATCH = 4 << 20
_DOCUMENTS_PER_BATCH = 256


class PieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, model: PieceModel):
        transducer = PieceTransducer(model)
        self._cut_points = transducer.cut_points()
        self._memo = WordTokenCache(lambda words: map(transducer.encode, words))
        self._surfaces = pa.array(transducer.surfaces, pa.binary())
        self._prefix = b" " * (model.dummy_prefix or model.squeeze_spaces)
        self._model = model
        self._unknown_id = model.unknown_id
        self._rules = (
            CharacterMap(model.character_map, model.user_symbols)
            if model.character_map
            else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        content, offsets = flatten_text_bytes(self._input_tapes(texts))
        ids = self._memo.encode(
            content,
            np.append(True, self._cut_points[content[:-1], content[1:]]),
            offsets,
        )
        return ids if self._model.byte_fallback else self._one_unknown_per_run(ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        texts = []
        for batch_start in range(0, len(ids), _DOCUMENTS_PER_BATCH):
            batch = ids.slice(batch_start, _DOCUMENTS_PER_BATCH)
            content, piece_offsets = flatten_text_bytes(
                self._surfaces.take(batch.flatten())
            )
            doc_offsets = batch.offsets.to_numpy()
            unknown_starts = set(
                piece_offsets[
                    pc.indices_nonzero(pc.equal(batch.flatten(), self._unknown_id))
                ]
            )
            for start, end in pairwise(piece_offsets[doc_offsets - doc_offsets[0]]):
                prefix = b"" if start in unknown_starts else self._prefix
                texts.append(
                    content[start:end]
                    .tobytes()
                    .removeprefix(prefix)
                    .decode(errors="replace")
                )
        return pa.array(texts, pa.string())

    def _input_tapes(self, texts: pa.Array) -> pa.Array:
        """Normalize each text with the character map and prepend the start-of-text marker."""
        normalized = texts
        if self._rules:
            normalized = pa.array(
                map(self._rules.rewrite, texts.cast(pa.binary()).to_pylist()),
                pa.string(),
            )
        if self._model.squeeze_spaces:
            normalized = pc.utf8_rtrim(normalized, f" {SPACE_MARK}")
        prefixed = pc.binary_join_element_wise(
            TEXT_START, normalized.cast(pa.binary()), b""
        )
        if not self._rules:
            return prefixed
        # Unlike empty input, text that becomes empty during normalization still gets the dummy prefix.
        return pc.if_else(
            pc.and_(pc.equal(normalized, ""), pc.not_equal(texts, "")),
            self._prefix,
            prefixed,
        )

    def _one_unknown_per_run(self, ids: pa.ListArray) -> pa.ListArray:
        values = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()
        unknown_indices = np.flatnonzero(values == self._unknown_id)
        duplicate_indices = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
        )
        new_offsets = (offsets - duplicate_indices.searchsorted(offsets)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            new_offsets, np.delete(values, duplicate_indices)
        )


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    """Load and broadcast the model. Its size depends on the vocabulary, not the corpus."""
    return df.sparkSession.sparkContext.broadcast(
        PieceModel.parse(Path(model_path).read_bytes())
    )


@lru_cache(maxsize=1)
def _get_codec(model: Broadcast) -> PieceCodec:
    """Return the codec, compiled once per worker and reused across a job's tasks."""
    return PieceCodec(model.value)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    Token ids match the SentencePiece library's output. ``round_trip`` is true if they decode to the original
    text. It is false if the model's normalizer changes the text, as with a literal space marker (U+2581), or
    if the text has an out-of-vocabulary character and the model has no byte fallback.

    Null text is treated as empty and yields no tokens. Rows are encoded independently and without truncation,
    so null and duplicate ``doc_id`` values pass through. Other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    model = _broadcast_model(docs, model_path)

    def encode_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _BYTES_PER_BATCH):
            ids = _get_codec(model).encode(batch["text"])
            round_trip_ok = pc.equal(_get_codec(model).decode(ids), batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip_ok}
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    encoded = map_batches(
        texts, encode_batches, "doc_id BIGINT, ids ARRAY<INT>, round_trip BOOLEAN"
    )
    return encoded.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "round_trip"
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    A null list decodes to an empty string, null and control ids are skipped, and invalid UTF-8 becomes
    the replacement character. An id outside the vocabulary raises an error.
    """
    model = _broadcast_model(encoded, model_path)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": _get_codec(model).decode(batch["ids"]),
                }
            )

    ids_df = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(ids, array()) AS ids"
    )
    return map_batches(ids_df, decode_batches, "doc_id BIGINT, text STRING")
