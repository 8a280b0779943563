"""Encode documents as SentencePiece token ids and decode them, in a single pass with no shuffle."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, make_valid_utf8, size

from tripline.llm.batches import chunk_by_weight, release_arrow_memory, values_of
from tripline.llm.frames import null_to_empty, pack_row, unpack_row
from tripline.llm.piece_model import PieceModel

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 << 20
_CHARS_PER_BATCH = 1 << 19


def _broadcast_model(spark: SparkSession, model_path: str | None) -> Broadcast:
    """Broadcast the serialized model so that executors do not need access to its path."""
    serialized = Path(
        model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    if len(serialized) > MAX_MODEL_BYTES:
        raise ValueError(f"a model file may have at most {MAX_MODEL_BYTES} bytes")
    return spark.sparkContext.broadcast({"serialized": serialized})


def _load_model(model_broadcast: Broadcast) -> PieceModel:
    """Load the model and store it in the worker's broadcast value, so later tasks reuse its caches."""
    if "model" not in model_broadcast.value:
        model_broadcast.value["model"] = PieceModel(model_broadcast.value["serialized"])
    return model_broadcast.value["model"]


def encode_texts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each full text, adding the token ``ids``, the ``n_tokens`` count and a ``round_trip`` flag.

    The ids match SentencePiece's output. They are decoded in the same pass, and ``round_trip`` is
    false when encoding is lossy because of normalisation, an out-of-vocabulary character, or U+2581
    being treated as a space. Null and empty texts produce no ids; duplicate rows are encoded
    independently. ``model_path`` defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.
    """
    model_broadcast = _broadcast_model(docs.sparkSession, model_path)

    @arrow_udf("ids array<int>, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _load_model(model_broadcast)
        for texts in (
            chunk
            for batch in batches
            for chunk in chunk_by_weight(values_of(batch), len, _CHARS_PER_BATCH)
        ):
            ids = model.encode(texts)
            offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            round_trip = pa.array(
                [model.decode(token_ids) == text for token_ids, text in zip(ids, texts)]
            )
            id_lists = pa.ListArray.from_arrays(offsets, np.concatenate(ids))
            yield pa.StructArray.from_arrays(
                [id_lists, round_trip], ["ids", "round_trip"]
            )
        release_arrow_memory()

    return unpack_row(
        pack_row(docs, encoded=encode(make_valid_utf8(null_to_empty("text")))),
        ids=col("encoded.ids"),
        n_tokens=size("encoded.ids").cast("long"),
        round_trip=col("encoded.round_trip"),
    )


def decode_ids(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into ``text``. Null arrays are treated as empty; null and invalid ids decode as unknown."""
    model_broadcast = _broadcast_model(df.sparkSession, model_path)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        model = _load_model(model_broadcast)
        return pa.array(
            [model.decode(ids.values.fill_null(-1).to_numpy()) for ids in id_lists],
            pa.string(),
        )

    return unpack_row(
        pack_row(df, text=decode(coalesce("ids", array()))), text=col("text")
    )
