"""SentencePiece encoding and decoding of a corpus. Both run in a single pass without a shuffle.

Only the vocabulary is broadcast, so the model file does not need to exist on the executors. Each task indexes
and segments a bounded chunk of texts at a time; see `piece_lattice`.

Texts are never truncated. Empty input produces no rows, and columns that are not passed through are
ignored, regardless of their names.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from curbside.errors import CurbsideError
from curbside.llm.piece_lattice import PieceEncoder
from curbside.llm.piece_model import PieceModel
from curbside.llm.workers import Batches, map_batches, map_texts

DEFAULT_MODEL = "piece_bpe_32k.model"


def load_model(name: str = DEFAULT_MODEL, folder: str | None = None) -> PieceModel:
    """Load a model from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise CurbsideError(
            "Name the folder of the tokenizer's model, or set TOKENIZER_DIR"
        )
    return PieceModel.from_file(Path(folder) / name)


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    carry: tuple[str, ...] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row, returning its `carry` columns, `token_ids`, `n_tokens` and `round_trip`.

    `round_trip` is true if the ids decode to the original text, which holds unless the text contains U+2581,
    SentencePiece's space marker. No control tokens are added, and their names in the input are treated as plain text.
    Null and empty texts have no tokens and round-trip as empty. Duplicate rows are preserved. Score ties are
    broken in favour of the leftmost merge for BPE, and the path with the longest last piece for unigram models.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(PieceEncoder(model))

    def encode(chunk: list[str | None]) -> Iterator[tuple]:
        texts = [text or "" for text in chunk]
        for text, ids in zip(texts, broadcast_encoder.value.encode(texts), strict=True):
            yield ids, len(ids), broadcast_encoder.value.model.decode(ids) == text

    texts = docs.select(struct(*carry).alias("carried"), col(text_col).alias("text"))
    encoded = map_texts(
        texts, encode, "token_ids array<int>, n_tokens long, round_trip boolean"
    )
    return encoded.select("carried.*", "token_ids", "n_tokens", "round_trip")


def decode_documents(
    tokens: DataFrame,
    model: PieceModel,
    carry: tuple[str, ...] = ("doc_id",),
    ids_col: str = "token_ids",
) -> DataFrame:
    """Decode each row's token ids, returning its `carry` columns and `text`, which is null if the array is null.

    A null id decodes as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """
    broadcast_model = tokens.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            texts = [
                (
                    broadcast_model.value.decode(ids.values.fill_null(-1))
                    if ids.is_valid
                    else None
                )
                for ids in batch["ids"]
            ]
            yield pa.record_batch(
                {"carried": batch["carried"], "text": pa.array(texts, pa.string())}
            )

    encoded = tokens.select(struct(*carry).alias("carried"), col(ids_col).alias("ids"))
    return map_batches(
        encoded, decode, encoded.select("carried").schema.add("text", "string")
    ).select("carried.*", "text")
