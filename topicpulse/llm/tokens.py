"""Token ids of texts and texts of token ids, as columns.

Ids are stored packed: a binary of unsigned 32-bit little-endian integers, four bytes a token.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicpulse.llm.arrays import schema_with
from topicpulse.llm.bpe import encoder, text_slices

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the byte-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def encode_texts(texts: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids): the packed ids of each row's whole text.

    A null text counts as empty and has no ids. Rows come back one for one, repeated ones too;
    other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            row = 0
            for part in text_slices(batch.column(1).to_pylist()):
                ids = pa.array([x.tobytes() for x in encode(part)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(part)), ids], [key, "ids"])
                row += len(part)

    rows = texts.select(key, text)
    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The given columns with ``decoded``, the text of the packed ``ids`` (null counts as none)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(tokenizer).decode
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                texts = [decode(np.frombuffer(x.as_py() or b"", np.uint32)) for x in part.column(at)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(run, schema_with(encoded, decoded="string"))
