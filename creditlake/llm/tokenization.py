"""Byte-pair encoding (BPE) and decoding of DataFrame columns using a compiled automaton, without a shuffle."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from creditlake.functions.columns import column
from creditlake.llm.batches import (
    broadcast_model,
    slice_by_size,
    release_freed_memory,
    slice_texts_by_bytes,
)
from creditlake.llm.encoders import AutomatonEncoder
from creditlake.llm.rows import pack_row, text_bytes, unpacked

_CHUNK_BYTES = 2 << 20
_CHUNK_TOKENS = 1 << 20


class BytePairCodec:
    """Compiles and broadcasts a byte-level BPE `tokenizer.json`. Only the driver needs access to the file."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        self._encoder = broadcast_model(spark, AutomatonEncoder(tokenizer_file))
        release_freed_memory()

    def encode(
        self, docs: DataFrame, text: str = "text", ids: str = "token_ids"
    ) -> DataFrame:
        """Add each full text's token ids. Null and empty texts yield none; all rows are kept, including duplicates."""
        encoder = self._encoder

        @arrow_udf("array<int>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for chunk in slice_texts_by_bytes(texts, _CHUNK_BYTES):
                    yield encoder.value.encode(texts[chunk])

        # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for every use of the column.
        return docs.withColumn(ids, encode_texts.asNondeterministic()(text_bytes(text)))

    def round_trip(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add `token_ids` and `decoded` columns, equivalent to `encode` then `decode` but in a single Python pass."""
        encoder = self._encoder

        @arrow_udf("ids array<int>, decoded string")
        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for chunk in slice_texts_by_bytes(texts, _CHUNK_BYTES):
                    ids = encoder.value.encode(texts[chunk])
                    yield pa.StructArray.from_arrays(
                        [ids, encoder.value.decode(ids)], ["ids", "decoded"]
                    )

        round_tripped = pack_row(
            docs, both=encode_and_decode.asNondeterministic()(text_bytes(text))
        )
        return unpacked(
            round_tripped, token_ids=col("both.ids"), decoded=col("both.decoded")
        )

    def decode(
        self, docs: DataFrame, ids: str = "token_ids", text: str = "decoded"
    ) -> DataFrame:
        """Add the text decoded from each list of token ids, including special tokens.

        A null or empty list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
        sequences are replaced with U+FFFD.
        """
        encoder = self._encoder

        @arrow_udf("string")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for token_lists in batches:
                for chunk in slice_by_size(
                    pc.list_value_length(token_lists).fill_null(0).to_numpy(),
                    _CHUNK_TOKENS,
                ):
                    yield encoder.value.decode(token_lists[chunk])

        return docs.withColumn(text, decode_ids(column(ids)))
