"""Byte-pair encoding (BPE) and decoding that matches the output of the ``tokenizers`` library.

A text's token IDs are packed into one binary value of little-endian unsigned 32-bit integers, the layout that
training code memory-maps. No special tokens are added, and no truncation or padding is applied.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.llm.arrays import to_byte_buffer, concat_binary_groups, to_list_array
from blotter.llm.bpe_merges import ID, MergeTable, strip_flags
from blotter.llm.bpe_words import (
    MIN_LEAF_BYTES,
    WordMarker,
    split_into_leaves,
    token_bytes,
)
from blotter.llm.texts import slice_batches, sanitize_text, with_computed_columns

# Longer texts are split recursively into leaves of at most this size, which are distributed across tasks.
LEAF_BYTES = 32 << 10

# Each distinct word is encoded once per slice, so larger slices reduce repeated work.
ENCODING_SLICE_BYTES = 8 << 20


def encode(
    df: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    id_col: str = "doc_id",
    leaf_bytes: int = LEAF_BYTES,
) -> DataFrame:
    """Encode each input row as ``(id_col, ids)`` using the byte-level tokenizer defined in a JSON file.

    Long texts are split recursively, possibly mid-word. The leaves are encoded in parallel and merged pairwise by
    re-encoding an expanding window around each boundary until it agrees with both sides. Long words are handled
    the same way within a task. As a result, ``leaf_bytes`` never affects the output, and only long texts are
    shuffled.

    Null or empty text produces no token IDs. Rows with a null or duplicate document ID are encoded normally, and other
    columns are dropped. Empty input returns no rows. Raises ``ValueError`` for an unsupported tokenizer type.
    """
    encoder = Encoder(read_tokenizer_definition(tokenizer_path))
    return _encode_documents(
        df,
        text_col,
        id_col,
        encoder,
        leaf_bytes,
        _OutputSpec("ids binary", lambda ids: [ids]),
    )


def decode(df: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """Decode token IDs into a ``decoded`` column, keeping special tokens. Null or empty IDs give an empty string.

    If the tokenizer has no decoder, tokens are joined with spaces. Out-of-vocabulary IDs are skipped, and
    invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = Decoder(read_tokenizer_definition(tokenizer_path))
    return with_computed_columns(
        df,
        F.coalesce(ids_col, F.lit(b"")),
        lambda batch: [decoder.decode(batch)],
        "decoded string",
    )


def encode_and_decode(
    df: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    id_col: str = "doc_id",
    leaf_bytes: int = LEAF_BYTES,
) -> DataFrame:
    """Return ``(id_col, ids, decoded)``, equivalent to ``encode`` followed by ``decode``, including edge cases.

    This uses one Python worker per task, whereas chaining the two calls uses two.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    encoder = Encoder(definition)
    decoder = Decoder(definition)
    output_spec = _OutputSpec(
        "ids binary, decoded string", lambda ids: [ids, decoder.decode(ids)]
    )
    return _encode_documents(df, text_col, id_col, encoder, leaf_bytes, output_spec)


def read_tokenizer_definition(tokenizer_path: str) -> dict:
    """Load a tokenizer JSON file. The required data is shipped with tasks, so executors need no access to the file."""
    return json.loads(Path(tokenizer_path).read_bytes())


class Encoder:
    """A BPE encoder that is serialized and sent to executors."""

    def __init__(self, definition: Mapping) -> None:
        self.marker = WordMarker(definition)
        self.merges = MergeTable(definition["model"])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text."""
        segments, indices, offsets = self.marker.distinct_parts(texts)
        return concat_binary_groups(
            strip_flags(self.merges.encode(segments)), indices, offsets
        )

    def halve(self, texts: pa.Array, leaf_bytes: int) -> list[list[bytes]]:
        """Mark word boundaries in each text and split it into leaves of at most ``leaf_bytes``."""
        return [
            split_into_leaves(marked, leaf_bytes)
            for marked in concat_binary_groups(
                *self.marker.distinct_parts(texts)
            ).to_pylist()
        ]

    def join(self, encoded_leaves: pa.Array) -> pa.Array:
        """Merge each text's list of encoded leaves into its final token IDs."""
        merged_ids = [
            self.merges.join_all(leaves.as_py()).tobytes() for leaves in encoded_leaves
        ]
        return strip_flags(pa.array(merged_ids, pa.large_binary())).cast(pa.binary())


class Decoder:
    """A BPE decoder that is serialized and sent to executors."""

    def __init__(self, definition: Mapping) -> None:
        decoder_type = (definition["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"the decoder {decoder_type} is not supported")
        to_bytes, self._separator = (
            (token_bytes, b"") if decoder_type else (str.encode, b" ")
        )
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in definition["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each row of token IDs, in slices because decoded tokens use several times the memory of IDs."""
        batches = slice_batches([pa.record_batch({"ids": encoded})], column="ids")
        return pa.chunked_array(
            [self._spell(batch["ids"]) for batch in batches], pa.string()
        ).combine_chunks()

    def _spell(self, encoded: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(encoded)
        tokens = self._spellings.take(data.view(ID).clip(max=len(self._spellings) - 1))
        offsets //= ID.itemsize
        if tokens.null_count:
            offsets -= (
                pc.indices_nonzero(tokens.is_null()).to_numpy().searchsorted(offsets)
            )
            tokens = tokens.drop_null()
        texts = pc.binary_join(
            to_list_array(tokens, offsets),
            pa.scalar(self._separator, pa.large_binary()),
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


class _OutputSpec(NamedTuple):
    """An output schema and the function that computes its columns from each text's token IDs."""

    schema: str
    of: Callable[[pa.Array], list[pa.Array]]


def _encode_documents(
    df: DataFrame,
    text_col: str,
    id_col: str,
    encoder: Encoder,
    leaf_bytes: int,
    output_spec: _OutputSpec,
) -> DataFrame:
    if leaf_bytes < MIN_LEAF_BYTES:
        raise ValueError(f"leaf_bytes must be at least {MIN_LEAF_BYTES}")

    def encode_batch(batch: pa.Array) -> list[pa.Array]:
        return output_spec.of(encoder.encode(batch))

    texts_df = df.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")
    )
    is_long = F.coalesce(F.octet_length("text"), F.lit(0)) > leaf_bytes
    short_df = with_computed_columns(
        texts_df.filter(~is_long),
        sanitize_text("text"),
        encode_batch,
        output_spec.schema,
        ENCODING_SLICE_BYTES,
    )
    long_df = _encode_long_texts(
        texts_df.filter(is_long), encoder, leaf_bytes, output_spec
    )
    return short_df.drop("text").unionByName(long_df).withColumnRenamed("id", id_col)


def _encode_long_texts(
    texts_df: DataFrame, encoder: Encoder, leaf_bytes: int, output_spec: _OutputSpec
) -> DataFrame:
    split_df = with_computed_columns(
        texts_df.withColumn("digest", F.sha2("text", 256)),
        sanitize_text("text"),
        lambda batch: [encoder.halve(batch, leaf_bytes)],
        "leaves array<binary>",
        ENCODING_SLICE_BYTES,
    )
    # This shuffle both distributes a text's leaves across tasks and deduplicates identical rows.
    leaves_df = split_df.select(
        "id", "digest", F.posexplode("leaves").alias("place", "leaf")
    )
    leaves_df = leaves_df.groupBy(*leaves_df.columns).agg(F.count("*").alias("copies"))
    encoded_df = with_computed_columns(
        leaves_df,
        F.col("leaf"),
        lambda batch: [encoder.merges.encode(batch)],
        "ids binary",
        ENCODING_SLICE_BYTES,
    )
    schema = StructType.fromDDL(output_spec.schema)

    @F.arrow_udf(schema)
    def merge_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield pa.StructArray.from_arrays(
                    output_spec.of(encoder.join(batch.slice(row_idx, 1))), schema.names
                )

    ordered_leaves = F.sort_array(F.collect_list(F.struct("place", "ids")))["ids"]
    docs_df = encoded_df.groupBy("id", "digest", "copies").agg(
        ordered_leaves.alias("parts")
    )
    docs_df = docs_df.select("id", "copies", merge_leaves("parts").alias("whole"))
    return docs_df.select(
        "id", "whole", F.explode(F.sequence(F.lit(1), "copies"))
    ).select("id", "whole.*")
