"""Encode and decode text columns with a byte-level BPE vocabulary compiled into an automaton."""

import json
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col
from tokenizers.pre_tokenizers import ByteLevel

from calltrail.llm.batches import map_texts, slice_rows
from calltrail.llm.bpe_automaton import BpeAutomaton
from calltrail.llm.segments import SegmentEncoder
from calltrail.llm.text import as_strings

# Bytes that map to their own code point in the vocabulary. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class ByteBpe:
    """A byte-level BPE tokenizer compiled from a `tokenizers` file. Other types are rejected.

    The library itself is used only for pre-tokenisation, so that the Unicode tables match.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        model = config["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._automaton = BpeAutomaton(_byte_symbols(), merges)
        self._ids = [model["vocab"][token] for token in self._automaton.tokens]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        SegmentEncoder(self.encode_segments).require_safe_cuts(self._added)

    def encode_segments(self, segments: list[str]) -> Iterator[bytes]:
        """Yield the token ids of each segment, packed as little-endian 32-bit integers."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for segment in segments:
            ids = []
            for part in self._around_added.split(segment):
                if part in self._added:
                    ids.append(self._added[part])
                    continue
                for word, _ in pre_tokenize(part):
                    ids += map(self._ids.__getitem__, self._automaton.run(word))
            yield pack(f"<{len(ids)}I", *ids)

    def labels(self) -> pa.Array:
        """Return a lookup array of each token's bytes, indexed by token id."""
        by_id = dict(zip(self._ids, self._automaton.labels, strict=True))
        by_id |= {
            token_id: content.encode() for content, token_id in self._added.items()
        }
        return pa.array(
            [by_id.get(token_id, b"") for token_id in range(max(by_id) + 1)]
        )


def encode(df: DataFrame, tokenizer: ByteBpe, text_col: str = "text") -> DataFrame:
    """Tokenise the full text into `token_ids`. Special tokens in the text map to their own ids.

    Null or empty text produces no tokens. All rows and columns are preserved, including
    duplicates, and empty input gives empty output. An existing `token_ids` column is replaced.
    """
    encode_batch = partial(_encode_batch, SegmentEncoder(tokenizer.encode_segments))
    return df.withColumn("token_ids", map_texts(encode_batch, text_col, "array<int>"))


def decode(
    df: DataFrame, tokenizer: ByteBpe, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids, including special tokens, into the text column `decoded`.

    A null list decodes to ''. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    All rows and columns are preserved; an existing `decoded` column is replaced.
    """
    decode_batch = partial(_decode_batch, tokenizer.labels())

    def decode_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield from map(
                decode_batch, slice_rows(id_lists, pc.list_value_length(id_lists))
            )

    id_lists = coalesce(token_ids_col, array())
    return df.withColumn("decoded", arrow_udf(decode_slices, "string")(id_lists))


def round_trip(df: DataFrame, tokenizer: ByteBpe, text_col: str = "text") -> DataFrame:
    """Like `encode` followed by `decode`, but with one Python worker per task instead of two."""
    encoder = SegmentEncoder(tokenizer.encode_segments)
    labels = tokenizer.labels()

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _encode_batch(encoder, texts)
        return pa.StructArray.from_arrays(
            [ids, _decode_batch(labels, ids)], ["ids", "text"]
        )

    result = map_texts(
        encode_and_decode, text_col, "struct<ids: array<int>, text: string>"
    )
    output_columns = {
        "token_ids": col("token_ids.ids"),
        "decoded": col("token_ids.text"),
    }
    return df.withColumn("token_ids", result).withColumns(output_columns)


def _encode_batch(encoder: SegmentEncoder, texts: pa.Array) -> pa.Array:
    ids, offsets = encoder.encode(texts)
    return pa.ListArray.from_arrays(offsets, ids.astype("int32"))


def _decode_batch(labels: pa.Array, lists: pa.Array) -> pa.Array:
    ids = lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(labels)))
    token_bytes = labels.take(pc.if_else(in_range, ids, None)).fill_null(b"")
    by_row = pa.ListArray.from_arrays(
        pc.subtract(lists.offsets, lists.offsets[0]), token_bytes
    )
    return pa.array(as_strings(pc.binary_join(by_row, b"")), pa.string())


def _byte_symbols() -> dict[str, bytes]:
    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    pairs = [
        *zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES, strict=True),
        *enumerate(unprintable, 0x100),
    ]
    return {chr(code_point): bytes([byte]) for code_point, byte in pairs}


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(any(map(token.get, token_options)) for token in config["added_tokens"])
    ):
        raise ValueError(
            "Only plain byte-level BPE, without a normaliser, can be compiled"
        )
