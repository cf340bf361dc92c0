"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from cabstand.llm.batches import (
    Batches,
    split_batches,
    rows_to_batches,
    map_batches,
    map_groups,
)
from cabstand.llm.bin_completion import complete_bins
from cabstand.llm.documents import text_or_empty
from cabstand.llm.sharding import assign_shards
from cabstand.llm.steps import materialize
from cabstand.llm.vocabulary import TOKEN_ID_DTYPE

_SLICE_BYTES = 4 << 20
_PIECE_FIELDS = ["doc_id", "piece", "start", "length", "ids_crc32"]
_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_SEQUENCE_BITS = 32


class Encoder(Protocol):
    """Tokenizer interface, implemented by ``word_tokenizer.WordTokenizer`` and ``bpe.BytePairCodec``."""

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, packed as bytes."""


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
    group_pieces: int = 20_000,
    steps_per_piece: int = 100,
) -> DataFrame:
    """Bin-pack all documents into sequences of at most ``capacity`` tokens, using as few as the search can find.

    Each document is tokenized and terminated with ``end_id``. Only documents longer than ``capacity`` are split,
    into full-length pieces and a remainder. Pieces are shuffled into groups of at most ``group_pieces``, so each
    group is representative of the corpus and wastes less than one sequence to rounding. Each group is packed by
    ``bin_completion.complete_bins``, which never does worse than best fit. The output is deterministic and does
    not depend on the file layout or the cluster.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document,
    ``length``, ``ids_crc32``, ``sequence_id`` and its ``offset`` in that sequence. ``with_ids`` adds the packed
    ``ids`` required by ``build_sequences``.

    A null or empty text yields one piece containing only ``end_id``. Rows with null ids and duplicate rows are
    all packed. Pieces of equal length are placed in id order. Other columns are ignored, and empty input
    produces empty output.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    end_token = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    capacity_bytes = capacity * TOKEN_ID_DTYPE.itemsize

    def split_into_pieces(batches: Batches) -> Iterator[tuple]:
        for chunk in split_batches(batches, _SLICE_BYTES):
            yield from rows_to_batches(iter_pieces(chunk))

    def iter_pieces(chunk: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, ids in zip(
            chunk["doc_id"].to_pylist(), broadcast_encoder.value.encode(chunk["text"])
        ):
            ids += end_token
            for piece, start in enumerate(range(0, len(ids), capacity_bytes)):
                piece_ids = ids[start : start + capacity_bytes]
                length = len(piece_ids) // TOKEN_ID_DTYPE.itemsize
                yield doc_id, piece, piece * capacity, length, zlib.crc32(piece_ids), (
                    piece_ids if with_ids else None
                )

    pieces = map_batches(
        docs.select("doc_id", text_or_empty()),
        split_into_pieces,
        f"{_PIECE_SCHEMA}, ids binary",
    )
    pieces = materialize(pieces.withColumn("place", monotonically_increasing_id()))
    num_groups = max(math.ceil(pieces.count() / group_pieces), 1)
    sharded = assign_shards(
        pieces.drop("ids"), num_groups, order_by=_PIECE_FIELDS
    ).selectExpr(*_PIECE_FIELDS, "place", "shard AS group")
    pack = partial(_pack_group, capacity=capacity, steps_per_piece=steps_per_piece)
    schema = f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint, place bigint"
    placed = map_groups(
        sharded,
        ["group"],
        pack,
        schema,
        order=[*_PIECE_FIELDS, "place"],
        yields_rows=True,
    )
    return (
        placed.join(pieces.select("place", "ids"), "place") if with_ids else placed
    ).drop("place")


def build_sequences(placed: DataFrame) -> DataFrame:
    """Concatenate pieces packed ``with_ids`` into rows of ``sequence_id``, packed ``ids`` and piece ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "length", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids")
    return (
        placed.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids, col("parts.length").alias("lengths"))
    )


def _pack_group(
    pieces: Iterator[dict], capacity: int, steps_per_piece: int
) -> Iterator[tuple]:
    by_length = defaultdict(list)
    for piece in reversed(list(pieces)):
        by_length[piece["length"]].append(piece)
    lengths = [length for length, bucket in by_length.items() for _ in bucket]
    for seq_idx, sequence in enumerate(
        complete_bins(lengths, capacity, steps_per_piece * len(lengths))
    ):
        offset = 0
        for length in sequence:
            piece = by_length[length].pop()
            yield *(piece[name] for name in _PIECE_FIELDS), (
                piece["group"] << _SEQUENCE_BITS
            ) + seq_idx, offset, piece["place"]
            offset += length
