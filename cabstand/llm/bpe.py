"""Byte-level byte-pair encoding (BPE) by merge replay, with lossless decoding.

Words are encoded in bulk. The distinct uncached words in a large slice of the corpus are concatenated, an
inverted index maps each mergeable token pair to its positions, and the merges are applied in rank order, each
at all of its positions. Every task processes its own slices, so no text is shuffled.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from cabstand.llm.batches import (
    Batches,
    split_batches,
    concat_texts,
    array_from_buffer,
    map_batches,
    find_run_starts,
)
from cabstand.llm.documents import text_or_empty
from cabstand.llm.vocabulary import TOKEN_ID_DTYPE, WordEncodingCache, concat_by_offsets

# Pre-tokenization pattern expected by the public 50k byte-level vocabularies. Merges never cross pre-tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SLICE_BYTES = 4 << 20

_PRE_TOKEN_REGEX = regex.compile(SPLIT_PATTERN)
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_NONE = -1


class BytePairCodec:
    """Byte-level BPE tokenizer. ``ranks`` maps each token's bytes to its ID, which is also its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([code])] for code in range(256)])
        self._byte_pair_ids = np.full((256, 256), _NONE)
        tokens = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
            if len(token) == 2:
                self._byte_pair_ids[tuple(token)] = rank
        self._tokens = pa.array(tokens, pa.large_binary())
        self._memory = WordEncodingCache()

    @classmethod
    def from_rank_file(cls, path: str) -> BytePairCodec:
        """Load a file with a Base64 token and its rank on each line. Only the driver needs access to the file."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token IDs of each text. Special tokens are treated as ordinary text.

        A space followed by non-whitespace always starts a pre-token, regardless of what precedes it. Texts are
        split into words at those positions, so the slow regex only runs on uncached words.
        """
        data, offsets = concat_texts(texts)
        codes = np.frombuffer(data, np.uint8)
        is_split_candidate = codes == ord(" ")
        # Never split at a text's last byte, because the following byte belongs to the next text.
        is_split_candidate[offsets[offsets > 0] - 1] = False
        spaces = np.flatnonzero(is_split_candidate)
        return self._memory.encode(
            data,
            offsets,
            spaces[~_IS_WHITESPACE_LEAD_BYTE[codes[spaces + 1]]],
            self._encode_words,
        )

    def decode(self, packed_ids: pa.Array) -> list[bytes]:
        """Decode each sequence of packed token IDs to bytes. Raises an error for out-of-vocabulary IDs."""
        data, offsets = concat_texts(packed_ids)
        tokens = self._tokens.take(np.frombuffer(data, TOKEN_ID_DTYPE))
        if tokens.null_count:
            raise IndexError("some ids are not in the vocabulary")
        return concat_by_offsets(tokens, offsets // TOKEN_ID_DTYPE.itemsize)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        split_words = pa.array(
            list(map(_PRE_TOKEN_REGEX.findall, words)), pa.list_(pa.large_string())
        )
        pre_tokens = split_words.flatten().dictionary_encode()
        data, offsets = concat_texts(pre_tokens.dictionary)
        ids = np.array(self._replay_merges(data, offsets), np.int64)
        # A pre-token that is in the vocabulary maps directly to its ID, even if no merge sequence produces it.
        for start, end in pairwise(offsets.tolist()):
            if (token_id := self._ranks.get(data[start:end])) is not None:
                ids[start], ids[start + 1 : end] = token_id, _NONE
        token_starts = np.flatnonzero(ids != _NONE)
        encoded = array_from_buffer(
            ids[token_starts].astype(TOKEN_ID_DTYPE).tobytes(),
            np.searchsorted(token_starts, offsets) * TOKEN_ID_DTYPE.itemsize,
        )
        return concat_by_offsets(
            encoded.take(pre_tokens.indices), split_words.offsets.to_numpy()
        )

    def _replay_merges(self, data: bytes, offsets: np.ndarray) -> list[int]:
        """Apply merges to concatenated pre-tokens. Return the ID of the token starting at each byte, or ``_NONE``."""
        codes = np.frombuffer(data, np.uint8)
        boundary_mask = np.zeros(len(data) + 1, bool)
        boundary_mask[offsets] = True
        initial_ranks = np.where(
            boundary_mask[1:], _NONE, self._byte_pair_ids[codes, np.roll(codes, -1)]
        )
        sorted_positions = np.argsort(initial_ranks, kind="stable")[
            np.count_nonzero(initial_ranks == _NONE) :
        ]
        run_starts = find_run_starts(initial_ranks[sorted_positions])
        rank_heap = initial_ranks[sorted_positions[run_starts]].tolist()
        positions_by_rank = defaultdict(
            list,
            zip(
                rank_heap,
                (
                    positions.tolist()
                    for positions in np.split(sorted_positions, run_starts[1:])
                ),
            ),
        )

        # Tokens are indexed by start offset. ``merge_ranks`` holds the rank of each token's merge with the next.
        ids = self._byte_ids[codes].tolist()
        merge_ranks = initial_ranks.tolist()
        is_boundary = boundary_mask.tolist()
        length_by_start = [1] * len(data)
        length_by_end = [1] * (len(data) + 1)
        get_rank = self._ranks.get
        while rank_heap:
            rank = rank_heap[0]
            positions = positions_by_rank[rank]
            positions.sort(reverse=True)
            # If a merge enables one with a lower rank, apply the lower-ranked merge first.
            while positions and rank_heap[0] == rank:
                start = positions.pop()
                if merge_ranks[start] != rank:
                    continue
                middle = start + length_by_start[start]
                end = middle + length_by_start[middle]
                length_by_start[start] = length_by_end[end] = end - start
                ids[start] = rank
                ids[middle] = merge_ranks[middle] = merge_ranks[start] = _NONE
                affected_pairs = (
                    [] if is_boundary[start] else [(start - length_by_end[start], end)]
                )
                if not is_boundary[end]:
                    affected_pairs.append((start, end + length_by_start[end]))
                for left, right in affected_pairs:
                    merge_ranks[left] = new_rank = get_rank(data[left:right], _NONE)
                    if new_rank != _NONE:
                        if new_rank not in positions_by_rank:
                            heapq.heappush(rank_heap, new_rank)
                        positions_by_rank[new_rank].append(left)
            if rank_heap[0] == rank:
                del positions_by_rank[heapq.heappop(rank_heap)]
        return ids


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, and_decode: bool = False
) -> DataFrame:
    """Tokenize each row's full text into ``doc_id``, ``n_tokens`` and ``ids``, packed in the training file format.

    ``and_decode`` adds the ``decoded`` column of ``decode_ids`` in the same pass, to verify a lossless round trip.

    Null or empty text produces no token IDs. Merges of equal rank are applied left to right, and runtime is
    near-linear even for a very long word. Every input row produces one output row, including duplicates and rows
    with a null ``doc_id``. Other columns are ignored, and empty input produces empty output.
    """
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode(batches: Batches) -> Iterator[tuple]:
        for chunk in split_batches(batches, SLICE_BYTES):
            ids = pa.array(broadcast_codec.value.encode(chunk["text"]), pa.binary())
            decoded = [broadcast_codec.value.decode(ids)] if and_decode else []
            yield chunk["doc_id"], pc.binary_length(
                ids
            ).to_numpy() // TOKEN_ID_DTYPE.itemsize, ids, *decoded

    schema_ddl = (
        "doc_id bigint, n_tokens bigint, ids binary" + ", decoded binary" * and_decode
    )
    return map_batches(docs.select("doc_id", text_or_empty()), encode, schema_ddl)


def decode_ids(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return each row's ``doc_id`` and the bytes decoded from its packed ``ids``. Null ``ids`` decode as empty.

    ``decoded`` is binary because a truncated token sequence may end in the middle of a character.
    """
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)

    def decode(batches: Batches) -> Iterator[tuple]:
        for chunk in split_batches(batches, SLICE_BYTES, "ids"):
            yield chunk["doc_id"], broadcast_codec.value.decode(chunk["ids"])

    ids_df = encoded_df.select("doc_id", coalesce("ids", lit(b"")).alias("ids"))
    return map_batches(ids_df, decode, "doc_id bigint, decoded binary")
