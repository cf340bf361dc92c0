"""Update token counts incrementally as a text is edited, without re-encoding the whole text.

Each text is split into leaves of a few dozen pre-tokens. Two segment trees sum the leaves' character and token
counts. An edit locates the affected leaves in the character tree, re-encodes only those, and updates their ancestors.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform

from cabstand.llm.batches import Batches, split_batches, map_batches
from cabstand.llm.bpe import SLICE_BYTES, BytePairCodec
from cabstand.llm.documents import text_or_empty
from cabstand.llm.vocabulary import TOKEN_ID_DTYPE

EDITS_TYPE = "array<struct<start: bigint, length: bigint, replacement: string>>"

# Matches where ``bpe.SPLIT_PATTERN`` always ends a pre-token, so each side can be pre-tokenized independently.
_SAFE_SPLIT_PATTERN = regex.compile(r"\S(?=\s)|\p{L}(?!\p{L})|\p{N}(?!\p{N})")
_TOKEN_COUNT_SCHEMA = (
    "doc_id bigint, text string, n_tokens bigint, n_tokens_before bigint, n_reencoded bigint, "
    "char_sums array<int>, token_sums array<int>"
)


def count_tokens(
    docs_df: DataFrame,
    codec: BytePairCodec,
    edits: str | None = None,
    leaf_chars: int = 256,
) -> DataFrame:
    """Count each row's tokens and build its segment trees, then apply the ``edits`` column, if given, as in ``recount``.

    Returns one row per input row with ``doc_id``, ``text``, ``n_tokens``, the pre-edit count ``n_tokens_before``,
    the number of re-encoded characters ``n_reencoded``, and the trees ``char_sums`` and ``token_sums``. Persist
    the result to pass it to ``recount`` later.

    Null text is treated as empty and has no tokens. Long texts are never truncated. Null IDs and duplicate rows
    are preserved, other columns are ignored, and empty input produces empty output.
    """
    return _compute_token_counts(docs_df, [], codec, edits, leaf_chars)


def recount(
    counts_df: DataFrame,
    codec: BytePairCodec,
    edits: str = "edits",
    leaf_chars: int = 256,
) -> DataFrame:
    """Apply the ``edits`` column, of type ``EDITS_TYPE``, to the output of ``count_tokens`` or ``recount``.

    Edits apply sequentially, each replacing ``length`` code points from the zero-based ``start``. Ranges are
    clamped to the text. A null replacement deletes, a null length inserts, and a null edit or null start is a
    no-op. The result always matches a full recount of the edited text.
    """
    return _compute_token_counts(
        counts_df, ["char_sums", "token_sums"], codec, edits, leaf_chars
    )


def _compute_token_counts(
    df: DataFrame,
    tree_columns: list[str],
    codec: BytePairCodec,
    edits: str | None,
    leaf_chars: int,
) -> DataFrame:
    broadcast_codec = df.sparkSession.sparkContext.broadcast(codec)

    def count_leaf_tokens(leaf_lists: list[list[str]]) -> list[np.ndarray]:
        encoded = broadcast_codec.value.encode(
            pa.array(
                [leaf for leaves in leaf_lists for leaf in leaves], pa.large_string()
            )
        )
        counts = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // TOKEN_ID_DTYPE.itemsize
        )
        return np.split(counts, np.cumsum([len(leaves) for leaves in leaf_lists])[:-1])

    def build_counters(batch: pa.RecordBatch) -> list[_IncrementalTokenCounter]:
        texts = batch["text"].to_pylist()
        if tree_columns:
            trees = (
                [_SegmentTree(nodes) for nodes in batch[name].to_pylist()]
                for name in tree_columns
            )
            return list(map(_IncrementalTokenCounter, texts, *trees))
        leaf_lists = [_split_into_leaves(text, leaf_chars) for text in texts]
        char_trees = (
            _SegmentTree.over(list(map(len, leaves))) for leaves in leaf_lists
        )
        return list(
            map(
                _IncrementalTokenCounter,
                texts,
                char_trees,
                (
                    _SegmentTree.over(counts.tolist())
                    for counts in count_leaf_tokens(leaf_lists)
                ),
            )
        )

    def count_and_edit(batches: Batches) -> Iterator[tuple]:
        for batch in split_batches(batches, SLICE_BYTES):
            counters = build_counters(batch)
            # Apply edits in lockstep across texts, so that one pass over the BPE merges covers all of them.
            pending = list(zip(counters, batch["edits"].to_pylist()))
            for edit_index in count():
                if not (
                    pending := [
                        (counter, doc_edits)
                        for counter, doc_edits in pending
                        if edit_index < len(doc_edits)
                    ]
                ):
                    break
                leaf_ranges, leaf_lists = zip(
                    *(
                        counter.edit(doc_edits[edit_index], leaf_chars)
                        for counter, doc_edits in pending
                    )
                )
                for (counter, _), *leaf_update in zip(
                    pending, leaf_ranges, leaf_lists, count_leaf_tokens(leaf_lists)
                ):
                    counter.replace_leaves(*leaf_update)
            yield batch["doc_id"], *zip(*(counter.as_row() for counter in counters))

    def normalize_edit(edit: Column) -> Column:
        length = coalesce(edit["length"], lit(0))
        replacement = coalesce(edit["replacement"], lit(""))
        return struct(
            edit["start"].alias("start"),
            length.alias("length"),
            replacement.alias("replacement"),
        )

    empty_edits = array().cast(EDITS_TYPE)
    valid_edits = transform(
        F.filter(
            col(edits) if edits else empty_edits, lambda edit: edit["start"].isNotNull()
        ),
        normalize_edit,
    )
    input_df = df.select(
        "doc_id",
        text_or_empty(),
        *tree_columns,
        coalesce(valid_edits, empty_edits).alias("edits"),
    )
    return map_batches(input_df, count_and_edit, _TOKEN_COUNT_SCHEMA)


def _split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split text into leaves, each ending at the first safe split point after ``leaf_chars`` characters."""
    leaves, start = [], 0
    while start < len(text):
        split_match = _SAFE_SPLIT_PATTERN.search(text, start + leaf_chars - 1)
        end = split_match.end() if split_match else len(text)
        leaves.append(text[start:end])
        start = end
    return leaves


class _SegmentTree:
    """Array-backed segment tree: node ``i`` is the sum of nodes ``2i`` and ``2i + 1``, and leaves are stored last."""

    def __init__(self, nodes: list[int]):
        self.nodes = nodes

    @classmethod
    def over(cls, leaves: list[int]) -> _SegmentTree:
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [0] * capacity + leaves + [0] * (capacity - len(leaves))
        for node in range(capacity - 1, 0, -1):
            nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
        return cls(nodes)

    @property
    def total(self) -> int:
        return self.nodes[1]

    def locate(self, offset: int) -> tuple[int, int, int]:
        """Return the index, start offset and end offset of the leaf containing or nearest to ``offset``."""
        offset = min(max(offset, 0), self.total - 1)
        capacity = len(self.nodes) // 2
        node, prefix_sum = 1, 0
        while node < capacity:
            node *= 2
            if prefix_sum + self.nodes[node] <= offset:
                prefix_sum += self.nodes[node]
                node += 1
        return node - capacity, prefix_sum, prefix_sum + self.nodes[node]

    def replace(self, leaf_range: range, values: list[int]) -> None:
        """Replace the leaves in ``leaf_range`` with ``values``, rebuilding the tree only if they do not fit."""
        capacity = len(self.nodes) // 2
        first = capacity + leaf_range[0]
        last = capacity + leaf_range[-1]
        self.nodes[first : last + 1] = values + [0] * (len(leaf_range) - len(values))
        if len(values) > len(leaf_range):
            self.nodes = _SegmentTree.over(
                [leaf for leaf in self.nodes[capacity:] if leaf]
            ).nodes
            return
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.nodes[node] = self.nodes[2 * node] + self.nodes[2 * node + 1]


class _IncrementalTokenCounter:
    """Holds a text and its segment trees. Call ``edit``, count the new leaves' tokens, then call ``replace_leaves``."""

    def __init__(self, text: str, char_tree: _SegmentTree, token_tree: _SegmentTree):
        self.text = text
        self.chars = char_tree
        self.tokens = token_tree
        self.tokens_before = token_tree.total
        self.reencoded = 0

    def as_row(self) -> tuple:
        return (
            self.text,
            self.tokens.total,
            self.tokens_before,
            self.reencoded,
            self.chars.nodes,
            self.tokens.nodes,
        )

    def edit(self, edit: Mapping, leaf_chars: int) -> tuple[range, list[str]]:
        """Apply an edit to the text and return the range of stale leaves and their replacements."""
        start = min(max(edit["start"], 0), len(self.text))
        end = min(max(edit["start"] + edit["length"], start), len(self.text))
        # Include one extra character on each side so the region's boundaries fall between unedited characters.
        first_leaf, region_start, _ = self.chars.locate(start - 1)
        last_leaf, _, region_end = self.chars.locate(end)
        region = (
            self.text[region_start:start]
            + edit["replacement"]
            + self.text[end:region_end]
        )
        self.text = self.text[:region_start] + region + self.text[region_end:]
        self.reencoded += len(region)
        leaf_range = range(first_leaf, last_leaf + 1)
        # Leaves may grow to twice their target size before splitting, so most edits avoid rebuilding the tree.
        chars_per_leaf = len(region) // len(leaf_range) + 1
        return leaf_range, _split_into_leaves(
            region, chars_per_leaf if chars_per_leaf <= 2 * leaf_chars else leaf_chars
        )

    def replace_leaves(
        self, leaf_range: range, leaves: Sequence[str], token_counts: np.ndarray
    ) -> None:
        self.chars.replace(leaf_range, list(map(len, leaves)))
        self.tokens.replace(leaf_range, token_counts.tolist())
