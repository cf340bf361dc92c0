"""Suffix array deduplication: remove substrings of a minimum length that occur more than once in a corpus.

A suffix array over the whole corpus would be many times its size, so it is built in sparse, independent parts.

1. Select a content-defined anchor for each window of ``min_bytes`` (``suffix_arrays.find_anchored_contexts``).
   Equal windows have equal anchors, so unique anchors (the majority) are dropped here. Only hashes are shuffled.
2. Group identical contexts by 128 bits of hashes and mark all but the first as duplicates. This handles heavily
   duplicated text with a plain aggregation.
3. Send the distinct contexts of each anchor, with their bytes, to one task. Sort their suffixes and use the
   longest-previous-factor array to find which ones match an earlier suffix, and the length of each match.
4. Split skewed anchors, which have too many contexts for one task, by rerunning these steps on their contexts
   with longer anchors. In the worst case the anchor is the whole window, which step 2 resolves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    collect_list,
    collect_set,
    isnull,
    lit,
    nvl,
    octet_length,
    regexp_count,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from cabstand.llm.batches import (
    Batches,
    split_batches,
    concat_texts,
    map_batches,
    map_groups,
)
from cabstand.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    NON_WHITESPACE_PATTERN,
    key_to_doc_id,
    select_keyed_rows,
    select_keyed_texts,
)
from cabstand.llm.expressions import bind_once
from cabstand.llm.joins import skew_join, hint_shuffle_hash
from cabstand.llm.steps import materialize, stored
from cabstand.llm.suffix_arrays import (
    find_anchored_contexts,
    merge_spans,
    find_repeats_around_anchor,
)
from cabstand.llm.words import splitmix64_mix
from cabstand.operators.frames import union_all

# A repeat counts as a passage at 50 or more words, which rarely take fewer than 200 bytes. For scripts without
# spaces between words, twice that many bytes also qualifies. Shorter repeats are common phrases and are kept.
MIN_PASSAGE_WORDS = 50
MIN_PASSAGE_BYTES = 200

_SPAN_FIELDS = [*DOC_KEY, "start", "length"]
_SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, length int"
# Each time skewed anchors are split, the number of candidate anchors per window is divided by this factor.
_NARROWING_FACTOR = 8
_MAX_CONTINUATION_BYTES = 3


def find_repeated_passages(
    docs: DataFrame,
    min_bytes: int,
    keep_first: bool = True,
    group_rows: int = 20_000,
    and_clean: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` (``start``, ``length``) and the ``kept`` bytes per row.

    A byte is removed if it is part of a substring of ``min_bytes`` UTF-8 bytes that also occurs elsewhere, in the
    same text or another, including overlapping occurrences. With ``keep_first``, only earlier occurrences count,
    ordered by id and then position. Substrings never cross text boundaries and are matched against the original
    input. Spans are maximal and sorted. ``group_rows`` limits the number of contexts compared together in a task
    and does not affect the result.

    ``and_clean`` adds ``text`` with later copies of passages removed, i.e. the spans of at least
    ``MIN_PASSAGE_BYTES`` that satisfy ``is_passage``. This runs a second search, which is independent of
    ``min_bytes`` and ``keep_first``.

    Null, empty and too-short texts have nothing removed, and long texts are searched in full. Duplicate rows
    match each other, but since none of them is earlier, ``keep_first`` treats them all as the first occurrence.
    Null ids sort last, other columns are ignored, and empty input produces empty output.
    """
    spans = _find_spans_to_remove(docs, min_bytes, keep_first, group_rows)
    rows = (
        select_keyed_texts(docs)
        .join(hint_shuffle_hash(spans), DOC_KEY, "left")
        .withColumn("spans", nvl("spans", array()))
    )
    kept_bytes = bind_once(
        col("text").cast("binary"),
        lambda data: _concat_outside_spans(data, col("spans")).cast("binary"),
    )
    n_bytes = octet_length("text").cast("bigint")
    columns = [
        key_to_doc_id().alias("doc_id"),
        n_bytes.alias("n_bytes"),
        "spans",
        kept_bytes.alias("kept"),
    ]
    if and_clean:
        later_spans = _find_spans_to_remove(
            docs, MIN_PASSAGE_BYTES, keep_first=True, group_rows=group_rows
        )
        rows = rows.join(
            hint_shuffle_hash(later_spans.withColumnRenamed("spans", "later")),
            DOC_KEY,
            "left",
        )
        columns.append(
            _remove_spans(col("text"), col("later"), is_passage).alias("text")
        )
    return rows.select(*columns)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int,
    keep_first: bool = True,
    only: Callable[[Column], Column] | None = None,
    group_rows: int = 20_000,
) -> DataFrame:
    """Remove the spans found by ``find_repeated_passages`` from ``text``, preserving all rows and columns.

    If the ``only`` predicate is given, a span is removed only if its text satisfies it. Characters that straddle
    a span boundary are kept so that the text remains valid UTF-8. A null text stays null, and a fully removed
    text becomes empty.
    """
    spans = _find_spans_to_remove(docs, min_bytes, keep_first, group_rows)
    text = _remove_spans(col("row.text"), col("spans"), only)
    rows = select_keyed_rows(docs).join(hint_shuffle_hash(spans), DOC_KEY, "left")
    return rows.select(col("row").withField("text", text).alias("row")).select("row.*")


def is_passage(repeat: Column) -> Column:
    """Return whether a repeated text is long enough to count as a passage rather than a phrase."""
    n_words = regexp_count(repeat, lit(f"{NON_WHITESPACE_PATTERN}+"))
    return (n_words >= MIN_PASSAGE_WORDS) | (
        octet_length(repeat) >= 2 * MIN_PASSAGE_BYTES
    )


def _remove_spans(
    text: Column, spans: Column, only: Callable[[Column], Column] | None
) -> Column:
    """Remove the complete characters in spans that satisfy ``only``. The text is unchanged if ``spans`` is null."""

    def remove(data: Column) -> Column:
        aligned = F.filter(
            transform(spans, lambda span: _align_to_char_boundaries(data, span)),
            lambda span: span.length > 0,
        )
        selected = (
            F.filter(
                aligned, lambda span: only(_slice_text(data, span.start, span.length))
            )
            if only
            else aligned
        )
        return bind_once(
            selected, lambda removed_spans: _concat_outside_spans(data, removed_spans)
        )

    return when(isnull(spans), text).otherwise(bind_once(text.cast("binary"), remove))


def _slice_text(data: Column, start: Column, length: Column) -> Column:
    return substring(data, start + 1, length).cast("string")


def _concat_outside_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes before, between and after the spans into one string."""
    starts = array_prepend(transform(spans, lambda span: span.start + span.length), 0)
    ends = array_append(spans["start"], F.length(data))
    return array_join(
        zip_with(
            starts, ends, lambda start, end: _slice_text(data, start, end - start)
        ),
        "",
    )


def _align_to_char_boundaries(data: Column, span: Column) -> Column:
    """Shrink the span until both ends fall on UTF-8 character boundaries."""

    def skip_continuation_byte(pos: Column, step: Column) -> Column:
        is_continuation_byte = substring(data, pos + 1, 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        return when(is_continuation_byte, pos + step).otherwise(pos)

    start = aggregate(
        lit([1] * _MAX_CONTINUATION_BYTES), span.start, skip_continuation_byte
    )
    end = aggregate(
        lit([-1] * _MAX_CONTINUATION_BYTES),
        span.start + span.length,
        skip_continuation_byte,
    )
    return struct(start.alias("start"), (end - start).alias("length"))


@stored
def _find_spans_to_remove(
    docs: DataFrame, window: int, keep_first: bool, group_rows: int
) -> DataFrame:
    """Return the document key and ``spans`` for each text with at least one span to remove."""
    if window < 1:
        raise ValueError("min_bytes must be positive")
    segments = select_keyed_texts(docs).select(
        *DOC_KEY, lit(0).alias("base"), col("text").cast("binary")
    )
    choices, span_dfs = window - window // 4, []
    while segments is not None:
        new_spans, segments = _search_segments(
            segments, window, choices, keep_first, group_rows
        )
        span_dfs.append(new_spans)
        choices = max(choices // _NARROWING_FACTOR, 1)
    schema = f"{DOC_KEY_SCHEMA}, spans array<struct<start: int, length: int>>"
    spans_per_doc = (
        union_all(span_dfs)
        .groupBy(*DOC_KEY)
        .agg(collect_set(struct("start", "length")).alias("spans"))
    )
    return map_batches(spans_per_doc, _merge_spans, schema)


def _search_segments(
    segments: DataFrame, window: int, choices: int, keep_first: bool, group_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Run steps 1-3 on text segments starting at offset ``base``. Return the spans and any contexts left for step 4."""
    schema = (
        f"{_SPAN_SCHEMA}, base int, lead int, anchor bigint, context bigint, copies int"
    )
    occurrences = materialize(
        map_batches(
            segments, partial(_extract_contexts, window=window, choices=choices), schema
        )
    )
    local_duplicates = occurrences.filter("copies = 0")
    occurrences = occurrences.filter("copies > 0")
    anchors = materialize(
        occurrences.groupBy("anchor")
        .agg(F.sum("copies").alias("anchor_copies"))
        .filter("anchor_copies > 1")
    )
    candidates = materialize(
        skew_join(occurrences, anchors, ["anchor"], size="anchor_copies")
    )
    contexts = materialize(
        candidates.groupBy("anchor", "context").agg(
            F.sum("copies").alias("context_copies"),
            F.max("anchor_copies").alias("anchor_copies"),
            F.min(struct(*_SPAN_FIELDS, "base", "lead")).alias("first"),
        )
    )
    duplicate_contexts = contexts.filter("context_copies > 1").drop("anchor_copies")
    exact_duplicates = skew_join(
        candidates, duplicate_contexts, ["anchor", "context"], size="context_copies"
    )
    if keep_first:
        exact_duplicates = exact_duplicates.filter(
            "(doc, version, start) != (first.doc, first.version, first.start)"
        )

    is_skewed = (col("anchor_copies") > group_rows) & lit(choices > 1)
    to_compare = contexts.filter("context_copies < anchor_copies").select(
        "first.*", "anchor", is_skewed.alias("crowded")
    )
    context_texts = _with_context_bytes(to_compare, segments)
    remaining = None
    if not to_compare.filter("crowded").isEmpty():
        context_texts = materialize(context_texts)
        remaining = context_texts.filter("crowded").selectExpr(
            *DOC_KEY, "start AS base", "text"
        )
    compare = partial(_compare_contexts, window=window, keep_first=keep_first)
    matches = map_groups(
        context_texts.filter("NOT crowded"),
        ["anchor"],
        compare,
        _SPAN_SCHEMA,
        yields_rows=True,
    )
    return (
        union_all(
            spans.select(*_SPAN_FIELDS)
            for spans in (local_duplicates, exact_duplicates, matches)
        ),
        remaining,
    )


def _extract_contexts(batches: Batches, window: int, choices: int) -> Iterator[tuple]:
    """Yield each segment's distinct contexts with their ``copies`` count, and later copies as spans with count 0."""
    for chunk in split_batches(batches):
        data, offsets = concat_texts(chunk["text"])
        row_indices, starts, lengths, leads = find_anchored_contexts(
            data, offsets, window, choices
        )
        anchor_hashes = _hash_slices(
            data, starts + leads, starts + leads + window - choices + 1
        )
        context_hashes = _hash_slices(data, starts, starts + lengths)
        dedup_keys = context_hashes ^ splitmix64_mix(row_indices.astype(np.uint64))
        _, first_idx, counts = np.unique(
            dedup_keys, return_index=True, return_counts=True
        )
        order = np.argsort(first_idx)
        first_idx = first_idx[order]
        counts = counts[order]
        # Do not merge spans that are only adjacent, as they may belong to different segments.
        dup_starts, dup_ends = merge_spans(
            np.delete(starts, first_idx), np.delete(starts + lengths, first_idx), gap=-1
        )

        starts = np.append(starts[first_idx], dup_starts)
        lengths = np.append(lengths[first_idx], dup_ends - dup_starts)
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        doc, version, base = (
            chunk[name].to_numpy()[row_indices] for name in (*DOC_KEY, "base")
        )
        context_cols = (
            leads[first_idx],
            anchor_hashes[first_idx].view(np.int64),
            context_hashes[first_idx].view(np.int64),
            counts,
        )
        padded_cols = (np.pad(values, (0, len(dup_starts))) for values in context_cols)
        yield doc, version, base + starts - offsets[
            row_indices
        ], lengths, base, *padded_cols


def _hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    return np.array(
        [digest(data[start:end]) for start, end in zip(starts.tolist(), ends.tolist())],
        np.uint64,
    )


def _with_context_bytes(contexts: DataFrame, segments: DataFrame) -> DataFrame:
    """Slice each context's bytes from its segment. Contexts are grouped first so each segment is joined only once."""
    fields = ["start", "length", "lead", "anchor", "crowded"]
    per_segment = materialize(
        contexts.groupBy(*DOC_KEY, "base").agg(
            collect_list(struct(*fields)).alias("wanted")
        )
    )

    def slice_contexts(batches: Batches) -> Iterator[tuple]:
        for chunk in split_batches(batches):
            data, offsets = concat_texts(chunk["text"])
            row_indices = np.repeat(
                np.arange(len(chunk)), chunk["wanted"].value_lengths()
            )
            values = dict(zip(fields, chunk["wanted"].flatten().flatten()))
            starts = (
                values["start"].to_numpy()
                + (offsets[:-1] - chunk["base"].to_numpy())[row_indices]
            )
            texts = [
                data[start:end]
                for start, end in zip(
                    starts.tolist(), (starts + values["length"]).tolist()
                )
            ]
            yield *chunk.select(DOC_KEY).take(
                row_indices
            ).columns, *values.values(), texts

    schema = f"{_SPAN_SCHEMA}, lead int, anchor bigint, crowded boolean, text binary"
    return map_batches(
        segments.join(hint_shuffle_hash(per_segment), [*DOC_KEY, "base"]),
        slice_contexts,
        schema,
    )


def _compare_contexts(
    rows: Iterator[dict], window: int, keep_first: bool
) -> Iterator[tuple]:
    # Deduplicate by position: duplicate input rows produce the same context, which must not match itself.
    by_position = {
        (row["doc"], row["version"], row["start"] + row["lead"], row["start"]): row
        for row in rows
    }
    sorted_rows = [by_position[position] for position in sorted(by_position)]
    texts = [row["text"] for row in sorted_rows]
    leads = [row["lead"] for row in sorted_rows]
    for row_idx, start, end in find_repeats_around_anchor(
        texts, leads, window, keep_first
    ):
        row = sorted_rows[row_idx]
        yield row["doc"], row["version"], row["start"] + start, end - start


def _merge_spans(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        starts, lengths = (
            field.to_numpy().astype(np.int64)
            for field in batch["spans"].flatten().flatten()
        )
        # Encode the row index in the high bits so that a single merge handles all texts in the batch.
        starts += np.repeat(np.arange(len(batch)) << 32, batch["spans"].value_lengths())
        starts, ends = merge_spans(starts, starts + lengths)
        offsets = np.searchsorted(starts, np.arange(len(batch) + 1) << 32).astype(
            np.int32
        )
        spans = pa.StructArray.from_arrays(
            np.array([starts, ends - starts]).astype(np.int32), ["start", "length"]
        )
        yield batch["doc"], batch["version"], pa.ListArray.from_arrays(offsets, spans)
