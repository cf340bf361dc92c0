from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import pytest

from cabstand.llm import queries
from cabstand.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from cabstand.llm.suffix_arrays import longest_previous_factors
from tests.llm.corpora import (
    Document,
    create_documents_df,
    replace_random_words,
    id_order,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force_repeated_spans(
    rows: list[Document], window: int, keep_first: bool
) -> list[tuple]:
    """Return each row's ID, repeated spans and remaining bytes by indexing every byte window."""
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_index = defaultdict(list)
    for row_idx, data in enumerate(encoded_texts):
        for start in range(len(data) - window + 1):
            window_index[data[start : start + window]].append(
                ((id_order(rows[row_idx][0]), start), row_idx)
            )
    masks = [bytearray(len(data)) for data in encoded_texts]
    for occurrences in (
        occurrences for occurrences in window_index.values() if len(occurrences) > 1
    ):
        first_position = min(occurrences)[0]
        for position, row_idx in occurrences:
            if not (keep_first and position == first_position):
                masks[row_idx][position[1] : position[1] + window] = b"\1" * window
    return [
        (
            doc_id,
            [(run.start(), len(run[0])) for run in re.finditer(b"\1+", mask)],
            bytes(byte for byte, removed in zip(data, mask) if not removed),
        )
        for (doc_id, _), data, mask in zip(rows, encoded_texts, masks)
    ]


def brute_force_remove_repeats(rows: list[Document]) -> list[tuple]:
    """Return each row's removed byte count and cleaned text, keeping the first occurrence of each passage."""
    cleaned = []
    for (_, text), (_, spans, _) in zip(
        rows, brute_force_repeated_spans(rows, 200, keep_first=True)
    ):
        remaining = data = (text or "").encode()
        for start, length in reversed(spans):
            passage = data[start : start + length].decode(errors="ignore").encode()
            if len(passage.split()) >= 50 or len(passage) >= 400:
                offset = data.index(passage, start)
                remaining = remaining[:offset] + remaining[offset + len(passage) :]
        cleaned.append((len(data) - len(remaining), remaining.decode()))
    return cleaned


def assert_matches_brute_force(
    spark, rows: list[Document], window: int, keep_first: bool, **options
) -> None:
    result_rows = find_repeated_passages(
        create_documents_df(spark, rows), window, keep_first, **options
    ).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    ]
    assert_same_rows(actual, brute_force_repeated_spans(rows, window, keep_first))


def generate_repetitive_documents(seed: int) -> list[Document]:
    """Generate short texts over a small alphabet, with character runs, periodic patterns and shared substrings."""
    rng = random.Random(seed)
    texts = ["ab" * 40, "a" * 70]
    while len(texts) < 150:
        source = rng.choice(texts)
        substring = source[rng.randrange(len(source) + 1) :][: rng.randrange(60)]
        prefix, suffix = (
            "".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(2)
        )
        texts.append(prefix + substring * rng.randint(1, 2) + suffix)
    return list(zip(rng.sample(range(500), len(texts)), texts))


def test_longest_previous_factors_match_brute_force():
    text = "".join(random.Random(0).choices("ab", k=200))
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])

    def lcp_length(i: int, j: int) -> int:
        return len(os.path.commonprefix([text[i:], text[j:]]))

    factors = longest_previous_factors(
        suffix_array, list(map(lcp_length, suffix_array, suffix_array[1:]))
    )
    assert factors == [
        max((lcp_length(start, earlier) for earlier in range(start)), default=0)
        for start in suffix_array
    ]


@pytest.mark.parametrize(("window", "keep_first"), [(1, True), (9, False), (24, True)])
def test_repetitive_texts_match_brute_force(spark, window, keep_first):
    assert_matches_brute_force(
        spark, generate_repetitive_documents(window), window, keep_first
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("keep_first", [False, True])
def test_splitting_skewed_anchors_preserves_result(spark, keep_first):
    passage = generate_text(1, 40)
    skewed_rows = [
        (
            1_000 + seed,
            f"{generate_text(seed, 12, 20)} {replace_random_words(passage, seed, seed % 2)} end",
        )
        for seed in range(40)
    ]
    assert_matches_brute_force(
        spark,
        [*skewed_rows, *generate_repetitive_documents(3), *make_edge_case_documents()],
        30,
        keep_first,
        group_rows=3,
    )


def test_removes_later_occurrences_without_splitting_multibyte_characters(spark):
    # In UTF-8, the accented letters before the passage share their last byte, and those after it share their first.
    docs_df = create_documents_df(
        spark,
        [
            (2, "xé shared words ñy"),
            (1, "xĩ shared words óy"),
            (3, None),
            (4, " shared words "),
        ],
    )
    cleaned_df = remove_repeated_passages(docs_df, 10)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (1, "xĩ shared words óy"),
        (2, "xéñy"),
        (3, None),
        (4, ""),
    ]
    assert (
        collect_sorted_rows(cleaned_df.drop("text"))
        == collect_sorted_rows(docs_df.drop("text"))
        and cleaned_df.columns == docs_df.columns
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(create_documents_df(spark, []), 10).count() == 0


def test_query_matches_brute_force(spark, tiny_dir):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{tiny_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            sum(length for _, length in spans),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (_, text), (doc_id, spans, remaining) in zip(
            rows, brute_force_repeated_spans(rows, 400, keep_first=False)
        )
    ]
    expected = [
        (*metrics, *cleaned)
        for metrics, cleaned in zip(expected, brute_force_remove_repeats(rows))
    ]
    assert_same_rows(
        collect_sorted_rows(queries.suffix_array_dedup(spark, tiny_dir)), expected
    )


def test_query_removes_fifty_word_passages_shorter_than_window(spark, tmp_path):
    # Synthetic test data.
    passage = " ".join(f"é{i:03d}" for i in range(50))
    short_passage = " ".join(f"p{i:03d}" for i in range(49))
    assert 200 < len(short_passage) < len(passage.encode()) < 400
    unchanged_rows = [
        (1, f"<{passage}>"),
        (3, f"({short_passage})"),
        (3, f"[{short_passage}]"),
        (4, None),
        (5, "own"),
        (5, "own"),
    ]
    cases = [(doc_id, text, text or "") for doc_id, text in unchanged_rows]
    cases += [(2, f"before\n{passage}\nafter", "before\n\nafter"), (None, passage, "")]
    create_documents_df(spark, [case[:2] for case in cases]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = []
    for doc_id, text, cleaned_text in cases:
        data = (text or "").encode()
        digest = hashlib.sha256(data).hexdigest()
        expected.append(
            (
                doc_id,
                len(data),
                0,
                0,
                digest,
                len(data) - len(cleaned_text.encode()),
                cleaned_text,
            )
        )
    assert_same_rows(
        collect_sorted_rows(queries.suffix_array_dedup(spark, str(tmp_path))), expected
    )
