from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from cabstand.llm import queries
from cabstand.llm.components import connected_components
from cabstand.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    merge_sketches,
)
from cabstand.llm.neighbourhoods import JaccardJoin
from cabstand.llm.set_join import find_similar_sets
from cabstand.llm.shingles import NUM_COUNTERS, compress_sketch
from tests.llm.corpora import (
    Document,
    create_documents_df,
    replace_random_words,
    id_order,
    split_lowercase_words,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "component_size"]


def brute_force_components(rows: list[Document], join: JaccardJoin) -> list[tuple]:
    """Return each row's ID, shingle count, component ID, component size and link count by checking all overlapping pairs."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for i, (_, text) in enumerate(rows):
        words = split_lowercase_words(text)
        starts = range(max(len(words) - join.shingle_words + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + join.shingle_words]) for start in starts}
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(i)
    components = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for i, shingles in enumerate(shingle_sets):
        for j, overlap in Counter(
            j for shingle in shingles for j in inverted_index[shingle]
        ).items():
            if j != i and overlap >= join.threshold * (
                len(shingles) + len(shingle_sets[j]) - overlap
            ):
                link_counts[i] += 1
                for member in (merged := components[i] | components[j]):
                    components[member] = merged
    return [
        (
            doc_id,
            len(shingles),
            min((rows[member][0] for member in members), key=id_order),
            len(members),
            link_counts[i],
        )
        for i, ((doc_id, _), shingles, members) in enumerate(
            zip(rows, shingle_sets, components)
        )
    ]


def generate_near_duplicate_documents(seed: int) -> list[Document]:
    """Generate exact duplicates, variants above and below the threshold, chains of variants, and texts with shared boilerplate."""
    rng = random.Random(seed)
    texts = []
    boilerplate = generate_text(0, 60)
    for cluster in range(25):
        texts.append(
            generate_text(seed + cluster + 1, rng.choice([3, 8, 30, 120, 700]))
        )
        for _ in range(rng.randrange(6)):
            words = replace_random_words(
                rng.choice(texts[-2:]),
                rng.random(),
                rng.randrange(2 + len(texts[-1]) // 200),
            ).split()
            texts.append(" ".join(words[rng.randrange(1 + len(words) // 8) :]))
    texts += [
        f"{boilerplate} {generate_text(500 + i, rng.randrange(20))}" for i in range(40)
    ]
    texts += [replace_random_words(generate_text(99, 100), i, i % 4) for i in range(60)]
    return list(zip(rng.sample(range(900), len(texts)), texts))


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(1)])
def test_set_join_finds_exactly_the_similar_pairs(threshold):
    rng = random.Random(4)
    sets = sorted(
        (set(rng.sample(range(11), rng.randint(1, 11))) for _ in range(200)), key=len
    )
    actual = find_similar_sets(
        [np.array(sorted(elements)) for elements in sets],
        threshold,
        lambda _, candidates: candidates,
    )
    assert {(i, j) for i, matches in actual for j in matches} == {
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])
    }


@pytest.mark.parametrize("task_edges", [2, 100])
def test_connected_components_handles_chain_and_star_graphs(spark, task_edges):
    edges = [
        *((node, node + 1) for node in range(20)),
        *((100, node) for node in range(101, 110)),
        (7, 6),
        (50, 50),
    ]
    roots = dict(
        collect_sorted_rows(
            connected_components(
                create_df(spark, {"node": "bigint", "other": "bigint"}, edges),
                task_edges,
            )
        )
    )
    assert (
        sorted(Counter(roots.values()).values()) == [10, 21]
        and roots[0] == roots[20] != roots[100]
    )


@pytest.mark.parametrize("per_sum", [2, 16])
def test_merged_sketch_is_independent_of_fan_in(spark, per_sum):
    counts = np.arange(NUM_COUNTERS) % 1_000
    sketches_df = spark.createDataFrame(
        [(compress_sketch(counts << shift),) for shift in range(0, 40, 8)],
        "sketch binary",
    )
    assert np.array_equal(
        merge_sketches(sketches_df.repartition(5), per_sum), counts * 0x0101010101
    )


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(), JaccardJoin(2, Fraction(1, 2), block_tokens=2_000, hot_list=5)],
)
def test_links_and_components_match_brute_force(spark, join):
    rows = [*generate_near_duplicate_documents(1), *make_edge_case_documents()]
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), join, count_links=True
    )
    assert_same_rows(
        collect_sorted_rows(result_df, *RESULT_COLUMNS, "n_links"),
        brute_force_components(rows, join),
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_posting_lists_and_skipped_blocks_preserve_components(spark):
    rows = generate_near_duplicate_documents(2)
    join = JaccardJoin(block_tokens=1_000, hot_list=5)
    result_df = find_near_duplicates(create_documents_df(spark, rows), join)
    assert_same_rows(
        collect_sorted_rows(result_df, *RESULT_COLUMNS),
        [row[:-1] for row in brute_force_components(rows, join)],
    )


def test_dedup_uses_inclusive_threshold_and_keeps_one_row_per_component(spark):
    rows = [
        (3, "a b c d e f g h i"),
        (2, "A b c d e f g h"),
        (5, "k l m n o p q r"),
        (6, "k l m n o p q"),
    ]
    docs_df = create_documents_df(
        spark, [*rows, (7, "É"), (8, "é"), (9, None), (10, ""), (2, "A b c d e f g h")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        docs_df.filter("doc_id != 3").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [row[:-1] for row in brute_force_components(rows, JaccardJoin())]
    assert_same_rows(
        collect_sorted_rows(queries.jaccard_join(spark, sample_dir), *RESULT_COLUMNS),
        expected,
    )
