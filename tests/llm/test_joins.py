from __future__ import annotations

import pytest

from cabstand.llm.joins import bloom_prefilter


@pytest.mark.parametrize("words, most_others", [(500, 100), (1, 19_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_others
):
    df = spark.range(20_000).selectExpr("id", "string(id) AS name")
    filtered_df = bloom_prefilter(df, df.filter("id % 20 = 0"), ["id", "name"], words)
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 20 = 0)", "count_if(id % 20 > 0)"
    ).first()
    assert true_positives == 1_000 and false_positives <= most_others
    assert bloom_prefilter(df, df.limit(0), ["id"], words).isEmpty()
