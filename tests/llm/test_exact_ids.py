"""Ids above 2^53 keep all their digits, also beside rows without an id."""

import numpy as np

from casetrends.llm import personal_data, quality, secret_scan, similarity_join, substring_dedup

LARGE = 2 ** 60 + 1


def test_large_ids_beside_missing_ones(spark):
    """Made-up texts in one batch."""
    rows = [(LARGE, "key = " + "a1" * 20, "a"), (None, "key = " + "b2" * 20, "b"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    for found in (personal_data.find_personal_data(docs), quality.quality_scores(docs, quality.fit([], np.empty(0))),
                  similarity_join.near_duplicate_groups(docs), secret_scan.candidates(docs, "source"),
                  substring_dedup.cut_repeats(docs)):
        assert {r["doc_id"] for r in found.select("doc_id").collect()} == {LARGE, None}
