"""Test that results are unchanged when stages are recomputed after losing shuffle output."""

import pytest

from leadloom.llm import queries
from leadloom.llm.conversations import repair_conversations, summarize_repairs
from tests import plain


def repairs_in_small_pieces(spark, data_dir):
    turns = queries.read_table(spark, data_dir, "conversations")
    return summarize_repairs(repair_conversations(turns, piece_rows=3))


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.substring_dedup,
        queries.near_copy_groups,
        queries.centroid_clusters,
        queries.archived_pages,
        repairs_in_small_pieces,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_dir, request, query
):
    expected = plain.bag(query(spark, sample_dir).toArrow())
    failing_spark = request.getfixturevalue("failing_cluster")
    assert plain.bag(query(failing_spark, sample_dir).toArrow()) == expected
