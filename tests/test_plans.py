"""Check physical query plans for scans, shuffles and sorts that would not scale."""

import pytest

from tests.support import executed_plan
from wattledger.analytics import queries as analytics
from wattledger.models import queries as models
from wattledger.pages.candidates import page_candidates
from wattledger.sources.tables import read_table


@pytest.mark.parametrize("query", [analytics.buyer_value_picks, analytics.buyer_finder])
def test_ranking_does_not_rescan_snapshot_history(spark, small_dir, query):
    assert "FileScan" not in executed_plan(query(spark, small_dir))


def test_fair_price_model_broadcasts_instead_of_shuffling_by_kind(spark, small_dir):
    plan = executed_plan(models.fair_price_model(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_page_limit_sorts_within_range_slices(spark, small_dir):
    plan = executed_plan(
        page_candidates(read_table(spark, small_dir, "tracker_feed"), limit=2000)
    )
    sort_nodes = [
        line for line in plan.splitlines() if "Sort [" in line and "line_id" in line
    ]
    assert sort_nodes and all("_slice" in line for line in sort_nodes)
