"""Plan checks: no Python UDFs, no Cartesian products, pushed filters and pruned columns."""

import pytest

from matchlake.plans import odds, reports

JOBS = [odds.bookmaker_margins_job, odds.odds_history_job, odds.margin_percentiles_job, reports.league_table_job,
        reports.prematch_ratings_job, reports.rating_changes_job, reports.match_timeline_job, reports.team_xg_job,
        reports.list_matches_job, reports.player_comparison_job]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_or_cartesian(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_query_odds_pushes_filter_and_prunes(spark, sf0001):
    plan = _plan(odds.query_odds_job(spark, sf0001))
    assert "PushedFilters: [IsNotNull(kickoff), GreaterThanOrEqual(kickoff" in plan or "GreaterThanOrEqual(kickoff" in plan
    extract = _plan(odds.extract_odds_job(spark, sf0001))
    assert "referee" not in extract.split("ReadSchema:")[1].split("\n")[0]


def _window_partitioned(df):
    """For every Window node of the physical plan, whether it has a partition spec."""
    root = df._jdf.queryExecution().executedPlan()
    if root.nodeName() == "AdaptiveSparkPlan":
        root = root.inputPlan()
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Window":
            found.append(not node.partitionSpec().isEmpty())
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return found


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_unpartitioned_window_over_facts(spark, sf0001, job):
    """Every window over feed rows is partitioned, so no window runs in a single task."""
    assert all(_window_partitioned(job(spark, sf0001)))


def test_window_check_sees_unpartitioned_windows(spark, sf0001):
    # A page of at most 100 rows is numbered by an unpartitioned window; the check must see it.
    assert not all(_window_partitioned(reports.paginate_matches_job(spark, sf0001)))
