"""Daily stock of the funnel stages."""

from crmlens import jobs


def test_moves_are_dealt_out_before_they_are_sorted(spark, tiny):
    """A task that reads very many moves must not sort them all to combine the few of one deal and day."""
    plan = jobs.funnel_daily_stock(spark, tiny)._jdf.queryExecution().executedPlan().toString().splitlines()
    last_moves = [i for i, line in enumerate(plan) if "SortAggregate" in line and "max(struct(time" in line]
    dealt = next(i for i, line in enumerate(plan) if "REPARTITION_BY_COL" in line)
    assert last_moves and max(last_moves) < dealt  # a plan lists its last steps first
