"""Physical plan checks: pushdown, pruning and shuffle counts stay as designed."""

import re

from tarmac.plans import gold, governance
from tarmac.plans.airline import Lake


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|SinglePartition|rangepartitioning)", plan))


def test_booking_history_shuffles_twice_and_prunes(spark, sf_small):
    plan = _plan(Lake.from_raw(spark, sf_small).silver("bookings"))
    # One hash-combined shuffle to collapse repeats, one per-key shuffle for all windows.
    assert _exchanges(plan) == 2
    assert "PushedFilters: [IsNotNull(booking_id), IsNotNull(last_updated)]" in plan
    scan = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "_rescued_data" not in scan


def test_bookings_are_sorted_by_hash_before_id(spark, sf_small):
    """Booking ids begin alike, so that sorting by their text alone compares them whole."""
    lake = Lake.from_raw(spark, sf_small)
    for bookings in (lake.silver("bookings"), lake.fact()):
        sorts = re.findall(r"\bSort \[(\w+)#\d+L? ASC", _plan(bookings))
        assert sorts[0] != "booking_id"  # the last sort; the few rows of hot keys are sorted before


def test_revenue_pre_aggregates_the_fact_per_flight(spark, sf_small):
    plan = _plan(gold.revenue_by_airline(spark, sf_small))
    assert "SortMergeJoin" not in plan or "BroadcastHashJoin" in plan
    assert re.search(r"HashAggregate\(keys=\[flight_id#\d+\], functions=\[partial_count", plan)


def test_access_audit_never_shuffles_the_read_log(spark, sf_small):
    plan = _plan(governance.access_audit(spark, sf_small))
    assert plan.count("BroadcastHashJoin") == 6 and "SortMergeJoin" not in plan
    read_scan = [line for line in plan.splitlines() if "table_reads" in line]
    assert read_scan and not any("Exchange" in line for line in read_scan)


def test_stored_tables_are_partitioned(spark, sf_small):
    for job, column in ((gold.fact_bookings, "booking_date"), (gold.silver_flights, "flight_date")):
        files = job(spark, sf_small).inputFiles()
        assert files and all(f"/{column}=" in f for f in files)
