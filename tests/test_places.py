"""The index of partitions, and runs that read only the partitions they need."""

import re
from datetime import datetime, timezone

from pitchmart.operators import Warehouse
from pitchmart.plans import jobs
from pitchmart.plans.raw import upsert_keyed_rows
from pitchmart.sources import read_source

ITEM = "id string, situationId string, createdAt string, updatedAt string, speed double"


# Made-up items: an id, its parent, its day of July 2024 and a value.
def items(spark, *rows):
    at = lambda day: None if day is None else f"2024-07-{day:02d}T00:00:00Z"
    return spark.createDataFrame([(i, parent, at(day), "2024-07-01T00:00:00Z", float(v)) for i, parent, day, v in rows], ITEM)


def stored(wh):
    return {r.id: (r._created_day, r.speed) for r in wh.read_all("raw_sequences").collect()}


def scanned_partitions(df, column="_created_day"):
    """Values of a partition column that the plan's filters let through."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"PartitionFilters: \[([^]]*)\]", plan)


def test_upsert_touches_only_the_days_of_its_items(spark):
    wh = Warehouse.fresh(spark, "test_places")
    upsert_keyed_rows(wh, "raw_sequences", items(spark, *[(f"p{d}", f"s{d % 3}", d, d) for d in range(1, 21)], ("undated", "s0", None, 0)))
    before = {f for f in wh.read_all("raw_sequences").inputFiles()}
    # p3 comes back with another creation time, p5 without one; both stay where they are.
    upsert_keyed_rows(wh, "raw_sequences", items(spark, ("p3", "s9", 19, 33), ("p5", "s2", None, 55), ("new", "s1", 7, 77)))
    got = stored(wh)
    assert {k: got[k] for k in ("p3", "p5", "new")} == {"p3": ("20240703", 33), "p5": ("20240705", 55), "new": ("20240707", 77)}
    assert len(got) == 22 and got["p7"] == ("20240707", 7) and got["undated"] == (None, 0)
    changed = {re.search(r"_created_day=(\w+)", f)[1] for f in before - set(wh.read_all("raw_sequences").inputFiles())}
    assert changed <= {"20240703", "20240705", "20240707", "20240719", "__HIVE_DEFAULT_PARTITION__"}


def test_runs_on_found_partitions_equal_one_run_over_everything(spark, small):
    """Raw tables after many runs equal those of a single load of all landings."""
    wh = Warehouse.fresh(spark, "test_places_runs")
    jobs.replay_runs(spark, small, wh, ["20240701_00", "20240901_00", "20240915_00", "20241201_00"])
    whole = Warehouse.fresh(spark, "test_places_whole")
    landed = {n: read_source(spark, small, n) for n in ("users", "games", "situations", "sequences")}
    jobs.apply_landings(whole, landed, datetime(2024, 12, 1, tzinfo=timezone.utc))
    for table in ("raw_games", "raw_situations", "raw_sequences"):
        a, b = wh.read(table), whole.read(table)
        assert a.count() == b.count() and a.exceptAll(b).isEmpty(), table
    ids = [w.read("fact_pitching").select("pitching_id") for w in (wh, whole)]
    assert ids[0].exceptAll(ids[1]).isEmpty() and ids[1].exceptAll(ids[0]).isEmpty()
    assert "_created_day" in wh.read_all("fact_pitching").columns
