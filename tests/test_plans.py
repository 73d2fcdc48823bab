"""Plan shapes the operators rely on at scale, read from ``explain("formatted")``.

The lap table is the largest and is never sorted for an aggregation: the
first aggregate above every scan of it must be a hash aggregate.  The loader
combines repeated rows before its first shuffle.
"""

from __future__ import annotations

import os
import re

import pytest

from racelens.operators import leadership, pace, timing
from racelens.plans import season_summary
from racelens.sources.loader import flag_orphans, orphan_keys
from racelens.sources.tables import RAW_TABLES, read_table

from .conftest import data_root

LAP_QUERIES = [
    timing.run_driver_laptime_performance,
    timing.run_fastest_avg_laps,
    timing.run_fastest_lap_records,
    leadership.run_driver_laps_led,
    leadership.run_race_lead_changes,
    season_summary.run_driver_season_summary,
]

NODE = re.compile(r"^(?P<indent>[\s:|+-]*?)(?P<name>[A-Za-z][\w ]*?) \((?P<id>\d+)\)$")


def formatted_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def plan_nodes(text: str):
    """(depth, name, id) of each node of the plan tree, in print order."""
    tree = text.split("\n\n")[0].splitlines()[1:]
    nodes = []
    for line in tree:
        m = NODE.match(line.rstrip())
        if m:
            nodes.append((len(m.group("indent")), m.group("name").strip().lstrip("* "),
                          m.group("id")))
    return nodes


def scanned_file(text: str, node_id: str) -> str:
    block = re.search(rf"^\({node_id}\) Scan parquet.*?Location: ([^\n]*)", text, re.S | re.M)
    return block.group(1) if block else ""


def first_aggregate_above(nodes, index: int) -> str | None:
    depth = nodes[index][0]
    for d, name, _ in reversed(nodes[:index]):
        if d < depth:
            depth = d
            if name.endswith("Aggregate"):
                return name
    return None


@pytest.mark.parametrize("job", LAP_QUERIES, ids=lambda j: j.__name__)
def test_lap_table_is_hash_aggregated(spark, capsys, job):
    text = formatted_plan(job(spark, os.path.join(data_root(), "odd")), capsys)
    nodes = plan_nodes(text)
    lap_scans = [i for i, (_, name, node_id) in enumerate(nodes)
                 if name == "Scan parquet" and "lap_times" in scanned_file(text, node_id)]
    assert lap_scans
    for i in lap_scans:
        assert first_aggregate_above(nodes, i) == "HashAggregate"


def test_lead_changes_push_the_position_filter(spark, capsys):
    text = formatted_plan(leadership.run_race_lead_changes(
        spark, os.path.join(data_root(), "odd")), capsys)
    assert "EqualTo(position,1)" in text


def nodes_up_to_first_aggregate(nodes, index: int) -> list[str]:
    """Names of the nodes from a leaf up to (and including) its first aggregate ancestor."""
    depth, path = nodes[index][0], []
    for d, name, _ in reversed(nodes[:index]):
        if d < depth:
            depth = d
            path.append(name)
            if name.endswith("Aggregate"):
                break
    return path


def test_loader_combines_copies_before_the_shuffle(spark, capsys):
    folder = os.path.join(data_root(), "odd")
    raw = {name: read_table(spark, folder, name) for name in RAW_TABLES}
    text = formatted_plan(flag_orphans("lap_times", raw["lap_times"], raw), capsys)
    nodes = plan_nodes(text)
    lap_scans = [i for i, (_, name, node_id) in enumerate(nodes)
                 if name == "Scan parquet" and "lap_times" in scanned_file(text, node_id)]
    assert lap_scans
    for i in lap_scans:
        path = nodes_up_to_first_aggregate(nodes, i)
        assert path[-1] == "HashAggregate" and "Exchange" not in path


def test_loader_shuffles_rows_once_when_few_keys_fail(spark, capsys, tmp_path):
    folder = os.path.join(data_root(), "odd")
    raw = {name: read_table(spark, folder, name) for name in RAW_TABLES}
    path = str(tmp_path / "keys")
    keys = orphan_keys("lap_times", raw["lap_times"], raw)
    keys.write.parquet(path)
    stored = spark.read.schema(keys.schema).parquet(path)
    nodes = plan_nodes(formatted_plan(flag_orphans("lap_times", raw["lap_times"], raw, stored), capsys))
    assert [name for _, name, _ in nodes].count("Exchange") == 1


def test_race_trace_shuffles_the_laps_once(spark, capsys):
    laps = spark.createDataFrame([(1, 1, 1, 90_000)], "raceId long, driverId long, lap int, milliseconds long")
    nodes = plan_nodes(formatted_plan(pace.race_trace(laps), capsys))
    assert [name for _, name, _ in nodes].count("Exchange") == 1
