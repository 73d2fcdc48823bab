"""The command-line runner finds every job and describes each one."""

from __future__ import annotations

import inspect

from racelens import cli


def test_every_job_is_found_and_described():
    registry = cli.jobs()
    assert {"load_tables", "register_views", "race_lead_changes", "live_season_points",
            "constructor_standings_consistency"} <= set(registry)
    for name, job in registry.items():
        needed = [p.name for p in inspect.signature(job).parameters.values() if p.default is p.empty]
        assert needed == ["spark", "data_dir"], name
        assert cli.describe(name, job), name


def test_list_prints_one_line_per_job(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.jobs())
    assert lines[0].split()[0] == sorted(cli.jobs())[0]
