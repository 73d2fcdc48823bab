"""Importing delivered CSV files. All names and addresses below are made up for the tests."""

from __future__ import annotations

from racelens.sources.delivery import import_files, imported_table
from racelens.sources.tables import read_table

FILES = {"status_codes": "status.csv", "constructors": "constructors.csv", "seasons": "seasons.csv",
         "constructor_results": "constructor_results.csv"}


def test_each_file_loads_or_fails_alone(spark, tmp_path):
    source, target = tmp_path / "in", str(tmp_path / "out")
    source.mkdir()
    (source / "status.csv").write_text('statusId, status \n1,"  two ""quoted""\nlines "\n1,\\N\n2,""\n', encoding="utf-8")
    (source / "constructors.csv").write_text("constructorId,constructorRef,name,nationality\n1,a,A,X\n", encoding="utf-8")
    (source / "constructor_results.csv").write_text("constructorResultsId,raceId,constructorId,points,status\n", encoding="utf-8")
    report = {r.table_name: r for r in import_files(spark, str(source), target, FILES).collect()}
    assert {n: (r.file_name, r.loaded, r.rows_loaded) for n, r in report.items()} == {
        "status_codes": ("status.csv", True, 3), "constructors": ("constructors.csv", False, None),
        "seasons": ("seasons.csv", False, None), "constructor_results": ("constructor_results.csv", True, 0)}
    assert "url" in report["constructors"].error and "seasons.csv" in report["seasons"].error
    first = sorted(map(tuple, imported_table(spark, target, "status_codes").collect()), key=str)
    assert first == [(1, '  two "quoted"\nlines '), (1, None), (2, "")]
    assert imported_table(spark, target, "constructor_results").count() == 0

    (source / "status.csv").write_text("statusId\n5\n", encoding="utf-8")
    again = {r.table_name: r.loaded for r in import_files(spark, str(source), target, FILES).collect()}
    assert not again["status_codes"]
    assert sorted(map(tuple, imported_table(spark, target, "status_codes").collect()), key=str) == first


def test_line_breaks_survive_in_every_table(spark, tmp_path):
    source, target = tmp_path / "in put", str(tmp_path / "out")
    folder = source / "constructor_results.csv"
    folder.mkdir(parents=True)
    header = "constructorResultsId,raceId,constructorId,points,status\n"
    (folder / "part-0.csv").write_text(header + '1,1,1,1.5,"two\nlines"\n2,1,2,0,\\N\n3,1,3,0,"""\n\n""D"\n', encoding="utf-8")
    (folder / "part-1.csv").write_text(header + '4,1,1,0,"say ""D"""\n5,1,1,0,D\n', encoding="utf-8")
    report = import_files(spark, str(source), target, {"constructor_results": "constructor_results.csv"}).collect()
    assert [(r.loaded, r.rows_loaded) for r in report] == [(True, 5)]
    loaded = {r.constructorResultsId: r.status for r in imported_table(spark, target, "constructor_results").collect()}
    assert loaded == {1: "two\nlines", 2: None, 3: '"\n\n"D', 4: 'say "D"', 5: "D"}
    raw = {r.constructorResultsId: r.status for r in read_table(spark, str(source), "constructor_results").collect()}
    assert raw == {**loaded, 2: "\\N"}
