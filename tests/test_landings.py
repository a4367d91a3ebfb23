"""Loading landed review files once each, across repeats, stops and restarts."""

import json

import pytest
from support import data_dir

from reviewrec.plans.reviews import load_landed_files
from reviewrec.schema import REVIEW_COLUMNS
from reviewrec.sources import landings
from reviewrec.sources.reviews import parse_reviews

SCHEMA = "landing_id bigint, file_name string, line_no bigint, value string"


def review(text):
    return json.dumps({"asin": "P1", "reviewerID": "A1", "overall": 5.0, "reviewText": text})


# Made-up landings: file a lands twice, once with an addition, and b holds bad lines.
ROWS = [
    (3, "a", 1, review("one")), (3, "a", 1, review("one")), (3, "a", 2, review("same")), (3, "a", 3, review("same")),
    (5, "b", 1, "{broken"), (5, "b", 2, review("two")), (5, "b", 3, ""), (5, "a", 1, review("changed")),
    (9, "a", 1, review("one")), (9, "a", 2, review("same")),
    (12, "b", 1, review("mended too late")), (12, "c", 1, review("three")), (12, "c", 2, None),
]
LEDGER = [(3, 3, 0, 3, 0), (5, 4, 1, 1, 2), (9, 2, 2, 0, 0), (12, 3, 1, 1, 1)]


def texts(spark, path):
    return sorted(r["reviewText"] for r in landings.read_loaded(spark, path).collect())


def check(spark, path):
    assert sorted(tuple(r) for r in landings.read_ledger(spark, path).collect()) == LEDGER
    assert texts(spark, path) == ["one", "same", "same", "three", "two"]
    assert landings.read_loaded(spark, path).columns == list(REVIEW_COLUMNS)
    assert sorted(tuple(r)[:3] for r in landings.read_rejected(spark, path).collect()) == [(5, "b", 1), (5, "b", 3), (12, "c", 2)]


@pytest.mark.parametrize("step_files", [1, 3, 100])
def test_every_source_line_is_loaded_once(spark, tmp_path, step_files):
    lines, path = spark.createDataFrame(ROWS, SCHEMA), str(tmp_path / "store")
    landings.load_landings(lines, path, step_files)
    check(spark, path)
    landings.load_landings(lines, path, step_files)
    check(spark, path)


@pytest.mark.parametrize("stopped_at", ["reviews", "rejected", "ledger"])
def test_a_stop_at_any_write_changes_nothing(spark, tmp_path, monkeypatch, stopped_at):
    from pyspark.sql.classic.dataframe import DataFrame
    from pyspark.sql.readwriter import DataFrameWriter

    lines, path = spark.createDataFrame(ROWS, SCHEMA), str(tmp_path / "store")
    for finished in (0, 1):
        write = DataFrameWriter.parquet

        def stop(self, target, *args, **kwargs):
            if f"/{stopped_at}/" in target:
                raise KeyboardInterrupt
            return write(self, target, *args, **kwargs)

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", stop)
            with pytest.raises(KeyboardInterrupt):
                landings.load_landings(lines, path, 2)
        assert landings.read_ledger(spark, path).count() == 2 * finished
        assert isinstance(landings.load_landings(lines, path, 2, steps=1), DataFrame)
    check(spark, path)


def test_nothing_landed(spark, tmp_path):
    assert landings.load_landings(spark.createDataFrame([], SCHEMA), str(tmp_path / "store")).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ledger_of_the_tables(spark, tmp_path, scale):
    path = str(tmp_path / "store")
    ledger = {r["landing_id"]: r for r in load_landed_files(spark, data_dir(scale), path).collect()}
    rows = spark.read.parquet(f"{data_dir(scale)}/landed_lines.parquet").collect()
    first, captured = {}, {}
    for row in sorted(rows, key=lambda r: r["landing_id"]):
        line = row["file_name"], row["line_no"]
        captured.setdefault(row["landing_id"], set()).add(line)
        first.setdefault(line, row)
    assert {i: r["lines"] for i, r in ledger.items()} == {i: len(lines) for i, lines in captured.items()}
    assert all(r["lines"] == r["repeated"] + r["stored"] + r["rejected"] for r in ledger.values())
    valid = parse_reviews(spark.createDataFrame(list(first.values()), SCHEMA), keep=("landing_id",)).groupBy("landing_id").count().collect()
    assert {i: r["stored"] for i, r in ledger.items() if r["stored"]} == {r["landing_id"]: r["count"] for r in valid}
    assert landings.read_loaded(spark, path).count() == sum(r["stored"] for r in ledger.values())
