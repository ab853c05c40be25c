"""Outputs never replace or delete files they did not write in the same run."""

import os
import tempfile

import fixtures
import pytest

from shelfwatch.plans import reports


def test_write_table_refuses_an_existing_folder(spark):
    root = tempfile.mkdtemp(prefix="outputs-", dir=spark.conf.get("spark.checkpoint.dir"))
    path = os.path.join(root, "t")
    reports.write_table(spark.range(3), path)
    with pytest.raises(Exception):
        reports.write_table(spark.range(5), path)
    assert reports.write_table(spark.range(1), os.path.join(root, "u")).count() == 1
    assert spark.read.parquet(path).count() == 3


def test_versioned_table_keeps_other_runs_and_serves_the_newest(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="outputs-", dir=spark.conf.get("spark.checkpoint.dir")), "t")
    earlier_run = reports.VersionedTable(root)
    earlier_run.write(spark.range(1), 0)
    kept = reports.latest_version(spark, root)

    this_run = reports.VersionedTable(root)
    for batch in range(1, 5):
        this_run.write(spark.range(batch * 10), batch)
        assert reports.read_latest(spark, root).count() == batch * 10

    names = sorted(n for n in os.listdir(root) if n.startswith("v="))
    assert os.path.join(root, names[0]) == kept
    assert [n[2:14] for n in names] == ["000000000000", "000000000003", "000000000004"]


def test_latest_version_ignores_unfinished_folders(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="outputs-", dir=spark.conf.get("spark.checkpoint.dir")), "t")
    reports.VersionedTable(root).write(spark.range(2), 1)
    os.makedirs(os.path.join(root, "v=000000000009-unfinished"))
    assert reports.read_latest(spark, root).count() == 2
    assert reports.latest_version(spark, os.path.join(root, "missing")) is None


def test_versioned_table_refuses_an_output_of_a_later_batch(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="outputs-", dir=spark.conf.get("spark.checkpoint.dir")), "t")
    reports.VersionedTable(root).write(spark.range(2), 5)
    with pytest.raises(ValueError):
        reports.VersionedTable(root).write(spark.range(3), 0)
    assert reports.VersionedTable(root).write(spark.range(4), 6).count() == 4


def test_written_tables_are_packed(spark, tmp_path):
    reports.write_table(spark.range(3), str(tmp_path / "t"))
    assert any(n.endswith(".zstd.parquet") for n in os.listdir(tmp_path / "t"))


def test_daily_text_is_packed(spark, tmp_path):
    stock, segments = fixtures.tables(spark)
    reports.daily_inventory_reports(spark, stock, segments, str(tmp_path / "daily"))
    text = [n for _, _, names in os.walk(tmp_path / "daily") for n in names if ".csv" in n and not n.startswith(".")]
    assert text and all(n.endswith(".csv.gz") for n in text)
