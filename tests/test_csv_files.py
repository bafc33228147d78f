"""Delivered CSV files give the same labelled table as the tables made from them."""

import csv

import pytest

from helpers import data_dir
from trendforest.jobs import labelled
from trendforest.sources import tables
from trendforest.sources.schemas import EXPOSURE_HEADERS, OUTCOME_HEADERS


def save(rows, headers, folder, order=lambda names: names):
    """One headed file for each source file; empty fields stand for NULL."""
    by_file = {}
    for row in rows:
        by_file.setdefault(row["source_file"], []).append(row)
    folder.mkdir()
    for number, (name, own) in enumerate(sorted(by_file.items())):
        columns = order(list(headers)) if number % 2 else list(headers)
        with open(folder / (name if name.lower().endswith(".csv") else f"{name}.csv"), "w", newline="") as out:
            writer = csv.writer(out, lineterminator="\n")
            writer.writerow([headers[c] for c in columns])
            writer.writerows([["" if row[c] is None else row[c] for c in columns] for row in own])


@pytest.mark.parametrize("multi_line", [True, False])
def test_files_give_the_table_of_the_study(spark, tmp_path, multi_line):
    source = data_dir("sf0.001")
    lines = tables.read_mortality(spark, source).dropDuplicates(["source_file", "line_no"]).orderBy("source_file", "line_no").collect()
    # Every second file has its columns in reverse order.
    save(lines, OUTCOME_HEADERS, tmp_path / "states", order=lambda names: names[::-1])
    save(tables.read_air_quality(spark, source).collect(), dict(EXPOSURE_HEADERS), tmp_path / "air", order=sorted)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # several parts a file where files are split
    try:
        found = labelled.labelled_dataset_from_csv(spark, str(tmp_path / "states"), str(tmp_path / "air"), multi_line).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    expected = labelled.prepare_labelled_dataset_table(spark, source).collect()
    assert expected and sorted(found, key=repr) == sorted(expected, key=repr)
