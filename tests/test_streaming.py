"""Streaming ingest: files arriving in two rounds give the batch result, once."""

import os

from helpers import data_dir, normalized
from trendforest.operators.exposures import clean_exposures
from trendforest.sources import tables
from trendforest.streaming.exposure_ingest import IngestPaths, ingest_available


def test_restart_neither_loses_nor_repeats(spark, tmp_path):
    raw = tables.read_air_quality(spark, data_dir("odd"))
    source = tmp_path / "arriving"
    parts = raw.randomSplit([0.3, 0.3, 0.4], seed=1)
    paths = IngestPaths.under(str(tmp_path / "out"))
    for i, part in enumerate(parts[:2]):
        part.write.parquet(str(source / f"batch{i}"))
        os.replace(next((source / f"batch{i}").glob("part-*.parquet")), source / f"year{i}.parquet")
    first = ingest_available(spark, str(source), paths, max_files_per_trigger=1)
    assert first.count() > 0
    parts[2].write.parquet(str(source / "batch2"))
    for j, f in enumerate((source / "batch2").glob("part-*.parquet")):
        os.replace(f, source / f"year2_{j}.parquet")
    final = ingest_available(spark, str(source), paths, max_files_per_trigger=1)
    again = ingest_available(spark, str(source), paths)
    expected, _ = clean_exposures(raw)
    assert normalized(final.collect()) == normalized(expected.collect())
    assert again.count() == final.count()
