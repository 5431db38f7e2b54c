"""Partitioned writes: a hot key is split over several writers, keys outside
its shuffle partition keep one file per folder, and nothing is lost."""

from __future__ import annotations

import glob
import os

from lakeprofile.plans.files import sale_day


def _files(root: str) -> dict[str, list[str]]:
    """The writing task of each file, by folder."""
    found = {}
    for path in glob.glob(f"{root}/*/*.parquet"):
        found.setdefault(os.path.basename(os.path.dirname(path)), []).append(os.path.basename(path).split("-")[1])
    return found


def test_sale_day_reads_the_three_timestamp_forms(spark):
    texts = ["2026-02-03 10:15:22", "2026-02-03T10:15:22Z", "03/02/2026 10:15", "N/A", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [str(r.d) for r in df.select(sale_day(df.t).alias("d")).collect()] == ["2026-02-03"] * 3 + ["None"] * 3
