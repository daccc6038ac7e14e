"""Every job runs on empty tables (same schemas, no rows) and returns no rows.

The one exception is the quality report, which always has one row per check.
"""

from __future__ import annotations

import pytest

from reelstats.plans import jobs
from reelstats.sources.tables import SCHEMAS

JOBS = sorted(name[: -len("_job")] for name in dir(jobs) if name.endswith("_job"))


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-tables"))
    for name in SCHEMAS:
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name != "genre_vocab":
            df = df.limit(0)
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_dir, name):
    rows = getattr(jobs, f"{name}_job")(spark, empty_dir).collect()
    if name == "rating_quality_report":
        assert len(rows) == 9 and all(r.row_count == 0 for r in rows)
    else:
        assert rows == []
