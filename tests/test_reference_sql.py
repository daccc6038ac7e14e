"""Every job with reference SQL equals the DuckDB result on the small and the odd tables."""

from __future__ import annotations

import pytest

from reelstats.plans import jobs
from reelstats.reference_sql import all_reference_sql
from tests.compare import compare

NAMES = sorted(all_reference_sql())


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference(spark, data_dir, name, folder_name):
    folder = f"{data_dir}/{folder_name}"
    job = getattr(jobs, f"{name}_job")
    ok, message = compare(job(spark, folder), folder, all_reference_sql()[name])
    assert ok, message


def test_every_reference_has_a_job():
    missing = [n for n in NAMES if not hasattr(jobs, f"{n}_job")]
    assert not missing
