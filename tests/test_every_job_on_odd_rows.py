"""Every job runs to completion on the small copy of the tables with nulls and repeats."""

from __future__ import annotations

import inspect

import pytest

from trafficlab.cli import jobs

# Jobs over tables; those that take other files are tested with files of their own.
JOBS = {name: job for name, job in jobs().items() if "data_dir" in inspect.signature(job).parameters}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs(spark, odd, name):
    df = JOBS[name](spark, odd)
    df.write.format("noop").mode("overwrite").save()
    assert len(df.columns) >= 1
