"""Tests that results are unchanged when tasks crash mid-run and are retried."""

import subprocess
import sys
from pathlib import Path

import pytest

from tests.llm import crashing
from tests.llm.corpus import row_multiset


@pytest.fixture(scope="module")
def after_crashes(samples, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("crashing")
    command = [sys.executable, "-m", crashing.__name__, samples / "sf0.001", output_dir]
    subprocess.run(command, cwd=Path(__file__).parents[2], check=True, timeout=600)
    return output_dir


@pytest.mark.parametrize("job", crashing.JOBS)
def test_job_output_is_unchanged_after_worker_crashes(
    spark, samples, after_crashes, job
):
    assert any((after_crashes / "crashes" / job.__name__).iterdir())
    recovered = spark.read.parquet(str(after_crashes / job.__name__))
    assert row_multiset(recovered) == row_multiset(job(spark, str(samples / "sf0.001")))
