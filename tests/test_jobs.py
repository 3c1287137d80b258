"""Check each batch job's query plan and compare its output to reference SQL on typical, edge-case and empty inputs."""

import pytest

from millwright.jobs import JOBS
from tests.comparing import CASES, submit_job_checks


@pytest.fixture(scope="module")
def checks(request, spark, data_dirs):
    yield from submit_job_checks(request, spark, data_dirs, JOBS)


@pytest.mark.parametrize("tables", CASES)
@pytest.mark.parametrize("job", JOBS)
def test_job(checks, job, tables):
    checks[job, tables].result()
