"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from termvault import jobs, reference_sql
from termvault.testing import compare

CASES = sorted(
    (name[: -len("_SQL")].lower(), name) for name in dir(reference_sql) if name.endswith("_SQL")
)
JOB_FOR = {"terms_valid_on_report_day": "terms_valid_on_date"}


@pytest.mark.parametrize("job, constant", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, job, constant):
    folder = os.path.join(data_dir, "sf0.001")
    fn = getattr(jobs, JOB_FOR.get(job, job))
    ok, message = compare(fn(spark, folder), folder, getattr(reference_sql, constant))
    assert ok, message


@pytest.mark.parametrize("job", ["normalize_core", "upsert_counts", "source_routing", "term_version_history"])
def test_job_matches_reference_sql_sf001(spark, data_dir, job):
    folder = os.path.join(data_dir, "sf0.01")
    ok, message = compare(getattr(jobs, job)(spark, folder), folder, getattr(reference_sql, job.upper() + "_SQL"))
    assert ok, message
