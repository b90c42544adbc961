"""Tests comparing jobs with their reference SQL on sample and edge-case tables."""

import sys

import pytest

from reelscore.cli import available_jobs
from tests.support import NO_BROADCAST, ConcurrentCases, assert_matches_sql

JOBS = available_jobs()
REFERENCE_SQL = {
    name: statement
    for name, job in JOBS.items()
    if (statement := getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None))
}


class TestOnSampleTables(ConcurrentCases):
    @pytest.fixture(scope="class")
    @classmethod
    def check(cls, spark, sample_dir):
        def assert_job_matches_sql(name: str) -> None:
            assert_matches_sql(
                JOBS[name](spark, sample_dir), REFERENCE_SQL[name], sample_dir
            )

        return assert_job_matches_sql

    @pytest.mark.parametrize("name", REFERENCE_SQL)
    def test_matches_sql(self, outcomes, name):
        outcomes[name].result()


class TestOnOddTablesWithoutBroadcasts(ConcurrentCases):
    @pytest.fixture(scope="class")
    @classmethod
    def check(cls, spark, odd_dir):
        session = spark.newSession()
        for setting in NO_BROADCAST.items():
            session.conf.set(*setting)

        def assert_job_matches_sql(name: str) -> None:
            assert_matches_sql(
                JOBS[name](session, odd_dir), REFERENCE_SQL[name], odd_dir
            )

        return assert_job_matches_sql

    @pytest.mark.parametrize("name", REFERENCE_SQL)
    def test_matches_sql(self, outcomes, name):
        outcomes[name].result()
