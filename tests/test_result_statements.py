"""Every job with a result statement agrees with it on the sample and on the odd-rows tables."""

import pytest

from hearthcast.plans import jobs, oracle, training
from hearthcast.testing import compare

NAMES = sorted(n for n in oracle.statements() if hasattr(jobs, n) or hasattr(training, n))


def _job(name):
    return getattr(jobs, name, None) or getattr(training, name)


@pytest.mark.parametrize("name", NAMES)
def test_sample_matches_statement(spark, small_dir, name):
    ok, msg = compare(_job(name)(spark, small_dir), small_dir, oracle.statement(name))
    assert ok, msg


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows_match_statement(spark, odd_dir, name):
    ok, msg = compare(_job(name)(spark, odd_dir), odd_dir, oracle.statement(name))
    assert ok, msg
