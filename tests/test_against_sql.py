"""Each job against an independent SQL statement of its result, run by DuckDB."""

import os

import pytest

from rowkeeper.plans import (numeral_jobs
                             )
from tests.conftest import duck_for


def test_numeral_values_match_sql_where_sql_can_count(spark, sf):
    got = {r.entry_id: tuple(r) for r in numeral_jobs.numeral_values(spark, sf).collect()}
    want = duck_for(sf).sql(numeral_jobs.NUMERAL_VALUES_SQL).fetchall()
    assert want
    for r in want:
        assert tuple(map(str, got[r[0]])) == tuple(map(str, r))
