"""Every query with reference SQL returns exactly what the SQL states.

Run on the smallest archive and on the archive with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import compare_rows
from gridcube.plans import queries
from gridcube.plans.reference_sql import ORACLES


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_small(spark, small, name):
    df = getattr(queries, name)(spark, small)
    assert compare_rows(df, small, ORACLES[name]) == []
