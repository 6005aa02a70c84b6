"""Every query with a reference statement returns what the statement returns."""

from __future__ import annotations

import os

import pytest

from oracle import compare
from vaultline.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_dir, name):
    assert compare(spark, os.path.join(data_dir, "sf0.001"), name, SQL[name]) == []
