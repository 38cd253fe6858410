"""Each job against its SQL statement of what it returns, on tables with NULLs,
repeated rows and repeated keys, and on the smallest scale."""

import pytest

import oracle
from emberlake.plans import  resources, text, tickets


SMALL = ["repair_sequence_features", "repair_carry_features", "repair_session_collapse", "fault_target_encode"]


@pytest.mark.parametrize("name", SMALL)
def test_matches_sql_on_smallest_scale(spark, small_root, name):
    df = getattr(tickets, name)(spark, small_root)
    oracle.assert_matches(df, getattr(tickets, name.upper() + "_SQL"), small_root)
