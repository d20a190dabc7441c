"""The prefix join equals a brute-force startswith over every name pair."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from partwise.operators import prefix_join

NAMES = ["P1", "P12", "p1", "AB-100", "AB-100", "", None, "  ", "Z", "LONGNAME-WITHOUT-MATCH",
         "ü-teil", "A+B"]
DRAWINGS = ["P1", "P123", "P1-x", "p1", "AB-100 rev", "ab-100", "Z", "ZZ", "ü-teil 2", "A+B+C",
            "", None, "X", "P1"]


def _brute(names, drawings):
    return Counter((n, d) for n in set(names) if n for d in drawings if d is not None and d.startswith(n))


def _spark_pairs(spark, names, drawings):
    left = spark.createDataFrame([(n,) for n in names], "name string").distinct()
    right = spark.createDataFrame([(d,) for d in drawings], "dname string")
    return Counter((r["name"], r["dname"]) for r in prefix_join.prefix_matches(left, "name", right, "dname").collect())


def test_matches_brute_force(spark):
    assert _spark_pairs(spark, NAMES, DRAWINGS) == _brute(NAMES, DRAWINGS)


def test_no_names_match_nothing(spark):
    assert not _spark_pairs(spark, [], DRAWINGS) and not _spark_pairs(spark, NAMES, [])


# Short names from a tiny alphabet make many overlapping prefixes and repeats.
_names = st.lists(st.one_of(st.none(), st.text(alphabet="ab-+ ", max_size=4)), max_size=12)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(names=_names, drawings=_names)
def test_random_names_match_brute_force(spark, names, drawings):
    assert _spark_pairs(spark, names, drawings) == _brute(names, drawings)
