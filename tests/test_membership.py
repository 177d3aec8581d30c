"""Merging wide rows by key: the result of a plain anti join, without moving rows that have no partner."""

from __future__ import annotations

from absentia.operators.membership import with_partners, without
from tests.helpers import rows_of


def test_rows_without_partner_stay_in_place(spark):
    rows = spark.createDataFrame([("1", "a", 1), ("1", "b", 2), ("1", "b", 2), ("2", "a", 3), ("2", "c", 4), ("2", None, 5),
                                  (None, "a", 6), ("3", "a", 7), ("3", "a", 7)], "m string, p string, x int")
    members = spark.createDataFrame([("1", "a"), ("2", "a"), ("2", "a"), ("4", "b"), (None, "a")], "m string, p string")
    kept = without(rows, members, ["m", "p"])
    assert kept.columns == rows.columns
    assert rows_of(kept) == rows_of(rows.join(members, ["m", "p"], "left_anti"))


def test_only_rows_with_a_possible_partner_are_moved(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3)], "k string, x int")
    partners = spark.createDataFrame([("a", [7]), ("c", [8]), (None, [9])], "k string, y array<int>")
    found = with_partners(rows, partners, ["k"])
    assert found.columns == ["k", "x", "y"]
    assert rows_of(found) == rows_of(rows.join(partners, ["k"], "left"))
