"""Delivered log files: small deliveries whose results were worked out by hand.

The lines and deliveries are made up for these tests."""

from datetime import datetime

import pytest

from accesslens.operators import deliveries as ops

LINES = "file string, line_no bigint, line string, delivery_id bigint, received_at timestamp_ntz"
MANIFEST = "delivery_id bigint, file string, location string, declared_lines bigint, delivered_at timestamp_ntz"


def at(hour):
    return datetime(2024, 6, 1, hour)


@pytest.fixture
def primary(spark):
    rows = [
        ("a", 1, "x", 1, at(1)), ("a", 1, "x", 1, at(1)), ("a", 2, "x", 1, at(1)),
        ("a", 1, "x", 2, at(2)), ("a", 2, "x", 2, at(2)), ("a", 3, "z", 2, at(2)),
        ("b", 1, "cut", 3, at(3)),
        ("c", 1, "only here", 4, at(4)),
    ]
    return spark.createDataFrame(rows, LINES)


@pytest.fixture
def backup(spark):
    rows = [
        ("a", 1, "x", 5, at(5)), ("a", 2, "x\r", 5, at(5)), ("a", 4, "w", 5, at(5)),
        ("b", 1, "cut", 6, at(6)), ("b", 2, "whole", 6, at(6)),
        ("d", 1, "only there", 7, at(7)),
    ]
    return spark.createDataFrame(rows, LINES)


@pytest.fixture
def manifest(spark):
    rows = [
        (1, "a", "primary", 3, at(1)), (2, "a", "primary", 3, at(2)), (3, "b", "primary", 2, at(3)),
        (4, "c", "primary", None, at(4)), (5, "a", "backup", 2, at(5)), (6, "b", "backup", 2, at(6)),
        (7, "d", "backup", 1, at(7)), (8, "e", "primary", 4, at(8)),
    ]
    return spark.createDataFrame(rows, MANIFEST)


def test_first_delivery_of_a_line_is_kept(primary):
    got = {(r.file, r.line_no): (r.line, r.delivery_id) for r in ops.first_copies(primary).collect()}
    assert got == {
        ("a", 1): ("x", 1), ("a", 2): ("x", 1), ("a", 3): ("z", 2), ("b", 1): ("cut", 3), ("c", 1): ("only here", 4)
    }


def test_deliveries_are_held_against_their_declared_lines(manifest, primary, backup):
    got = ops.validate_deliveries(manifest, primary, backup).collect()
    assert {r.delivery_id: (r.received_lines, r.verdict) for r in got} == {
        1: (2, "short"), 2: (3, "complete"), 3: (1, "short"), 4: (1, "unstated"),
        5: (3, "excess"), 6: (2, "complete"), 7: (1, "complete"), 8: (0, "short"),
    }


def test_files_come_from_their_best_delivery(manifest, primary, backup):
    got = ops.assemble_complete_files(manifest, primary, backup).collect()
    assert sorted((r.file, r.line_no, r.line, r.location, r.delivery_id) for r in got) == [
        ("a", 1, "x", "primary", 2), ("a", 2, "x", "primary", 2), ("a", 3, "z", "primary", 2),
        ("b", 1, "cut", "backup", 6), ("b", 2, "whole", "backup", 6),
        ("c", 1, "only here", "primary", 4), ("d", 1, "only there", "backup", 7),
    ]


def test_only_files_at_both_locations_are_reconciled(primary, backup):
    got = ops.reconcile_locations(primary, backup).collect()
    assert sorted(tuple(r) for r in got) == [("a", 1, 1, 1, 1), ("b", 1, 0, 0, 1)]
