"""Bucketing availability and tiling the elevation grid reduce query cost without changing results."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from staycast.session import apply_default_conf
from staycast.sources.layouts import TableLayout, read_bucketed, write_bucketed
from tests.compare import assert_same_rows


def get_operators_above_scan(plan: str, scan_pattern: str) -> list[str]:
    """Return the operators above the single matching scan, from its parent up to the plan root."""
    lines = [
        re.match(r"([ :+-]*)(?:\*\(\d+\) )?(.*)", line).groups()
        for line in plan.splitlines()
    ]
    (scan_index,) = [
        index for index, (_, node) in enumerate(lines) if re.search(scan_pattern, node)
    ]
    depth, operators = len(lines[scan_index][0]), []
    for indent, node in reversed(lines[:scan_index]):
        if len(indent) < depth:
            depth = len(indent)
            operators.append(node.split()[0])
    return operators


def test_multi_file_buckets_written_without_shuffle_join_correctly(spark, tmp_path):
    df = spark.range(0, 600, 1, 3)
    layout = TableLayout(bucket_keys=["id"], buckets=4)
    path = tmp_path / "buckets"
    write_bucketed(df, path.as_uri(), layout, shuffle=False)
    assert len(list(path.glob("*.parquet"))) == 3 * 4
    bucketed_df = read_bucketed(spark, path.as_uri(), df.schema, layout)
    assert_same_rows(df.join(bucketed_df.hint("merge"), "id"), df)
