"""Loads and streams keep every row, whatever order files and rows arrive in."""

import os

import pytest
from trendlens.operators.graph import connected_components
from trendlens.sources.csv_batches import split_records


def test_carriage_returns_and_long_fields_are_text():
    long = "x" * 200_000
    assert list(split_records(f'a,b\r\n1,x\ry\r\n2,"{long}\r"\n')) == [["a", "b"], ["1", "x\ry"], ["2", long + "\r"]]


def test_unfinished_components_are_an_error(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)], "src long, dst long")
    nodes = spark.range(41).withColumnRenamed("id", "node")
    with pytest.raises(RuntimeError):
        connected_components(nodes, edges, max_rounds=1)
