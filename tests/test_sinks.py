"""Text reports, staged lines and partitioned folders round-trip."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pulsegrid.operators import oplog
from pulsegrid.session import scratch_path
from pulsegrid.sources.partitioned import (append_partition, partition_slice,
                                           spec_violations, write_partitioned)
from pulsegrid.sources.text_files import (parse_report, parse_stage, read_lines,
                                          write_report, write_stage)


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_report_is_one_ordered_file_and_never_overwritten(spark):
    df = spark.createDataFrame([("b", 2), ("a\tx", 2), ("c", 1), ("Z", 3)], "name string, n bigint")
    out = scratch_path(spark, "report")
    write_report(df, out, order_by=["n", "name"])
    files = glob.glob(os.path.join(_local(out), "part-*"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        assert fh.read() == "c\t1\na\tx\t2\nb\t2\nZ\t3\n"
    back = parse_report(read_lines(spark, out), ["name", "n"]).collect()
    assert [tuple(r) for r in back] == [("c", "1"), ("a\tx", "2"), ("b", "2"), ("Z", "3")]
    with pytest.raises(AnalysisException):
        write_report(df, out, order_by=["n"])


def test_stage_lines_round_trip_with_commas(spark):
    df = spark.createDataFrame([("95", "a,b~c", 0), ("96", "", 0)], "k string, j string, n int")
    out = scratch_path(spark, "stage")
    write_stage(df, out, "k", "j", "n", files=4)
    assert len(glob.glob(os.path.join(_local(out), "part-*"))) <= 4
    lines = read_lines(spark, out).union(spark.createDataFrame([("(x,y)",)], "line string"))
    got = {(r.key, r.joined, r.n, r.well_formed) for r in parse_stage(lines).collect()}
    assert got == {("95", "a,b~c", 0, True), ("96", "", 0, True), (None, None, None, False)}


def test_partition_values_stay_text_and_prune(spark):
    rows = [("01", "01", "421000", "05", "u1"), ("1", "01", "421000", "05", "u2"),
            ("01", "", "620104", "31", "u3"), ("16", "02", "620104", "31", "u4")]
    df = spark.createDataFrame(rows, "bizid string, osid string, version string, business string, uid string")
    out = scratch_path(spark, "oplog")
    write_partitioned(df, out, oplog.PARTITION_COLUMNS)
    back = oplog.read_oplog(spark, out)
    got = sorted((tuple(r) for r in back.collect()), key=str)
    assert ("01", None, "620104", "31", "u3") in got and ("1", "01", "421000", "05", "u2") in got
    q = oplog.query_product_versions(spark, back, "01", ("421000", "620104"))
    assert sorted(r.uid for r in q.collect()) == ["u1", "u3"]
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "bizid" in plan
    write_partitioned(df, out, oplog.PARTITION_COLUMNS)
    assert oplog.read_oplog(spark, out).count() == 8


def test_fixed_partition_rejects_contradicting_rows(spark):
    df = spark.createDataFrame([("07", "01", "1", "2", "a"), ("07", "02", "1", "2", "b"),
                                ("07", None, "1", "2", "c")],
                               "bizid string, osid string, version string, business string, uid string")
    spec = {"bizid": "07", "osid": "01"}
    assert sorted(r.uid for r in spec_violations(df, spec).collect()) == ["b", "c"]
    out = scratch_path(spark, "fixed")
    append_partition(partition_slice(df, spec), out, spec)
    assert os.path.isdir(os.path.join(_local(out), "bizid=07", "osid=01"))
    assert [tuple(r) for r in oplog.read_oplog(spark, out).collect()] == [("07", "01", "1", "2", "a")]


def test_catalog_reload_replaces_the_previous_load(spark, tiny):
    from pulsegrid.plans.clickstream import load_catalog
    from pulsegrid.sources.tables import read_table
    products = read_table(spark, tiny, "products")
    root = scratch_path(spark, "catalog")
    load_catalog(products, root)
    second = load_catalog(products.where(F.col("product_id") < 5), root)
    assert sorted(r.product_id for r in second.collect()) == [0, 1, 2, 3, 4]
    index = spark.read.parquet(f"{root}/category_index")
    assert sum(r.n_products for r in index.collect()) == \
        products.where((F.col("product_id") < 5) & F.col("category").isNotNull()).count()


def test_manifest_paths_name_the_written_directories(spark):
    rows = [("01", "01", "421000", "05", "u1"), ("16", "", "620104", "31", "u2")]
    df = spark.createDataFrame(rows, "bizid string, osid string, version string, business string, uid string")
    out = scratch_path(spark, "manifest")
    write_partitioned(df, out, oplog.PARTITION_COLUMNS)
    manifest = oplog.partition_paths(oplog.partition_manifest(oplog.read_oplog(spark, out)))
    for r in manifest.collect():
        assert os.path.isdir(os.path.join(_local(out), r.path)) and r.n_rows == 1
