"""Databases and catalog tables keep their old rows until all new ones are there; failures are provoked on purpose."""

import pytest
from pyspark.sql import functions as F

from tripkit.plans import layouts
from tripkit.plans.redelivery_merge_job import delivery_changes, merge_redelivery
from tripkit.session import run_folder
from tripkit.sinks.versions import publish_version


def failing(df):
    return df.withColumn("id", F.when(F.col("id") == 50, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("bigint"))


def table_names(spark, url):
    names = '(SELECT TABLENAME FROM SYS.SYSTABLES WHERE TABLETYPE = \'T\') "t"'
    return {r[0] for r in spark.read.jdbc(url, names).collect()}


def test_failed_rebuild_leaves_the_old_table(spark):
    root = run_folder(spark, "versions-test")
    dated = spark.range(100).withColumn("day", F.date_add(F.lit("2022-01-01").cast("date"), (F.col("id") % 3).cast("int")))
    builds = [lambda df, t: layouts.ctas(spark, df, t, f"{root}/{t}"), lambda df, t: layouts.ctas_partitioned(spark, df, t, f"{root}/{t}", "day"),
              lambda df, t: layouts.ctas_clustered(spark, df, t, f"{root}/{t}", "day", ["id"])]
    for k, build in enumerate(builds):
        table = f"kept_{k}"
        build(dated, table)
        with pytest.raises(Exception, match="made to fail"):
            build(failing(dated), table)
        assert spark.table(table).count() == 100
        for _ in range(3):
            assert build(dated.where("id < 10").withColumn("more", F.lit(1)), table).count() == 10
        assert spark.table(table).columns[-1] in ("more", "day")


def test_redelivery_changes_count_copies(spark):
    schema = "a int, b string"
    old = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], schema)
    new = spark.createDataFrame([(1, None), (2, "x"), (3, "Y"), (None, None), (None, None)], schema)
    want = {("removed", 1, 1, None), ("removed", 1, 3, "y"), ("added", 1, 3, "Y"), ("added", 2, None, None)}
    root = run_folder(spark, "merge-test")
    publish_version(spark, old.write, "merged", f"{root}/t")
    assert {tuple(r) for r in merge_redelivery(spark, "merged", new, f"{root}/t", f"{root}/c1").collect()} == want
    assert merge_redelivery(spark, "merged", new, f"{root}/t", f"{root}/c2").count() == 0
    assert delivery_changes(spark.table("merged"), new).count() == 0
    with pytest.raises(Exception, match="made to fail"):
        merge_redelivery(spark, "merged", new.withColumn("b", F.raise_error(F.lit("made to fail")).cast("string")), f"{root}/t", f"{root}/c3")
    assert delivery_changes(spark.table("merged"), new).count() == 0
