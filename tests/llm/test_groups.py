from pyspark.sql import functions as F

from vitalgrid.llm.groups import find_later_duplicates


def test_skewed_key_is_split_across_tasks(spark, set_option):
    set_option("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    set_option("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    set_option("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    skewed_df = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    duplicates_df = find_later_duplicates(skewed_df, ["key"], F.col("id"))
    assert sorted(row.id for row in duplicates_df.collect()) == list(
        range(3, 30_000, 3)
    )
    assert "skew=true" in duplicates_df._jdf.queryExecution().executedPlan().toString()
