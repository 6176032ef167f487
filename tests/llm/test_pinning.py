from pyspark.sql import functions as F

from donorlens.llm.pinning import pin


def test_rows_stay_and_the_setting_returns(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    pinned = pin(counts)
    assert spark.conf.get(name) == before
    assert sorted(pinned.collect()) == sorted(counts.collect())
    assert pinned.join(counts, "k").count() == 7
