import pyarrow as pa

from donorlens.llm.batches import bound_batches

NAME = "spark.sql.execution.arrow.maxBytesPerBatch"


def batch_sizes(spark) -> list[int]:
    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    texts = spark.range(0, 64, numPartitions=1).selectExpr("repeat('long text ', 50000) AS text")
    return [row["n"] for row in texts.mapInArrow(count, "n long").collect()]


def test_long_texts_go_in_small_batches(spark):
    session = spark.newSession()
    bound_batches(session)
    sizes = batch_sizes(session)
    assert sum(sizes) == 64
    assert max(sizes) <= 16


def test_a_session_keeps_its_own_limit(spark):
    session = spark.newSession()
    session.conf.set(NAME, "1m")
    bound_batches(session)
    assert session.conf.get(NAME) == "1m"
