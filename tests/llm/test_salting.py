import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpora import tally
from tripline.llm.salting import salted_join


@pytest.fixture
def rows(spark):
    """Skewed input: a third of the rows share a hot key, a few keys are null, and the rest occur twice."""
    return spark.range(6000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN -1 WHEN id > 9 THEN id div 3 END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_regular_join(rows, how):
    counts_df = rows.groupBy("key").count().filter("key IS NULL OR key % 5 != 0")
    assert tally(salted_join(rows, counts_df, "key", "count", ["id"], how)) == tally(
        rows.join(counts_df, "key", how)
    )


def test_spreads_hot_key_across_partitions_without_aqe(rows, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "16")
    joined_df = salted_join(rows, rows.groupBy("key").count(), "key", "count", ["id"])
    assert max(tally(joined_df, spark_partition_id()).values()) < 2 * 6000 / 16


def test_keeps_all_rows_when_right_side_is_empty(rows):
    joined_df = salted_join(
        rows, rows.groupBy("key").count().limit(0), "key", "count", ["id"]
    )
    assert tally(joined_df, "count") == {(None,): 6000}
