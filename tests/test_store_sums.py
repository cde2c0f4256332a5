"""The shuffle size of per-store aggregations must not grow with the number of input files."""

from storecast.forecasters import inputs
from tests.support import session_settings
from tests.test_blocks import count_shuffle_bytes


def test_store_aggregation_shuffle_size_does_not_grow_with_input_partitions(spark):
    def measure_shuffle_bytes(n_partitions: int) -> int:
        df = spark.range(200 * 4 * n_tasks, numPartitions=n_partitions).selectExpr(
            "id % 200 as store",
            "date'2021-01-04' + int(id div 200 * 7) as sale_date",
            "1 as day_of_week",
            "0 as promo",
            "'0' as state_holiday",
            "0 as school_holiday",
            "1000 + pmod(hash(id), 4000) as sales",
        )
        aggregated = inputs._aggregate_store_history(df)
        assert [store.n_rows for store in aggregated.collect()] == [4 * n_tasks] * 200
        return count_shuffle_bytes(aggregated._jdf.queryExecution().executedPlan())

    n_tasks = max(spark.sparkContext.defaultParallelism, 12)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert measure_shuffle_bytes(4 * n_tasks) < 1.1 * measure_shuffle_bytes(n_tasks)
