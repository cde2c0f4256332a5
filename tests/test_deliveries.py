"""End-to-end tests from delivery folders to features and forecasts, using synthetic files."""

import math
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from storecast import cli
from storecast.jobs.deliveries import LoadedDelivery, forecast_deliveries
from storecast.jobs.ingest import (
    DELIVERY_KEY,
    DeliveryLoad,
    extract_features_from_folder,
)
from storecast.plans import forecasts, ingestion
from storecast.sources.stored import StoredTable
from tests.support import day, values

# An ordinary day, a promotion, a closed day and an unknown store.
REQUESTS = ["1,1,1,2021-03-01,1,0,0,0", "2,1,1,2021-03-01,,1,0,0"]
REQUESTS += ["3,1,1,2021-03-01,0,0,0,0", "4,8,1,2021-03-01,1,0,0,0"]


def write_delivery(folder: Path, sales: int, store_type: str = "a") -> str:
    """Write delivery CSVs with four weeks of history for store 1 and return the folder path.

    A promotion doubles sales every other day.
    """
    history = [
        f"1,{day(i).isoweekday()},{day(i)},{sales * (1 + i % 2)},9,1,{i % 2},0,0"
        for i in range(28)
    ]
    stores = [f"1,{store_type},a,,,,0,,,", f"2,a,a,{sales},,,0,,,"]
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in {
        "train.csv": history,
        "store.csv": stores,
        "test.csv": REQUESTS,
    }.items():
        (folder / name).write_text("\n".join(["header", *lines]))
    return str(folder)


@pytest.mark.parametrize("runs", [["in"], ["in/north", "in/south"]])
def test_folders_with_same_name_are_separate_deliveries(spark, tmp_path, out_dir, runs):
    north = write_delivery(tmp_path / "in/north/2021-01", 1000, "b")
    south = write_delivery(tmp_path / "in/south/2021-01", 4000, "c")
    for folder in runs:
        extract_features_from_folder(spark, str(tmp_path / folder), out_dir)
    features = StoredTable(spark, f"{out_dir}/features", DELIVERY_KEY).read()
    assert len(set(values(features, "line_id"))) == features.count() == 56
    attributes = set(
        values(features, "delivery_id", "type_code", "competition_distance")
    )
    assert attributes == {(north, 1, 1000), (south, 2, 4000)}
    expected_means = [
        math.log(sales * math.sqrt(2)) for sales in (1000, 4000) for _ in range(28)
    ]
    assert values(features, "avg_log_sales") == pytest.approx(expected_means)


def test_deliveries_are_forecast_independently(spark, tmp_path, out_dir):
    base_sales = {"a": 1000, "b + c": 5000, "idle": 0}
    first, second, no_sales = (
        write_delivery(tmp_path / "in" / name, sales)
        for name, sales in base_sales.items()
    )
    cli.main(["forecast", str(tmp_path / "in"), out_dir])
    rerun = forecast_deliveries(
        DeliveryLoad.of_folder(spark, write_delivery(Path(first), 3000), out_dir)
    )
    assert values(rerun, "n_train") == [28] * 4

    def read_submission_sales(folder: str) -> list:
        submission = LoadedDelivery(spark, out_dir, folder).submission()
        return [sales for _, sales in values(submission, "Id", "Sales")]

    assert read_submission_sales(first) == pytest.approx(
        [3000, 6000, 0, 3000], rel=0.01
    )
    assert read_submission_sales(second) == pytest.approx(
        [5000, 10_000, 0, 5000], rel=0.01
    )
    assert read_submission_sales(no_sales) == [None, None, 0, None]
    untrained_df = StoredTable(
        spark, f"{out_dir}/untrained_deliveries", DELIVERY_KEY
    ).read()
    assert values(untrained_df, "delivery_id") == [no_sales]
    files = list(Path(out_dir).glob("submissions/*/delivery_id=*/*.csv"))
    assert files and all(file.read_text().startswith("Id,Sales\n") for file in files)

    delivery = LoadedDelivery(spark, out_dir, second)
    requests = delivery.tables()["future_days"].withColumn("delivery_id", lit(second))
    predictions = values(
        delivery.model().transform(requests), "forecast_id", "prediction"
    )
    assert [prediction for _, prediction in predictions] == read_submission_sales(
        second
    )


def test_converted_delivery_is_valid_training_input(spark, tmp_path, out_dir):
    cli.main(["convert", write_delivery(tmp_path / "chain é", 1000), out_dir])
    predictions = forecasts.forecast_future_trained(spark, out_dir)
    assert values(predictions, "prediction") == pytest.approx(
        [0, 1000, 1000, 2000], rel=0.05
    )


def test_sample_delivery_forecasts_are_close_to_store_promo_means(spark, data_dir):
    def collect_accepted(query):
        return query(spark, data_dir).where("accepted").toPandas()

    history = collect_accepted(ingestion.ingest_history_csv).query(
        "sales > 0 and is_open != 0"
    )
    requests = collect_accepted(ingestion.ingest_future_csv)
    actual = ingestion.csv_to_forecast(spark, data_dir).toPandas().merge(requests)
    assert (
        len(actual) == len(requests)
        and (actual.prediction[actual.is_open == 0] == 0).all()
    )
    n_train = actual.delivery_id.map(history.delivery_id.value_counts()).fillna(0)
    assert (actual.n_train == n_train).all()
    mean_sales = history.groupby(
        ["delivery_id", "store", "promo"], as_index=False
    ).sales.mean()
    comparison = actual[actual.is_open != 0].merge(mean_sales)
    assert ((comparison.prediction / comparison.sales - 1).abs() <= 0.1).mean() >= 0.5
