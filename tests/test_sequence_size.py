"""Tests for the compute and storage cost of sequence features."""

from barloom.features.steps import series_from_prices
from barloom.plans.feature_plan import FeaturePlan
from barloom.schemas import PRICE_DATA
from barloom.session import GROUP_ROWS
from tests.helpers import bars, make_df, random_walk, records


def test_default_codec_compresses_overlapping_sequences_better_than_snappy(
    spark, tmp_path
):
    series = series_from_prices(
        make_df(spark, PRICE_DATA, bars(random_walk(2119, seed=1)))
    )
    samples_df = FeaturePlan.load("lstm").apply(series).feature_rows()

    def write_and_measure_size(name, **options):
        samples_df.write.parquet(str(tmp_path / name), **options)
        return sum(file.stat().st_size for file in tmp_path.glob(f"{name}/*.parquet"))

    assert (
        write_and_measure_size("default")
        < write_and_measure_size("snappy", compression="snappy") / 2
    )


def test_totals_are_computed_per_series_for_long_and_short_series(spark, tune):
    tune(GROUP_ROWS, 40)
    prices_df = make_df(
        spark, PRICE_DATA, bars(range(1, 101)) + bars([7, 8], instrument_id=2)
    )

    rows = records(
        series_from_prices(prices_df)
        .reserve(5, 2)
        .add_totals(total="sum(close)")
        .result(),
        "instrument_id",
    )

    assert [row["total"] for row in rows] == [5050] * 100 + [15] * 2
