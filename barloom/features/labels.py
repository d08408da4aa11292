"""Labels and chronological splits. Split sizes count rows from the end of each series, to avoid lookahead bias."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.features.steps import Step, validate_counts, run_steps
from barloom.functions.times import utc_date
from barloom.operators.series import SeriesFrame

HOLDOUT_ROWS = 60
VALIDATION_ROWS = 80


@dataclass(frozen=True)
class NextCloseLabel(Step):
    """Add the next row's close as the label. It is null on the last row of each series."""

    name: str = "target"
    ahead = 1
    needs = ("close",)

    def apply(self, series: SeriesFrame) -> SeriesFrame:
        series = series.looking(ahead=self.ahead)
        return series.add(**{self.name: f"lead(close) {series.over()}"})


@dataclass(frozen=True)
class Split(Step):
    """Add ``split_name`` and ``is_train``. The last row of each series has no label, so it belongs to no split."""

    holdout_rows: int = HOLDOUT_ROWS
    validation_rows: int = 0
    is_causal = False

    def __post_init__(self) -> None:
        validate_counts(
            [self.holdout_rows, self.validation_rows], "A split's size", least=0
        )

    def apply(self, series: SeriesFrame) -> SeriesFrame:
        n_eval_rows = self.holdout_rows + self.validation_rows
        return series.numbered().add(
            split_name=f"""CASE WHEN _remaining > {n_eval_rows} THEN 'train'
                WHEN _remaining > {self.holdout_rows} THEN 'validation' WHEN _remaining > 0 THEN 'holdout' END""",
            is_train=f"_remaining > {n_eval_rows}",
        )


@dataclass(frozen=True)
class HoldoutSplit(Step):
    """Add ``is_train``, false on each series' last ``rows`` rows. Downstream steps are fit on training rows only."""

    rows: int = HOLDOUT_ROWS
    is_causal = False

    def __post_init__(self) -> None:
        validate_counts([self.rows], "The hold-out size", least=0)

    def apply(self, series: SeriesFrame) -> SeriesFrame:
        return series.numbered().add(is_train=f"_remaining >= {self.rows}")


def summarize_labelled_rows(series: SeriesFrame) -> DataFrame:
    """Return the count, UTC date range and first example of each series' labelled rows, omitting series with none."""
    labelled = run_steps(series, NextCloseLabel()).keep("target IS NOT NULL")
    return labelled.totals(
        n_rows="count(*)",
        date_start=utc_date("min(date_time)"),
        date_end=utc_date("max(date_time)"),
        **{name: f"min_by({name}, date_time)" for name in (*series.features, "target")},
    )
