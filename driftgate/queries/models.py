"""Reports that evaluate the latest release using models fitted to release history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftgate.operators import expectations, rejection, shift
from driftgate.operators.events import named_cells
from driftgate.operators.releases import release_statuses
from driftgate.queries.inputs import Data, load_comparison, load_history, open_source


def _load_release_statuses(spark: SparkSession, data: Data) -> DataFrame:
    source = open_source(spark, data)
    return release_statuses(
        source.release_log().join(source.catalog(), "db_name", "left_semi")
    )


def volume_forecast(spark: SparkSession, data: Data) -> DataFrame:
    """Forecast the row count of each table's latest release from its historical growth."""
    return expectations.volume_forecast(
        *load_history(spark, data), _load_release_statuses(spark, data)
    )


def learned_delta_limits(spark: SparkSession, data: Data) -> DataFrame:
    """Check the latest row deltas against each table's typical delta, not a fixed threshold."""
    return expectations.learned_delta_limits(*load_history(spark, data))


def release_rejection_model(spark: SparkSession, data: Data) -> DataFrame:
    """Score each release's rejection risk from past decisions, to rank the review queue."""
    features_df = rejection.compute_release_features(*load_history(spark, data))
    return rejection.score_rejection_risk(
        rejection.with_labels(features_df, _load_release_statuses(spark, data))
    )


def release_shift_model(spark: SparkSession, data: Data) -> DataFrame:
    """Find the columns and column pairs that let a model distinguish new from baseline rows."""
    return shift.release_shift(load_comparison(spark, data, extra=named_cells))
