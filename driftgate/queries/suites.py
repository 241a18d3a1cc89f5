"""Standard checks for each built-in profile, run on all of its targets under review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftgate.checkbook import DUPLICATES, FRESHNESS, VOLUME
from driftgate.operators.checks import (
    duplicate_scorecard,
    freshness_report,
    volume_report,
)
from driftgate.operators.gate import get_running_targets
from driftgate.plans.measuring import measure_profile
from driftgate.profiles import HT, KRD, PLAID, Profile
from driftgate.queries.inputs import Data, load_gated_registry


def _compute_profile_metrics(
    spark: SparkSession, data: Data, profile: Profile, check: str
) -> DataFrame:
    source, gated_df = load_gated_registry(spark, data)
    return measure_profile(source, get_running_targets(gated_df), profile, [check])


def plaid_volume(spark: SparkSession, data: Data) -> DataFrame:
    """Return row and patient counts for the seven plaid tables in both releases, with deltas."""
    return volume_report(_compute_profile_metrics(spark, data, PLAID, VOLUME))


def plaid_duplicates(spark: SparkSession, data: Data) -> DataFrame:
    """Return business key duplicate rates for new plaid pharmacy and medical events."""
    return duplicate_scorecard(
        _compute_profile_metrics(spark, data, PLAID, DUPLICATES), PLAID.prefixes
    )


def plaid_freshness(spark: SparkSession, data: Data) -> DataFrame:
    """Return the latest plaid service and fill dates in both releases."""
    return freshness_report(_compute_profile_metrics(spark, data, PLAID, FRESHNESS))


def krd_volume(spark: SparkSession, data: Data) -> DataFrame:
    """Return row and patient counts for the eight krd tables in both releases, with deltas."""
    return volume_report(_compute_profile_metrics(spark, data, KRD, VOLUME))


def krd_duplicates(spark: SparkSession, data: Data) -> DataFrame:
    """Return business key duplicate rates for new krd fills, inpatient stays and other visits."""
    return duplicate_scorecard(
        _compute_profile_metrics(spark, data, KRD, DUPLICATES), KRD.prefixes
    )


def krd_freshness(spark: SparkSession, data: Data) -> DataFrame:
    """Return the latest krd inpatient, service and fill dates in both releases."""
    return freshness_report(_compute_profile_metrics(spark, data, KRD, FRESHNESS))


def ht_volume(spark: SparkSession, data: Data) -> DataFrame:
    """Return row and token pair counts for the ten ht tables in both releases, with deltas."""
    return volume_report(_compute_profile_metrics(spark, data, HT, VOLUME))


def ht_duplicates(spark: SparkSession, data: Data) -> DataFrame:
    """Return business key duplicate rates for new ht drug claims and medical headers."""
    return duplicate_scorecard(
        _compute_profile_metrics(spark, data, HT, DUPLICATES), HT.prefixes
    )


def ht_freshness(spark: SparkSession, data: Data) -> DataFrame:
    """Return the latest ht service-line and fill dates in both releases."""
    return freshness_report(_compute_profile_metrics(spark, data, HT, FRESHNESS))
