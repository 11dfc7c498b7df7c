"""Model tests covering holdout accuracy, data leakage and degenerate input."""

import itertools
import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from flagfall.functions.expressions import with_columns
from flagfall.models import (
    anomalies,
    churn,
    clusters,
    duration,
    forecast,
    queries,
    tariff,
    tips,
)
from flagfall.models.regression import FeatureSpec, fit_log_linear_regression
from flagfall.operators.cleaning import clean_trips
from flagfall.operators.sizing import checkpoint_df
from flagfall.sources.dataset import read_fact, read_raw, read_zones
from tests.builders import (
    make_fact_df,
    collect_as_dict,
    make_raw_df,
    route,
    collect_rows,
    trip,
    make_zones_df,
)
from tests.comparison import assert_same_rows, select

FROM_JULY_FILTER = "pickup_datetime >= TIMESTAMP_NTZ'2024-07-01 00:00:00'"


@pytest.fixture(params=["small_dir", "typical_dir"])
def realistic_dir(request):
    return request.getfixturevalue(request.param)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


class TestTariff:
    KEPT = """
        SELECT taxi_type, trip_distance AS miles, secs / 60 AS minutes, fare_amount AS fare
        FROM trips
        WHERE secs >= 60 AND taxi_type IN ('yellow', 'green') AND ratecode = 'Standard rate'
          AND trip_distance BETWEEN 0.1 AND 100 AND fare_amount >= 2.5
    """

    @staticmethod
    def least_error(features, fares):
        errors = np.ones(len(fares))
        for _ in range(500):
            scale = 1 / np.sqrt(np.maximum(errors, 1e-6))
            coefficients = np.linalg.lstsq(
                features * scale[:, None], fares * scale, rcond=None
            )[0]
            errors = np.abs(fares - features @ coefficients)
        return errors.mean()

    def test_reported_mae_is_correct_and_near_optimal(self, spark, data_dir):
        trips_by_fleet = pd.DataFrame(select(data_dir, self.KEPT)).groupby("taxi_type")
        rows = queries.fit_fare_tariff(spark, data_dir).collect()
        assert len(rows) == len(trips_by_fleet) == 2
        for row in rows:
            fleet_pdf = trips_by_fleet.get_group(row.taxi_type)
            features = np.column_stack(
                [np.ones(len(fleet_pdf)), fleet_pdf.miles, fleet_pdf.minutes]
            )
            fares = fleet_pdf.fare.to_numpy()
            predicted_fares = features @ [row.base_fare, row.per_mile, row.per_minute]
            assert row.trips_count == len(fleet_pdf)
            assert row.mean_abs_error == pytest.approx(
                np.abs(fares - predicted_fares).mean()
            )
            assert row.mean_abs_error <= 1.006 * self.least_error(features, fares)

    def test_mae_matches_brute_force_search(self, spark):
        rng = random.Random(3)
        points = np.array(
            [
                (1, rng.uniform(1, 9), rng.randint(2, 50), rng.uniform(3, 60))
                for _ in range(25)
            ]
        )
        features, fares = points[:, :3], points[:, 3]
        min_mae = min(
            np.abs(
                fares - features @ np.linalg.lstsq(features[indices], fares[indices])[0]
            ).mean()
            for indices in map(list, itertools.combinations(range(len(points)), 3))
        )
        trips = [
            trip(seconds=m * 60, trip_distance=d, fare_amount=f)
            for _, d, m, f in points
        ]
        row = tariff.fit_fare_tariff(make_fact_df(spark, trips)).first()
        assert min_mae - 1e-9 <= row.mean_abs_error <= 1.006 * min_mae

    def test_fit_is_robust_to_outliers(self, spark):
        trips = [
            trip(
                seconds=mins * 60,
                trip_distance=miles,
                fare_amount=3 + 2.5 * miles + mins / 2,
            )
            for miles in (1.0, 2.0, 4.0, 8.0)
            for mins in (5, 10, 20, 40)
        ]
        outlier = trip(seconds=900, trip_distance=3.0, fare_amount=9000.0)
        fact_df = make_fact_df(spark, trips * 3 + [outlier])
        row = tariff.fit_fare_tariff(fact_df, tolerance=1e-6).first()
        assert row[2:5] == pytest.approx((3, 2.5, 0.5), abs=1e-3)

    def test_raises_when_fit_does_not_converge(self, spark, monkeypatch):
        monkeypatch.setattr(tariff, "MAX_SCANS", 1)
        with pytest.raises(ArithmeticError):
            tariff.fit_fare_tariff(make_fact_df(spark, [trip()]))

    def test_fits_single_trip_exactly(self, spark):
        (row,) = tariff.fit_fare_tariff(
            make_fact_df(spark, [trip(taxi_type="green")])
        ).collect()
        assert (row.taxi_type, row.trips_count) == ("green", 1)
        assert row.mean_abs_error == pytest.approx(0, abs=1e-6)


def test_regression_fits_high_cardinality_categorical_feature(spark):
    trips_df = spark.range(50_000).selectExpr(
        "id % 5000 AS place", "100D * (1 + id % 5) AS seconds"
    )
    model = fit_log_linear_regression(
        trips_df, FeatureSpec({"place": "place"}, {}), "seconds", shrinkage=0.1
    )
    scored_df = model.score(trips_df, "predicted")
    assert scored_df.columns == ["place", "seconds", "predicted"]
    assert scored_df.where("abs(predicted / seconds - 1) < 0.05").count() == 50_000


class TestDuration:
    def test_halves_mae_of_constant_pace_baseline(self, spark, realistic_dir):
        (stats,) = select(
            realistic_dir,
            """
            SELECT median(secs / trip_distance) FILTER (trip_month < 202407) AS pace,
                   count(*) FILTER (trip_month >= 202407) AS later
            FROM trips WHERE secs BETWEEN 60 AND 10800 AND trip_distance BETWEEN 0.1 AND 100
            """,
        )
        holdout_pdf = (
            queries.predict_trip_duration(spark, realistic_dir).toArrow().to_pandas()
        )
        assert len(holdout_pdf) == stats["later"]
        mae = (holdout_pdf.predicted_seconds - holdout_pdf.actual_seconds).abs().mean()
        baseline_mae = (
            (holdout_pdf.trip_distance * stats["pace"] - holdout_pdf.actual_seconds)
            .abs()
            .mean()
        )
        assert mae <= 0.5 * baseline_mae

    def test_scores_null_and_unseen_locations_with_one_training_row(self, spark):
        holdout_trips = [
            trip("2024-07-06 03:00", **route(None, 999), trip_distance=100.0)
        ]
        (row,) = duration.predict_trip_duration(
            make_raw_df(spark, [trip(), *holdout_trips])
        ).collect()
        assert (row.pickup_location_id, row.dropoff_location_id) == (None, 999)
        assert row.predicted_seconds == pytest.approx(600)

    def test_edge_case_predictions_are_finite_and_positive(self, spark, awkward_dir):
        rows = queries.predict_trip_duration(spark, awkward_dir).collect()
        assert rows and all(0 < row.predicted_seconds < math.inf for row in rows)

    def test_holdout_durations_do_not_leak_into_predictions(self, spark, small_dir):
        duration_expr = (
            "unix_timestamp(dropoff_datetime) - unix_timestamp(pickup_datetime)"
        )
        raw_df = read_raw(spark, small_dir).where(
            f"{duration_expr} BETWEEN 60 AND 10800"
        )
        dropoff_expr = f"if({FROM_JULY_FILTER}, pickup_datetime + INTERVAL 1 HOUR, dropoff_datetime)"
        assert_same_rows(
            duration.predict_trip_duration(raw_df).drop("actual_seconds"),
            duration.predict_trip_duration(
                with_columns(raw_df, dropoff_datetime=dropoff_expr)
            ).drop("actual_seconds"),
        )

    def test_empty_training_set_returns_no_rows(self, spark):
        assert duration.predict_trip_duration(
            make_raw_df(spark, [trip("2024-07-02")])
        ).isEmpty()


class TestTips:
    def test_brier_score_beats_base_rate_baseline(self, spark, realistic_dir):
        (stats,) = select(
            realistic_dir,
            """
            SELECT avg((5 * round(tip_amount * 100) >= round(fare_amount * 100))::INT)
                       FILTER (trip_month < 202407) AS share,
                   count(*) FILTER (trip_month >= 202407) AS later
            FROM trips WHERE payment_type = 'Credit card' AND fare_amount >= 2.5
            """,
        )
        holdout_pdf = (
            queries.predict_generous_tip(spark, realistic_dir).toArrow().to_pandas()
        )
        assert len(holdout_pdf) == stats["later"]
        brier_score = ((holdout_pdf.probability - holdout_pdf.generous) ** 2).mean()
        baseline_brier_score = ((stats["share"] - holdout_pdf.generous) ** 2).mean()
        assert brier_score <= 0.85 * baseline_brier_score

    def test_tip_threshold_uses_cents_and_probabilities_are_nonzero(self, spark):
        holdout_trips = [
            trip("2024-07-02", fare_amount=5.65, tip_amount=tip)
            for tip in (1.13, 1.12, None)
        ]
        raw_df = make_raw_df(spark, [trip(), *holdout_trips])
        scored_df = tips.predict_generous_tip(raw_df, make_zones_df(spark, {}))
        assert [row.generous for row in scored_df.collect()] == [True, False, False]
        assert all(0 < row.probability < 0.5 for row in scored_df.collect())

    def test_holdout_tips_do_not_leak_into_predictions(self, spark, small_dir):
        raw_df = read_raw(spark, small_dir)
        zones_df = read_zones(spark, small_dir)
        overrides = {
            name: f"if({FROM_JULY_FILTER}, 0D, {name})"
            for name in ("tip_amount", "total_amount")
        }
        assert_same_rows(
            tips.predict_generous_tip(raw_df, zones_df).drop("generous"),
            tips.predict_generous_tip(with_columns(raw_df, **overrides), zones_df).drop(
                "generous"
            ),
        )

    def test_edge_case_probabilities_are_between_zero_and_one(self, spark, awkward_dir):
        rows = queries.predict_generous_tip(spark, awkward_dir).collect()
        assert rows and all(0 < row.probability < 1 for row in rows)


class TestChurn:
    def test_auc_meets_threshold(self, spark, large_dir):
        scored_pdf = (
            queries.predict_signature_churn(spark, large_dir).toArrow().to_pandas()
        )
        assert area_under_curve(scored_pdf.churn_probability, scored_pdf.churned) >= 0.7

    def test_returns_all_april_signatures_with_churn_labels(self, spark, data_dir):
        expected = select(
            data_dir,
            """
            SELECT coalesce(pickup_location_id, 0), coalesce(dropoff_location_id, 0), payment_type,
                   hour(pickup_datetime), count(*) FILTER (month(pickup_date) = 4) AS april,
                   count(*) FILTER (month(pickup_date) = 7) = 0
            FROM loadable
            WHERE taxi_type = 'yellow' AND payment_type IN (1, 3, 4, 6) AND year(pickup_date) = 2024
            GROUP BY ALL HAVING april > 0
            """,
        )
        rows = queries.predict_signature_churn(spark, data_dir).collect()
        assert sorted(row[:6] for row in rows) == sorted(
            tuple(row.values()) for row in expected
        )
        assert all(0 <= row.churn_probability <= 1 for row in rows)

    def test_july_trips_do_not_leak_into_predictions(self, spark, small_dir):
        fact_df = read_fact(spark, small_dir)
        assert_same_rows(
            churn.predict_signature_churn(fact_df).drop("churned"),
            churn.predict_signature_churn(
                fact_df.where(f"NOT {FROM_JULY_FILTER}")
            ).drop("churned"),
        )


class TestForecast:
    def test_beats_weekly_seasonal_naive_baseline(self, spark, typical_dir):
        hourly_counts = select(
            typical_dir,
            "SELECT pickup_borough b, hour_start h, count(*) n FROM trips GROUP BY ALL",
        )
        pickups = {(row["b"], row["h"]): row["n"] for row in hourly_counts}
        rows = queries.forecast_borough_demand(spark, typical_dir).collect()
        boroughs = {
            borough for borough, hour in pickups if hour < datetime(2024, 7, 25)
        }
        assert len({row[:2] for row in rows}) == len(rows) == 168 * len(boroughs)
        assert all(row.actual_pickups == pickups.get(row[:2], 0) for row in rows)
        forecast_error = sum(
            abs(row.forecast_pickups - row.actual_pickups) for row in rows
        )
        baseline_error = sum(
            abs(pickups.get((borough, hour - timedelta(days=7)), 0) - actual)
            for borough, hour, actual, _ in rows
        )
        assert forecast_error <= 0.9 * baseline_error

    def test_training_excludes_missing_days_sparse_days_and_holdout(self, spark):
        history = [trip("2024-01-04 09:00")] * 10 + [trip("2024-07-18 09:30")] * 10
        sparse_day_trips = [trip("2024-07-11 00:10")]
        holdout_trips = [trip("2024-07-25 09:00")] * 99 + [
            trip("2024-07-25 09:00", pickup_location_id=2)
        ]
        zones_df = make_zones_df(spark, {1: ("North", "Mill"), 2: ("New", "Quay")})
        fact_df = make_fact_df(spark, history + sparse_day_trips + holdout_trips)
        rows = forecast.forecast_borough_demand(
            fact_df, zones_df, date(2024, 7, 25), days=1
        ).collect()
        assert {row.pickup_borough for row in rows} == {"North"}
        forecast_by_hour = {row.hour_start.hour: row.forecast_pickups for row in rows}
        assert forecast_by_hour == pytest.approx(
            {h: 10 if h == 9 else 0 for h in range(24)}, abs=1e-3
        )


class TestClusters:
    def test_assigns_each_zone_to_nearest_centroid(self, spark, data_dir):
        pickups_sql = (
            "SELECT pickup_location_id AS id, pickup_hour FROM trips WHERE id != 0"
        )
        trips_pdf = pd.DataFrame(select(data_dir, pickups_sql))
        counts = pd.crosstab(trips_pdf.id, trips_pdf.pickup_hour).loc[
            lambda c: c.sum(axis=1) >= 30
        ]
        profiles = counts.div(counts.sum(axis=1), axis=0)
        zones_pdf = queries.cluster_zone_profiles(spark, data_dir).toArrow().to_pandas()
        zones_pdf = zones_pdf.set_index("location_id").sort_index()

        assert zones_pdf.trips_count.to_dict() == counts.sum(axis=1).to_dict()
        assert list(zones_pdf.cluster_id.drop_duplicates()) == [0, 1, 2, 3]
        centroids = profiles.groupby(zones_pdf.cluster_id).mean().to_numpy()
        distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
        assigned_distances = distances[np.arange(len(zones_pdf)), zones_pdf.cluster_id]
        np.testing.assert_allclose(
            zones_pdf.centre_distance, assigned_distances, atol=1e-12
        )
        np.testing.assert_allclose(
            assigned_distances, distances.min(axis=1), atol=1e-12
        )

    @pytest.mark.parametrize(
        "hours, expected",
        [([8], [0]), ([8, 8, 8], [0, 0, 0]), ([20, 8, 20, 3, 8], [0, 1, 0, 2, 1])],
    )
    def test_cluster_count_is_capped_by_distinct_profiles(self, spark, hours, expected):
        trips = [
            trip(f"2024-01-10 {hour + offset:02}:00", pickup_location_id=zone)
            for zone, hour in enumerate(hours, start=1)
            for offset in (0, 0, 1) * (10 + zone)
        ]
        low_volume_trips = [trip(pickup_location_id=50)] * 29
        result_df = clusters.cluster_zone_profiles(
            make_fact_df(spark, trips + low_volume_trips)
        )
        assert collect_as_dict(result_df, "location_id", "cluster_id") == dict(
            enumerate(expected, start=1)
        )


class TestAnomalies:
    # Synthetic meter faults that still pass every data quality rule.
    FAULTS = {
        "distance": {"trip_distance": "trip_distance * 20"},
        "duration": {"dropoff_datetime": "dropoff_datetime + INTERVAL 10 HOURS"},
        "fare": {
            "fare_amount": "fare_amount + 200",
            "total_amount": "total_amount + 200",
        },
        "surcharges": {"total_amount": "total_amount + 150"},
    }

    def test_detects_injected_faults_in_holdout_with_few_false_positives(
        self, spark, typical_dir
    ):
        raw_df = read_raw(spark, typical_dir)
        baselines_df = checkpoint_df(
            anomalies.compute_baselines(
                clean_trips(raw_df.where(f"NOT {FROM_JULY_FILTER}"))
            )
        )
        valid_df = clean_trips(raw_df.where(FROM_JULY_FILTER)).where(
            "trip_distance BETWEEN 0.5 AND 4 AND fare_amount BETWEEN 5 AND 60 AND total_amount > 0"
            " AND dropoff_datetime - pickup_datetime BETWEEN INTERVAL 2 MINUTES AND INTERVAL 1 HOUR"
            " AND pickup_location_id != 0 AND dropoff_location_id != 0"
        )

        def compute_flag_rates(trips_df, *conditions):
            scored_df = anomalies.score_against_baselines(trips_df, baselines_df)
            return scored_df.selectExpr(
                *(f"avg(int({condition}))" for condition in conditions)
            ).first()

        assert compute_flag_rates(valid_df, "is_anomaly")[0] < 0.01
        for signal, fault in self.FAULTS.items():
            recall, rule_violation_rate = compute_flag_rates(
                with_columns(valid_df, **fault),
                f"is_anomaly AND {signal}_score >= 6",
                "broken_rules != ''",
            )
            assert recall > 0.9, signal
            assert rule_violation_rate == 0

    def test_flags_null_dropoff_but_not_identical_trips(self, spark):
        fact_df = make_fact_df(spark, [trip()] * 20 + [trip(seconds=None)])
        rows = collect_rows(
            anomalies.score_trip_anomalies(fact_df), "is_anomaly", "main_signal"
        )
        assert rows == [(False, None)] * 20 + [(True, "duration")]

    def test_sparse_peer_group_falls_back_to_broader_baseline(self, spark):
        rare_trips = [
            trip(**route(777, 2), total_amount=160.0),
            trip(taxi_type=None, total_amount=160.0),
        ]
        scored_df = anomalies.score_trip_anomalies(
            make_fact_df(spark, [trip()] * 20 + rare_trips)
        )
        assert (
            collect_rows(scored_df.where("is_anomaly"), "main_signal")
            == [("surcharges",)] * 2
        )

    def test_every_trip_gets_one_finite_score(self, spark, data_dir):
        scored_df = queries.score_trip_anomalies(spark, data_dir)
        scores = [score for (score,) in collect_rows(scored_df, "anomaly_score")]
        assert len(scores) == read_fact(spark, data_dir).count()
        assert all(0 <= score < math.inf for score in scores)
