"""Naive single-machine reference implementations of computations that cannot be expressed in SQL."""

import statistics
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from datetime import date, timedelta
from typing import Any

import numpy as np

from curbside.models.tasks import PredictionTask

Record = dict[str, Any]


def group_by(
    records: Iterable[Record], key: Callable[[Record], Hashable]
) -> dict[Any, list[Record]]:
    groups = defaultdict(list)
    for record in records:
        groups[key(record)].append(record)
    return dict(groups)


def column(records: Sequence[Record], name: str) -> np.ndarray:
    return np.array([float(record[name]) for record in records])


def split(records: Sequence[Record]) -> tuple[list[Record], list[Record]]:
    splits = group_by(records, lambda record: record["split"])
    return splits["train"], splits["test"]


def predict_least_squares(
    train: Sequence[Record], test: Sequence[Record], task: PredictionTask
) -> np.ndarray:
    """Return test set predictions from a minimum-norm least-squares fit."""
    indicators = [
        (name, value)
        for name in task.categorical
        for value in {row[name] for row in train}
    ]

    def build_design_matrix(rows: Sequence[Record]) -> np.ndarray:
        one_hot = [[row[name] == value for row in rows] for name, value in indicators]
        return np.column_stack(
            [*(column(rows, name) for name in task.numeric), *one_hot]
        )

    features = build_design_matrix(train)
    target = column(train, task.target)
    coefficients = np.linalg.lstsq(
        features - features.mean(axis=0), target - target.mean(), rcond=1e-13
    )[0]
    return (
        build_design_matrix(test) - features.mean(axis=0)
    ) @ coefficients + target.mean()


def clipped_outliers(trips: Sequence[Record]) -> list[tuple]:
    outliers = []
    for fleet, remaining in group_by(trips, lambda trip: trip["taxi_type"]).items():
        for iteration in range(1, 11):
            ratios = [trip["ratio"] for trip in remaining]
            if len(set(ratios)) < 2:
                break
            mean, stddev = statistics.mean(ratios), statistics.stdev(ratios)
            scored = [(trip, (trip["ratio"] - mean) / stddev) for trip in remaining]
            outliers += [
                (trip["trip_id"], fleet, iteration, trip["ratio"], z)
                for trip, z in scored
                if abs(z) > 3
            ]
            remaining = [trip for trip, z in scored if abs(z) <= 3]
    return outliers


def flow_shares(trips: Sequence[Record]) -> list[tuple]:
    pickups = Counter(trip["pu_location_id"] for trip in trips)
    dropoffs = Counter(trip["do_location_id"] for trip in trips)
    zones = sorted(pickups | dropoffs)
    transition_matrix = np.array(
        [[(0.15 if pickups[zone] else 1) / len(zones)] * len(zones) for zone in zones]
    )
    for trip in trips:
        origin = trip["pu_location_id"]
        destination = trip["do_location_id"]
        transition_matrix[zones.index(origin), zones.index(destination)] += (
            0.85 / pickups[origin]
        )
    shares = np.linalg.matrix_power(transition_matrix, 512)[0].tolist()
    return [
        (zone, pickups[zone], dropoffs[zone], share)
        for zone, share in zip(zones, shares, strict=True)
    ]


def tip_effects(trips: Sequence[Record]) -> list[tuple]:
    trips = [
        t
        for t in trips
        if t["payment_type"] == 1
        and t["tip_pct"] is not None
        and 0 <= t["tip_pct"] <= 100
    ]
    factors = {
        "pickup_zone": "pu_location_id",
        "dropoff_zone": "do_location_id",
        "hour": "pickup_hour",
    }
    levels = sorted(
        {(factor, trip[name]) for trip in trips for factor, name in factors.items()}
    )
    one_hot = np.array(
        [
            [trip[factors[factor]] == level for trip in trips]
            for factor, level in levels
        ],
        dtype=float,
    )
    tips = column(trips, "tip_pct")
    effects = np.linalg.solve(
        one_hot @ one_hot.T + np.eye(len(levels)), one_hot @ (tips - tips.mean())
    )
    return [
        (
            *level,
            int(indicator.sum()),
            float(indicator @ tips / indicator.sum()),
            float(tips.mean() + effect),
        )
        for level, indicator, effect in zip(levels, one_hot, effects, strict=True)
    ]


def zone_forecasts(trips: Sequence[Record]) -> list[tuple]:
    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(365)]
    train_end = days.index(date(2025, 11, 1))

    def build_features(history: list[float]) -> list[float]:
        return [
            1.0,
            history[-1],
            history[-7],
            np.mean(history[-7:]),
            np.mean(history[-28:]),
        ]

    rows = []
    yellow_trips = (trip for trip in trips if trip["taxi_type"] == "yellow")
    for zone, zone_trips in group_by(
        yellow_trips, lambda trip: trip["pu_location_id"]
    ).items():
        daily_counts = Counter(trip["pickup_date"] for trip in zone_trips)
        history = [daily_counts[day] for day in days[:train_end]]
        if any(history):
            features = np.array(
                [build_features(history[:day]) for day in range(28, train_end)]
            )
            weights = np.linalg.solve(
                features.T @ features + np.diag([0, 1, 1, 1, 1]),
                features.T @ history[28:],
            )
            for day in days[train_end:]:
                history.append(max(0.0, float(weights @ build_features(history))))
                rows.append((zone, day, daily_counts[day], history[-1]))
    return rows


def zone_profiles(trips: Sequence[Record]) -> dict[int, np.ndarray]:
    """Count each zone's trips by pickup hour, separately for weekdays and weekends."""
    counts = defaultdict(lambda: np.zeros(48))
    for trip in trips:
        counts[trip["pu_location_id"]][
            trip["pickup_hour"] + 24 * (trip["pickup_date"].weekday() >= 5)
        ] += 1
    return dict(counts)


def area_under_curve(labels: np.ndarray, scores: np.ndarray) -> float:
    differences = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float(np.mean(np.sign(differences) + 1) / 2)
