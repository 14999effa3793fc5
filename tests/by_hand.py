"""Simple, unoptimized reference implementations used to verify the library's results."""

import io
import math
import zipfile
from itertools import groupby, takewhile

import numpy as np

from garoa.schemas import FEATURES, LABEL


def gold(silver: list[dict], tie_break=("record_id",)) -> list[dict]:
    """Compute the gold table row by row."""
    sorted_rows = sorted(
        silver, key=lambda r: [r[name] for name in ("station_id", "date", *tie_break)]
    )
    result = []
    for _, rows in groupby(sorted_rows, lambda row: row["station_id"]):
        series = list(rows)
        for index, row in enumerate(series):
            lookback = series[index::-1]
            rain = [r["precip_mm"] for r in lookback]
            pressures = [r["pressure_avg"] for r in lookback[:2]]
            if index < 6 or None in rain[:7] or None in pressures:
                continue
            precip_tomorrow = (
                series[index + 1]["precip_mm"] if index + 1 < len(series) else None
            )
            angle = 2 * math.pi * row["date"].timetuple().tm_yday / 365.25
            derived = {
                "precip_tomorrow": precip_tomorrow,
                "rain_tomorrow": int(
                    precip_tomorrow is not None and precip_tomorrow >= 1
                ),
                "precip_lag_1d": rain[1],
                "precip_lag_2d": rain[2],
                "precip_sum_3d": sum(rain[:3]),
                "precip_sum_7d": sum(rain[:7]),
                "rain_days_7d": float(sum(mm >= 1 for mm in rain[:7])),
                "pressure_change_24h": pressures[0] - pressures[1],
                "dry_days": float(
                    len(list(takewhile(lambda mm: mm is not None and mm < 1, rain)))
                ),
                "temp_avg_3d": _mean([r["temp_avg"] for r in lookback[:3]]),
                "humidity_avg_3d": _mean([r["humidity_avg"] for r in lookback[:3]]),
                "day_of_year_sin": math.sin(angle),
                "day_of_year_cos": math.cos(angle),
            }
            result.append(row | derived)
    return result


def _mean(values):
    return None if None in values else sum(values) / len(values)


def zip_members(content: bytes) -> list[tuple[str, bytes]]:
    """Return the name and bytes of each entry, or an empty list for an unreadable archive."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return [
                (member.filename, archive.read(member)) for member in archive.infolist()
            ]
    except zipfile.BadZipFile:
        return []


def roc_auc(probabilities, labels) -> float | None:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    probabilities = np.asarray(probabilities)
    labels = np.asarray(labels)
    margins = np.subtract.outer(probabilities[labels == 1], probabilities[labels == 0])
    return float((np.sign(margins).mean() + 1) / 2) if margins.size else None


def f1(probabilities, labels) -> float:
    predicted = np.asarray(probabilities) >= 0.3
    labels = np.asarray(labels)
    return float(
        2 * (predicted * labels).sum() / max(predicted.sum() + labels.sum(), 1)
    )


def log_loss(probabilities, labels) -> float:
    true_class_probs = np.where(
        np.asarray(labels) == 1, probabilities, 1 - probabilities
    )
    return float(-np.log(true_class_probs).mean())


class Logistic:
    """L2-regularized logistic regression on pandas data, solved exactly by Newton's method."""

    def __init__(self, train):
        self.medians = train[list(FEATURES)].median().dropna()
        imputed = train[self.medians.index].fillna(self.medians)
        self.means = imputed.mean()
        self.scales = imputed.std(ddof=0).where(imputed.nunique() > 1, 1.0)
        self.inputs = self._design(train)
        self.labels = train[LABEL].to_numpy()
        self.penalised = np.append(np.ones(len(self.medians)), 0.0)
        self.weights = np.zeros(len(self.penalised))
        for _ in range(30):
            p = self.probabilities(train)
            gradient = self.inputs.T @ (p - self.labels) + self.penalised * self.weights
            hessian = (self.inputs.T * p * (1 - p)) @ self.inputs + np.diag(
                self.penalised
            )
            self.weights -= np.linalg.solve(hessian, gradient)

    def _design(self, rows):
        scaled = (
            rows[self.medians.index].fillna(self.medians) - self.means
        ) / self.scales
        return scaled.assign(intercept=1.0).to_numpy()

    def probabilities(self, rows):
        return 1 / (1 + np.exp(-self._design(rows) @ self.weights))

    def objective(self, weights) -> float:
        margins = self.inputs @ weights
        loss = (np.logaddexp(0, margins) - self.labels * margins).sum()
        return loss + (self.penalised * np.square(weights)).sum() / 2
