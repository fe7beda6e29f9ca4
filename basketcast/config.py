"""Job parameters, gathered in one immutable object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class JobConfig:
    """Everything a propensity run can vary.

    The defaults describe the standard job: will a person buy
    ``computers_accessories`` in the last 90 days of the data, judged from
    what they did up to the day before that window.
    """

    # Label: English category matched exactly, and window length in days.
    target_category: str = "computers_accessories"
    prediction_days: int = 90
    # Value given to recency features of persons without a matching order.
    recency_default: int = 9999
    # Review score used when nobody has a review to take a median from.
    neutral_review_score: float = 3.0
    # Hold-out split.
    test_fraction: float = 0.2
    seed: int = 42
    # Boosted trees and early stopping.
    max_rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int = 5
    min_rows_per_leaf: int = 20
    max_bins: int = 255
    patience: int = 10
    # Rounds of models that are compared or backtested, which don't stop early.
    fixed_rounds: int = 20
    # Folds in which learners are compared.
    folds: int = 3
    # Reporting.
    top_k: int = 20
    # Decision thresholds of the sweep, written as decimal text so that 0.3 is
    # exactly the literal 0.3 and not 3 * 0.1.
    thresholds: tuple[str, ...] = ("0.1", "0.2", "0.3", "0.4", "0.5", "0.6", "0.7", "0.8", "0.9")
    default_threshold: str = "0.5"
    # Equal-width score bins of the calibration report.
    calibration_bins: int = 10
    # Score-ordered groups of the gains table (10 gives deciles).
    gain_groups: int = 10
    # Persons on the campaign list of the coming window.
    campaign_size: int = 1000

    def __post_init__(self) -> None:
        if self.prediction_days < 1:
            raise ValueError("prediction_days must be at least 1")
        if not 0.0 < self.test_fraction < 1.0:
            raise ValueError("test_fraction must lie strictly between 0 and 1")
        if self.max_rounds < 1:
            raise ValueError("max_rounds must be at least 1")


DEFAULT_CONFIG = JobConfig()
