"""Oxygen drop definition, preprocessing settings and study defaults."""

from dataclasses import dataclass

SIGNALS = ("hr", "spo2")

# Physiologically plausible ranges (inclusive), in beats per minute and percent saturation.
PLAUSIBLE_RANGE = {"hr": (20.0, 220.0), "spo2": (50.0, 100.0)}

# Feature columns, in model input order.
LONG_FEATURES = tuple(
    f"{signal}_{statistic}"
    for signal in SIGNALS
    for statistic in ("mean", "std", "min", "max", "slope")
)
BASIC_FEATURES = ("hr_mean", "hr_std", "spo2_mean", "spo2_std")
FAST_DROP_FEATURES = ("spo2_diff_5", "spo2_min_short", "spo2_slope_short")
ALL_FEATURES = LONG_FEATURES + FAST_DROP_FEATURES
FEATURE_SETS = {
    "basic": BASIC_FEATURES,
    "long": LONG_FEATURES,
    "fast": BASIC_FEATURES + FAST_DROP_FEATURES,
    "full": ALL_FEATURES,
}

# Validation and alerting defaults.
SEED = 42
N_FOLDS = 5
TRAIN_SHARE = 0.8
DEFAULT_THRESHOLD = 0.5
TARGET_RECALL = 0.80
HIGH_RECALL = 0.90
GRID_RECALL = 0.70
CASCADE_FINAL_RECALL = 0.75
RECALL_SWEEP = (0.65, 0.70, 0.75, 0.80)
OPERATING_RECALLS = (0.80, 0.85, 0.90)
MISS_COST = 5
FALSE_ALARM_COST = 1


@dataclass(frozen=True)
class Vote:
    """Alarm only when at least ``needed`` of the last ``window`` samples alerted."""

    needed: int
    window: int

    def __post_init__(self) -> None:
        if not 1 <= self.needed <= self.window:
            raise ValueError(f"cannot ask for {self.needed} votes out of {self.window}")

    @property
    def name(self) -> str:
        return f"vote_{self.needed}_{self.window}"


VOTES = (Vote(5, 7), Vote(6, 7), Vote(7, 10))


@dataclass(frozen=True)
class StudySettings:
    """Recall targets and parameter sweeps for the cross-case studies.

    Attributes:
        target_recall: Target for a cascade's first stage, the ablation and the model comparison.
        high_recall: Target for the logistic model studies; also the model comparison's second target.
        final_recall: Minimum recall for a whole cascade, or for its independent second stage.
        max_checks: Approximate limit on second-stage thresholds to evaluate; defaults to all.
    """

    target_recall: float = TARGET_RECALL
    high_recall: float = HIGH_RECALL
    final_recall: float = CASCADE_FINAL_RECALL
    recall_sweep: tuple[float, ...] = RECALL_SWEEP
    votes: tuple[Vote, ...] = VOTES
    max_checks: int | None = None


@dataclass(frozen=True)
class Task:
    """Prediction task definition and preprocessing settings for building training rows.

    Attributes:
        event_threshold: SpO2 strictly below this value counts as a drop.
        horizon_sec: Prediction horizon for the label, including the current sample.
        window_sec: Lookback window for the features.
        dense_below_ms: Cases with a shorter sampling period are averaged into bins; 0 disables this.
        bin_ms: Bin width for downsampling.
        mean_bin_time: Use the mean timestamp of a bin's readings instead of the earliest.
        count_zero_steps: Include duplicate timestamps when estimating the sampling period, which
            lowers the estimate.
        min_rows: Exclude cases with fewer timestamped readings, counted before binning.
        mask_implausible: Set physiologically implausible readings to null first.
        partial_short_min: Allow the short-term minimum to be computed over a partial window.
    """

    event_threshold: float = 98.0
    horizon_sec: int = 300
    window_sec: int = 60
    dense_below_ms: float = 500.0
    bin_ms: int = 1000
    mean_bin_time: bool = False
    count_zero_steps: bool = False
    min_rows: int = 0
    mask_implausible: bool = False
    partial_short_min: bool = False

    def __post_init__(self) -> None:
        for name in ("horizon_sec", "window_sec", "bin_ms"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive, got {getattr(self, name)}")


DEFAULT_TASK = Task()

# The cross-case studies exclude recordings too short for meaningful model evaluation.
STUDY_TASK = Task(min_rows=200)

# The light cascade timestamps each one-second bin with the mean time of its readings.
LIGHT_STUDY_TASK = Task(min_rows=200, mean_bin_time=True)

# Native sampling rate, without downsampling. Used to train personal models.
NATIVE_RATE_TASK = Task(dense_below_ms=0, count_zero_steps=True)
