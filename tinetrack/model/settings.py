"""The model's features and hyperparameters."""

from dataclasses import dataclass

# Mode-imputed and one-hot encoded.
CATEGORICAL_FEATURES = ("vehicle_id", "direction")
# These have an arbitrary zero point, so they are mean-imputed, centred and robust-scaled.
INTERVAL_FEATURES = ("latitude", "longitude", "hour", "minute")
# Mean-imputed and scaled to unit variance without centring, which preserves zeros.
NUMERIC_FEATURES = (
    "speed",
    "height",
    "weekday",
    "angle",
    "height_delta",
    "speed_mean",
    "height_mean",
)
SCALED_FEATURES = (*INTERVAL_FEATURES, *NUMERIC_FEATURES)
FEATURES = (*CATEGORICAL_FEATURES, *SCALED_FEATURES)


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient-boosted tree settings. The defaults define the full-size model.

    Each training vehicle adds a one-hot slot, and Spark's trees use four bytes per slot per row.
    The trees are therefore fitted on a seeded, stratified sample of at most ``max_fit_rows``
    labelled rows, with ``fit_rows_per_task`` rows per task. Splitting, preprocessing, class
    weighting, scoring and metrics always use their full input.

    Rows times slots per task is capped at about ``slots_per_task``. For fleets that would exceed
    the cap, slots that ``min_leaf_weight`` prevents splitting on are dropped, and the task count
    is increased as needed for the remaining slots.
    """

    trees: int = 1_000
    max_depth: int = 15
    learning_rate: float = 0.1
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    min_leaf_weight: int = 3
    max_bins: int = 64
    max_fit_rows: int = 2_000_000
    fit_rows_per_task: int = 6_250
    slots_per_task: int = 32_000_000
    seed: int = 42


FULL_SETTINGS = BoostingSettings()

# Spark runs one job per level of each tree, so use a small model for reports and comparisons.
QUICK_SETTINGS = BoostingSettings(trees=6, max_depth=5, max_fit_rows=50_000)
