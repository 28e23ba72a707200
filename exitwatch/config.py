"""Field names and default parameters of the panel.

The default preset follows the public U.S. college finance (F2) and enrollment
(EFFY) survey layouts; every job takes these values as parameters, so another
entity-by-period panel only needs another preset.
"""

from __future__ import annotations

from dataclasses import dataclass, field

ENTITY = "unitid"
PERIOD = "year"

# The 13 finance measures, in panel order (public F2 field codes, lower case).
FINANCE_MEASURES = (
    "f2d01", "f2d16", "f2a02", "f2a03", "f2b02", "f2b04", "f2a04", "f2a05b",
    "f2i03", "f2i05", "f2i07", "f2h01", "f2h02",
)
# Whole-number indicator without a flag column: 1 = has an endowment, 2 = none.
ENDOWMENT_INDICATOR = "f2fha"
FINANCE_FLAGS = tuple("x" + m for m in FINANCE_MEASURES)

# Flag codes that mean the value was reported (not imputed or carried forward).
REPORTED_CODES = ("R", "A")

# Enrollment levels kept from the long enrollment lines and their output names.
ENROLLMENT_LEVELS = (
    (1, "total_enrollment"),
    (2, "undergrad_enrollment"),
    (4, "grad_enrollment"),
)
ENROLLMENT_FLAG_OUT = "xeytotlt_total"

# Model-ready measures (doubles), in panel order.
MODEL_READY_MEASURES = (
    "f2d01", "f2d16", "f2a02", "f2a03", "total_expenses", "change_in_net_assets",
    "expendable_net_assets", "assets_to_liabilities", "operating_margin",
    "expenses_to_revenue", "endowment_boy", "endowment_eoy",
)
# Fields whose reporting quality is tracked, in panel order.
QUALITY_FIELDS = (
    "f2d01", "f2d16", "f2a02", "f2a03", "total_expenses", "change_in_net_assets",
    "expendable_net_assets", "endowment_eoy",
)

# Look-back feature groups, in matrix order.
LAST_COLS = (
    "f2d01", "f2d16", "f2a02", "f2a03", "total_expenses", "change_in_net_assets",
    "expendable_net_assets", "endowment_eoy", "operating_margin",
    "expenses_to_revenue", "assets_to_liabilities",
)
MEAN_COLS = ("operating_margin", "expenses_to_revenue", "assets_to_liabilities",
             "reported_field_count")
TREND_COLS = ("f2d16", "total_expenses", "expendable_net_assets")
LOG_COLS = ("f2d16", "f2a02", "f2a03", "total_expenses", "expendable_net_assets",
            "endowment_eoy")

FINANCE_FEATURES = (
    tuple(f"{c}__last" for c in LAST_COLS)
    + tuple(f"{c}__mean3" for c in MEAN_COLS)
    + tuple(f"{c}__slope" for c in TREND_COLS)
    + tuple(f"{c}__pct3" for c in TREND_COLS)
    + tuple(f"log_{c}" for c in LOG_COLS)
    + ("tuition_dependence",)
)
ENROLLMENT_FEATURES = (
    "total_enrollment__last", "undergrad_enrollment__last", "total_enrollment__slope",
    "total_enrollment__pct3", "undergrad_share__last",
)
PER_CAPITA_FEATURES = (
    "endowment_per_student", "revenue_per_student", "tuition_per_student",
    "log_total_enrollment",
)
MATRIX_FEATURES = FINANCE_FEATURES + ENROLLMENT_FEATURES + PER_CAPITA_FEATURES


@dataclass(frozen=True)
class PanelParams:
    """Time frame, cohort and exclusion rules of an early-warning run."""

    first_period: int = 2014
    last_period: int = 2024
    training_as_of: tuple[int, ...] = (2016, 2017, 2018, 2019)
    inference_as_of: int = 2024
    backtest_as_of: int = 2019
    horizon: int = 5
    lookback: int = 3
    excluded_sectors: tuple[int, ...] = (1, 3, 4, 6, 7, 9)
    excluded_controls: tuple[int, ...] = (1, 3)
    reserved_entity: int = 9999999

    @property
    def all_as_of(self) -> tuple[int, ...]:
        return tuple(sorted(set(self.training_as_of) | {self.inference_as_of}))


@dataclass(frozen=True)
class ModelParams:
    """Boosted-tree and cross-validation settings of the exit model."""

    folds: int = 5
    seed: int = 42
    trees: int = 400
    learning_rate: float = 0.05
    max_depth: int = 4          # at most 16 leaves; depth 5 would allow 32, above the 31 wanted
    min_rows_per_leaf: int = 20
    max_bins: int = 64
    drivers: int = 3
    review_depths: tuple[int, ...] = (25, 50, 100, 200)
    mlp_layers: tuple[int, ...] = (64, 32)
    mlp_iterations: int = 200
    mlp_penalty: float = 0.03   # keeps small tables from being learned by heart


DEFAULT_PANEL = PanelParams()
DEFAULT_MODEL = ModelParams()


@dataclass(frozen=True)
class ScoreBands:
    """Risk bands: (label, lower bound exclusive, upper bound inclusive)."""

    bands: tuple[tuple[str, float, float], ...] = field(default=(
        ("low", -0.01, 0.25),
        ("medium", 0.25, 0.5),
        ("high", 0.5, 0.75),
        ("very high", 0.75, 1.01),
    ))
