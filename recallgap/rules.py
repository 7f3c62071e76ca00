"""Business rules: vehicle scope filters, risk tier schemes and the cost model.

The scopes are similar but intentionally different; merging them would change published figures.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from recallgap.schemas import VEHICLE_KEY

# Sentinel values used in the source data for an unknown name or model year.
UNKNOWN_NAME = "UNKNOWN"
UNKNOWN_YEAR = "9999"

# A vehicle is scored or polled only if its complaint count exceeds this threshold.
COMPLAINT_THRESHOLD = 50


@dataclass(frozen=True)
class VehicleScope:
    """A vehicle filter. Years compare as strings; filtering on make or model drops its nulls."""

    years: tuple[str, str]
    excluded_makes: tuple[str, ...] = ()
    only_makes: tuple[str, ...] | None = None
    excluded_models: tuple[str, ...] = ()
    excluded_model_text: str | None = None

    def covers(self, key_cols: tuple[str, str, str] = VEHICLE_KEY) -> Column:
        """Return a predicate for whether the (make, model, year) in `key_cols` is in scope."""
        make, model, year = map(F.col, key_cols)
        in_scope = year.cast("string").between(*self.years)
        if self.excluded_makes:
            in_scope &= ~make.isin(*self.excluded_makes)
        if self.only_makes is not None:
            in_scope &= make.isin(*self.only_makes)
        if self.excluded_models:
            in_scope &= ~model.isin(*self.excluded_models)
        if self.excluded_model_text is not None:
            in_scope &= ~model.contains(self.excluded_model_text)
        return in_scope


# Model year ranges and exclusions (tire makers, placeholders, equipment) for each result.
RECENT_SCOPE = VehicleScope(("2020", "2024"))
TRACKED_VEHICLE_SCOPE = VehicleScope(
    ("2010", "2025"),
    excluded_makes=("UNKNOWN", "FIRESTONE", "GOODYEAR", "MICHELIN"),
    excluded_model_text="CHILD SEAT",
)
SCORED_VEHICLE_SCOPE = replace(TRACKED_VEHICLE_SCOPE, years=RECENT_SCOPE.years)
RECENT_COMPONENT_SCOPE = replace(
    RECENT_SCOPE, excluded_makes=("UNKNOWN", "FIRESTONE", "GOODYEAR")
)
DECADE_COMPONENT_SCOPE = replace(RECENT_COMPONENT_SCOPE, years=("2015", "2024"))
COST_REPORT_SCOPE = replace(RECENT_SCOPE, excluded_makes=("UNKNOWN", "FIRESTONE"))
RECALL_LOOKUP_SCOPE = replace(DECADE_COMPONENT_SCOPE, excluded_models=("UNKNOWN",))
WATCHED_MAKE_SCOPE = VehicleScope(
    ("2015", "2024"), only_makes=("FORD", "CHEVROLET", "SUBARU", "HONDA", "TOYOTA")
)

HIGH_RISK_TIERS = ("HIGH", "CRITICAL")

# Maps a vehicle's complaint and recall counts to its risk tier. Ratios are compared by
# cross-multiplication to avoid floating-point error at the thresholds.
TierScheme = Callable[[Column, Column], Column]


def refresh_tier(complaints: Column, recalls: Column) -> Column:
    """Return the weekly refresh tier. Only vehicles with no recalls can be HIGH or CRITICAL."""
    return (
        F.when((recalls == 0) & (complaints > 500), "CRITICAL")
        .when((recalls == 0) & (complaints > 200), "HIGH")
        .when(complaints > 10 * recalls, "MEDIUM")
        .otherwise("LOW")
    )


def bootstrap_tier(complaints: Column, recalls: Column) -> Column:
    """Return the initial snapshot tier, where a high complaint-to-recall ratio is also HIGH."""
    volume_tier = F.when(complaints >= 300, "CRITICAL").when(complaints >= 100, "HIGH")
    ratio_tier = F.when(complaints >= 100 * recalls, "HIGH").when(
        complaints >= 50 * recalls, "MEDIUM"
    )
    return F.when(recalls == 0, volume_tier.otherwise("LOW")).otherwise(
        ratio_tier.otherwise("LOW")
    )


def documented_tier(complaints: Column, recalls: Column) -> Column:
    """Return the tier based on the ratio bands in the user-facing explanation of the scores."""
    volume_tier = F.when(complaints >= 200, "CRITICAL")
    ratio_tier = F.when(complaints > 150 * recalls, "HIGH").when(
        complaints >= 100 * recalls, "MEDIUM"
    )
    return F.when(recalls == 0, volume_tier.otherwise("LOW")).otherwise(
        ratio_tier.otherwise("LOW")
    )


TIER_SCHEMES: dict[str, TierScheme] = {
    "refresh": refresh_tier,
    "bootstrap": bootstrap_tier,
    "documented": documented_tier,
}


@dataclass(frozen=True)
class CostModel:
    """Cost in dollars per complaint, crash and injury, and the fraction that a fix would save."""

    per_complaint: int = 5_000
    per_crash: int = 50_000
    per_injury: int = 100_000
    reduction: Decimal = Decimal("0.10")
