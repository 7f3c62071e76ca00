"""Select the target vehicles for complaint and recall API requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallgap import rules
from recallgap.frames.columns import alias_columns
from recallgap.frames.joins import with_join_hint
from recallgap.frames.ranking import descending_order, top
from recallgap.operators.totals import complaint_totals
from recallgap.rules import COMPLAINT_THRESHOLD, VehicleScope
from recallgap.schemas import REQUEST_VEHICLE_KEY, VEHICLE_KEY

COMPLAINT_TARGET_LIMIT = 50
RECALL_TARGET_LIMIT = 20


def get_high_volume_vehicles(
    complaints: DataFrame, scope: VehicleScope, threshold: int = COMPLAINT_THRESHOLD
) -> DataFrame:
    """Return in-scope vehicles with more than `threshold` complaints, with `total_complaints`."""
    totals = complaint_totals(complaints.where(scope.covers()), VEHICLE_KEY)
    return totals.where(F.col("total_complaints") > threshold)


def complaint_targets(
    complaints: DataFrame, n: int | None = COMPLAINT_TARGET_LIMIT
) -> DataFrame:
    """Return the top `n` scored vehicles by complaint count (all if None), with `position`."""
    vehicles = get_high_volume_vehicles(complaints, rules.SCORED_VEHICLE_SCOPE)
    return top(vehicles, n, descending_order("total_complaints", *VEHICLE_KEY))


def recall_targets(
    complaints: DataFrame, n: int | None = RECALL_TARGET_LIMIT
) -> DataFrame:
    """Return the top `n` vehicles (all if None) by complaints across ten model years, with `position`."""
    vehicles = get_high_volume_vehicles(complaints, rules.RECALL_LOOKUP_SCOPE)
    return top(vehicles, n, descending_order("total_complaints", *VEHICLE_KEY))


def rename_to_request_columns(targets: DataFrame) -> DataFrame:
    """Select `position` and the vehicle key, renamed to match the API response columns."""
    return targets.select("position", *alias_columns(VEHICLE_KEY, REQUEST_VEHICLE_KEY))


def match_responses_to_targets(targets: DataFrame, responses: DataFrame) -> DataFrame:
    """Inner-join responses to targets on the requested vehicle, adding the target's `position`."""
    return responses.join(
        with_join_hint(rename_to_request_columns(targets)), list(REQUEST_VEHICLE_KEY)
    )
