"""Column expressions derived from complaint fields: harm flags, severity and affected system."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from recallgap.functions.text import null_if_empty

LEVEL_SEPARATOR = ":"


def is_flag_set(column: str) -> Column:
    """Return whether a flag column is exactly 'Y'. Never null."""
    return F.col(column).eqNullSafe("Y")


def is_severe() -> Column:
    """Return whether the complaint reports a crash, fire, injury or death. Never null."""
    has_casualties = (F.greatest("injured", "deaths") > 0).eqNullSafe(True)
    return is_flag_set("crash") | is_flag_set("fire") | has_casualties


def extract_system(component: str) -> Column:
    """Return the top level of a component hierarchy, trimmed and uppercased, or null if empty."""
    return null_if_empty(
        F.upper(F.trim(F.substring_index(component, LEVEL_SEPARATOR, 1)))
    )


def split_component_levels(component: str) -> Column:
    """Split a component hierarchy into its non-empty levels, each trimmed and uppercased."""
    levels = F.transform(
        F.split(component, LEVEL_SEPARATOR), lambda level: F.upper(F.trim(level))
    )
    return F.array_remove(levels, "")
