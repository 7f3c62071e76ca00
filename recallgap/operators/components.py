"""Complaint counts, harm metrics and cost estimates by vehicle component."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallgap import rules
from recallgap.frames.columns import or_zero, alias_columns
from recallgap.frames.ranking import descending_order, add_position_single_partition
from recallgap.frames.scratch import materialize
from recallgap.functions.complaints import LEVEL_SEPARATOR, split_component_levels
from recallgap.functions.text import dollars
from recallgap.operators.totals import HARM_MEASURES, complaint_totals
from recallgap.rules import CostModel, VehicleScope


def component_analysis(
    complaints: DataFrame,
    scope: VehicleScope = rules.RECENT_COMPONENT_SCOPE,
    n: int = 50,
) -> DataFrame:
    """Return the top `n` components by complaints, with crash, fire, injury and death totals."""
    totals = complaint_totals(
        complaints.where(scope.covers()), ["compdesc"], HARM_MEASURES
    )
    output_cols = (
        "total_complaints",
        "crash_related",
        "fire_related",
        "total_injuries",
        "total_deaths",
    )
    return (
        totals.orderBy(*descending_order("total_complaints", "compdesc"))
        .limit(n)
        .select("compdesc", *alias_columns(HARM_MEASURES, output_cols))
    )


def aggregate_cost_factors(
    complaints: DataFrame, scope: VehicleScope = rules.RECENT_COMPONENT_SCOPE
) -> DataFrame:
    """Count complaints, crashes and injuries per component. Supports streaming input."""
    measures = ("total_complaints", "crashes", "injuries")
    totals = complaint_totals(complaints.where(scope.covers()), ["compdesc"], measures)
    return totals.withColumnsRenamed(
        {"crashes": "crash_count", "injuries": "total_injuries"}
    )


def top_components_by_cost(
    cost_factors: DataFrame, costs: CostModel = CostModel(), n: int = 50
) -> DataFrame:
    """Apply the cost model to `aggregate_cost_factors` output and return the top `n` by cost.

    A component whose injury counts are all null has a null cost and sorts first.
    """
    estimated_cost = (
        costs.per_complaint * F.col("total_complaints")
        + costs.per_crash * F.col("crash_count")
        + costs.per_injury * F.col("total_injuries")
    )
    component_costs = cost_factors.withColumns(
        {
            "estimated_cost": estimated_cost,
            "savings_if_reduced_10pct": F.round(
                estimated_cost * F.lit(costs.reduction)
            ).cast("long"),
        }
    )
    return component_costs.orderBy(
        *descending_order("estimated_cost", "compdesc")
    ).limit(n)


def component_cost_impact(
    complaints: DataFrame,
    scope: VehicleScope = rules.RECENT_COMPONENT_SCOPE,
    costs: CostModel = CostModel(),
    n: int = 50,
) -> DataFrame:
    """Return the top `n` components by cost, with estimated savings from reducing failures."""
    return top_components_by_cost(aggregate_cost_factors(complaints, scope), costs, n)


def build_component_cost_report(
    complaints: DataFrame,
    scope: VehicleScope = rules.COST_REPORT_SCOPE,
    costs: CostModel = CostModel(),
    n: int = 10,
) -> DataFrame:
    """Rank the top `n` components by cost, with amounts formatted as dollars."""
    component_costs = component_cost_impact(complaints, scope, costs, n)
    amount_cols = ("estimated_cost", "savings_if_reduced_10pct")
    return (
        add_position_single_partition(
            component_costs, descending_order("estimated_cost", "compdesc")
        )
        .withColumns({name: dollars(F.col(name)) for name in amount_cols})
        .withColumnRenamed("estimated_cost", "total_cost")
    )


def component_hierarchy_totals(complaints: DataFrame) -> DataFrame:
    """Roll up complaints and harm over the component hierarchy, with each node's share of parent.

    Components are pre-aggregated so each distinct name is split only once. The empty path is the
    root node, whose total is the denominator for top-level system shares.
    """
    exploded_levels = (
        complaint_totals(complaints, ["compdesc"], HARM_MEASURES)
        .withColumn("levels", split_component_levels("compdesc"))
        .select("*", F.posexplode_outer("levels").alias("index", "level"))
        .where(F.col("index").isNotNull())
    )
    level_depth = F.col("index") + 1
    depths = F.when(level_depth == 1, F.array(F.lit(0), level_depth)).otherwise(
        F.array(level_depth)
    )
    paths = exploded_levels.withColumn("depth", F.explode(depths)).withColumn(
        "component_path",
        F.array_join(F.slice("levels", 1, F.col("depth")), LEVEL_SEPARATOR),
    )
    nodes = materialize(
        complaint_totals(paths, ["component_path", "depth"], HARM_MEASURES)
    )
    parents = nodes.select(
        F.col("component_path").alias("parent"),
        F.col("total_complaints").alias("parent_total"),
    )
    parent_levels = F.slice(
        F.split("component_path", LEVEL_SEPARATOR), 1, F.col("depth") - 1
    )
    return (
        nodes.where(F.col("depth") > 0)
        .withColumn("parent", F.array_join(parent_levels, LEVEL_SEPARATOR))
        .join(parents, "parent", "left")
        .select(
            "component_path",
            "depth",
            *map(or_zero, HARM_MEASURES),
            (F.col("total_complaints") / F.col("parent_total")).alias(
                "share_of_parent"
            ),
        )
    )
