"""Plans for component failures, cost impact and supplier quality."""

from pyspark.sql import DataFrame, SparkSession

from recallgap import rules
from recallgap.operators import components, suppliers
from recallgap.sources.tables import read_table, read_tables


def component_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 components by complaints for recent model years, with harm measures."""
    return components.component_analysis(read_table(spark, data_dir, "complaints"))


def bootstrap_component_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 components by complaints across ten model years, with harm measures."""
    complaints = read_table(spark, data_dir, "complaints")
    return components.component_analysis(complaints, rules.DECADE_COMPONENT_SCOPE)


def component_cost_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 components by estimated cost, with the savings from 10% fewer failures."""
    return components.component_cost_impact(read_table(spark, data_dir, "complaints"))


def component_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 components by estimated cost, with amounts formatted as dollars."""
    return components.build_component_cost_report(
        read_table(spark, data_dir, "complaints")
    )


def component_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up complaints and harm measures at every level of the component hierarchy."""
    return components.component_hierarchy_totals(
        read_table(spark, data_dir, "complaints")
    )


def supplier_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints per supplier and system, flagging issues that affect many models."""
    tables = read_tables(
        spark, data_dir, "complaints", "model_catalog", "component_suppliers"
    )
    return suppliers.supplier_quality(*tables)
