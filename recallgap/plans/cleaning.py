"""Data quality checks and cleaning for complaints. These plans never modify stored tables."""

from pyspark.sql import DataFrame, SparkSession

from recallgap.operators import dump_checks, names, quality
from recallgap.sources.dumps import parse_lines
from recallgap.sources.tables import read_table, read_tables


def complaint_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, padded and invalid values in each loaded complaint column."""
    return quality.profile_data_quality(read_table(spark, data_dir, "complaints"))


def cross_feed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents duplicated because the feed and the imports use different complaint IDs."""
    return quality.cross_feed_duplicates(read_table(spark, data_dir, "complaints"))


def file_store_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrections in the dump files that the insert-only load ignores."""
    lines, complaints = read_tables(
        spark, data_dir, "complaint_file_lines", "complaints"
    )
    return dump_checks.file_store_differences(parse_lines(lines), complaints)


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each complaint's filing, failure and entry dates into date columns."""
    return quality.normalize_dates(read_table(spark, data_dir, "complaints"))


def normalize_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized make, model and model year for each complaint."""
    tables = read_tables(spark, data_dir, "complaints", "make_aliases", "model_catalog")
    return names.normalize_vehicles(*tables).select(
        "cmplid", *names.STANDARD_VEHICLE_KEY
    )


def cleaned_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk scores after merging the spelling variants of each vehicle."""
    tables = read_tables(
        spark, data_dir, "complaints", "recalls", "make_aliases", "model_catalog"
    )
    return names.cleaned_risk_scores(*tables)


def match_model_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each model spelling missing from the catalog to the closest catalog name."""
    return names.match_model_variants(
        *read_tables(spark, data_dir, "complaints", "model_catalog")
    )


def model_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster model spellings without a catalog and propose a canonical name for each cluster."""
    return names.model_variant_clusters(read_table(spark, data_dir, "complaints"))
