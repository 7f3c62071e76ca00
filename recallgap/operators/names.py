"""Vehicle name normalization, fuzzy matching and clustering.

None of this is applied to the stored tables: the standard results match names exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallgap import rules
from recallgap.frames.graph import with_component
from recallgap.frames.joins import with_join_hint
from recallgap.frames.scratch import materialize
from recallgap.functions.text import (
    extract_digits,
    tidy_model_year,
    tidy_name,
    remove_separators,
)
from recallgap.operators.risk import score
from recallgap.operators.totals import aggregate_combined_totals
from recallgap.rules import VehicleScope
from recallgap.schemas import VEHICLE_KEY

STANDARD_VEHICLE_KEY = ("make", "model", "model_year")
_SPELLING_KEY = ["maketxt", "modeltxt"]


def normalize_vehicles(
    df: DataFrame, aliases: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add normalized `make`, `model` and `model_year` columns without dropping or duplicating rows.

    Names are cleaned first. Makes are then looked up in `aliases`, and models in the make's catalog
    entries, ignoring spaces and hyphens. Unmatched names fall back to their cleaned value.
    """
    make_lookup = aliases.select("alias_name", F.col("maketxt").alias("listed_make"))
    model_lookup = catalog.groupBy(
        F.col("maketxt").alias("make"),
        remove_separators(F.col("modeltxt")).alias("model_form"),
    ).agg(F.min("modeltxt").alias("listed_model"))
    with_make = (
        df.withColumn("alias_name", tidy_name(F.col("maketxt")))
        .join(with_join_hint(make_lookup), "alias_name", "left")
        .withColumn("make", F.coalesce("listed_make", "alias_name"))
    )
    return (
        with_make.withColumn("tidy_model", tidy_name(F.col("modeltxt")))
        .withColumn("model_form", remove_separators(F.col("tidy_model")))
        .join(with_join_hint(model_lookup), ["make", "model_form"], "left")
        .select(
            *df.columns,
            "make",
            F.coalesce("listed_model", "tidy_model").alias("model"),
            tidy_model_year(F.col("yeartxt")).alias("model_year"),
        )
    )


def cleaned_risk_scores(
    complaints: DataFrame,
    recalls: DataFrame,
    aliases: DataFrame,
    catalog: DataFrame,
    scope: VehicleScope = rules.SCORED_VEHICLE_SCOPE,
) -> DataFrame:
    """Return risk scores per normalized vehicle, with the number of `spellings` in its complaints.

    Rows are pre-aggregated by raw spelling, so each spelling is normalized only once.
    """
    spelling_totals = normalize_vehicles(
        aggregate_combined_totals(complaints, recalls, VEHICLE_KEY), aliases, catalog
    )
    summary = (
        spelling_totals.where(scope.covers(STANDARD_VEHICLE_KEY))
        .groupBy(*STANDARD_VEHICLE_KEY)
        .agg(
            F.sum("total_complaints").alias("total_complaints"),
            F.sum("total_recalls").alias("total_recalls"),
            F.count_if(F.col("total_complaints") > 0).alias("spellings"),
        )
    )
    scores = score(summary)
    return scores.select(
        *(name for name in scores.columns if name != "spellings"), "spellings"
    )


def count_model_spellings(complaints: DataFrame) -> DataFrame:
    """Return the `complaint_count` for each distinct raw make and model."""
    non_null_df = complaints.dropna(subset=_SPELLING_KEY)
    return non_null_df.groupBy(*_SPELLING_KEY).agg(
        F.count("*").alias("complaint_count")
    )


def _hash_texts(*texts: Column) -> Column:
    """Hash non-null strings to a 32-byte digest. Length prefixes disambiguate field boundaries."""
    return F.unhex(F.sha2(F.concat_ws(":", *map(F.length, texts), *texts), 256))


def _with_name_key(df: DataFrame, name: Column) -> DataFrame:
    """Add the `name` used for matching and `name_key`, a hash of the make and that name."""
    with_name = df.withColumn("name", name)
    return with_name.withColumn(
        "name_key", _hash_texts(F.col("maketxt"), F.col("name"))
    )


def _generate_blocking_keys(names: DataFrame) -> DataFrame:
    """Return `name_key` and a blocking key (`slot`) per deletion of at most one `name` character.

    Two names are within edit distance 1 exactly when they share a blocking key. Fuzzy matching thus
    becomes an equi-join, with block size bounded by the alphabet size. The key includes the name's
    digits because a different digit indicates a different model, not a misspelling. Both columns
    are fixed-size hashes, so the shuffle size per name is linear in its length.
    """
    name, split_pos = F.col("name"), F.col("cut")
    length = F.length(name)
    prefix = F.left(name, split_pos)
    suffix = F.substr(name, F.col("resume") + 1)
    return (
        names.withColumn(
            "family", F.hex(_hash_texts(F.col("maketxt"), extract_digits(name)))
        )
        .withColumn("cut", F.explode(F.sequence(F.lit(0), length)))
        .withColumn(
            "resume", F.explode(F.sequence(split_pos, F.least(split_pos + 1, length)))
        )
        .select("name_key", _hash_texts(F.col("family"), prefix, suffix).alias("slot"))
    )


def match_model_variants(complaints: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fuzzy-match each spelling missing from the catalog to the closest model of the same make.

    `matched_model` and `edits` are null if there is no match within edit distance 1. Ties are
    broken by model name, ascending.
    """
    unmatched_df = count_model_spellings(complaints).join(
        catalog, _SPELLING_KEY, "left_anti"
    )
    unmatched_df = materialize(
        _with_name_key(unmatched_df, F.upper(F.trim("modeltxt")))
    )
    catalog_names = _with_name_key(
        catalog.select(*_SPELLING_KEY).dropna().distinct(), F.col("modeltxt")
    )
    model_lookup = catalog_names.select("name_key", "name").toDF(
        "listed_key", "matched_model"
    )
    edit_distance = (
        (F.col("name_key") != F.col("listed_key")).cast("int").alias("edits")
    )
    best_matches = (
        _generate_blocking_keys(unmatched_df)
        .join(_generate_blocking_keys(catalog_names).toDF("listed_key", "slot"), "slot")
        .select("name_key", "listed_key")
        .distinct()
        .join(model_lookup, "listed_key")
        .groupBy("name_key")
        .agg(F.min(F.struct(edit_distance, "matched_model")).alias("nearest"))
    )
    return unmatched_df.join(best_matches, "name_key", "left").select(
        *_SPELLING_KEY, "complaint_count", "nearest.matched_model", "nearest.edits"
    )


def model_variant_clusters(complaints: DataFrame) -> DataFrame:
    """Cluster each make's model spellings without a catalog and pick a canonical name per cluster.

    Two spellings share an edge if, ignoring case, spaces and hyphens, they have the same digits and
    are within edit distance 1. Each connected component is a cluster, labeled with its most
    frequent spelling.
    """
    normalized_name = remove_separators(F.upper("modeltxt"))
    spellings = materialize(
        _with_name_key(count_model_spellings(complaints), normalized_name)
    )
    num_partitions = complaints.sparkSession.sparkContext.defaultParallelism
    vertices = spellings.select("maketxt", "name", "name_key").repartition(
        num_partitions, "name_key"
    )
    # Linking each name to its block's minimum key connects the block without generating all pairs.
    min_key_in_block = (
        F.min("name_key").over(Window.partitionBy("slot")).alias("name_key")
    )
    edges = _generate_blocking_keys(vertices.distinct()).select(
        F.struct("name_key").alias("a"), F.struct(min_key_in_block).alias("b")
    )
    members = materialize(with_component(spellings, edges, ["name_key"]))
    most_frequent_first = F.struct(-F.col("complaint_count"), "modeltxt")
    clusters = members.groupBy("component").agg(
        F.min_by("modeltxt", most_frequent_first).alias("cluster_model"),
        F.count("*").alias("cluster_size"),
        F.sum("complaint_count").alias("cluster_complaints"),
    )
    return members.join(with_join_hint(clusters), "component").select(
        *_SPELLING_KEY,
        "complaint_count",
        "cluster_model",
        "cluster_size",
        "cluster_complaints",
    )
