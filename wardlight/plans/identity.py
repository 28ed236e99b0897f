"""Patient entity resolution. The table has no patient ID, and names are entered manually."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.measures import total_billed
from wardlight.functions.text import normalize_name
from wardlight.operators.components import connected_components
from wardlight.operators.joins import join_lookup
from wardlight.operators.similarity import find_one_edit_edges, find_similar_pairs
from wardlight.scratch import materialize


def name_variant_groups(admissions: DataFrame) -> DataFrame:
    """Find patients recorded under multiple spellings that differ only in case, whitespace or Unicode form."""
    return (
        admissions.groupBy("name")
        .agg(F.count("*").alias("rows"), total_billed().alias("billed"))
        .withColumn("normalized_name", normalize_name(F.col("name")))
        .groupBy("normalized_name")
        .agg(
            F.count("*").alias("spellings"),
            F.sum("rows").alias("admissions"),
            F.min(F.struct(-F.col("rows"), "name"))["name"].alias("usual_spelling"),
            total_billed("billed").alias("lifetime_billing"),
        )
        .filter(F.col("spellings") > 1)
    )


def patient_identity_clusters(admissions: DataFrame) -> DataFrame:
    """Cluster the profiles (name, gender, blood type) that likely belong to the same patient.

    Profiles with the same gender and blood type are linked if their normalized names match, or are one
    edit apart and occur at the same hospital. Links are transitive. Each cluster is labeled with the
    name that sorts first.
    """

    def build_node_id(name_column: str) -> Column:
        return F.to_json(F.array(name_column, "gender", "blood_type"))

    blocking_keys = ["gender", "blood_type", "hospital"]
    spellings = admissions.select("name", *blocking_keys).distinct()
    normalized_names = materialize(
        spellings.withColumn("normalized", normalize_name(F.col("name")))
    )
    typo_edges = find_one_edit_edges(
        materialize(normalized_names.drop("name").distinct()),
        blocking_keys,
        "normalized",
    )
    components = connected_components(
        typo_edges.select(build_node_id("normalized"), build_node_id("linked_to"))
    )

    profiles = materialize(
        join_lookup(
            normalized_names.withColumn("node", build_node_id("normalized")),
            components,
            ["node"],
            "left",
        )
        .select(
            "name",
            "gender",
            "blood_type",
            F.coalesce("component", "node").alias("cluster"),
        )
        .distinct()
    )
    clusters = profiles.groupBy("cluster").agg(
        F.min("name").alias("first_name"), F.count("*").alias("profiles")
    )
    return join_lookup(
        profiles, clusters.filter(F.col("profiles") > 1), ["cluster"], "left"
    ).select(
        "name",
        "gender",
        "blood_type",
        F.coalesce("first_name", "name").alias("cluster_name"),
        F.coalesce("profiles", F.lit(1)).alias("cluster_size"),
    )


def similar_patient_names(admissions: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find pairs of normalized names at the same hospital with high bigram similarity, for manual review.

    Also matches names with reordered words. Returned pairs and similarities are exact, but recall is not:
    a pair right at the threshold has a 2% chance of being missed, and more similar pairs are rarely missed.
    """
    names = (
        admissions.select("hospital", "name")
        .distinct()
        .withColumn("name", normalize_name(F.col("name")))
    )
    names = materialize(names.filter(F.length("name") > 1).distinct())
    return find_similar_pairs(names, "hospital", "name", threshold).toDF(
        "hospital", "name_a", "name_b", "similarity"
    )
