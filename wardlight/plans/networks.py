"""Graph analysis of hospitals connected by shared doctors and patient transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.communities import modularity_communities
from wardlight.operators.components import connected_components
from wardlight.operators.joins import join_lookup
from wardlight.operators.ordering import with_leads_and_running_counts
from wardlight.operators.pagerank import pagerank
from wardlight.schema import STAY_KEY
from wardlight.scratch import materialize, store


def hospital_networks(admissions: DataFrame) -> DataFrame:
    """Find the connected components of hospitals linked by shared doctors.

    Each network is labeled with the hospital name that sorts first.
    """
    affiliations = materialize(
        admissions.groupBy("doctor", "hospital").agg(F.count("*").alias("admissions"))
    )
    # Linking each of a doctor's hospitals to one anchor hospital connects them all and counts the doctor only once.
    anchor_hospitals = affiliations.groupBy("doctor").agg(
        F.min("hospital").alias("home")
    )
    edges = materialize(
        join_lookup(affiliations, anchor_hospitals, ["doctor"])
        .groupBy("hospital", "home")
        .agg(F.count("*").alias("doctors"), F.sum("admissions").alias("admissions"))
    )
    components = connected_components(edges.select("hospital", "home")).toDF(
        "hospital", "component"
    )
    hospitals = materialize(
        join_lookup(edges, components, ["hospital"], "left")
        .groupBy("hospital", F.coalesce("component", "hospital").alias("component"))
        .agg(
            F.sum(F.when(F.col("hospital") == F.col("home"), F.col("doctors"))).alias(
                "doctors"
            ),
            F.sum("admissions").alias("admissions"),
        )
    )
    networks = hospitals.groupBy("component").agg(
        F.min("hospital").alias("network"),
        F.count("*").alias("network_hospitals"),
        F.sum("doctors").alias("network_doctors"),
        F.sum("admissions").alias("network_admissions"),
    )
    return join_lookup(
        hospitals.select("hospital", "component"), networks, ["component"]
    ).drop("component")


def patient_transfers(admissions: DataFrame) -> DataFrame:
    """Count patients' consecutive stays at different hospitals as (hospital, next_hospital, moves) edges."""
    stays = with_leads_and_running_counts(
        admissions.select(*STAY_KEY),
        ["name"],
        ["admission_date", "hospital"],
        leads={"next_hospital": "hospital"},
    )
    transfers = stays.filter(F.col("hospital") != F.col("next_hospital"))
    return transfers.groupBy("hospital", "next_hospital").agg(
        F.count("*").alias("moves")
    )


def hospital_flow_rank(admissions: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each hospital's inbound and outbound transfers and its transfer graph PageRank (to within 0.1%)."""
    transfers = materialize(patient_transfers(admissions))
    hospitals = materialize(
        admissions.select(
            "hospital", F.lit(0).alias("moves_in"), F.lit(0).alias("moves_out")
        )
        .union(transfers.select("next_hospital", "moves", F.lit(0)))
        .union(transfers.select("hospital", F.lit(0), "moves"))
        .groupBy("hospital")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
    )
    ranks = pagerank(hospitals.select("hospital"), transfers, damping).toDF(
        "hospital", "flow_rank"
    )
    return hospitals.join(ranks, "hospital")


def referral_communities(admissions: DataFrame) -> DataFrame:
    """Detect communities of hospitals that mostly transfer patients among themselves.

    Returns one row per hospital. `community` is the member hospital name that sorts first; a hospital with
    no transfers forms a singleton community. `moves_inside` and `moves_outside` count the hospital's
    transfers in both directions, and `community_inside_share` is the internal share for the whole community.
    """
    transfers = materialize(patient_transfers(admissions))
    labels = store(modularity_communities(transfers).toDF("hospital", "label"))
    edges = transfers.union(
        transfers.select("next_hospital", "hospital", "moves")
    ).union(admissions.select("hospital", "hospital", F.lit(0)).distinct())
    edges = join_lookup(materialize(edges), labels, ["hospital"], "left")
    edges = join_lookup(
        edges,
        labels.frame.toDF("next_hospital", "next_label"),
        ["next_hospital"],
        "left",
    )
    is_internal = F.col("label") == F.col("next_label")
    hospitals = materialize(
        edges.groupBy("hospital", "label").agg(
            F.sum(F.when(is_internal, F.col("moves")).otherwise(0)).alias(
                "moves_inside"
            ),
            F.sum(F.when(is_internal, 0).otherwise(F.col("moves"))).alias(
                "moves_outside"
            ),
        )
    )
    communities = (
        hospitals.filter(F.col("label").isNotNull())
        .groupBy("label")
        .agg(
            F.min("hospital").alias("first_hospital"),
            F.count("*").alias("hospitals"),
            (
                F.sum("moves_inside") / (F.sum("moves_inside") + F.sum("moves_outside"))
            ).alias("community_inside_share"),
        )
    )
    return join_lookup(hospitals, communities, ["label"], "left").select(
        "hospital",
        F.coalesce("first_hospital", "hospital").alias("community"),
        F.coalesce("hospitals", F.lit(1)).alias("community_hospitals"),
        "moves_inside",
        "moves_outside",
        "community_inside_share",
    )
