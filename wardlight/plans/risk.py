"""Risk tier reports using a rule-based score of age, length of stay, test result and admission type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.exact import percent
from wardlight.functions.measures import mean_bill, stay_days
from wardlight.functions.scoring import (
    DEFAULT_RISK_RULES,
    RiskRules,
    risk_components,
    risk_score,
    risk_tier,
)
from wardlight.operators.ordering import sort_with_salted_ties


def risk_segments(
    admissions: DataFrame, rules: RiskRules = DEFAULT_RISK_RULES
) -> DataFrame:
    """Return each admission with its risk score and tier, in descending order of score and then billing amount."""
    scored = admissions.select(
        "name",
        "age",
        "medical_condition",
        "admission_type",
        "test_results",
        stay_days().alias("length_of_stay"),
        "billing_amount",
        risk_score(rules).alias("total_risk_score"),
    )
    ordered = sort_with_salted_ties(
        scored, F.desc("total_risk_score"), F.desc_nulls_first("billing_amount")
    )
    return ordered.withColumn("risk_tier", risk_tier(F.col("total_risk_score"), rules))


def risk_distribution(
    admissions: DataFrame, rules: RiskRules = DEFAULT_RISK_RULES
) -> DataFrame:
    """Return the count and percentage of admissions in each non-empty risk tier."""
    total_admissions = F.sum(F.count("*")).over(Window.partitionBy())
    return (
        admissions.select(risk_score(rules).alias("score"))
        .groupBy(risk_tier(F.col("score"), rules).alias("risk_tier"))
        .agg(
            F.count("*").alias("admissions"),
            percent(F.count("*"), total_admissions).alias("pct_of_total"),
        )
    )


def critical_tier_profile(
    admissions: DataFrame, rules: RiskRules = DEFAULT_RISK_RULES
) -> DataFrame:
    """Group critical-tier admissions by component scores, with each group's count, share of the tier and mean bill."""
    components = risk_components(rules)
    total_critical_admissions = F.sum(F.count("*")).over(Window.partitionBy())
    return (
        admissions.withColumns(components)
        .filter(sum(map(F.col, components)) >= rules.critical_score)
        .groupBy(*components)
        .agg(
            F.count("*").alias("admissions"),
            percent(F.count("*"), total_critical_admissions).alias("pct_of_critical"),
            mean_bill().alias("avg_billing"),
        )
    )
