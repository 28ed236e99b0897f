"""Rule-based assignment of admissions to age bands and risk tiers."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlight.functions.measures import stay_days


@dataclass(frozen=True)
class AgeBands:
    """Age bands as (min_age, max_age, label). All other ages, including negative ones, map to `otherwise`."""

    bounded: Sequence[tuple[int, int, str]] = (
        (0, 17, "0-17 (Pediatric)"),
        (18, 34, "18-34 (Young Adult)"),
        (35, 54, "35-54 (Middle Aged)"),
        (55, 74, "55-74 (Senior)"),
    )
    otherwise: str = "75+ (Elderly)"


@dataclass(frozen=True)
class RiskRules:
    """Points for each risk score component, and the minimum score of each tier. The first matching rule applies."""

    age_at_least: Sequence[tuple[int, int]] = ((75, 3), (55, 2), (35, 1))
    stay_above: Sequence[tuple[int, int]] = ((25, 3), (15, 2), (7, 1))
    test_results: Sequence[tuple[str, int]] = (("Abnormal", 2), ("Inconclusive", 1))
    admission_types: Sequence[tuple[str, int]] = (("Emergency", 2), ("Urgent", 1))
    tiers: Sequence[tuple[int, str]] = (
        (8, "CRITICAL"),
        (5, "HIGH RISK"),
        (3, "MODERATE"),
    )
    lowest_tier: str = "LOW RISK"

    @property
    def critical_score(self) -> int:
        """The minimum score of the highest tier."""
        return self.tiers[0][0]


DEFAULT_AGE_BANDS = AgeBands()
DEFAULT_RISK_RULES = RiskRules()


def first_match(
    cases: Iterable[tuple[Column, int | str]], otherwise: int | str
) -> Column:
    """Return the value for the first true condition, or `otherwise`. Null conditions are treated as false."""
    return F.coalesce(
        *(F.when(condition, value) for condition, value in cases), F.lit(otherwise)
    )


def age_band(bands: AgeBands = DEFAULT_AGE_BANDS) -> Column:
    cases = (
        (F.col("age").between(min_age, max_age), label)
        for min_age, max_age, label in bands.bounded
    )
    return first_match(cases, bands.otherwise)


def risk_components(rules: RiskRules = DEFAULT_RISK_RULES) -> dict[str, Column]:
    """Return the four risk score components, keyed by column name. A null input scores 0."""
    cases = {
        "age_score": [
            (F.col("age") >= age, points) for age, points in rules.age_at_least
        ],
        "los_score": [
            (stay_days() > days, points) for days, points in rules.stay_above
        ],
        "test_score": [
            (F.col("test_results") == result, points)
            for result, points in rules.test_results
        ],
        "admission_score": [
            (F.col("admission_type") == kind, points)
            for kind, points in rules.admission_types
        ],
    }
    return {
        component: first_match(component_cases, 0)
        for component, component_cases in cases.items()
    }


def risk_score(rules: RiskRules = DEFAULT_RISK_RULES) -> Column:
    return sum(risk_components(rules).values())


def risk_tier(score: Column, rules: RiskRules = DEFAULT_RISK_RULES) -> Column:
    return first_match(
        ((score >= min_score, tier) for min_score, tier in rules.tiers),
        rules.lowest_tier,
    )
