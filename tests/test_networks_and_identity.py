"""Tests for the graph and name-matching reports against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from tests import brute_force
from tests.support import make_admission, parametrize_query, frame, values
from wardlight.operators import similarity
from wardlight.plans import identity, networks


@parametrize_query("hospital_flow_rank")
def test_flow_rank(dataset, result):
    rows = dataset.admissions
    transfers = brute_force.count_patient_transfers(rows)
    hospitals = sorted({row["hospital"] for row in rows})
    report = {row.hospital: row for row in result.collect()}
    assert sorted(report) == hospitals
    for hospital, rank in (
        brute_force.pagerank(hospitals, transfers) if rows else {}
    ).items():
        assert report[hospital].flow_rank == pytest.approx(rank, rel=1e-3)
        assert report[hospital].moves_out == sum(
            count for (source, _), count in transfers.items() if source == hospital
        )
        assert report[hospital].moves_in == sum(
            count for (_, target), count in transfers.items() if target == hospital
        )


@parametrize_query("provider_billing_effects")
def test_billing_effects(dataset, result):
    rows = dataset.admissions
    billed_rows = [
        row | {"y": math.log(row["billing_amount"])}
        for row in rows
        if (row["billing_amount"] or 0) > 0
    ]
    log_bills_by_condition = defaultdict(list)
    for row in billed_rows:
        log_bills_by_condition[row["medical_condition"]].append(row["y"])
    mean_log_bill = {
        condition: fmean(log_bills)
        for condition, log_bills in log_bills_by_condition.items()
    }
    residuals = [
        (
            row["hospital"],
            row["doctor"],
            row["y"] - mean_log_bill[row["medical_condition"]],
        )
        for row in billed_rows
    ]

    report = result.collect()
    for kind, effects in zip(
        ("hospital", "doctor"), brute_force.ridge_effects(residuals, penalty=10)
    ):
        actual = [row for row in report if row.provider_kind == kind]
        multipliers = {
            provider: math.exp(effect) for provider, effect in effects.items()
        }
        assert {row.provider: row.price_multiplier for row in actual} == pytest.approx(
            multipliers, rel=0.01
        )
        assert sorted((row.provider, row.cases) for row in actual) == sorted(
            Counter(row[kind] for row in billed_rows).items()
        )


@parametrize_query("referral_communities")
def test_communities_cover_all_hospitals_and_approach_louvain_modularity(
    dataset, result
):
    rows = dataset.admissions
    report = result.collect()
    labels = {row.hospital: row.community for row in report}
    transfers = brute_force.count_patient_transfers(rows)
    assert sorted(row.hospital for row in report) == sorted(
        {row["hospital"] for row in rows}
    )
    for row in report:
        members = [
            hospital for hospital, label in labels.items() if label == row.community
        ]
        incident_edges = {
            edge: count for edge, count in transfers.items() if row.hospital in edge
        }
        assert (row.community, row.community_hospitals) == (min(members), len(members))
        assert row.moves_inside == sum(
            count for (a, b), count in incident_edges.items() if labels[a] == labels[b]
        )
        assert row.moves_inside + row.moves_outside == sum(incident_edges.values())
    if rows:
        assert (
            brute_force.modularity(transfers, labels)
            > brute_force.modularity(transfers, brute_force.louvain(transfers)) - 0.01
        )


def test_recovers_synthetic_communities_despite_shared_hub(spark):
    rng = random.Random(0)
    regions = [[f"{region}{i}" for i in range(8)] for region in "ABCD"]
    rows = []
    for patient in range(900):
        source, target = rng.sample(rng.choice(regions), 2)
        target = "Central" if rng.random() < 0.25 else target
        rows += [
            make_admission(0, name=str(patient), hospital=source),
            make_admission(9, name=str(patient), hospital=target),
        ]
    labels = dict(
        values(
            networks.referral_communities(frame(spark, rows)), "hospital", "community"
        )
    )
    del labels["Central"]
    assert brute_force.groups(labels) == set(map(frozenset, regions))


@parametrize_query("patient_identity_clusters")
def test_identity_clusters(dataset, result):
    rows = dataset.admissions
    actual = values(result)
    assert sorted(actual) == sorted(brute_force.identity_clusters(rows))


def test_identity_clusters_match_names_with_an_edit_at_any_position(spark):
    rng = random.Random(1)
    rows = [
        make_admission(
            name="".join(rng.choices("ab\U0001d49c", k=rng.randrange(7))),
            gender=str(rng.randrange(40)),
        )
        for _ in range(600)
    ]
    actual = values(identity.patient_identity_clusters(frame(spark, rows)))
    assert sorted(actual) == sorted(brute_force.identity_clusters(rows))


def assert_exact_precision_and_high_recall(report, rows):
    pairs = values(report)
    expected = brute_force.similar_names(rows)
    actual = {pair[:3]: pair[3] for pair in pairs}
    assert len(actual) == len(pairs)
    assert actual.items() <= expected.items()
    assert len(expected) - len(actual) <= math.ceil(0.01 * len(expected))


@parametrize_query("similar_patient_names")
def test_similar_names(dataset, result):
    rows = dataset.admissions
    assert_exact_precision_and_high_recall(result, rows)


def test_similar_names_with_tiled_buckets(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_TILE_TEXTS", 7)
    rows = [make_admission(name=f"Unknown Patient {i}") for i in range(150)]
    assert_exact_precision_and_high_recall(
        identity.similar_patient_names(frame(spark, rows)), rows
    )


@pytest.mark.parametrize("width", [3, 4, 5])
def test_similar_names_with_wider_lsh_bands_for_large_hospitals(
    spark, monkeypatch, width
):
    rng = random.Random(width)
    names = [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(12, 20)))
        for _ in range(500)
    ]
    rows = [
        make_admission(name=spelling)
        for name in names
        for spelling in (name, f"{name[:5]}z{name[6:]}")
    ]
    monkeypatch.setattr(similarity, "_TEXTS_PER_BAND_VALUE", 2 * len(rows) / 4**width)
    assert_exact_precision_and_high_recall(
        identity.similar_patient_names(frame(spark, rows)), rows
    )
