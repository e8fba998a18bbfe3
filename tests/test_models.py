"""Tests for the trained models using holdout data, closed-form solutions and injected effects."""

import random
from datetime import datetime
from itertools import count

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paintflow.analytics.defect_classes import classify_defects
from paintflow.analytics.defect_factors import FACTORS, fit_factor_multipliers
from paintflow.analytics.linear_systems import solve
from paintflow.analytics.repair_risk import score_repairs
from paintflow.analytics.root_causes import trace_root_causes
from paintflow.plans.plant import MONTH_START, PlantTables
from tests import builders as make
from tests.builders import (
    make_defect,
    make_pass,
    make_inspection,
    collect_rows,
    table,
    collect_values,
)
from tests.compare import assert_same_rows

TRAINING_FILTER = "date_time < TIMESTAMP_NTZ '2026-05-01 00:00:00'"


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_repair_scores_beat_defect_count_baseline_without_label_leakage(
    spark, large_dir
):
    plant = PlantTables(spark, large_dir)
    scored_df = score_repairs(plant.inspections, plant.details, MONTH_START)
    assert (
        scored_df.count() == plant.inspections.where(f"NOT {TRAINING_FILTER}").count()
    )
    holdout_pdf = scored_df.dropna(subset="repaired").toPandas()
    labels = holdout_pdf["repaired"]
    probabilities = holdout_pdf["repair_probability"]
    baseline_auc = roc_auc(labels, holdout_pdf["total_defect_count"])
    assert roc_auc(labels, probabilities) > max(0.8, baseline_auc + 0.03)
    (base_rate,) = (
        plant.inspections.where(TRAINING_FILTER)
        .selectExpr("avg(int(repaired))")
        .first()
    )
    assert ((probabilities - labels) ** 2).mean() < ((base_rate - labels) ** 2).mean()
    masked_df = plant.inspections.withColumn(
        "repaired", F.expr(f"if({TRAINING_FILTER}, repaired, NULL)")
    )
    rescored_df = score_repairs(masked_df, plant.details.repartition(5), MONTH_START)
    assert collect_rows(rescored_df.drop("repaired")) == collect_rows(
        scored_df.drop("repaired")
    )


@pytest.mark.parametrize(("labels", "chance"), [([None], 0.5), ([True, True], 0.75)])
def test_repair_scores_fall_back_to_smoothed_base_rate_without_both_classes(
    spark, labels, chance
):
    training_rows = [
        make_inspection(n, hour=-1, repaired=label) for n, label in enumerate(labels)
    ]
    inspections_df = table(
        spark, "inspections", [*training_rows, make_inspection(9, repaired=False)]
    )
    details_df = table(spark, "defect_details", [make_defect(9, diameter=float("inf"))])
    scored_df = score_repairs(inspections_df, details_df, MONTH_START)
    assert collect_rows(scored_df) == [(9, False, 1, pytest.approx(chance))]


def test_classifier_beats_automatic_subtype_baseline_without_label_leakage(
    spark, large_dir
):
    plant = PlantTables(spark, large_dir)
    classified_df = classify_defects(plant.details, plant.inspections, MONTH_START)
    holdout_pdf = classified_df.dropna(subset="subtype_manual").toPandas()
    model_accuracy, baseline_accuracy = (
        (holdout_pdf[column] == holdout_pdf["subtype_manual"]).mean()
        for column in ("predicted_subtype", "subtype")
    )
    assert model_accuracy > baseline_accuracy + 0.2
    training_flags_df = plant.inspections.selectExpr(
        "history_id", f"{TRAINING_FILTER} AS past"
    )
    masked_df = plant.details.join(training_flags_df, "history_id")
    masked_df = masked_df.withColumn(
        "subtype_manual", F.expr("if(past, subtype_manual, 99)")
    )
    reclassified_df = classify_defects(masked_df, plant.inspections, MONTH_START)
    assert_same_rows(
        reclassified_df.drop("subtype_manual"), classified_df.drop("subtype_manual")
    )


def test_edge_case_measurements_get_known_class_and_valid_probability(
    spark, awkward_dir
):
    plant = PlantTables(spark, awkward_dir)
    classified_df = classify_defects(plant.details, plant.inspections, MONTH_START)
    assert set(collect_values(classified_df, "predicted_subtype")) <= {1, 3}
    unlabelled_df = plant.details.where("subtype_manual IS NULL")
    untrained_predictions_df = classify_defects(
        unlabelled_df, plant.inspections, MONTH_START
    )
    assert set(collect_values(untrained_predictions_df, "predicted_subtype")) == {None}
    scored_df = score_repairs(plant.inspections, plant.details, MONTH_START)
    assert all(
        0 <= probability <= 1
        for probability in collect_values(scored_df, "repair_probability")
    )


def reference_ridge_fit(rows):
    levels = sorted({level for row in rows for level in zip(FACTORS, row)}, key=repr)
    design = np.zeros((len(rows), len(levels) + 1))
    column_index = dict(zip(levels, count(1)))
    for indicators, row in zip(design, rows):
        indicators[[0, *map(column_index.get, zip(FACTORS, row))]] = 1
    penalty = np.diag([0.0] + [0.01] * len(levels))
    target = np.log1p([row[-1] for row in rows])
    coefficients = np.linalg.solve(
        design.T @ design + len(rows) * penalty, design.T @ target
    )
    terms = [
        (name, None if v is None else str(v))
        for name, v in [("intercept", None), *levels]
    ]
    return dict(zip(terms, zip(design.sum(axis=0), np.exp(coefficients))))


def assert_matches_reference_ridge(defect_counts_df):
    expected = reference_ridge_fit(
        collect_rows(defect_counts_df, *FACTORS, "total_defect_count")
    )
    assert {
        row[:2]: row[2:]
        for row in collect_rows(fit_factor_multipliers(defect_counts_df))
    } == {term: pytest.approx(values, rel=1e-8) for term, values in expected.items()}


@pytest.mark.parametrize(
    "rows", ["true", "tunnel = 1", "history_id = 200", "total_defect_count = 2"]
)
def test_factor_multipliers_match_reference_ridge(spark, awkward_dir, rows):
    assert_matches_reference_ridge(
        PlantTables(spark, awkward_dir).counted_inspections.where(rows)
    )


def test_distributed_solver_matches_reference_ridge(spark, awkward_dir):
    session = make.with_settings(spark, {"spark.paintflow.maxLocalCoefficients": "0"})
    assert_matches_reference_ridge(
        PlantTables(session, awkward_dir).counted_inspections
    )


def test_high_cardinality_factors_match_reference_ridge(spark):
    column_exprs = [
        "id % 7",
        "string(id % 4200)",
        "id % 3",
        "id % 11 DIV 4",
        "id * id % 13",
    ]
    defect_counts_df = (
        spark.range(5_000)
        .selectExpr(*column_exprs)
        .toDF(*FACTORS, "total_defect_count")
    )
    assert_matches_reference_ridge(defect_counts_df)


def test_solve_raises_on_non_convergence(spark):
    weights = [("a", "a", 2.0), ("a", "b", 1.0), ("b", "a", 1.0), ("b", "b", 3.0)]
    coefficients_df = make.make_df(
        spark, "term string, other string, weight double", weights
    )
    targets_df = make.make_df(
        spark, "term string, target double", [("a", 1.0), ("b", 0.0)]
    )
    with pytest.raises(Exception, match="no convergence"):
        solve(coefficients_df, targets_df, max_steps=1).collect()


def test_classifier_supports_large_number_of_classes(spark):
    inspections_df = table(
        spark, "inspections", [make_inspection(1, hour=-1), make_inspection(2)]
    )
    defects = [
        make_defect(n, subtype=k, subtype_manual=k)
        for n in (1, 2)
        for k in range(1_200)
    ]
    details_df = table(spark, "defect_details", defects)
    classified_df = classify_defects(details_df, inspections_df, MONTH_START)
    assert collect_rows(classified_df, "subtype", "predicted_subtype") == [
        (k, k) for k in range(1_200)
    ]


def test_root_causes_report_all_significant_carriers(spark):
    ids, rng = range(1_500), random.Random(1)
    source = make.make_source(
        spark,
        station_passes=[
            make_pass(n, f"78{n}", n, skid_id=f"K{n * 7 % 60}") for n in ids
        ],
        inspections=[make_inspection(n, f"78{n}", n) for n in ids],
        defect_details=[
            make_defect(n)
            for n in ids
            for _ in range(rng.randint(1, 3) + 9 * (n * 7 % 60 < 15))
        ],
    )
    causes_df = trace_root_causes(
        *map(source, ("defect_details", "inspections", "station_passes"))
    )
    carriers_df = causes_df.where("cause_kind = 'carrier' AND is_significant")
    assert set(collect_values(carriers_df, "suspect")) == {f"K{n}" for n in range(15)}
    assert collect_values(causes_df, "rank_no") == list(range(1, causes_df.count() + 1))


def test_root_causes_detect_station_fault_window_and_faulty_carrier(spark):
    """Simulate a month in which booth B2 is faulty for two days and skid 13 is always faulty."""
    rng = random.Random(7)
    passes = []
    inspections = []
    details = []
    for n in range(1440):
        body_id, hour = f"782026{n:08d}", n / 2
        booth = rng.choice(["B1", "B2", "B3", "B4"])
        skid = str(rng.randrange(40))
        for step, station in enumerate(["IN", booth, None]):
            passes.append(
                make_pass(
                    4 * n + step, body_id, hour + step / 10, station, skid_id=skid
                )
            )
        defects = [
            make_defect(n, rng.randint(1, 5), subtype=1)
            for _ in range(rng.randint(2, 6))
        ]
        defects += (
            [make_defect(n, 3, subtype=4)] * 15 * (booth == "B2" and 240 <= hour < 288)
        )
        defects += [make_defect(n, 2, subtype=5)] * 15 * (skid == "13")
        inspections.append(make_inspection(n, body_id, hour + 0.3))
        passes.append(
            make_pass(
                4 * n + 3, body_id, hour + 0.4, "REPAIR" if len(defects) > 6 else "OUT"
            )
        )
        details += defects
    source = make.make_source(
        spark, defect_details=details, inspections=inspections, station_passes=passes
    )
    causes_df = trace_root_causes(
        *map(source, ("defect_details", "inspections", "station_passes"))
    )
    significant_df = causes_df.where("is_significant AND explained_bodies > 5")
    columns = (
        "cause_kind",
        "suspect",
        "spell_start",
        "spell_end",
        "main_zone",
        "main_class",
    )
    assert collect_rows(significant_df, *columns) == [
        ("carrier", "13", None, None, "left_side", 5),
        (
            "station_spell",
            "B2",
            datetime(2026, 5, 11),
            datetime(2026, 5, 13),
            "roof",
            4,
        ),
    ]
    assert "REPAIR" not in collect_values(causes_df, "suspect")
