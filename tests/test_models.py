"""Test that the models beat simple baselines on holdout data, without data leakage."""

import json
import math
from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from coursemart.models.behaviour import predict_dropout, predict_repurchase
from coursemart.models.completion import impute_completion
from coursemart.models.forecast import forecast_daily_sales
from coursemart.models.offers import PRIOR_TRANSITIONS, recommend_courses
from coursemart.models.segments import FEATURES, segment_students, student_segments
from coursemart.schemas import STUDENT_ID, STUDENT_MONTH_KEY
from tests.odd_tables import make_fact_row, make_observation, make_sale, write_tables
from tests.support import (
    LOW_HOT_KEY_THRESHOLD_CONF,
    run_reference_query,
    settings,
    stored_rows,
    to_sorted_tuples,
)

CUTOFF = date(2024, 10, 1)
PREDICTION_COLUMNS = {
    student_segments: "segment",
    predict_dropout: "risk",
    predict_repurchase: "chance",
    recommend_courses: "curso",
    forecast_daily_sales: "forecast",
    impute_completion: "predicted",
}
parametrize_models = pytest.mark.parametrize(
    "model", PREDICTION_COLUMNS, ids=lambda model: model.__name__
)


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def without_future(sample, tmp_path_factory) -> str:
    """Copy the sample, excluding feed rows from the cutoff on and the last four weeks of facts."""
    sales = run_reference_query("current_sales", sample).to_pylist()
    pre_cutoff_seqs = {row["seq"] for row in sales if row["data_transacao"] < CUTOFF}
    feed, observations, facts = (
        stored_rows(sample, name)
        for name in ("transaction_feed", "engagement_feed", "fato_vendas")
    )
    return write_tables(
        tmp_path_factory.mktemp("past"),
        transaction_feed=[row for row in feed if row["seq"] in pre_cutoff_seqs],
        engagement_feed=[
            row for row in observations if (row["mes_referencia"] or "") < "2024-10"
        ],
        fato_vendas=[
            row
            for row in facts
            if (row["data_transacao"] or CUTOFF) < date(2022, 12, 4)
        ],
        holiday_cache=stored_rows(sample, "holiday_cache"),
    )


def _read_evaluation(output_dir: Path) -> dict:
    return json.loads(next(output_dir.glob("*/evaluation.json")).read_text())


def _roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    differences = np.subtract.outer(scores[labels].values, scores[~labels].values)
    return (np.sign(differences).mean() + 1) / 2


def _assert_scores_unchanged(
    original: pd.DataFrame, rescored: pd.DataFrame, keys: list[str], score_col: str
) -> None:
    merged = original.merge(rescored, on=keys)
    assert len(merged) == len(rescored) > 0
    np.testing.assert_allclose(
        merged[f"{score_col}_x"], merged[f"{score_col}_y"], atol=1e-6
    )


def test_segments(spark, sample, tmp_path):
    students = (
        student_segments(spark, sample, str(tmp_path)).toPandas().set_index(STUDENT_ID)
    )
    summary = (
        run_reference_query("student_lifetime_summary", sample)
        .to_pandas()
        .set_index(STUDENT_ID)
    )
    log_features = np.log1p(
        summary[list(FEATURES.values())].astype(float).clip(lower=0)
    )
    points = students.loc[log_features.index, list(FEATURES)]
    assert len(students) == len(summary)
    np.testing.assert_allclose(
        points,
        (log_features - log_features.mean()) / log_features.std(ddof=0),
        atol=1e-9,
    )

    segments = students.segment[points.index].values
    centroids = points.groupby(segments).mean()
    distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        distances[range(len(points)), segments].sum() <= 0.45 * (points.values**2).sum()
    )
    saved_model = json.loads(next(tmp_path.glob("*/segments.json")).read_text())
    assert saved_model["scaling"]["z_sales"]["mean"] == pytest.approx(
        log_features.sale_count.mean()
    )
    np.testing.assert_allclose(saved_model["centres"], centroids, atol=0.05)


def test_constant_features_are_scaled_to_zero(spark, tmp_path):
    summary_df = spark.range(1000, numPartitions=23).selectExpr(
        f"string(id) AS {STUDENT_ID}",
        "2 AS sale_count",
        "80.5 AS total_spent",
        "id AS total_hours",
    )
    students_df = segment_students(summary_df, 5, str(tmp_path))
    assert set(to_sorted_tuples(students_df, "z_sales", "z_spent")) == {(0.0, 0.0)}


def test_dropout(spark, sample, without_future, tmp_path):
    scored = predict_dropout(spark, sample, str(tmp_path)).toPandas()
    engagement = (
        run_reference_query("dated_engagement", sample)
        .to_pandas()
        .query("horas_assistidas > 0")
    )
    active_months = set(zip(engagement[STUDENT_ID], engagement.mes_referencia))
    assert sorted(
        zip(scored[STUDENT_ID], scored.mes_referencia, scored.dropped_out)
    ) == sorted(
        (student, month, (student, str(pd.Period(month) + 1)) not in active_months)
        for student, month in active_months
        if "2024-07" <= month <= "2024-11"
    )
    auc = _roc_auc(scored.dropped_out, scored.risk)
    assert auc >= 0.65
    assert _read_evaluation(tmp_path)["roc_area"] == pytest.approx(auc, abs=1e-3)
    rescored = predict_dropout(spark, without_future).toPandas()
    _assert_scores_unchanged(scored, rescored, list(STUDENT_MONTH_KEY), "risk")


def test_repurchase(spark, sample, without_future, tmp_path):
    scored = predict_repurchase(spark, sample, str(tmp_path)).toPandas()
    sales = run_reference_query("current_sales", sample).to_pandas()
    holdout_buyers = set(
        sales[STUDENT_ID][sales.data_transacao.between(CUTOFF, date(2024, 12, 31))]
    )
    assert sorted(zip(scored[STUDENT_ID], scored.bought_again)) == sorted(
        (student, student in holdout_buyers)
        for student in set(sales[STUDENT_ID][sales.data_transacao < CUTOFF])
    )
    auc = _roc_auc(scored.bought_again, scored.chance)
    assert auc >= 0.67
    assert _read_evaluation(tmp_path)["roc_area"] == pytest.approx(auc, abs=1e-3)
    rescored = predict_repurchase(spark, without_future).toPandas()
    _assert_scores_unchanged(scored, rescored, [STUDENT_ID], "chance")


def _courses_by_student(sales: pd.DataFrame) -> dict[str, list[str]]:
    """Return each student's distinct courses, most recent first."""
    recent_first = sales.dropna(subset="curso").sort_values(
        ["data_transacao", "curso"], ascending=[False, True]
    )
    by_student = recent_first.groupby(STUDENT_ID)
    return {student: list(dict.fromkeys(rows.curso)) for student, rows in by_student}


def _brute_force_recommendations(
    histories: dict[str, list[str]], by_affinity=True
) -> list[tuple]:
    buyer_counts = Counter(
        course for courses in histories.values() for course in courses
    )
    transitions = [
        pair for courses in histories.values() for pair in zip(courses, courses[1:])
    ]
    pair_counts = Counter(transitions + [pair[::-1] for pair in transitions])
    transition_totals = Counter(course for pair in transitions for course in pair)

    def ranking_key(history: list[str], course: str) -> tuple:
        affinities = (
            pair_counts[owned, course]
            / (transition_totals[owned] + PRIOR_TRANSITIONS)
            / math.sqrt(recency)
            for recency, owned in enumerate(history, 1)
        )
        affinity = max(affinities) if by_affinity else 0
        return -affinity, 0 if affinity else -buyer_counts[course], course

    return sorted(
        (student, rank, course)
        for student, courses in histories.items()
        for rank, (_, _, course) in enumerate(
            sorted(
                ranking_key(courses, candidate)
                for candidate in buyer_counts.keys() - courses
            )[:5],
            1,
        )
    )


def test_recommendations(spark, sample, tmp_path):
    recommendations = to_sorted_tuples(recommend_courses(spark, sample, str(tmp_path)))
    sales = run_reference_query("current_sales", sample).to_pandas()
    histories = _courses_by_student(sales[sales.data_transacao < CUTOFF])
    holdout = _courses_by_student(sales[sales.data_transacao >= CUTOFF])
    assert recommendations == _brute_force_recommendations(histories)

    hits, baseline_hits = (
        len(
            {
                student
                for student, _, course in recommended
                if course in holdout.get(student, ())
            }
        )
        for recommended in (
            recommendations,
            _brute_force_recommendations(histories, by_affinity=False),
        )
    )
    assert hits >= 1.5 * baseline_hits
    metrics = _read_evaluation(tmp_path)
    assert (metrics["hits"], metrics["most_bought_hits"]) == (hits, baseline_hits)


def test_recommendations_with_few_candidates_and_hot_keys(spark, awkward_dir):
    sales = run_reference_query("current_sales", awkward_dir).to_pandas()
    histories = _courses_by_student(sales[sales.data_transacao < CUTOFF])
    with settings(spark, LOW_HOT_KEY_THRESHOLD_CONF):
        recommendations = to_sorted_tuples(recommend_courses(spark, awkward_dir))
    assert recommendations == _brute_force_recommendations(histories)


def test_old_purchase_affects_recommendation_ranking(spark, tmp_path):
    histories = [("old", "a", "b", "c"), ("old", "sequel"), *[("popular",)] * 3]
    feed = [
        make_sale(
            10 * student + day,
            cpf_aluno=f"{student:011d}",
            data_transacao=f"{day}/3/2024",
            **course,
        )
        for student, courses in enumerate(histories)
        for day, course in enumerate(({"plano_adquirido": name} for name in courses), 1)
    ]
    recommendations = to_sorted_tuples(
        recommend_courses(spark, write_tables(tmp_path, transaction_feed=feed))
    )
    assert [course for *_, course in recommendations[:2]] == ["sequel", "popular"]


def test_sales_before_long_gap_affect_forecast(spark, tmp_path):
    def make_daily_sales(state: str, start_date: str, per_day: int) -> list[dict]:
        days = pd.date_range(start_date, periods=30).date.repeat(per_day)
        return [
            make_fact_row(f"{state}{i}", uf=state, data_transacao=day)
            for i, day in enumerate(days)
        ]

    recent = make_daily_sales("ZA", "2022-11-04", 2)
    old = make_daily_sales("ZB", "2021-11-04", 20)
    recent_only, with_old = (
        forecast_daily_sales(
            spark, write_tables(tmp_path / name, fato_vendas=facts)
        ).toPandas()
        for name, facts in (("alone", recent), ("both", old + recent))
    )
    assert with_old.forecast.sum() != pytest.approx(
        recent_only.forecast.sum(), rel=0.05
    )
    assert (with_old.forecast > 0).all()


def test_forecast(spark, sample, without_future, tmp_path):
    forecasts = forecast_daily_sales(spark, sample, str(tmp_path)).toPandas()
    sale_counts = Counter(
        (row["uf"], row["data_transacao"]) for row in stored_rows(sample, "fato_vendas")
    )
    baseline_dates = pd.date_range(end="2022-12-03", periods=28).date
    assert len(forecasts) == 28 * len({state for state, _ in sale_counts if state})
    for row in forecasts.itertuples():
        assert row.actual_sales == sale_counts[row.uf, row.sale_day]
        assert (
            row.baseline == sum(sale_counts[row.uf, day] for day in baseline_dates) / 28
        )

    errors = {
        f"{name}_error": (forecasts[name] - forecasts.actual_sales).abs().sum()
        for name in ("forecast", "baseline")
    }
    assert errors["forecast_error"] <= 0.9 * errors["baseline_error"]
    assert _read_evaluation(tmp_path) == pytest.approx(errors)
    rescored = forecast_daily_sales(spark, without_future).toPandas()
    _assert_scores_unchanged(forecasts, rescored, ["uf", "sale_day"], "forecast")


def test_mistyped_year_does_not_affect_forecast(spark, sample, tmp_path):
    facts = stored_rows(sample, "fato_vendas")
    state = next(row["uf"] for row in facts if row["uf"])
    outlier = make_fact_row("stray", uf=state, data_transacao=date(1922, 5, 9))
    data_dir = write_tables(
        tmp_path,
        fato_vendas=[*facts, outlier],
        holiday_cache=stored_rows(sample, "holiday_cache"),
    )
    forecasts = (
        forecast_daily_sales(spark, path).toPandas() for path in (sample, data_dir)
    )
    _assert_scores_unchanged(*forecasts, ["uf", "sale_day"], "forecast")


def test_completion(spark, sample, without_future, tmp_path):
    imputed = impute_completion(spark, sample, str(tmp_path)).toPandas()
    engagement = (
        run_reference_query("dated_engagement", sample)
        .to_pandas()
        .query("horas_assistidas >= 0")
    )
    percent = imputed.merge(engagement, on=list(STUDENT_MONTH_KEY)).percentual_conclusao
    assert len(imputed) == len(engagement)
    np.testing.assert_array_equal(
        imputed.observed, percent.where(percent.between(0, 100))
    )
    np.testing.assert_array_equal(
        imputed.completed, imputed.observed.fillna(imputed.predicted)
    )
    assert imputed.predicted.between(0, 100).all()

    holdout = imputed[imputed.mes_referencia >= "2024-10"]
    train_mean = imputed.observed[imputed.mes_referencia < "2024-10"].mean()
    mae, baseline_mae = (
        (holdout.observed - prediction).abs().mean()
        for prediction in (holdout.predicted, train_mean)
    )
    assert mae <= 0.6 * baseline_mae
    assert list(_read_evaluation(tmp_path).values()) == pytest.approx(
        [mae, baseline_mae]
    )
    rescored = impute_completion(spark, without_future).toPandas()
    _assert_scores_unchanged(imputed, rescored, list(STUDENT_MONTH_KEY), "predicted")


@parametrize_models
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []


@parametrize_models
@pytest.mark.parametrize("first_month", ["2024-02", "2024-09"])
def test_minimal_history_produces_predictions(spark, tmp_path, model, first_month):
    sale_date = f"{first_month}-05"
    data_dir = write_tables(
        tmp_path,
        transaction_feed=[
            make_sale(1, data_transacao=sale_date),
            make_sale(
                2, data_transacao=sale_date, cpf_aluno="0" * 11, plano_adquirido="Outro"
            ),
        ],
        engagement_feed=[
            make_observation(1, mes_referencia=first_month, percentual_conclusao=None),
            make_observation(2, mes_referencia="2024-10", horas_assistidas="1e300"),
        ],
        fato_vendas=[make_fact_row("only")],
    )
    predictions = model(spark, data_dir).toPandas()[PREDICTION_COLUMNS[model]]
    assert len(predictions) > 0
    assert predictions.replace(np.inf, np.nan).notna().all()
