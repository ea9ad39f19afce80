"""Tests that the models outperform baselines on held-out data, avoid data leakage and handle dirty or empty input."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditmill.models import queries as models
from creditmill.models.anomalies import score_application_anomalies
from creditmill.models.occupations import occupation_groups, occupation_titles
from creditmill.models.risk import charge_off_model, score_applications
from creditmill.models.scorecard import Scorecard, fit_scorecard
from creditmill.models.segments import FEATURE_RANGES, cluster_borrowers
from creditmill.operators.cleaning import clean_loans
from creditmill.plain_sql import plain_sql, with_shared_ctes
from creditmill.schemas import DECLARED_SCHEMA
from creditmill.sources.stored import StoredTable, read_table
from tests.support import (
    assert_same_table,
    book,
    make_df,
    run_sql,
    collect_sorted_tuples,
)

# Maps each model to the reference SQL query for its output, excluding the prediction (the last column).
OUTCOMES = {
    models.charge_off_model: "charge_off_outcomes",
    models.recovery_model: "recovery_outcomes",
    models.cure_model: "cure_outcomes",
}


def query_to_pandas(query: str, data_dir: str) -> pd.DataFrame:
    return run_sql(with_shared_ctes(query), data_dir).to_pandas()


def auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize("data_dir", ["messy", "empty"], indirect=True)
@pytest.mark.parametrize("model", OUTCOMES, ids=lambda model: model.__name__)
def test_every_row_has_expected_split_and_valid_prediction(spark, data_dir, model):
    predictions_df = model(spark, data_dir)
    prediction_column = predictions_df.columns[-1]
    assert_same_table(
        predictions_df.drop(prediction_column),
        run_sql(plain_sql(model, OUTCOMES[model]), data_dir),
    )
    assert all(
        0 <= value <= 1
        for (value,) in collect_sorted_tuples(predictions_df, prediction_column)
    )


def test_charge_off_model_outperforms_sub_grade_baseline(
    spark, large_sample_dir, tmp_path
):
    test_pdf = (
        models.charge_off_model(spark, large_sample_dir, str(tmp_path))
        .where("data_role = 'test'")
        .toPandas()
    )
    baseline_pdf = test_pdf.merge(
        query_to_pandas(
            "SELECT DISTINCT ON (id) id, sub_grade FROM exported_loans",
            large_sample_dir,
        )
    )
    model_auc = auc(test_pdf.charged_off, test_pdf.charge_off_chance)
    assert (
        model_auc
        > auc(baseline_pdf.charged_off, baseline_pdf.sub_grade.fillna("")) + 0.03
    )
    assert test_pdf.charge_off_chance.mean() == pytest.approx(
        test_pdf.charged_off.mean(), abs=0.02
    )
    assert StoredTable(spark, f"{tmp_path}/model").notes["quality"][
        "auc"
    ] == pytest.approx(model_auc, abs=0.001)


def test_recovery_model_outperforms_mean_baseline(spark, large_sample_dir):
    predictions_pdf = models.recovery_model(spark, large_sample_dir).toPandas()
    train_pdf, test_pdf = (
        predictions_pdf[predictions_pdf.data_role == split]
        for split in ("train", "test")
    )
    model_mse = ((test_pdf.predicted_share - test_pdf.recovered_share) ** 2).mean()
    assert (
        model_mse
        < 0.9
        * ((train_pdf.recovered_share.mean() - test_pdf.recovered_share) ** 2).mean()
    )


def test_cure_model_outperforms_delinquency_bucket_baseline(spark, large_sample_dir):
    test_pdf = (
        models.cure_model(spark, large_sample_dir)
        .where("data_role = 'test'")
        .toPandas()
    )
    test_pdf = test_pdf.merge(
        query_to_pandas(
            "SELECT id, month AS report_month, severity FROM month_ends",
            large_sample_dir,
        )
    )
    assert auc(test_pdf.cured, test_pdf.cure_chance) > auc(
        test_pdf.cured, -test_pdf.severity
    )
    assert test_pdf.cure_chance.mean() == pytest.approx(test_pdf.cured.mean(), abs=0.02)


def test_charge_off_model_fits_only_on_origination_features_of_training_loans(
    spark, tmp_path
):
    rng = random.Random(5)
    loans = [
        {
            "id": str(n),
            "dti": str(n % 40),
            "loan_status": (
                "Charged Off" if rng.random() < n % 40 / 50 else "Fully Paid"
            ),
        }
        for n in range(600)
    ]
    # The second export leaks the target through recoveries, changes the test labels and duplicates a training loan.
    leaky_loans = [
        loan | {"recoveries": "90" if loan["loan_status"] == "Charged Off" else "0"}
        for loan in loans
    ]
    leaky_loans = [
        loan | {"loan_status": "Charged Off"} if loan["id"][-1] in "05" else loan
        for loan in leaky_loans
    ]
    leaky_loans += leaky_loans[1:2] * 300
    export_df, leaky_df = (
        make_df(spark, dict.fromkeys(DECLARED_SCHEMA, "string"), rows)
        for rows in (loans, leaky_loans)
    )
    probabilities = dict(
        collect_sorted_tuples(
            charge_off_model(export_df, f"{tmp_path}/first"), "id", "charge_off_chance"
        )
    )
    assert probabilities["39"] > probabilities["1"] + 0.2
    refit_predictions_df = charge_off_model(leaky_df, f"{tmp_path}/second")
    assert dict(
        collect_sorted_tuples(refit_predictions_df, "id", "charge_off_chance")
    ) == pytest.approx(probabilities)
    assert dict(
        collect_sorted_tuples(score_applications(export_df, f"{tmp_path}/first"))
    ) == pytest.approx(probabilities)
    assert score_applications(
        export_df.drop("dti"), f"{tmp_path}/first"
    ).dropna().count() == len(loans)


def test_scorecard_recovers_known_probabilities_after_save_and_load(spark, tmp_path):
    rng = random.Random(2)
    category_weights = {"plain": 0, "it's `odd` \\": 1}
    samples = [
        (rng.uniform(-1, 1), rng.choice(list(category_weights))) for _ in range(20_000)
    ]
    schema = {"x.1": "double", "kind": "string", "share": "double"}
    train_df = make_df(
        spark,
        schema,
        [
            (x, category, 1 / (1 + math.exp(-x - category_weights[category])))
            for x, category in samples
        ],
    )
    fit_scorecard(train_df, "share", ["x.1"], ["kind"]).save(spark, str(tmp_path))
    absolute_error = F.abs(
        Scorecard.load(spark, str(tmp_path)).estimate() - F.col("share")
    )
    assert train_df.agg(F.max(absolute_error)).first()[0] < 0.02


def test_scorecard_weights_all_predictive_features_and_rare_category(spark):
    features = [f"x{i}" for i in range(60)]
    train_df = spark.range(6000).select(
        *[F.randn(seed).alias(name) for seed, name in enumerate(features)], "id"
    )
    train_df = train_df.selectExpr(
        "*",
        "if(id < 30, 'rare', 'usual') AS kind",
        f"id < 30 OR {' + '.join(features)} > 0 AS outcome",
    )
    weights = {
        term.level or term.column: term.weight
        for term in fit_scorecard(train_df, "outcome", features, ["kind"]).terms
    }
    assert min(weights[name] for name in [*features, "rare"]) > 0.05


def test_borrower_segments_are_compact(spark, sample_dir, tmp_path):
    assignments_pdf = (
        models.borrower_clusters(spark, sample_dir, str(tmp_path))
        .where("usable")
        .toPandas()
    )
    loans_pdf = assignments_pdf.merge(
        query_to_pandas("SELECT * FROM book_loans", sample_dir)
    )
    features = loans_pdf[list(FEATURE_RANGES)].assign(
        annual_inc=np.log(loans_pdf.annual_inc), loan_amnt=np.log(loans_pdf.loan_amnt)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(loans_pdf.segment_no).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(8))
    assert (squared_distances.argmin(axis=1) == loans_pdf.segment_no).mean() >= 0.97
    assert (
        squared_distances[loans_pdf.index, loans_pdf.segment_no].sum()
        <= 0.55 * features.size
    )
    segment_sizes = collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/segments"), "segment_no", "loans"
    )
    assert dict(segment_sizes) == loans_pdf.segment_no.value_counts().to_dict()


@pytest.mark.parametrize("data_dir", ["messy", "empty"], indirect=True)
def test_segment_is_assigned_exactly_when_features_are_valid(spark, data_dir):
    actual_df = models.borrower_clusters(spark, data_dir)
    expected = run_sql(
        plain_sql(models.borrower_clusters, "usable_borrowers"), data_dir
    )
    assert_same_table(actual_df.drop("segment_no"), expected)
    assert actual_df.where("usable != isnotnull(segment_no)").isEmpty()


def test_identical_borrowers_share_a_segment(spark, tmp_path):
    loans_df = book(
        spark,
        *[
            {"id": str(n)}
            | {name: float(high) for name, (_, high) in FEATURE_RANGES.items()}
            for n in range(3)
        ],
    )
    assert (
        collect_sorted_tuples(cluster_borrowers(loans_df, str(tmp_path)), "segment_no")
        == [(0,)] * 3
    )


def test_job_titles_are_grouped_despite_typos_seniority_and_abbreviations(spark):
    # The job titles and employer name are synthetic.
    titles_by_occupation = {
        "manager": ["Manager"] * 10
        + [
            "Sr. Mgr",
            " MANAGER  II",
            "Manger",
            "Mnaager",
            "manager of sales",
            "Manage r",
        ],
        "baker": ["Baker"] * 200 + ["Bakre"] * 6,
        "banker": ["Banker"] * 30,
        "(employer name)": ["Quillby Haulage, Ltd"],
        "(not given)": [None, "", "n/a", "null", "123"],
        "(other)": ["Falconer"],
    }
    raw_titles = [title for titles in titles_by_occupation.values() for title in titles]
    statuses = ["Charged Off", "Fully Paid"] * 2 + ["Current"] * len(raw_titles)
    rows = [
        {"id": str(n), "emp_title": title, "loan_status": statuses[n]}
        for n, title in enumerate(raw_titles)
    ]
    loans_df = book(spark, *rows, *rows[-1:] * 20)
    expected = {
        title: occupation
        for occupation, titles in titles_by_occupation.items()
        for title in titles
    }
    assert (
        dict(
            collect_sorted_tuples(
                occupation_titles(loans_df), "emp_title", "occupation"
            )
        )
        == expected
    )
    manager_stats = occupation_groups(loans_df).where("occupation = 'manager'").first()
    assert (
        manager_stats.loans,
        manager_stats.charge_off_rate,
        manager_stats.closed_charge_off_rate,
    ) == (16, 0.125, 0.5)


def test_extracts_occupation_from_multi_word_titles(spark):
    expected = {
        "Manager, Sales": "manager",
        "Sales Manager": "manager",
        "Nurse - ICU": "nurse",
        "Nurse Lead": "nurse",
        "Fire Chief": "chief",
        "Team Lead": "lead",
        "Director Public Works": "director",
        "Nurse Finders Inc": "(employer name)",
    }
    raw_titles = [*expected, "Manager", "Nurse", "Director", "Sales", "Sales"] * 3
    loans_df = book(
        spark,
        *[{"id": str(n), "emp_title": title} for n, title in enumerate(raw_titles)],
    )
    assert expected.items() <= set(
        collect_sorted_tuples(occupation_titles(loans_df), "emp_title", "occupation")
    )


def test_rare_occupation_keeps_its_label_and_peer_group_in_large_dataset(spark):
    template_df = book(spark, {}).drop("id", "emp_title", "annual_inc")
    employment_df = spark.range(320_000).selectExpr(
        "string(id) AS id",
        "if(id < 30, 'Falconer', 'Clerk') AS emp_title",
        "if(id < 30, 9e5, 3e4) AS annual_inc",
    )
    loans_df = employment_df.select(
        "*",
        *[F.lit(None).cast(dtype).alias(name) for name, dtype in template_df.dtypes],
    )
    falconers_df = score_application_anomalies(clean_loans(loans_df)).where(
        "annual_inc > 5e5"
    )
    assert (
        collect_sorted_tuples(falconers_df, "occupation", "is_anomaly")
        == [("falconer", False)] * 30
    )


def test_data_entry_errors_below_income_limit_are_flagged_as_anomalies(spark):
    rng = random.Random(4)
    incomes = {"Cashier": 25_000, "Surgeon": 250_000}
    normal_rows = [
        {
            "id": str(n),
            "emp_title": title,
            "annual_inc": income,
            "loan_amnt": income * rng.uniform(0.1, 0.2),
            "dti": 15.0,
        }
        for n, title in enumerate(list(incomes) * 200)
        for income in [incomes[title] * rng.uniform(0.8, 1.25)]
    ]
    anomalous_rows = [
        normal_rows[0]
        | {"id": "extra zero", "annual_inc": 250_000.0, "loan_amnt": 35_000.0},
        normal_rows[1] | {"id": "lost zeros", "loan_amnt": 350.0},
        normal_rows[2] | {"id": "placeholder", "dti": -1.0},
    ]
    scored_df = score_application_anomalies(
        clean_loans(book(spark, *normal_rows, *anomalous_rows, {"id": "blank"}))
    )
    assert collect_sorted_tuples(
        scored_df.where("is_anomaly"), "id", "main_reason"
    ) == [
        ("extra zero", "income_for_occupation"),
        ("lost zeros", "amount_for_income"),
        ("placeholder", "debt_for_grade"),
    ]


@pytest.mark.parametrize("data_dir", ["messy", "empty"], indirect=True)
def test_every_loan_has_exactly_one_anomaly_score_and_occupation(spark, data_dir):
    loan_ids = sorted(query_to_pandas("SELECT id FROM book_loans", data_dir).id)
    scores = collect_sorted_tuples(
        models.application_anomalies(spark, data_dir), "id", "anomaly_score"
    )
    assert [loan_id for loan_id, score in scores if 0 <= score < math.inf] == loan_ids
    assert sum(
        row.loans for row in models.occupation_groups(spark, data_dir).collect()
    ) == len(loan_ids)
