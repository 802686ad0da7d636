"""Test the ML models on held-out data and edge cases. Subjects and prompts in this file are synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from revloom import Sources
from revloom.learning import deal_wins, ticket_categories
from revloom.learning.registry import load_model
from revloom.scoring.jobs import score_query_log
from tests.comparing import collect_sorted_rows


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    return float(
        (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2
    )


def test_win_model_beats_per_deal_type_win_rate_baseline(spark, data_dir, store):
    sources = Sources.open(spark, f"{data_dir}/sf0.01")
    scored_df = deal_wins.predict_deal_wins(spark, sources, store.root)
    closed_df = sources.live("opportunities").filter("is_closed AND is_won IS NOT NULL")
    train_df = closed_df.filter("created_at < '2024-01-01'")
    win_rates_df = train_df.groupBy("opportunity_type").agg(
        avg(col("is_won").cast("int"))
    )
    win_rate_by_type = dict(win_rates_df.collect())
    held_out_deals = scored_df.join(closed_df, "opportunity_id").collect()
    labels = np.array([deal.actual_won for deal in held_out_deals])

    model_auc = roc_auc(
        labels, np.array([deal.win_probability for deal in held_out_deals])
    )
    assert (
        model_auc
        >= roc_auc(
            labels,
            np.array(
                [win_rate_by_type[deal.opportunity_type] for deal in held_out_deals]
            ),
        )
        + 0.02
    )
    assert store.read("deal_win_model_quality").first().roc_auc == pytest.approx(
        model_auc, abs=1e-9
    )
    rescored_df = deal_wins.score_deals(
        load_model(store, deal_wins.MODEL_NAME), deal_wins.build_deal_features(sources)
    )
    assert set(collect_sorted_rows(scored_df)) <= set(collect_sorted_rows(rescored_df))


@pytest.mark.parametrize(
    "outcomes", [[], [False], [True, True], [True, False, True]], ids=str
)
def test_win_probability_has_no_target_leakage(spark, tables, outcomes):
    train_deals = [
        {
            "opportunity_id": f"old{n}",
            "created_at": "2023-12-31",
            "is_closed": True,
            "is_won": won,
            "amount": 10**n,
        }
        for n, won in enumerate(outcomes)
    ]
    unseen_features = {"opportunity_type": "unseen", "amount": -5}
    held_out_deals = [
        {
            "opportunity_id": "a",
            "is_closed": True,
            "is_won": True,
            "stage_name": "Closed Won",
            **unseen_features,
        },
        {
            "opportunity_id": "b",
            "is_closed": False,
            "is_won": True,
            "close_date": "2024-05-01",
            **unseen_features,
        },
    ]
    first, second = collect_sorted_rows(
        deal_wins.predict_deal_wins(
            spark, tables(opportunities=train_deals + held_out_deals)
        )
    )
    assert (first[:2], second[:2]) == (("a", True), ("b", None))
    assert 0 <= first[2] == second[2] <= 1


def test_ticket_classifier_is_accurate_on_held_out_data(spark, data_dir, store):
    predictions = ticket_categories.classify_ticket_category(
        spark, f"{data_dir}/sf0.01", store.root
    ).collect()
    accuracy = np.mean(
        [
            row.category == row.predicted_category
            for row in predictions
            if row.category is not None
        ]
    )
    assert accuracy >= 0.75
    assert store.read(
        "ticket_category_model_quality"
    ).first().accuracy == pytest.approx(accuracy)


def test_predicted_category_depends_only_on_subject_and_is_a_training_label(
    spark, tables
):
    train_examples = [
        ("invoice wrong", "Billing"),
        ("invoice late", "Billing"),
        ("job hangs", ""),
        (None, "Billing"),
    ]
    held_out_examples = [
        ("JOB Hangs", "Other"),
        ("job hangs", None),
        (None, None),
        ("never seen", "Other"),
    ]
    tickets = [
        {
            "ticket_id": f"{created_at}/{i}",
            "created_at": created_at,
            "subject": subject,
            "category": category,
        }
        for created_at, examples in {
            "2024-06-30T23:59:59": train_examples,
            "2024-07-01": held_out_examples,
        }.items()
        for i, (subject, category) in enumerate(examples)
    ]
    predictions = collect_sorted_rows(
        ticket_categories.classify_ticket_category(
            spark, tables(support_tickets=tickets)
        )
    )
    assert [row[2] for row in predictions[:3]] == ["", "", "Billing"]
    assert predictions[3][2] in ("", "Billing")


def test_feature_count_is_independent_of_category_count(spark):
    def get_num_features(num_categories: int) -> int:
        tickets = (
            spark.range(num_categories)
            .coalesce(1)
            .selectExpr("'word' || id AS subject", "'c' || id AS category")
        )
        return ticket_categories.fit_category_model(tickets).stages[1].numFeatures

    assert (
        get_num_features(5) == get_num_features(300) == ticket_categories.NUM_FEATURES
    )


def test_predicted_category_is_null_without_training_data(spark, tables):
    source_dir = tables(support_tickets=[{"ticket_id": "t", "subject": "help"}])
    assert collect_sorted_rows(
        ticket_categories.classify_ticket_category(spark, source_dir)
    ) == [("t", None, None)]
