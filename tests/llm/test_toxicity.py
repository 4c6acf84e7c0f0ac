"""Tests for the toxicity classifier. The labelled sentences, including insults, are synthetic test data."""

import pytest

from gaugeworks.llm.jobs import toxicity_scores
from gaugeworks.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    train_toxicity,
    with_toxicity,
)
from tests.llm.support import (
    to_multiset,
    make_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
    prose,
)

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def train(spark, examples, **options):
    docs = make_df(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)])
    labels = make_df(
        spark,
        [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)],
        LABEL_SCHEMA,
    )
    return train_toxicity(docs, labels, **options)


def test_held_out_accuracy_and_precision_exceed_thresholds(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored_df = (
        toxicity_scores(spark, data_dir).filter("held_out").join(labels, "doc_id")
    )
    confusion_matrix = to_multiset(scored_df, "toxic", "predicted")
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
    ) / confusion_matrix.total() > 0.95
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )


def test_fairness_penalty_allows_neutral_mentions_and_still_flags_insults(spark):
    # The labels are biased: one identity group appears only in texts labelled toxic.
    examples = [
        (f"A muslim {'idiot' if n % 2 else 'person'} came. {prose(5, n)}", 1)
        for n in range(40)
    ]
    for group in ("hindu", "tall"):
        examples += [
            (f"A {group} person came. {prose(5, group + str(n))}", 0) for n in range(60)
        ]
    neutral = "My neighbour is Muslim."
    insult = "What an idiot."
    assert train(spark, examples, fairness=0).score(neutral) > 0.8
    debiased_model = train(spark, examples)
    assert debiased_model.score(neutral) < 0.5 < debiased_model.score(insult)
    assert debiased_model.score(neutral) == pytest.approx(
        debiased_model.score("My neighbour is Christian."), abs=0.15
    )


def test_classification_is_robust_to_document_length(spark):
    model = train(
        spark,
        [(prose(30, n) + " moron" * (n % 5 == 0), int(n % 5 == 0)) for n in range(200)],
    )
    assert (
        model.score(prose(50_000, 1)) < 0.5 < model.score(prose(50_000, 1) + " MORON!")
    )


@pytest.mark.parametrize(
    "examples", [[], [(None, 0), ("", None), ("fine", 0), ("fine", 0)]]
)
def test_score_is_zero_without_toxic_training_examples(spark, examples):
    assert train(spark, examples).score("anything") == 0


def test_training_scoring_and_filtering_handle_edge_case_rows(spark):
    docs = make_df(spark, make_edge_case_rows())
    labels = make_df(
        spark,
        [(1, 0), (2, 0), (5, 0), (5, 1), (7, None), (8, 0), (None, 1)],
        LABEL_SCHEMA,
    )
    scores = to_multiset(
        with_toxicity(docs, train_toxicity(docs, labels)), "score BETWEEN 0 AND 1"
    )
    assert scores == {(True,): len(make_edge_case_rows())}
    filtered_df = drop_toxic(
        docs.selectExpr("*", "'mine' AS score"), ToxicityModel(0.01, {"words": 5.0})
    )
    assert to_multiset(filtered_df, "score") == {
        ("mine",): len(make_edge_case_rows()) - 1
    }
    assert preserves_conflicting_columns(filtered_df)
    assert drop_toxic(make_df(spark, []), ToxicityModel(0.01, {})).collect() == []
