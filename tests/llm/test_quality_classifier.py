"""Test that the rule ensemble is accurate on held-out rows, sparse, and scored without UDFs."""

import math
import zlib

import pytest
from pyspark.sql import functions as F

from forecourt.llm import quality_classifier, queries
from forecourt.llm.quality_classifier import (
    FEATURES,
    fit_quality_classifier,
    with_quality_features,
)
from forecourt.llm.rule_ensemble import Condition, RuleEnsemble, fit_rule_ensemble
from forecourt.sources.inputs import inline_table
from tests.helpers import assert_same_rows, final_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    random_text,
    read_sample_rows,
    with_extra_columns,
)


def test_score_is_sigmoid_of_intercept_plus_matching_rule_weights(spark):
    rules = (
        (Condition("a", True, 1.0), Condition("b", False, 0.0)),
        (Condition("a", False, 1.0),),
    )
    model = RuleEnsemble.from_json(RuleEnsemble(0.5, rules, (2.0, -1.0)).to_json())
    assert model.describe() == ["+2.000 if a > 1 and b <= 0", "-1.000 if a <= 1"]
    values = [(2.0, None), (1.0, 0.0), (2.0, 0.1), (math.nan, 0.0)]
    scores = (
        inline_table(spark, values, "a double, b double")
        .select(model.score())
        .collect()
    )
    assert [math.log(p / (1 - p)) for (p,) in scores] == pytest.approx(
        [2.5, -0.5, 0.5, -0.5]
    )


def test_learns_conjunction_with_few_rules(spark):
    random_features = {
        name: F.pmod(F.xxhash64("id", F.lit(name)), F.lit(100)) for name in "abcd"
    }
    df = (
        spark.range(6000)
        .withColumns(random_features)
        .withColumn("y", F.expr("int(a > 40 AND b <= 70)"))
    )
    model = fit_rule_ensemble(
        df.filter("id % 2 = 0"), list(random_features), "y", penalty=0.01
    )
    scored_df = df.filter("id % 2 = 1").withColumn("score", model.score())
    assert scored_df.agg(F.avg(F.expr("int(int(score > 0.5) = y)"))).first()[0] > 0.99
    assert 0 < len(model.rules) <= 20
    assert "Python" not in final_plan(scored_df) and "UDF" not in final_plan(scored_df)


@pytest.mark.parametrize(
    "labels, share",
    [
        ([], 1 / 2),
        ([(4, 1), (4, 1), (5, 1), (6, None), (None, 0), (7, 9), (999, 0)], 3 / 4),
        ([(0, 0), (1, 1), (2, 1), (2, 0), (3, 1)], 4 / 7),
    ],
    ids=["no labels", "one class", "equal features"],
)
def test_falls_back_to_class_prior_with_insufficient_training_data(
    spark, labels, share
):
    docs_df = with_extra_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, random_text(50_000)]),
        "id",
        "label",
        "digit_share",
    )
    features_df = with_quality_features(docs_df)
    labels_df = inline_table(spark, labels, "doc_id long, quality int")
    model = fit_quality_classifier(features_df, labels_df)
    rows = collect_sorted(features_df.withColumn("score", model.score()))
    assert [row.score for row in rows] == pytest.approx(
        [share] * (len(EDGE_CASE_TEXTS) + 1)
    )
    assert all(math.isfinite(row[name]) for row in rows for name in FEATURES)
    assert {rows[0][name] for name in FEATURES} == {0}


def test_training_set_is_capped_at_max_rows(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier, "fit_rule_ensemble", lambda train_df, *_: train_df.count()
    )
    constant_columns = dict.fromkeys(["quality", *FEATURES], F.lit(1))
    df = spark.range(5000).toDF("doc_id").withColumns(constant_columns)
    assert fit_quality_classifier(df, df, max_rows=70) == 70
    assert with_quality_features(make_documents(spark, [])).isEmpty()


def test_job_is_accurate_on_held_out_rows_without_label_leakage(spark, small, tmp_path):
    scored_rows = collect_sorted(queries.quality_scores(spark, small))
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(small, "labels")
    }
    assert len(scored_rows) == len(read_sample_rows(small, "documents"))
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in scored_rows
        if r.held_out and r.doc_id in labels
    ]
    assert sum(is_correct) > 0.95 * len(is_correct)

    is_held_out = F.col("doc_id").isin(
        [row.doc_id for row in scored_rows if row.held_out]
    )
    flipped_label = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    tables = {
        "labels": queries.read_table(spark, small, "labels").withColumn(
            "quality", flipped_label
        ),
        "documents": queries.read_table(spark, small, "documents").select(
            "doc_id", "text"
        ),
    }
    for name, df in tables.items():
        df.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)).collect(), scored_rows
    )
