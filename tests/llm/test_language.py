"""Tests for training the byte-level language classifier on labelled text and classifying full documents."""

import statistics
import zlib
from dataclasses import astuple

import numpy as np
import pytest

from binwright.llm import language, queries
from binwright.llm.language import ByteNetwork, TrainingSettings
from tests.llm.corpus import documents, make_edge_case_documents, make_random_text
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)

# Two synthetic languages with disjoint alphabets.
ALPHABETS = {"aa": "aeiklmnst", "bb": "oöuübdgrz"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"
FAST_TRAINING = TrainingSettings(sample_documents=40, steps=60)


def make_labelled_rows() -> list[tuple]:
    return [
        (seed, make_random_text(seed, 60, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(50)
    ]


@pytest.fixture(scope="module")
def network(spark) -> ByteNetwork:
    invalid_rows = [(1, None, "cc"), (2, "123", "cc"), (3, "no label", None)]
    return language.train_network(
        documents(spark, make_labelled_rows() + invalid_rows, LABELLED_SCHEMA),
        FAST_TRAINING,
    )


def test_meets_accuracy_target_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "lang")
        .collect()
    )
    rows = collect_dicts(queries.document_languages(spark, data_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert (
        statistics.fmean(
            row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
        )
        >= 0.95
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, small_data, tmp_path):
    mislabelled_df = spark.read.parquet(f"{small_data}/documents.parquet").selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 3 = 1, 'xx', lang) AS lang"
    )
    mislabelled_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        queries.document_languages(spark, str(tmp_path)),
        queries.document_languages(spark, small_data),
    )


def test_start_and_end_of_long_text_are_weighted_equally(spark, network):
    mixed_text = f"{make_random_text(1, 10_000, ALPHABETS['aa'])} {make_random_text(2, 20_000, ALPHABETS['bb'])}"
    (row,) = collect_dicts(
        language.identify_languages(documents(spark, [(1, mixed_text)]), network)
    )
    assert row["lang_pred"] == "bb" and 0.6 < row["score"] < 0.8


def test_classifies_edge_case_rows_and_preserves_columns(spark, network):
    docs_df = documents(spark, make_edge_case_documents())
    result_df = language.identify_languages(docs_df, network)
    assert network.languages == ("aa", "bb")
    assert_same_rows(
        result_df.drop("lang_pred", "score"), docs_df.drop("lang_pred", "score")
    )
    for row in collect_dicts(result_df):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (
            row["lang_pred"] in ALPHABETS
            if has_letter
            else (row["lang_pred"], row["score"]) == ("und", 0)
        )
    assert physical_plan(result_df.filter("score > 0.5")).count("ArrowEvalPython") == 1
    assert language.identify_languages(documents(spark, []), network).isEmpty()


def test_predicts_undetermined_without_training_labels(spark):
    untrained_network = language.train_network(documents(spark, [], LABELLED_SCHEMA))
    result_df = language.identify_languages(
        documents(spark, [(1, "words")]), untrained_network
    )
    assert collect_sorted_tuples(result_df.select("lang_pred", "score")) == [("und", 0)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        ("a", "b"), *(rng.normal(size=shape) for shape in [(4, 256, 6), 6, (6, 2), 2])
    )
    text = make_random_text(3, 20).encode()[:61]
    gradients = language._compute_gradients(
        network, language._extract_windows([text])[0], np.array([1])
    )
    steps = [rng.normal(size=gradient.shape) * 1e-4 for gradient in gradients]

    def compute_loss(sign: int) -> float:
        weights = (
            weight + sign * step
            for weight, step in zip(astuple(network)[1:], steps, strict=True)
        )
        return -np.log(
            ByteNetwork(network.languages, *weights).probabilities([text])[0, 1]
        )

    expected_loss_delta = sum(
        (gradient * step).sum() for gradient, step in zip(gradients, steps, strict=True)
    )
    assert (compute_loss(1) - compute_loss(-1)) / 2 == pytest.approx(
        expected_loss_delta, rel=0.01
    )
