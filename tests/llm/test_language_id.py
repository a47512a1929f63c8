"""Test the byte network's gradients and the held-out accuracy of language identification."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from termlens.llm import queries
from termlens.llm.byte_network import WINDOW_BYTES, ByteNetwork
from termlens.llm.language_id import identify_languages, train_language_identifier
from termlens.sources.local import local_table
from tests import brute_force
from tests.helpers import assert_rows
from tests.llm.corpora import edge_case_documents, random_text, make_documents_df

ALPHABETS = {"latin": "abcdefg", "greek": "αβγδεζ", "rare": "uvwxyz"}


@pytest.fixture(scope="module")
def labelled(spark):
    doc_counts = {"latin": 500, "greek": 100, "rare": 4}
    rows = [
        (lang, random_text(40, n, ALPHABETS[lang]))
        for lang in doc_counts
        for n in range(doc_counts[lang])
    ]
    rows += [(None, "no language"), ("no text", None), ("no text", "")]
    return local_table(spark, rows, "lang STRING, text STRING")


@pytest.fixture(scope="module")
def identifier(labelled):
    return train_language_identifier(labelled, max_examples=40)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(weights.astype(float) for weights in ByteNetwork.untrained(3, 2, rng).weights)
    )
    batch = rng.integers(9, size=(5, WINDOW_BYTES)), rng.integers(3, size=5)
    for weights, gradient in zip(
        network.weights, network.loss_and_gradients(*batch)[1]
    ):
        step = 1e-7 * rng.normal(size=weights.shape) * (gradient != 0)
        loss_before = network.loss_and_gradients(*batch)[0]
        weights += step
        loss_delta = network.loss_and_gradients(*batch)[0] - loss_before
        assert (
            loss_delta == pytest.approx((step * gradient).sum(), rel=1e-3, abs=0)
            and loss_delta
        )


def test_predicts_language_of_held_out_documents(spark, sample_tables):
    true_langs = {
        row.doc_id: row.lang for row in brute_force.table(sample_tables, "documents")
    }
    rows = queries.language_id(spark, sample_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_small_sample_retains_rare_language_and_prediction_uses_full_text(
    spark, identifier
):
    mostly_greek = f"{random_text(500, 1, ALPHABETS['latin'])} {random_text(1000, 1, ALPHABETS['greek'])}"
    df = make_documents_df(
        spark, [(1, random_text(30, "new", ALPHABETS["rare"])), (2, mostly_greek)]
    )
    result_df = identify_languages(df, identifier).withColumn(
        "score", F.round("score", 1)
    )
    assert identifier.languages == ("greek", "latin", "rare")
    assert_rows(result_df, [(1, "rare", 1.0), (2, "greek", 0.8)])


def test_duplicates_do_not_bias_training_sample(labelled, identifier):
    duplicated_df = labelled.selectExpr(
        "*", "explode(sequence(1, IF(lang = 'rare', 500, 2)))"
    )
    retrained = train_language_identifier(duplicated_df, max_examples=40)
    assert retrained.languages == identifier.languages
    assert all(
        map(np.array_equal, retrained.network.weights, identifier.network.weights)
    )


def test_handles_edge_case_documents(spark, identifier):
    documents = [*edge_case_documents(), (11, "12 € 😀 ½"), (12, "日")]
    result_df = identify_languages(make_documents_df(spark, documents), identifier)
    letter_flags = [
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in documents
    ]
    assert_rows(
        result_df.selectExpr(
            "doc_id", "lang_pred != 'und'", "score > 0 AND score <= 1"
        ),
        [(doc_id, has_letter, has_letter) for doc_id, has_letter in letter_flags],
    )


def test_predicts_undetermined_without_training_examples(spark):
    df = make_documents_df(spark, [(1, "words")]).withColumn("lang", lit(None))
    assert_rows(
        identify_languages(df, train_language_identifier(df)), [(1, "und", 0.0)]
    )
