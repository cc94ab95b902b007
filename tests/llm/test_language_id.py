import zlib

import numpy as np
import pytest

from goalcast.llm.corpus import read_corpus
from goalcast.llm.language_id import (
    LanguageModel,
    codewords,
    drop_unidentified,
    fit_language_model,
)
from goalcast.llm.queries import language_predictions
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    with_clashing_columns,
    write_corpus,
)
from tests.support import data_dir, read_rows


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_predicts_held_out_documents_accurately_with_masked_labels(spark, tmp_path):
    ground_truth = {
        row["doc_id"]: row for row in read_rows(data_dir("sf0.01"), "documents")
    }
    rows = [
        (i, row["text"], "secret" if is_held_out(i) else row["lang"])
        for i, row in ground_truth.items()
    ]
    rows += edge_case_documents() + [(-20, "12 + 3 😀")]
    predictions = language_predictions(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (row.doc_id is not None and is_held_out(row.doc_id))
        for row in predictions
    )
    is_correct = [
        row.lang_pred == ground_truth[row.doc_id]["lang"]
        for row in predictions
        if row.held_out and row.doc_id in ground_truth
    ]
    assert np.mean(is_correct) > 0.98
    assert {row.lang_pred for row in predictions} == {"de", "en", "es", "fr", "und"}
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        -1,
        -2,
        -3,
        -20,
        None,
    }


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decode_corrects_single_bit_error_and_flags_ties(languages):
    codebook = codewords(languages)
    model = LanguageModel(
        tuple(map(str, range(languages))),
        codebook,
        None,
        np.ones(codebook.shape) / codebook.shape[1],
    )
    for language, codeword in enumerate(codebook):
        predicted_language, score, is_ambiguous = model.decode(
            np.append(-codeword[0], codeword[1:]), min_lead=0.2
        )
        assert (predicted_language, is_ambiguous) == (
            str(language),
            False,
        ) and score < 1
    assert model.decode((codebook[0] + codebook[1]) / 2, min_lead=0.2)[2]


def test_decode_downweights_unreliable_bits():
    codebook = np.array([[1, 1, 1], [-1, -1, -1]])
    bits = np.array([1, -1, -1])
    uniform_weights = np.full((2, 3), 1 / 3)
    skewed_weights = np.array([[0.8, 0.1, 0.1]] * 2)
    assert (
        LanguageModel(("a", "b"), codebook, None, uniform_weights).decode(bits, 0.2)[0]
        == "b"
    )
    assert (
        LanguageModel(("a", "b"), codebook, None, skewed_weights).decode(bits, 0.2)[0]
        == "a"
    )


def test_drops_unidentified_rows_and_preserves_columns(spark):
    corpus_df = read_corpus(spark, data_dir("sf0.001"))
    docs = with_clashing_columns(
        create_documents_df(
            spark, [(1, corpus_df.first().text), (2, "1234"), (3, None)]
        )
    )
    assert (
        drop_unidentified(docs, fit_language_model(corpus_df, 20)).collect()
        == docs.filter("doc_id = 1").collect()
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(0, "some words", None)], [("und", 0.0)]),
        ([(0, "some words", "xx")], [("xx", 1.0)]),
    ],
)
def test_handles_corpora_with_fewer_than_two_languages(spark, tmp_path, rows, expected):
    predictions_df = language_predictions(spark, write_corpus(tmp_path, documents=rows))
    assert predictions_df.select("lang_pred", "score").collect() == expected
