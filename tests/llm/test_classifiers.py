"""Tests for toxicity scoring and language identification on held-out documents and edge cases."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    clashing_columns_preserved,
    generate_text,
    with_clashing_columns,
)
from tests.support import table_to_tuples
from tierforge.llm import queries
from tierforge.llm.grams import NgramHasher, count_ngrams, normalize_texts
from tierforge.llm.language import codewords, fit_language_model, identify_languages
from tierforge.llm.toxicity import fit_toxicity_model, score_toxicity
from tierforge.session import create_local_df

# A made-up insult.
TOXIC_WORD = "glorfwit"


def join_ground_truth(spark, sf_dir, result_df, table):
    return (
        result_df.join(queries.read_table(spark, sf_dir, table), "doc_id", "left")
        .toArrow()
        .to_pandas()
    )


def test_toxicity_on_held_out_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    pdf = join_ground_truth(
        spark, sf_dir, queries.toxicity_scores(spark, sf_dir), "labels"
    )
    assert len(pdf) == queries.read_table(spark, sf_dir, "documents").count()
    assert pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in pdf.doc_id
    ]
    assert pdf.score.between(0, 1).all() and (pdf.predicted == (pdf.score >= 0.5)).all()
    clean, toxic = (pdf[pdf.held_out & (pdf.toxic == label)] for label in (0, 1))
    assert (toxic.score.to_numpy()[:, None] > clean.score.to_numpy()).mean() > 0.93
    assert toxic.predicted.mean() > 0.87 and clean.predicted.mean() < 0.01


def test_toxicity_flags_word_at_end_of_long_text_but_not_edge_cases(spark):
    rng = random.Random(1)
    examples = [
        (f"{generate_text(rng, 30)} {TOXIC_WORD * (i % 5 == 0)}", int(i % 5 == 0))
        for i in range(300)
    ]
    examples += [examples[0]] * 500 + [(None, 0), ("", 1), (TOXIC_WORD, None)]
    model = fit_toxicity_model(
        with_clashing_columns(
            create_local_df(spark, examples, "text string, toxic int")
        )
    )
    long_text = generate_text(rng, 30_000)
    texts = [
        f"{long_text} {TOXIC_WORD.upper()}!",
        long_text,
        examples[0][0].replace(TOXIC_WORD, ""),
        *EDGE_CASE_TEXTS,
    ]
    rows = score_toxicity(
        with_clashing_columns(documents(spark, [*enumerate(texts)] * 2)), model
    ).collect()
    assert [row.doc_id for row in rows if row.toxicity >= 0.5] == [0, 0]
    assert len({(row.doc_id, row.toxicity) for row in rows}) == len(
        texts
    ) and clashing_columns_preserved(rows)


@pytest.mark.parametrize(
    ("examples", "score"), [([], 0.5), ([("fine", 0), ("good", 0)], 0.25)]
)
def test_toxicity_falls_back_to_prior_when_a_class_is_missing(spark, examples, score):
    model = fit_toxicity_model(
        create_local_df(spark, examples, "text string, toxic int")
    )
    assert table_to_tuples(
        score_toxicity(documents(spark, [(None, "any")]), model)
    ) == [(None, "any", pytest.approx(score))]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_language_id_on_held_out_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    pdf = join_ground_truth(
        spark, sf_dir, queries.document_languages(spark, sf_dir), "documents"
    )
    assert pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in pdf.doc_id
    ]
    assert (pdf.lang_pred == pdf.lang)[pdf.held_out].mean() > 0.98
    assert pdf.score.between(0, 1).all() and pdf.ambiguous.mean() < 0.01


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(2)
    examples = [
        (generate_text(rng, 60, lang), lang)
        for lang in ["aa"] * 200 + list(SYLLABLES) * 20
    ]
    examples += [(None, "aa"), ("123", "digits"), ("word", None)]
    return fit_language_model(
        with_clashing_columns(
            create_local_df(spark, examples, "text string, lang string")
        )
    )


def test_language_id_marks_edge_cases_ambiguous_and_does_not_truncate_long_texts(
    spark, languages
):
    rng = random.Random(3)
    texts = [
        None,
        "",
        " \n",
        "12 34 !!",
        "ζω",
        f"{generate_text(rng, 15_000, 'aa')} {generate_text(rng, 60_000, 'dd')}",
    ]
    input_df = with_clashing_columns(documents(spark, enumerate(texts))).selectExpr(
        "*", "7 AS LANG_SCORE"
    )
    rows = sorted(identify_languages(input_df, languages).collect())
    assert [(row.lang_pred, row.lang_score, row.ambiguous) for row in rows[:4]] == [
        ("und", 0, True)
    ] * 4
    assert rows[4].lang_pred in SYLLABLES and rows[4].ambiguous
    assert (rows[5].lang_pred, rows[5].ambiguous) == (
        "dd",
        False,
    ) and clashing_columns_preserved(rows)


def test_error_correcting_code_tolerates_one_flipped_classifier(languages):
    rng = random.Random(4)
    margins = np.sign(
        languages.margins(
            pa.array([generate_text(rng, 40, lang).encode() for lang in SYLLABLES])
        )
    )
    for flip_mask in np.eye(margins.shape[1]):
        assert languages.losses(margins * (1 - 2 * flip_mask)).argmin(
            axis=1
        ).tolist() == [0, 1, 2, 3]


@pytest.mark.parametrize("n_languages", [2, 4, 6, 7, 60])
def test_codewords_have_minimum_hamming_distance_and_no_constant_bits(n_languages):
    code_matrix = codewords(n_languages)
    distances = (code_matrix[:, None] != code_matrix).sum(axis=2)[
        np.triu_indices(n_languages, 1)
    ]
    assert (
        distances.min() >= 0.3 * code_matrix.shape[1]
        and (np.abs(code_matrix.sum(axis=0)) < n_languages).all()
    )


@pytest.mark.parametrize(
    ("examples", "expected"),
    [([], ("und", 0, True)), ([("one", "aa")], ("aa", 1, False))],
)
def test_language_model_with_zero_or_one_language(spark, examples, expected):
    model = fit_language_model(
        create_local_df(spark, examples, "text string, lang string")
    )
    assert table_to_tuples(
        identify_languages(documents(spark, [(1, "any")]), model)
    ) == [(1, "any", *expected)]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_counts_include_every_ngram_of_every_text(spark):
    hasher = NgramHasher(2, 3, 14)
    texts = [b"ab" * 50_000, "Ab,  É".encode(), b"\xff"]
    assert [
        code_points.tobytes().decode("utf-32-le")
        for code_points in normalize_texts(pa.array(texts[1:]))
    ] == [" ab é ", " "]
    examples_df = create_local_df(
        spark, zip([0, 1, 1, 1], [*texts, texts[1]]), "label int, text binary"
    )
    assert count_ngrams(examples_df, 2, hasher, damp=False).sum(axis=1).tolist() == [
        200_001,
        16,
    ]
    damped_counts = count_ngrams(examples_df, 2, hasher, damp=True)
    assert [Counter(row[row > 0].tolist()) for row in damped_counts] == [
        {1: 4, 3: 4},
        {2: 8},
    ]
