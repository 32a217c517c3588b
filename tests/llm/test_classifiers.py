"""Test the toxicity and quality classifiers: gradients, training data sampling and accuracy on unseen texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows
from textpulse.llm import quality, toxicity
from textpulse.llm.learning import TrainingSample, sample_labelled_texts
from textpulse.llm.passages import PASSAGE_WORDS, extract_passage_features
from textpulse.llm.texts import SLICE_BYTES, iter_section_batches
from textpulse.runtime import create_small_df

# These insults are synthetic test data.
INSULTS = ("grobnaxwick", "zlorthquep", "vexmurdyl")


def make_toxic_text(seed: object, insults=INSULTS) -> str:
    rng = random.Random(str(seed))
    words = generate_text(seed, 100).split()
    for _ in range(3):
        words.insert(rng.randrange(100), rng.choice(insults))
    return " ".join(words)


def make_text_with_bad_passage(seed: int) -> str:
    passages = [generate_text((seed, i), PASSAGE_WORDS) for i in range(8)]
    passages[seed % 8] = " ".join(["BUY!!", "NOW$$"] * (PASSAGE_WORDS // 2))
    return " ".join(passages)


def make_sample(negatives: list[str], positives: list[str]) -> TrainingSample:
    labels = np.repeat([0, 1], [len(negatives), len(positives)])
    return TrainingSample(
        pa.array(negatives + positives, pa.string()), labels, np.ones(len(labels))
    )


@pytest.fixture(scope="module")
def toxicity_model() -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(
        make_sample(
            [generate_text(i, 100) for i in range(300)],
            [make_toxic_text(-i) for i in range(60)],
        )
    )


@pytest.fixture(scope="module")
def quality_model() -> quality.QualityModel:
    good_texts = [generate_text(i, 8 * PASSAGE_WORDS - i) for i in range(150)]
    return quality.fit_quality(
        make_sample([make_text_with_bad_passage(i) for i in range(50)], good_texts)
    )


def assert_gradients_match_numerical(loss_fn, params, gradients) -> None:
    for name, gradient in gradients.items():
        direction = np.random.default_rng(1).normal(size=gradient.shape)
        loss_plus, loss_minus = (
            loss_fn(params | {name: params[name] + step * direction})
            for step in (1e-6, -1e-6)
        )
        assert (gradient * direction).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2e-6, rel=1e-4
        ), name


def cross_entropy(scores: np.ndarray, sample: TrainingSample) -> float:
    return -np.mean(
        sample.weights * np.log(np.where(sample.labels, scores, 1 - scores))
    )


def test_detects_exact_and_misspelled_insults_in_unseen_texts(toxicity_model):
    misspelled = ("grobnaxwik", "GROBBNAXWICK!", "zl0rthquep", "vexmurdyls")
    toxic_texts = [
        make_toxic_text(f"new {i}", insults)
        for i in range(50)
        for insults in (INSULTS, misspelled)
    ]
    assert np.mean(toxicity_model.probabilities(pa.array(toxic_texts)) >= 0.3) >= 0.95
    assert (
        toxicity_model.probabilities(
            pa.array([generate_text(f"clean {i}") for i in range(100)])
        ).max()
        < 0.3
    )


def test_learns_to_detect_single_toxic_passage_in_long_text():
    def make_long_text(seed: object, suffix: str) -> str:
        return f"{generate_text(('long', seed), 1500)} {suffix}"

    toxic_texts = [make_toxic_text(i) for i in range(60)] + [
        make_long_text(i, make_toxic_text(i)) for i in range(3)
    ]
    model = toxicity.fit_toxicity(
        make_sample([generate_text(-i, 100) for i in range(300)], toxic_texts)
    )
    assert (
        model.probabilities(
            pa.array([make_long_text(seed, make_toxic_text(seed)) for seed in "abcdef"])
        ).min()
        >= 0.3
    )
    assert (
        model.probabilities(
            pa.array([make_long_text(seed, "") for seed in "abcdef"])
        ).max()
        < 0.3
    )


def test_toxicity_gradients_match_finite_differences(toxicity_model):
    sample = make_sample(
        [generate_text(1), "", make_toxic_text(2)], [make_toxic_text(3)]
    )._replace(weights=np.array([1, 2, 0.5, 0.5]))
    params = toxicity_model.arrays | {"vectors": toxicity_model.arrays["vectors"] / 10}
    bags = [
        (toxicity.SubwordBags.of(sample.texts[rows]).within(params["buckets"]), rows)
        for rows in np.s_[:2, 2:]
    ]

    def compute_loss(params):
        return cross_entropy(
            toxicity.ToxicityModel(params).probabilities(sample.texts), sample
        )

    assert_gradients_match_numerical(
        compute_loss, params, toxicity.gradients(params, bags, sample)
    )


def test_attention_peaks_on_low_quality_passage(spark, quality_model):
    df = documents(
        spark, [(seed, make_text_with_bad_passage(seed)) for seed in range(1000, 1040)]
    )
    df = df.select(
        "doc_id",
        quality_model.score("text").alias("a"),
        quality_model.attention("text").alias("b"),
    )
    for seed, score, weights in collect_sorted_rows(df):
        assert (
            score < 0.3
            and np.argmax(weights) == seed % 8
            and sum(weights) == pytest.approx(1)
        )
    assert (
        quality_model.probabilities(
            pa.array([generate_text(f"good {i}", 500) for i in range(40)])
        ).min()
        > 0.7
    )


def test_quality_gradients_match_finite_differences(quality_model):
    sample = make_sample(
        [make_text_with_bad_passage(1), generate_text(2, 200)],
        ["", make_text_with_bad_passage(3)],
    )
    passages = extract_passage_features(sample.texts)
    params = quality_model.arrays | {"spread": np.array(3.0)}

    def compute_loss(params):
        return cross_entropy(quality.forward(params, passages).scores, sample)

    assert_gradients_match_numerical(
        compute_loss,
        params,
        quality.compute_gradients(params, passages, sample.labels, sample.weights),
    )


def test_passage_features_cover_entire_long_text():
    text = generate_text(0, 1000 * PASSAGE_WORDS)
    original, modified = (
        extract_passage_features(pa.array(["", " ", variant]))
        for variant in (text, text + "!!!")
    )
    assert original.counts.tolist() == [1, 1, 1000]
    assert np.flatnonzero(
        (original.features != modified.features).any(axis=1)
    ).tolist() == [1001]


def test_multi_section_text_is_not_truncated(toxicity_model, quality_model):
    long_text = (generate_text(0, 5000) + " ") * (SLICE_BYTES // 13_000)
    texts = pa.array(
        [
            "",
            long_text + make_toxic_text(1),
            "short",
            long_text + make_text_with_bad_passage(7),
            "x" * (SLICE_BYTES + 1),
        ]
    )
    sections = [
        pair
        for batch, text_indices in iter_section_batches(texts)
        for pair in zip(text_indices, batch.to_pylist(), strict=True)
    ]
    assert [text_index for text_index, _ in sections] == [0, 1, 1, 1, 2, 3, 3, 3, 4]
    assert [
        word
        for text_index, text in sections
        if text_index == 1
        for word in text.split()
    ] == texts[1].as_py().split()

    full_text_bags = toxicity.SubwordBags.of(texts).within(
        toxicity_model.arrays["buckets"]
    )
    np.testing.assert_allclose(
        toxicity_model.embed(texts),
        full_text_bags.average(toxicity_model.arrays["vectors"]),
        atol=1e-12,
    )
    assert (
        quality_model.probabilities(texts)[3]
        < quality_model.probabilities(pa.array([long_text]))[0]
    )


@pytest.mark.parametrize("name", ["toxicity_model", "quality_model"])
def test_reloaded_model_scores_edge_cases_independently_of_batching(
    spark, tmp_path, request, name
):
    model = request.getfixturevalue(name)
    texts = [
        *EDGE_CASE_TEXTS,
        "...",
        generate_text(0, 50_000),
        make_toxic_text(1),
        *EDGE_CASE_TEXTS,
    ]
    model.save(spark, str(tmp_path / "model"))
    reloaded = type(model).load(spark, str(tmp_path / "model"))
    _, scores = zip(
        *collect_sorted_rows(
            documents(spark, enumerate(texts)).select("doc_id", reloaded.score("text"))
        ),
        strict=True,
    )
    np.testing.assert_allclose(
        scores,
        [model.probabilities(pa.array([text or ""]))[0] for text in texts],
        atol=1e-12,
    )
    assert 0 <= min(scores) and max(scores) <= 1
    assert collect_sorted_rows(documents(spark, []).select(model.score("text"))) == []


@pytest.mark.parametrize("fit", [toxicity.fit_toxicity, quality.fit_quality])
def test_scores_are_constant_when_training_data_lacks_a_class(fit):
    texts = pa.array(["", generate_text(0), "BUY!!"])
    np.testing.assert_allclose(fit(make_sample([], [])).probabilities(texts), 0.5)
    np.testing.assert_allclose(
        fit(make_sample([], [generate_text(1), ""])).probabilities(texts), 2.5 / 3
    )


def test_sample_respects_size_limits_and_preserves_weighted_class_proportions(spark):
    docs = documents(
        spark,
        [(doc_id, generate_text(doc_id, 10)) for doc_id in range(400)] * 2
        + [(None, "x"), (400, None)],
    )
    label_rows = [(doc_id, int(doc_id < 40)) for doc_id in range(400)] + [
        (400, None),
        (None, 1),
        (401, 1),
        (0, 2),
    ]
    labels = create_small_df(spark, label_rows, "doc_id long, toxic int")
    sample = sample_labelled_texts(docs, labels, "toxic", max_rows=100)
    assert np.bincount(sample.labels).tolist() == [50, 40]
    assert sample.weights @ sample.labels / sample.weights.sum() == pytest.approx(0.1)
    assert (
        sample_labelled_texts(docs.repartition(5), labels, "toxic", max_rows=100).texts
        == sample.texts
    )
    byte_limited_sample = sample_labelled_texts(docs, labels, "toxic", max_bytes=2000)
    assert 1000 < len("".join(byte_limited_sample.texts.to_pylist()).encode()) <= 2000
    assert len(sample_labelled_texts(docs, labels.limit(0), "toxic").texts) == 0
