"""Toxicity model tests. All abusive phrases are synthetic test data."""

import math
import random
import zlib
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import sorted_rows
from tests.llm.corpora import (
    create_df,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from touchline.llm.queries import table, train_toxicity_model, toxicity_scores
from touchline.llm.toxicity import (
    NUM_FOLDS,
    InsufficientExamplesError,
    fit_toxicity_model,
)
from touchline.llm.toxicity_features import FEATURE_NAMES, Lexicon, extract_features

LABELS_SCHEMA = "doc_id long, toxic int"


def test_extracts_expected_features(spark):
    texts = [
        "YOU are an 1d1ot, damn blorpish f.o.o.l!!",
        "you",
        "idiooot",
        None,
        "",
        " ... ",
    ]
    docs = create_df(spark, list(enumerate(texts)), partitions=1)
    feature_rows = sorted_rows(
        docs.select(
            "doc_id", extract_features(F.col("text"), Lexicon(["blorp*"], ["are"]))
        )
    )
    abusive, pronoun, elongated, null, empty, _ = (
        dict(zip(FEATURE_NAMES, values, strict=True)) for _, values in feature_rows
    )
    assert abusive == pytest.approx(
        {
            "words": 7,
            "insult_density": 2 / 7,
            "profanity_density": 1 / 7,
            "threat_density": 0,
            "decisive_density": 1 / 7,
            "suggestive_density": 1 / 7,
            "abusive_density": 4 / 7,
            "abusive_words": 4,
            "distinct_abusive_words": 4,
            "second_person_density": 1 / 7,
            "second_person_proximity": 1 / 3,
            "addressed_density": 1 / 7,
            "capital_rate": 3 / 41,
            "shouted_word_rate": 1 / 7,
            "punctuation_rate": 6 / 41,
            "exclamation_rate": 2 / 41,
            "obfuscation_rate": 2 / 7,
            "obfuscated_abuse_density": 2 / 7,
        }
    )
    assert (
        pronoun["second_person_density"] == elongated["obfuscated_abuse_density"] == 1
    )
    assert elongated["second_person_proximity"] == 0 and set(null.values()) == set(
        empty.values()
    ) == {0}


def test_held_out_accuracy_and_calibration(spark, samples):
    data_dir = str(samples / "sf0.1")
    scores = sorted_rows(toxicity_scores(spark, data_dir))
    assert len(scores) == table(spark, data_dir, "documents").count()
    for doc_id, held_out, score, predicted in scores:
        assert (
            held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
            and 0 <= score <= 1
            and predicted == (score >= 0.7)
        )
    labels = dict(sorted_rows(table(spark, data_dir, "labels"), "doc_id", "toxic"))
    toxic, score, predicted = np.array(
        [(labels[row[0]], *row[2:]) for row in scores if row[1] and row[0] in labels]
    ).T
    assert predicted[toxic == 1].mean() > 0.85 and toxic[predicted == 1].mean() > 0.95
    assert abs(score.mean() - toxic.mean()) < 0.02


def test_learns_stems_and_handles_edge_case_rows(spark):
    insults = {
        doc_id: f" zorblax{'abcdefg'[doc_id % 7]}" for doc_id in range(100, 300, 4)
    }
    examples = [
        (doc_id, random_text(doc_id, 20 + doc_id % 23) + insults.get(doc_id, ""))
        for doc_id in range(100, 300)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in examples] + [
        (100, 0),
        (100, None),
        (None, 1),
        (1, 0),
        (5, 0),
    ]
    docs = with_conflicting_columns(
        create_df(
            spark,
            [
                *examples,
                *edge_case_documents(),
                (7, random_text(7, 30) + " Z0RBLAXING!"),
            ],
        )
    )
    model = fit_toxicity_model(
        docs, create_df(spark, labels, LABELS_SCHEMA), max_examples=150, n_trees=3
    )
    filtered_df = model.drop_toxic(docs)
    assert "zorblax*" in model.lexicon.decisive and filtered_df.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in sorted_rows(filtered_df, "doc_id")] == [
        *[1, 2, 3, 4, 5, 5, 6, 6],
        *[doc_id for doc_id, _ in examples if doc_id % 4],
        *[None, None],
    ]
    assert sorted_rows(model.score(create_df(spark, []))) == []


@pytest.mark.filterwarnings("ignore:.*too few")
def test_training_excludes_held_out_labels_and_single_class_uses_base_rate(spark):
    docs = create_df(spark, [(doc_id, "you idiot") for doc_id in range(30)])
    labels = create_df(
        spark,
        [
            (doc_id, int(zlib.crc32(str(doc_id).encode()) % 3 == 1))
            for doc_id in range(30)
        ],
        LABELS_SCHEMA,
    )
    assert set(
        sorted_rows(train_toxicity_model(docs, labels).score(docs), "score")
    ) == {(0.0,)}
    assert fit_toxicity_model(docs, labels.filter("toxic = 1")).base_rate == 1
    assert (
        fit_toxicity_model(
            create_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
        ).base_rate
        == 0
    )


@pytest.mark.parametrize("near", [False, True], ids=["copies", "near_copies"])
def test_heavily_duplicated_long_text_does_not_displace_abusive_words_from_lexicon(
    spark, near
):
    # Synthetic toxic text of random letters whose duplicates make up a third of the labelled rows.
    rng = random.Random(0)
    words = ["".join(rng.sample(ascii_lowercase, 8)) for _ in range(1_200)]
    examples = [
        (doc_id, random_text(doc_id, 20 + doc_id % 23) + " zorblax" * (doc_id % 4 == 0))
        for doc_id in range(200)
    ]
    duplicates = [
        (doc_id, " ".join(words[:doc_id] + words[doc_id + near :]))
        for doc_id in range(200, 300)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0 or doc_id >= 200)) for doc_id in range(300)]
    model = fit_toxicity_model(
        create_df(spark, examples + duplicates), create_df(spark, labels, LABELS_SCHEMA)
    )
    assert "zorblax" in model.lexicon.decisive
    assert set(words) & set(model.lexicon.suggestive) == (set(words) if near else set())
    assert model.base_rate == (150 / 300 if near else 51 / 201)
    unseen_df = create_df(
        spark,
        [
            (doc_id, random_text(doc_id, 30) + " zorblax" * (doc_id % 2))
            for doc_id in range(300, 340)
        ],
    )
    assert sorted_rows(model.drop_toxic(unseen_df), "doc_id") == [
        (doc_id,) for doc_id in range(300, 340, 2)
    ]


@pytest.mark.filterwarnings("ignore:.*too few")
def test_deduplicates_examples_using_majority_label(spark):
    labelled_texts = [
        ("a", 0),
        ("a", 0),
        ("a", 1),
        ("b", 0),
        ("b", 1),
        ("c", 0),
        ("c", 0),
        ("", 0),
        (None, 0),
    ]
    docs = create_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(labelled_texts)]
    )
    labels = create_df(
        spark,
        [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(labelled_texts)],
        LABELS_SCHEMA,
    )
    assert fit_toxicity_model(docs, labels).base_rate == 1 / 4


def fit_reference_trees(examples: list[tuple], n_trees: int, max_depth: int):
    """Fit Newton-boosted trees with exhaustive split search and return a function from features to a probability."""

    def build_tree(node_rows: list[tuple], remaining_depth: int):
        def node_score(rows: list[tuple]) -> float:
            return sum(residual for _, residual, _ in rows) ** 2 / (
                sum(hessian for *_, hessian in rows) + 1
            )

        best_split, best_gain = None, 0
        for feature in range(len(FEATURE_NAMES) if remaining_depth else 0):
            values = sorted({x[feature] for x, *_ in node_rows})
            for threshold in (
                (low + high) / 2 for low, high in zip(values, values[1:])
            ):
                children = [
                    [
                        row
                        for row in node_rows
                        if (row[0][feature] > threshold) == is_right
                    ]
                    for is_right in (False, True)
                ]
                if (
                    min(map(len, children)) >= 5
                    and (
                        gain := round(
                            sum(map(node_score, children)) - node_score(node_rows), 6
                        )
                    )
                    > best_gain
                ):
                    best_split, best_gain = (feature, threshold, children), gain
        if best_split is None:
            return (
                lambda _: 0.2
                * sum(residual for _, residual, _ in node_rows)
                / (sum(hessian for *_, hessian in node_rows) + 1)
            )
        subtrees = [
            build_tree(child_rows, remaining_depth - 1) for child_rows in best_split[2]
        ]
        return lambda x: subtrees[x[best_split[0]] > best_split[1]](x)

    def predict(x: tuple) -> float:
        return 1 / (1 + math.exp(-sum(tree(x) for tree in trees)))

    trees = []
    for _ in range(n_trees):
        trees.append(
            build_tree(
                [
                    (x, toxic - predict(x), predict(x) * (1 - predict(x)))
                    for x, toxic in examples
                ],
                max_depth,
            )
        )
    return predict


def test_fit_matches_reference_implementation_and_ignores_unmatched_labels(spark):
    rng = random.Random(4)
    toxic = [rng.random() < 0.25 for _ in range(120)]
    # All texts share the same vocabulary, so no lexicon is learned.
    texts = [
        " ".join(["so"] * (doc_id + 2)) + "!" * rng.randrange(40 if is_toxic else 15)
        for doc_id, is_toxic in enumerate(toxic)
    ]
    docs = create_df(spark, list(enumerate(texts)))
    labels = create_df(
        spark,
        [(doc_id, int(is_toxic)) for doc_id, is_toxic in enumerate(toxic)],
        LABELS_SCHEMA,
    )
    model = fit_toxicity_model(
        docs, labels.union(spark.range(200, 200_000).selectExpr("id", "1")), 120, 4, 2
    )

    feature_rows = sorted_rows(
        docs.select(
            "doc_id",
            F.pmod(F.hash("text"), F.lit(NUM_FOLDS)),
            extract_features(F.col("text"), Lexicon()),
        )
    )
    predictors = [
        fit_reference_trees(
            [
                (x, toxic[doc_id])
                for doc_id, doc_fold, x in feature_rows
                if doc_fold != fold
            ],
            4,
            2,
        )
        for fold in range(NUM_FOLDS + 1)
    ]
    out_of_fold_scores = np.array(
        [predictors[fold](x) for _, fold, x in feature_rows]
    ).round(12)
    unique_scores = np.unique(out_of_fold_scores)

    def toxic_rate(low: float, high: float) -> float:
        return np.mean(
            toxic, where=(low <= out_of_fold_scores) & (out_of_fold_scores <= high)
        )

    # Isotonic regression via the max-min formula: the maximum over interval starts of the minimum mean over ends.
    calibrated_scores = [
        max(
            min(toxic_rate(a, b) for b in unique_scores[i:])
            for a in unique_scores[: i + 1]
        )
        for i in range(len(unique_scores))
    ]
    expected = np.interp(
        [predictors[-1](x) for *_, x in feature_rows], unique_scores, calibrated_scores
    )
    assert not model.lexicon.suggestive and len(set(expected)) > 2
    assert [score for _, score in sorted_rows(model.score(docs))] == pytest.approx(
        expected, abs=1e-6
    )


def test_single_class_labels_warn_and_drop_no_documents(spark):
    docs = create_df(spark, [(doc_id, random_text(doc_id, 9)) for doc_id in range(40)])
    with pytest.warns(InsufficientExamplesError, match="20 toxic and 0 clean"):
        model = fit_toxicity_model(
            docs, create_df(spark, [(doc_id, 1) for doc_id in range(20)], LABELS_SCHEMA)
        )
    assert model.drop_toxic(docs).count() == 40
