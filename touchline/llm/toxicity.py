"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The model is fitted on a bounded sample of labelled documents and can then score any number without a shuffle. The
sample is split into folds. Each example's features use a lexicon learned from the other folds, so the trees are trained
on how the lexicon performs on unseen text. Likewise, the calibration is fitted on out-of-fold predictions.
"""

import heapq
import json
import warnings
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.boosting import Tree, fit_boosted_trees, probability
from touchline.llm.staging import stage
from touchline.llm.toxicity_features import (
    Lexicon,
    extract_features,
    explode_candidate_entries,
)
from touchline.sources.storage import release

NUM_FOLDS = 4

# Minimum number of toxic examples containing a lexicon entry. Below this, spurious words outnumber predictive ones.
MIN_SUPPORT = 3


class InsufficientExamplesError(UserWarning):
    """Warning issued when there are too few labelled examples to fit a model."""


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Without trees, it scores every text as ``base_rate`` and drops nothing."""

    base_rate: float
    lexicon: Lexicon = Lexicon()
    trees: list[Tree] | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that it is toxic based only on its full text.

        Null texts are treated as empty, and very long texts are processed in chunks. Rows are scored independently, so
        null and duplicate ids pass through. Other columns are ignored, and empty input returns no rows.
        """
        return self._scored(docs.select("doc_id", "text")).select("row.doc_id", "score")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Keep rows whose :meth:`score` is below the threshold, preserving all columns. Empty input returns no rows.

        A model without trees cannot distinguish between texts, so it keeps every row.
        """
        return (
            self._scored(docs).filter(F.col("score") < threshold).select("row.*")
            if self.trees
            else docs
        )

    def _scored(self, docs: DataFrame) -> DataFrame:
        df = docs.select(F.struct("*").alias("row"))
        if not self.trees:
            return df.withColumn("score", F.lit(self.base_rate))
        features_df = df.withColumn(
            "features", extract_features(F.col("row.text"), self.lexicon)
        )
        return self.calibration.transform(_score_examples(self.trees, features_df))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 20,
    tree_depth: int = 3,
) -> ToxicityModel:
    """Fit a model on the documents listed in ``labels``, which has columns ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_examples`` documents are sampled by id hash; labels with no matching document are ignored. Every word
    and stem in the sampled texts is a lexicon candidate.

    Label rows containing nulls are dropped, and ids with conflicting labels count as toxic. For duplicate ids, the
    lexicographically greatest text is used. Identical texts are deduplicated into one example, which is toxic if at
    least half of the duplicates are. If either class appears in fewer than two folds, this issues an
    :class:`InsufficientExamplesError` warning and returns a constant model that predicts the fraction of toxic
    examples, or 0 if there are no examples.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic") > 0).alias("toxic")
    )
    doc_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    doc_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    examples = stage(
        docs.select("doc_id", "text")
        .join(F.broadcast(doc_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.coalesce(F.max("text"), F.lit("")).alias("text"))
        # Deduplicate by text so that copies cannot leak across folds or inflate support.
        .groupBy("text")
        .agg(
            F.min("doc_id").alias("doc_id"),
            (2 * F.count_if("toxic") >= F.count("*")).alias("toxic"),
        )
        .withColumn("fold", F.pmod(F.hash("text"), F.lit(NUM_FOLDS)))
    )
    class_counts = np.zeros((NUM_FOLDS, 2), int)
    for fold, toxic, count in examples.groupBy("fold", "toxic").count().collect():
        class_counts[fold, int(toxic)] = count
    base_rate = float(class_counts[:, 1].sum() / max(1, class_counts.sum()))
    if np.count_nonzero(class_counts, axis=0).min() < 2:
        release(examples)
        clean, toxic = class_counts.sum(axis=0)
        message = f"{toxic} toxic and {clean} clean examples are too few: all texts score {base_rate:.2f} and are kept"
        warnings.warn(message, InsufficientExamplesError, stacklevel=2)
        return ToxicityModel(base_rate)

    *fold_lexicons, lexicon = _learn_lexicons(examples)
    features = [
        examples.filter(F.col("fold") == fold).withColumn(
            "features", extract_features(F.col("text"), fold_lexicon)
        )
        for fold, fold_lexicon in enumerate(fold_lexicons)
    ]
    features = reduce(DataFrame.union, features).select(
        "doc_id", "fold", F.col("toxic").cast("double"), "features"
    )
    # Safe to cache: a few megabytes at most, and cheap to recompute from the examples if an executor is lost.
    features = features.repartition(NUM_FOLDS).cache()
    *fold_models, trees = _fit_fold_models(features, n_trees, tree_depth)
    fold_predictions = [
        _score_examples(model, features.filter(F.col("fold") == fold))
        for fold, model in enumerate(fold_models)
    ]
    isotonic = IsotonicRegression(
        featuresCol="rating", labelCol="toxic", predictionCol="score"
    )
    calibration = isotonic.fit(reduce(DataFrame.union, fold_predictions))
    features.unpersist()
    release(examples)
    return ToxicityModel(base_rate, lexicon, trees, calibration)


def _fit_fold_models(
    features_df: DataFrame, n_trees: int, depth: int
) -> list[list[Tree]]:
    """Return one model per held-out fold, then one fitted on all folds. Each fit holds the bounded sample in memory."""

    def fit(examples: pa.Table) -> pa.Table:
        # Sort to make training deterministic.
        examples = examples.sort_by("doc_id")
        trees = fit_boosted_trees(
            np.stack(examples["features"].to_numpy()),
            examples["toxic"].to_numpy(),
            n_trees,
            depth,
        )
        return pa.table(
            {"left_out": examples["left_out"][:1], "trees": [json.dumps(trees)]}
        )

    training_df = features_df.selectExpr(
        "*", f"explode(sequence(0, {NUM_FOLDS})) AS left_out"
    ).filter("fold != left_out")
    models_df = training_df.groupBy("left_out").applyInArrow(
        fit, "left_out int, trees string"
    )
    return [json.loads(trees) for _, trees in sorted(models_df.collect())]


def _score_examples(trees: list[Tree], features_df: DataFrame) -> DataFrame:
    return features_df.withColumn("rating", probability(trees, "features"))


def _learn_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Return one lexicon per held-out fold, then one learned from all folds.

    Greedy selection is sequential, so each lexicon is built in a single task. The task holds the suggestive entries
    in memory, each with the ids of the sampled toxic examples that contain it.
    """

    def build_lexicon(entries: pa.Table) -> pa.Table:
        # This order breaks ties between entries with equal gain.
        entries = entries.sort_by(
            [
                ("margin", "descending"),
                ("letters", "descending"),
                ("entry", "ascending"),
            ]
        )
        left_out = entries["left_out"][0].as_py()
        terms = entries["entry"].to_pylist()
        example_ids = (ids.values.to_numpy() for ids in entries["examples"])
        decisive = _select_decisive_entries(
            terms,
            [ids[ids % NUM_FOLDS != left_out] for ids in example_ids],
            entries["clean"].to_numpy(),
        )
        return pa.table(
            {
                "left_out": entries["left_out"][:1],
                "lexicon": [json.dumps([decisive, terms])],
            }
        )

    def sum_training_folds(count_col: str) -> Column:
        return F.expr(
            " + ".join(
                f"if(left_out = {fold}, 0, {count_col}[{fold}])"
                for fold in range(NUM_FOLDS)
            )
        )

    suggestive_df = (
        _build_candidate_entries(examples)
        .selectExpr("*", f"explode(sequence(0, {NUM_FOLDS})) AS left_out")
        .withColumns(
            {
                count_col: sum_training_folds(count_col)
                for count_col in ("support", "clean")
            }
        )
        .filter(f"support >= {MIN_SUPPORT} AND support > 2 * clean")
        .withColumns(
            {
                "margin": F.expr("2 * n_toxic - n"),
                "letters": F.length(F.rtrim("entry", F.lit("*"))),
            }
        )
    )
    lexicons_df = suggestive_df.groupBy("left_out").applyInArrow(
        build_lexicon, "left_out int, lexicon string"
    )
    lexicons = {
        left_out: Lexicon(*map(tuple, json.loads(lexicon)))
        for left_out, lexicon in lexicons_df.collect()
    }
    return [lexicons.get(left_out, Lexicon()) for left_out in range(NUM_FOLDS + 1)]


def _build_candidate_entries(examples: DataFrame) -> DataFrame:
    """Return each candidate ``entry`` with its toxic ``examples`` and per-fold ``support`` and ``clean`` counts.

    Examples are identified by small integer ids, where ``id % NUM_FOLDS`` is the fold.
    """

    def count_by_fold(condition: Column) -> Column:
        return F.array(
            *[
                F.count_if(condition & (F.col("fold") == fold))
                for fold in range(NUM_FOLDS)
            ]
        )

    counts = (
        explode_candidate_entries(examples.select("fold", "toxic", "text"))
        .groupBy("entry")
        .agg(
            F.count_if("toxic").alias("n_toxic"),
            F.count("*").alias("n"),
            count_by_fold(F.col("toxic")).alias("support"),
            count_by_fold(~F.col("toxic")).alias("clean"),
        )
        .filter(f"n_toxic >= {MIN_SUPPORT} AND 3 * n_toxic > n")
    )
    toxic_df = examples.filter("toxic")
    example_id = F.row_number().over(
        Window.partitionBy("fold").orderBy("doc_id")
    ) * NUM_FOLDS + F.col("fold")
    indexed_df = toxic_df.join(
        F.broadcast(toxic_df.select("doc_id", example_id.alias("example"))), "doc_id"
    )
    occurrences = explode_candidate_entries(indexed_df.select("example", "text"))
    return counts.join(
        occurrences.groupBy("entry").agg(F.collect_list("example").alias("examples")),
        "entry",
    )


def _select_decisive_entries(
    terms: list[str], example_ids: list[np.ndarray], clean_counts: np.ndarray
) -> list[str]:
    """Greedily select the decisive entries, given each entry's toxic example ids and clean example count.

    A toxic example is down-weighted each time a selected entry covers it. This excludes rare words that merely co-occur
    with abusive ones, and discounts toxic texts with many near-duplicates. A word and its stems cover an example only
    once between them.
    """
    example_ids, stems = list(example_ids), [term.rstrip("*") for term in terms]
    cover_counts = np.zeros(max(ids.max() for ids in example_ids) + 1)
    weights = np.ones(len(cover_counts))
    by_first_char = defaultdict(list)
    for i, stem in enumerate(stems):
        by_first_char[stem[0]].append(i)

    def compute_gain(i: int) -> float:
        return round(float(weights.take(example_ids[i]).sum() - 2 * clean_counts[i]), 6)

    # Lazy greedy: gains never increase, so the top of the heap is the best entry if its gain is up to date.
    selected = []
    heap = sorted((-compute_gain(i), i) for i in range(len(terms)))
    while heap and -heap[0][0] > MIN_SUPPORT - 1:
        priority, best = heapq.heappop(heap)
        if (current_gain := compute_gain(best)) < -priority:
            heapq.heappush(heap, (-current_gain, best))
            continue
        selected.append(best)
        covered_ids = example_ids[best]
        cover_counts[covered_ids] += 1
        weights[covered_ids] = 1 / (cover_counts[covered_ids] + 1)
        for i in by_first_char[stems[best][0]]:
            if stems[i].startswith(stems[best]) or stems[best].startswith(stems[i]):
                example_ids[i] = np.setdiff1d(
                    example_ids[i], covered_ids, assume_unique=True
                )
    return [terms[i] for i in sorted(selected)]
