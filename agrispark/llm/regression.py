"""Logistic regression on the words of a bounded number of documents, with few words kept.

The penalty is chosen by cross-validation. Each fold and penalty is a task of its
own and all run in one Spark job, so the program that steers it holds neither
the documents nor the vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Features that enter the model at a time, the steps to weigh them, and how often that is done at most.
STEP_FEATURES, WEIGHING_STEPS, ROUNDS = 100, 150, 40

_FIT = "penalty double, loss double, intercept double, words array<string>, weights array<double>"


def _signs(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def fit_sparse(place: np.ndarray, row: np.ndarray, labels: np.ndarray, n_features: int,
               penalty: float) -> tuple[np.ndarray, float]:
    """Weights and intercept with the least mean log-loss plus ``penalty`` times the weights' sizes.

    Entry i says that row ``row[i]`` has feature ``place[i]``. Only features that
    would lower the loss by more than their penalty enter; the others weigh nothing.
    """
    n = len(labels)
    share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    weights, intercept = np.zeros(n_features), float(np.log(share / (1 - share)))
    active = np.zeros(0, np.int64)
    dense = np.zeros((n, 0), np.float32)
    score = np.full(n, intercept)
    for _ in range(ROUNDS):
        slope = np.abs(np.bincount(place, (_signs(score) - labels)[row], n_features)) / n
        slope[active] = 0
        new = np.argsort(-slope)[:STEP_FEATURES]
        new = new[slope[new] > penalty * 1.01]
        if not len(new):
            break
        columns = np.zeros((n, len(new)), np.float32)
        column_of = np.full(n_features, -1)
        column_of[new] = np.arange(len(new))
        own = column_of[place] >= 0
        columns[row[own], column_of[place[own]]] = 1
        used = weights[active] != 0
        active, dense = np.append(active[used], new), np.concatenate([dense[:, used], columns], axis=1)
        # Accelerated steps; the steepest direction bounds their length.
        ahead = np.ones(dense.shape[1] + 1)
        for _ in range(8):
            ahead /= np.linalg.norm(ahead)
            along = dense @ ahead[:-1] + ahead[-1]
            ahead = np.append(along @ dense, along.sum())
        pace = 4 * n / (1.1 * np.linalg.norm(ahead))
        held = np.append(weights[active], intercept)
        point, momentum = held, 1.0
        for _ in range(WEIGHING_STEPS):
            rest = _signs(dense @ point[:-1] + point[-1]) - labels
            moved = point - pace / n * np.append(rest @ dense, rest.sum())
            moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - pace * penalty, 0)
            faster = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
            point, held, momentum = moved + (momentum - 1) / faster * (moved - held), moved, faster
        weights[active], intercept = held[:-1], float(held[-1])
        score = dense @ held[:-1] + intercept
    return weights, intercept


def fit_words(rows: DataFrame, penalties: Sequence[float], folds: int, min_docs: int) -> tuple[dict[str, float], float]:
    """Weights of the telling words, and the intercept, for rows (label, fold, words).

    ``rows`` are few enough for one task, and each lists distinct words. Words in
    fewer than ``min_docs`` of them are left out. The penalty that predicts
    left-out folds best is used, the highest of equals.
    """

    def fit(table: pa.Table) -> pa.Table:
        penalty, left_out = table["penalty"][0].as_py(), table["left_out"][0].as_py()
        words = table["words"].combine_chunks()
        coded = words.flatten().dictionary_encode()
        place = coded.indices.to_numpy()
        row = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())
        labels, fold = (table[c].to_numpy().astype(float) for c in ("label", "fold"))
        names = np.flatnonzero(np.bincount(place, minlength=len(coded.dictionary)) >= min_docs)
        number = np.full(len(coded.dictionary), -1)
        number[names] = np.arange(len(names))
        known = number[place] >= 0
        place, row = number[place[known]], row[known]
        learned = fold != left_out
        new_row = np.cumsum(learned) - 1
        own = learned[row]
        weights, intercept = fit_sparse(place[own], new_row[row[own]], labels[learned], len(names), penalty)
        chance = np.clip(_signs(np.bincount(row, weights[place], len(labels)) + intercept), 1e-15, 1 - 1e-15)
        loss = -np.where(labels == 1, np.log(chance), np.log(1 - chance))[~learned].sum()
        told = np.flatnonzero(weights)
        return pa.table({
            "penalty": [penalty], "loss": pa.array([None if left_out < 0 else float(loss)], pa.float64()), "intercept": [intercept],
            "words": pa.array([coded.dictionary.take(pa.array(names[told])).to_pylist()], pa.list_(pa.string())),
            "weights": pa.array([weights[told]], pa.list_(pa.float64()))})

    tries = F.array(*(F.struct(F.lit(float(p)).alias("penalty"), F.lit(k).alias("left_out"))
                      for p in penalties for k in range(-1, folds)))
    fits = rows.select("label", "fold", "words", F.inline(tries)).groupBy("penalty", "left_out").applyInArrow(
        fit, _FIT).collect()
    losses: dict[float, float] = {}
    for found in sorted(fits, key=lambda found: -found.penalty):
        if found.loss is not None:
            losses[found.penalty] = losses.get(found.penalty, 0.0) + found.loss
    best = min(losses, key=losses.get)
    whole = next(found for found in fits if found.penalty == best and found.loss is None)
    return dict(zip(whole.words, whole.weights)), whole.intercept
