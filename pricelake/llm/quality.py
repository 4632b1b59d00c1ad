"""A document quality classifier, co-trained on a text view and a page-metadata view.

Each view has a logistic regression. In every exchange, both score all unlabelled documents, and
each is refitted on the gold labels plus a growing sample of the other's confident pseudo-labels.
The views are then calibrated on out-of-fold predictions, and a final regression combines the two
calibrated logits. See Blum and Mitchell, "Combining Labeled and Unlabeled Data with
Co-Training" (1998).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    col,
    exp,
    explode,
    isnotnull,
    isnull,
    lit,
    nvl,
    posexplode,
    xxhash64,
    zip_with,
)

from pricelake.llm.corpus import uniform
from pricelake.llm.groups import materialize_with_row_ids
from pricelake.llm.quality_views import extract_page_features, metadata_view, text_view
from pricelake.operators.joins import size_aware_lookup
from pricelake.sources.scratch import materialize

VIEWS = ("text", "metadata")

_FOLDS = 4
_PSEUDO_LABEL_WEIGHT = 0.25
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class LinearModel:
    """A linear model that maps a feature vector to a logit."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def of(self, features: Column) -> Column:
        """Return the logit as a column expression. Features without a weight are ignored."""
        weights = lit(self.weights.tolist()).cast("array<double>")
        products = zip_with(weights, features, lambda w, x: nvl(w * x, lit(0.0)))
        return aggregate(products, lit(float(self.bias)), lambda acc, x: acc + x)


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, and the regression that combines their logits."""

    views: dict[str, LinearModel]
    combiner: LinearModel
    pseudo_labels: dict[str, int]


def build_document_views(
    docs: DataFrame, pages: DataFrame, labels: DataFrame
) -> DataFrame:
    """Build a scratch table of ``doc_id``, ``text`` and ``metadata`` vectors, and ``label``.

    ``docs`` has ``text``, ``source``, ``lang`` and ``n_chars``; ``pages`` has ``url`` and ``html``;
    ``labels`` has a ``quality`` of 0 or 1. All three have ``doc_id``. Returns one row per document,
    with or without a matching page. Null or conflicting labels are treated as missing.
    """
    mean_labels = labels.groupBy("doc_id").agg(
        avg(col("quality").cast("int")).alias("label")
    )
    valid_labels = mean_labels.filter(col("label").isin(0, 1)).selectExpr(
        "doc_id", "int(label) AS label"
    )
    lookup = materialize(
        extract_page_features(pages).join(valid_labels, "doc_id", "full")
    )
    doc_features = materialize_with_row_ids(
        docs.select("doc_id", "source", "lang", "n_chars", text_view().alias("text"))
    )
    joined = size_aware_lookup(doc_features, lookup, "doc_id", salt_by="row")
    metadata = metadata_view(joined).alias("metadata")
    return materialize(joined.select("doc_id", "text", metadata, "label"))


def co_train(
    views: DataFrame,
    exchanges: int = 3,
    confidence: float = 0.95,
    max_labels: int = 20_000,
    pseudo_labels_per_exchange: int = 2_000,
) -> QualityModel:
    """Co-train both views on the output of ``build_document_views``.

    Each fit uses a random sample of at most ``max_labels`` labelled rows. The nth exchange supplies
    at most n times ``pseudo_labels_per_exchange`` rows pseudo-labelled by the other view, in the
    gold labels' class ratio. If there are no labels, the model scores every document 0.5.
    """
    labelled = views.filter(isnotnull("label")).withColumn("stratum", lit(0))
    gold = _stratified_sample(labelled, {0: max_labels})
    if not len(gold):
        zero_model = LinearModel(np.zeros(0), 0.0)
        return QualityModel(
            dict.fromkeys(VIEWS, zero_model), zero_model, dict.fromkeys(VIEWS, 0)
        )
    positive_rate = pc.mean(gold["label"]).as_py()
    pseudo_labelled = dict.fromkeys(VIEWS, gold.slice(0, 0))
    for exchange in range(1, exchanges + 1):
        models = {view: _fit_view(view, gold, pseudo_labelled[view]) for view in VIEWS}
        quota = exchange * pseudo_labels_per_exchange
        class_quotas = [
            round(quota * (1 - positive_rate)),
            round(quota * positive_rate),
        ]
        pseudo_labelled = _exchange_pseudo_labels(
            views.filter(isnull("label")), models, confidence, class_quotas
        )
    return _calibrate(gold, pseudo_labelled)


def score_quality(views: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, probabilities ``text_score``, ``metadata_score``, ``score``, and a ``keep`` flag."""
    logits = views.select(
        "doc_id", *(model.views[view].of(col(view)).alias(view) for view in VIEWS)
    )
    combined = logits.withColumn("both", model.combiner.of(array(*VIEWS)))
    return combined.select(
        "doc_id",
        *((1 / (1 + exp(-col(view)))).alias(f"{view}_score") for view in VIEWS),
        (1 / (1 + exp(-col("both")))).alias("score"),
        (col("both") >= 0).alias("keep"),
    )


def _stratified_sample(df: DataFrame, limits: dict[int, int]) -> pa.Table:
    """Collect a deterministic sample of about, and at most, ``limits`` rows per ``stratum``."""
    counts = dict(df.groupBy("stratum").count().collect())
    fractions = [
        limits[stratum] / counts.get(stratum, 1) for stratum in range(len(limits))
    ]
    hashed = df.withColumn("lot", xxhash64("doc_id", *VIEWS))
    sampled = hashed.filter(
        uniform(col("lot")) < lit(fractions)[col("stratum")]
    ).distinct()
    collected = sampled.toArrow().sort_by("lot")
    strata = (
        collected.filter(pc.field("stratum") == stratum)[:limit]
        for stratum, limit in limits.items()
    )
    return pa.concat_tables(strata)


def _exchange_pseudo_labels(
    unlabelled: DataFrame,
    models: dict[str, LinearModel],
    confidence: float,
    class_quotas: list[int],
) -> dict[str, pa.Table]:
    """Sample pseudo-labelled rows for each view from the other view's confident predictions.

    Rows where the views confidently disagree are excluded, or they would just swap predictions.
    """
    threshold = np.log(confidence / (1 - confidence))
    logits = array(*(models[teacher].of(col(teacher)) for teacher in reversed(VIEWS)))
    candidates = (
        unlabelled.select("doc_id", *VIEWS, explode(array(logits)).alias("opinions"))
        .filter(
            (array_min("opinions") > -threshold) | (array_max("opinions") < threshold)
        )
        .select("doc_id", *VIEWS, posexplode("opinions").alias("pupil", "odds"))
        .filter(F.abs("odds") >= threshold)
        .withColumn("label", (col("odds") > 0).cast("int"))
        .withColumn("stratum", 2 * col("pupil") + col("label"))
    )
    sample = _stratified_sample(candidates, dict(enumerate(class_quotas * len(VIEWS))))
    return {
        view: sample.filter(pc.field("pupil") == view_idx)
        for view_idx, view in enumerate(VIEWS)
    }


def _calibrate(gold: pa.Table, pseudo_labelled: dict[str, pa.Table]) -> QualityModel:
    """Platt-scale each view on out-of-fold logits, then fit the combiner on the scaled logits."""
    labels = gold["label"].to_numpy()
    folds = np.arange(len(gold)) % _FOLDS
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    sample_weights = np.ones(len(gold))
    calibrated_models, calibrated_logits = {}, []
    for view in VIEWS:
        oof_logits = np.zeros((len(gold), 1))
        for fold in np.unique(folds):
            fold_model = _fit_view(view, gold, pseudo_labelled[view], folds != fold)
            oof_logits[folds == fold, 0] = fold_model(
                _to_feature_matrix(gold, view)[folds == fold]
            )
        calibrator = _fit_logistic_regression(
            oof_logits, targets, sample_weights, ridge=0.01
        )
        full_model = _fit_view(view, gold, pseudo_labelled[view])
        slope = calibrator.weights[0]
        calibrated_models[view] = LinearModel(
            slope * full_model.weights, slope * full_model.bias + calibrator.bias
        )
        calibrated_logits.append(calibrator(oof_logits))
    combiner = _fit_logistic_regression(
        np.column_stack(calibrated_logits), targets, sample_weights, ridge=0.01
    )
    return QualityModel(
        calibrated_models,
        combiner,
        {view: len(rows) for view, rows in pseudo_labelled.items()},
    )


def _fit_view(
    view: str,
    gold: pa.Table,
    pseudo_labelled: pa.Table,
    train_mask: np.ndarray | bool = True,
) -> LinearModel:
    rows = pa.concat_tables(
        table.select([view, "label"]) for table in (gold, pseudo_labelled)
    )
    sample_weights = np.append(
        np.ones(len(gold)) * train_mask,
        np.full(len(pseudo_labelled), _PSEUDO_LABEL_WEIGHT),
    )
    return _fit_logistic_regression(
        _to_feature_matrix(rows, view),
        rows["label"].to_numpy(),
        sample_weights,
        ridge=1.0,
    )


def _to_feature_matrix(rows: pa.Table, view: str) -> np.ndarray:
    return pc.list_flatten(rows[view]).to_numpy().reshape(len(rows), -1)


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray, ridge: float
) -> LinearModel:
    """Fit a weighted logistic regression using Newton's method with step halving."""
    means = features.mean(axis=0, dtype=np.float64)
    design = np.column_stack([features - means, np.ones(len(features))])
    penalties = np.append(np.full(len(means), ridge), 0.01)

    def loss(params: np.ndarray) -> float:
        logits = design @ params
        return (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + penalties @ params**2 / 2
        )

    coefs = np.zeros(len(penalties))
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ coefs / 2)) / 2
        gradient = design.T @ (sample_weights * (probs - targets)) + penalties * coefs
        hessian = (design.T * (sample_weights * probs * (1 - probs))) @ design
        step = np.linalg.solve(hessian + np.diag(penalties), gradient)
        if gradient @ step < 1e-6:
            break
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
    return LinearModel(coefs[:-1], coefs[-1] - means @ coefs[:-1])
