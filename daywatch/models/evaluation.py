"""Model evaluation against labels. Input scores have the columns `model_type`, `risk_score` and `is_anomaly`."""

from pyspark.sql import DataFrame

from daywatch.functions.metrics import precision_recall_f1
from daywatch.functions.sql import columns, literal, aliased_exprs
from daywatch.models.forest import IsolationForest
from daywatch.operators.ordering import with_running_totals
from daywatch.operators.quantiles import exact_quantiles
from daywatch.workspace import materialize

_LABEL_COUNTS = {
    "positives": "count_if(is_anomaly = 1)",
    "negatives": "count_if(is_anomaly = 0)",
}


def _with_predictions(
    scores_df: DataFrame, counts_df: DataFrame, contamination: float | None
) -> DataFrame:
    """Compute per-model thresholds from the label counts in `counts_df` and apply them to `scores_df`."""
    if contamination is None:
        contamination = (
            counts_df.selectExpr("sum(positives) / sum(positives + negatives)").first()[
                0
            ]
            or 0.0
        )
    cutoffs = exact_quantiles(
        counts_df,
        "risk_score",
        [1 - contamination],
        "model_type",
        weight="positives + negatives",
    )
    map_entries = ", ".join(
        f"{literal(model_type)}, {literal(cutoff)}"
        for model_type, (cutoff,) in cutoffs.items()
    )
    threshold_expr = f"map({map_entries})[model_type]" if cutoffs else "double(NULL)"
    return scores_df.withColumns(
        columns(
            threshold=threshold_expr, predicted=f"int(risk_score >= {threshold_expr})"
        )
    )


def flag_by_contamination(
    scores_df: DataFrame, contamination: float | None = None
) -> DataFrame:
    """Add `threshold` and `predicted`, flagging each model's top `contamination` fraction of rows, including ties.

    `contamination` defaults to the anomaly rate of the input.
    """
    scores_df = materialize(scores_df)
    counts_df = scores_df.selectExpr(
        "model_type",
        "risk_score",
        "is_anomaly AS positives",
        "1 - is_anomaly AS negatives",
    )
    return _with_predictions(scores_df, counts_df, contamination)


def compare_models(
    scores_df: DataFrame, contamination: float | None = None
) -> DataFrame:
    """Return each model's confusion counts, precision, recall, F1 and exact ROC AUC, marking the best as `selected`.

    Predictions follow `flag_by_contamination`. The model with the highest F1 is selected; ties go to
    the isolation forest, which is cheaper to train. All metrics are computed from label counts per
    distinct score, so a frequent score, such as 100, is aggregated into a single row.
    """
    counts_df = materialize(
        scores_df.groupBy("model_type", "risk_score").agg(
            *aliased_exprs(**_LABEL_COUNTS)
        )
    )
    cumulative_df = with_running_totals(
        _with_predictions(counts_df, counts_df, contamination),
        ["model_type"],
        ["risk_score"],
        {"up_to_here": "negatives"},
    )
    metrics_df = cumulative_df.groupBy("model_type").agg(
        *aliased_exprs(
            true_positives="sum(positives * predicted)",
            false_positives="sum(negatives * predicted)",
            false_negatives="sum(positives * (1 - predicted))",
            true_negatives="sum(negatives * (1 - predicted))",
            area="try_divide(sum(positives * (up_to_here - negatives / 2)), double(sum(positives)) * sum(negatives))",
        )
    )
    # The unpartitioned window is safe because there is only one row per model.
    is_best = f"row_number() OVER (ORDER BY f1 DESC, model_type <> '{IsolationForest.model_type}', model_type) = 1"
    return (
        metrics_df.withColumns(precision_recall_f1())
        .withColumns(columns(roc_auc="area", selected=is_best))
        .drop("area")
    )


def roc_curve(scores_df: DataFrame) -> DataFrame:
    """Return true and false positive counts and rates, plus precision, at each distinct score threshold."""
    counts_df = (
        scores_df.filter("is_anomaly IS NOT NULL AND risk_score IS NOT NULL")
        .groupBy(*aliased_exprs(threshold="bround(risk_score, 2)"))
        .agg(*aliased_exprs(**_LABEL_COUNTS))
    )
    # Thresholds range from 0 to 100 with two decimals, so the unpartitioned windows process at most 10,001 rows.
    tp_expr, fp_expr = (
        f"sum({label}) OVER (ORDER BY threshold DESC)" for label in _LABEL_COUNTS
    )
    return counts_df.selectExpr(
        "threshold",
        f"{tp_expr} AS true_positives",
        f"{fp_expr} AS false_positives",
        f"try_divide({tp_expr}, sum(positives) OVER ()) AS true_positive_rate",
        f"try_divide({fp_expr}, sum(negatives) OVER ()) AS false_positive_rate",
        f"{tp_expr} / ({tp_expr} + {fp_expr}) AS precision",
    )
