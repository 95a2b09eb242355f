"""Binary classification metrics."""

from pyspark.sql import Column

from daywatch.functions.numeric import safe_ratio


def precision_recall_f1() -> dict[str, Column]:
    """Compute the metrics from `true_positives`, `false_positives` and `false_negatives`; 0 where undefined."""
    return {
        "precision": safe_ratio("true_positives", "true_positives + false_positives"),
        "recall": safe_ratio("true_positives", "true_positives + false_negatives"),
        "f1": safe_ratio(
            "2 * true_positives",
            "2 * true_positives + false_positives + false_negatives",
        ),
    }
