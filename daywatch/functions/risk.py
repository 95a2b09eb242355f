"""Map 0-100 risk scores to risk levels."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MEDIUM_RISK_THRESHOLD = 40
HIGH_RISK_THRESHOLD = 70


def risk_level(
    score: str,
    medium_from: float = MEDIUM_RISK_THRESHOLD,
    high_above: float = HIGH_RISK_THRESHOLD,
) -> Column:
    """Classify a score as `Low`, `Medium` or `High`. An unscored day is `High`, as it cannot be assumed safe."""
    return expr(
        f"CASE WHEN {score} < {medium_from} THEN 'Low' WHEN {score} <= {high_above} THEN 'Medium' ELSE 'High' END"
    )


def report_level(
    peak_score: str,
    medium_from: float = MEDIUM_RISK_THRESHOLD,
    high_above: float = HIGH_RISK_THRESHOLD,
) -> Column:
    """Return an audit report's risk level (`LOW`, `MEDIUM` or `HIGH`), based on scored days only."""
    return expr(
        f"CASE WHEN {peak_score} > {high_above} THEN 'HIGH'"
        f" WHEN {peak_score} >= {medium_from} THEN 'MEDIUM' ELSE 'LOW' END"
    )
