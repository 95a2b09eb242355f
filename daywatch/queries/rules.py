"""Queries that apply the threat rules to a stored log and measure their detection quality."""

from pyspark.sql import DataFrame, SparkSession

from daywatch.operators import rule_metrics, rules
from daywatch.queries import _inputs
from daywatch.sources.tables import DataFolder


def _find_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return rules.find_scenario_matches(
        data["activity_log"], data["file_catalog"], data["employees"]
    )


def detect_odd_hour_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find confidential downloads of 600 MB or more that start between 23:00 and 03:59."""
    data = DataFolder(spark, data_dir)
    return rules.find_odd_hour_downloads(data["activity_log"], data["file_catalog"])


def detect_outside_dept_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers of 100 MB or more of another department's confidential files."""
    data = DataFolder(spark, data_dir)
    return rules.find_outside_department_accesses(
        data["activity_log"], data["file_catalog"]
    )


def detect_unusual_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find confidential transfers of 300 MB or more made outside the user's most frequent location."""
    data = DataFolder(spark, data_dir)
    return rules.find_unusual_location_transfers(
        data["activity_log"], data["file_catalog"]
    )


def detect_odd_hour_usb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers of 500 MB or more with a USB drive that start between 22:00 and 04:59."""
    return rules.odd_hour_usb_transfers(_inputs.activity(spark, data_dir))


def detect_resignation_usb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find USB copies of 1000 MB or more in an employee's final week."""
    data = DataFolder(spark, data_dir)
    return rules.find_resignation_usb_copies(data["activity_log"], data["employees"])


def detect_unapproved_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions that use an application not approved for their department."""
    data = DataFolder(spark, data_dir)
    return rules.find_unapproved_applications(
        data["activity_log"], data["approved_apps"]
    )


def detect_file_application_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files opened with an application that is not expected for their file type."""
    data = DataFolder(spark, data_dir)
    return rules.find_file_application_mismatches(
        data["activity_log"], data["file_type_apps"], data["approved_apps"]
    )


def registry_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions whose account is missing, is unknown or belongs to a former employee."""
    data = DataFolder(spark, data_dir)
    return rules.find_registry_violations(data["activity_log"], data["employees"])


def resignation_window_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each resigning employee's final week with their earlier behaviour."""
    data = DataFolder(spark, data_dir)
    return rules.summarize_resignation_windows(data["activity_log"], data["employees"])


def threat_scenario_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sessions labelled anomalous by matching threat scenario."""
    data = DataFolder(spark, data_dir)
    activity_df = _inputs.activity(spark, data_dir)
    anomalous_df = activity_df.filter("is_anomaly = 1")
    usual_locations_df = rules.usual_locations(activity_df)
    classified_df = rules.with_scenarios(
        anomalous_df, data["file_catalog"], data["employees"], usual_locations_df
    )
    return rule_metrics.compute_scenario_breakdown(classified_df)


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each rule against the session labels."""
    return rule_metrics.compute_rule_quality(
        _find_matches(spark, data_dir), _inputs.activity(spark, data_dir)
    )


def scenario_model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the model's risk levels for the days on which each rule fires."""
    return rule_metrics.compute_model_coverage(
        _find_matches(spark, data_dir), _inputs.compute_scored_days(spark, data_dir)
    )
