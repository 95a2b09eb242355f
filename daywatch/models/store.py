"""Models as Parquet tables: `risk_models.parquet`, and `forest_trees.parquet` for a forest's trees.

Saving adds a folder `version=N` and never touches an earlier one. The model row is written last,
and loading takes the latest version that has it, so a stopped run leaves the earlier model in use.
"""

from dataclasses import asdict

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from daywatch import schemas
from daywatch.models.autoencoder import Autoencoder, Layer
from daywatch.models.forest import IsolationForest
from daywatch.models.scaling import Scaler
from daywatch.models.scoring import Calibration, RiskModel
from daywatch.sources.storage import list_complete_versions
from daywatch.sources.tables import (
    DataFolder,
    read_table,
    create_small_table,
    write_table,
)

SCALER_SCHEMA = schemas.schema(
    position=schemas.INT,
    feature=schemas.STRING,
    mean=schemas.DOUBLE,
    scale=schemas.DOUBLE,
)


def list_model_versions(spark: SparkSession, folder: str) -> list[int]:
    return list_complete_versions(spark, f"{folder}/version", "/risk_models.parquet")


def save_model(spark: SparkSession, model: RiskModel, folder: str) -> None:
    """Save the model, with its type, feature order, scaler and calibration, as the next version in `folder`."""
    version_folder = DataFolder(
        spark,
        f"{folder}/version={max(list_model_versions(spark, folder), default=0) + 1}",
    )
    detector = model.detector
    row = {
        "model_type": model.model_type,
        "feature_cols": detector.feature_cols,
        **asdict(model.calibration),
    }
    if isinstance(detector, IsolationForest):
        row |= {"scaler_mean": [], "scaler_scale": [], "layers": []}
        trees = [
            {"tree_id": tree_id, "nodes": nodes}
            for tree_id, nodes in enumerate(detector.trees)
        ]
        write_table(
            create_small_table(spark, trees, schemas.FOREST_TREES),
            version_folder.path("forest_trees"),
        )
    else:
        layers = [asdict(layer) for layer in detector.layers]
        row |= {
            "scaler_mean": detector.scaler.mean,
            "scaler_scale": detector.scaler.scale,
            "layers": layers,
        }
    write_table(
        create_small_table(spark, [row], schemas.RISK_MODELS),
        version_folder.path("risk_models"),
    )


def load_model(
    spark: SparkSession, folder: str, model_type: str | None = None
) -> RiskModel:
    """Load the latest model version, falling back to unversioned tables directly in `folder`.

    `model_type` is required only if the table holds several models. Raises an error if the model is missing.
    """
    versions = list_model_versions(spark, folder)
    tables = DataFolder(
        spark, f"{folder}/version={versions[-1]}" if versions else folder
    )
    models_df = tables["risk_models"]
    rows = (
        models_df.filter(col("model_type") == model_type) if model_type else models_df
    ).take(2)
    if not rows:
        raise LookupError(f"No {model_type or 'model'} is stored in {folder}")
    if len(rows) > 1:
        raise LookupError(
            f"Several models are stored in {folder}; name the type to load"
        )

    row = rows[0]
    if row.model_type == IsolationForest.model_type:
        detector = IsolationForest.from_table(row.feature_cols, tables["forest_trees"])
    elif row.model_type == Autoencoder.model_type:
        scaler = Scaler(
            tuple(row.feature_cols), tuple(row.scaler_mean), tuple(row.scaler_scale)
        )
        detector = Autoencoder(
            scaler, tuple(Layer(**layer.asDict()) for layer in row.layers)
        )
    else:
        raise ValueError(f"Unknown model type {row.model_type!r} in {folder}")
    return RiskModel(detector, Calibration(row.score_min, row.score_max))


def save_scaler(spark: SparkSession, scaler: Scaler, path: str) -> None:
    """Save each feature's mean and scale, one row per feature in feature order."""
    parameters = zip(
        range(len(scaler.mean)), scaler.feature_cols, scaler.mean, scaler.scale
    )
    write_table(
        create_small_table(
            spark,
            [dict(zip(SCALER_SCHEMA.names, row)) for row in parameters],
            SCALER_SCHEMA,
        ),
        path,
    )


def load_scaler(spark: SparkSession, path: str) -> Scaler:
    _, feature_cols, mean, scale = zip(
        *sorted(read_table(spark, path, SCALER_SCHEMA).collect())
    )
    return Scaler(feature_cols, mean, scale)
