"""Data-parallel autoencoder training using local SGD with periodic parameter averaging.

User-days are hash-partitioned into blocks. Starting from the shared weights, each block trains its
own replica with mini-batch Adam for a few epochs. The model for each epoch is the average of the
replicas, and the last average initializes the next training stage. Each stage therefore takes one
Spark job, and tasks return parameters rather than rows. Partitioning, ordering and seeds depend only
on the data, so runs are reproducible on any cluster and failed tasks can be retried safely.
"""

import hashlib
import logging
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType

from daywatch.models.autoencoder import Autoencoder, Layer
from daywatch.models.kernels import (
    run_adam_steps,
    layer_views,
    iter_blocks,
    total_reconstruction_error,
)
from daywatch.models.scaling import Scaler
from daywatch.models.splitting import SEED, build_sample_predicate, random_hash_sql
from daywatch.schemas import BIGINT, DOUBLE, INT, schema
from daywatch.sources.storage import list_complete_versions
from daywatch.sources.tables import read_table, create_small_table, write_table

log = logging.getLogger(__name__)

# Each task returns one set of parameters. Above this limit, blocks share tasks; block contents are unaffected.
MAX_TASKS = 2048
# Quantize inputs to this grid so that floating-point summation error cannot affect training.
INPUT_GRID = 2**20

HISTORY_SCHEMA = schema(
    epoch=INT,
    fit_rows=BIGINT,
    validation_rows=BIGINT,
    train_loss=DOUBLE,
    validation_loss=DOUBLE,
)
_MATRIX_TYPE = ArrayType(ArrayType(DOUBLE))
_CHECKPOINT_SCHEMA = schema(
    state=_MATRIX_TYPE, unmeasured=_MATRIX_TYPE, errors=_MATRIX_TYPE
)


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. Each block of about `block_rows` rows takes one step per `batch_size` rows in every epoch."""

    hidden_widths: tuple[int, ...] = (4, 2, 4)
    epochs: int = 70
    epochs_per_stage: int = 10
    batch_size: int = 32
    block_rows: int = 5000
    learning_rate: float = 0.01
    validation_percent: int = 10
    seed: int = SEED


@dataclass(frozen=True)
class TrainedAutoencoder:
    """The trained network and its loss history, with one `HISTORY_SCHEMA` row per epoch."""

    autoencoder: Autoencoder
    history: list[dict]


@dataclass(frozen=True)
class _Checkpoint:
    """Optimizer state, weights of unevaluated epochs, and training and validation error sums of evaluated epochs."""

    state: list[list[float]]
    unmeasured: list[list[float]] = field(default_factory=list)
    errors: list[list[float]] = field(default_factory=list)

    @property
    def epochs(self) -> int:
        return len(self.errors) + len(self.unmeasured)


def _initial_progress(widths: list[int], seed: int) -> _Checkpoint:
    """Initialize Glorot-uniform weights. Positive hidden biases avoid dead ReLUs in the two-unit bottleneck."""
    rng = np.random.default_rng(seed)
    state = np.zeros(
        (4, sum((fan_in + 1) * fan_out for fan_in, fan_out in zip(widths, widths[1:])))
    )
    layers = layer_views(state[0], widths)
    for weights, _ in layers:
        weights[:] = rng.uniform(-1, 1, weights.shape) * math.sqrt(
            6 / sum(weights.shape)
        )
    for _, bias in layers[:-1]:
        bias[:] = 1.0
    return _Checkpoint(state.tolist())


def _load_checkpoint(
    spark: SparkSession, folder: str, settings: TrainingSettings
) -> _Checkpoint | None:
    saved_epochs = list_complete_versions(spark, f"{folder}/epoch")
    resumable_epochs = [
        epoch
        for epoch in saved_epochs
        if epoch <= settings.epochs and epoch % settings.epochs_per_stage == 0
    ]
    if not resumable_epochs:
        return None
    log.info("Continuing autoencoder training after epoch %d", resumable_epochs[-1])
    return _Checkpoint(
        **read_table(
            spark, f"{folder}/epoch={resumable_epochs[-1]}", _CHECKPOINT_SCHEMA
        )
        .first()
        .asDict()
    )


def _partition_training_data(
    days: DataFrame,
    rows: int,
    scaler: Scaler,
    is_held_out: str,
    settings: TrainingSettings,
) -> DataFrame:
    """Return the scaled features, holdout flag and block ID, partitioned by block and sorted deterministically."""
    num_blocks = max(1, math.ceil(rows / settings.block_rows))
    num_partitions = min(num_blocks, MAX_TASKS)
    feature_exprs = [
        f"float(rint({scaled_expr} * {INPUT_GRID}) / {INPUT_GRID}) AS `{name}`"
        for name, scaled_expr in zip(scaler.feature_cols, scaler.expressions())
    ]
    return (
        days.selectExpr(
            *feature_exprs,
            f"float({is_held_out}) AS held_out",
            f"{random_hash_sql('deal', settings.seed)} AS drawn",
        )
        .selectExpr("*", f"pmod(drawn, {num_blocks}) AS block")
        .repartitionById(num_partitions, expr(f"int(block % {num_partitions})"))
        .sortWithinPartitions("block", "drawn")
        .drop("drawn")
    )


def _run_stage(
    partitioned_df: DataFrame,
    progress: _Checkpoint,
    widths: list[int],
    settings: TrainingSettings,
) -> _Checkpoint:
    """Evaluate the previous stage's epochs and train the next stage's, if any remain, in a single Spark job."""
    epochs = range(
        progress.epochs,
        min(progress.epochs + settings.epochs_per_stage, settings.epochs),
    )
    initial_state = np.array(progress.state)
    unevaluated_weights = np.array(progress.unmeasured)
    seed = settings.seed
    batch_size = settings.batch_size
    learning_rate = settings.learning_rate

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit_rows = 0
        states = np.zeros((len(epochs), *initial_state.shape))
        errors = np.zeros((len(unevaluated_weights), 2))
        for block in iter_blocks(
            np.column_stack(batch.columns).astype(float) for batch in batches
        ):
            x_train = block[block[:, -1] == 0, :-1]
            x_val = block[block[:, -1] == 1, :-1]
            for error_sums, weights in zip(errors, unevaluated_weights):
                error_sums += total_reconstruction_error(
                    weights, widths, x_train
                ), total_reconstruction_error(weights, widths, x_val)
            if not len(x_train):
                continue
            state = initial_state.copy()
            num_steps = math.ceil(len(x_train) / batch_size)
            for state_sum, epoch in zip(states, epochs):
                shuffled = x_train[
                    np.random.default_rng([seed, epoch]).permutation(len(x_train))
                ]
                run_adam_steps(
                    state, widths, np.array_split(shuffled, num_steps), learning_rate
                )
                state_sum += state * len(x_train)
            fit_rows += len(x_train)
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "fitted": fit_rows,
                    "states": states.tobytes(),
                    "errors": errors.tobytes(),
                }
            ]
        )

    # Collect one row per partition, in partition order.
    results = partitioned_df.mapInArrow(
        train_partition, "fitted bigint, states binary, errors binary"
    ).collect()
    fit_rows, states = sum(row.fitted for row in results), np.tile(
        initial_state, (len(epochs), 1, 1)
    )
    if fit_rows:
        states = (
            sum(np.frombuffer(row.states) for row in results).reshape(states.shape)
            / fit_rows
        )
    errors = sum(
        (np.frombuffer(row.errors).reshape(-1, 2) for row in results),
        np.zeros((len(unevaluated_weights), 2)),
    )
    return _Checkpoint(
        state=states[-1].tolist() if epochs else progress.state,
        unmeasured=states[:, 0].tolist(),
        errors=progress.errors + errors.tolist(),
    )


def _build_loss_history(
    progress: _Checkpoint, fit_rows: int, validation_rows: int
) -> list[dict]:
    return [
        {
            "epoch": epoch,
            "fit_rows": fit_rows,
            "validation_rows": validation_rows,
            "train_loss": train_error / fit_rows if fit_rows else None,
            "validation_loss": (
                validation_error / validation_rows if validation_rows else None
            ),
        }
        for epoch, (train_error, validation_error) in enumerate(
            progress.errors, start=1
        )
    ]


def _compute_run_fingerprint(
    settings: TrainingSettings, scaler: Scaler, rows: int
) -> str:
    """Hash the settings and data statistics so that a run does not resume from an incompatible checkpoint."""
    moments = [round(value, 6) + 0.0 for value in (*scaler.mean, *scaler.scale)]
    return hashlib.sha256(
        repr((replace(settings, epochs=0), moments, rows)).encode()
    ).hexdigest()[:16]


def fit_autoencoder(
    train: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    progress_folder: str | None = None,
) -> TrainedAutoencoder:
    """Fit the scaler on all training rows, then train on those labelled 0, holding out a validation set.

    If `progress_folder` is set, each stage is checkpointed and an interrupted run resumes with the same result.
    With no rows to fit, the network keeps its initial weights. The loss of an empty set is null.
    """
    spark = train.sparkSession
    normal_df = train.filter("is_anomaly = 0")

    def get_validation_size(count: int) -> int:
        return count - count * (100 - settings.validation_percent) // 100

    scaler = Scaler.fit(train)
    is_held_out, group_counts = build_sample_predicate(
        normal_df, random_hash_sql("validation", settings.seed), get_validation_size
    )
    num_rows = group_counts.get(None, 0)
    widths = [
        len(scaler.feature_cols),
        *settings.hidden_widths,
        len(scaler.feature_cols),
    ]

    folder = (
        progress_folder
        and f"{progress_folder}/{_compute_run_fingerprint(settings, scaler, num_rows)}"
    )
    progress = (
        folder and _load_checkpoint(spark, folder, settings)
    ) or _initial_progress(widths, settings.seed)
    history = []
    partitioned_df = _partition_training_data(
        normal_df, num_rows, scaler, is_held_out, settings
    ).persist()
    try:
        while len(progress.errors) < settings.epochs:
            progress = _run_stage(partitioned_df, progress, widths, settings)
            if folder and progress.unmeasured:
                write_table(
                    create_small_table(spark, [asdict(progress)], _CHECKPOINT_SCHEMA),
                    f"{folder}/epoch={progress.epochs}",
                )
            history = _build_loss_history(
                progress,
                num_rows - get_validation_size(num_rows),
                get_validation_size(num_rows),
            )
            if history:
                log.info(
                    "Epoch %(epoch)d: loss %(train_loss)s, validation loss %(validation_loss)s",
                    history[-1],
                )
    finally:
        partitioned_df.unpersist()

    views = layer_views(np.array(progress.state[0]), widths)
    activations = ["relu"] * len(settings.hidden_widths) + ["linear"]
    layers = tuple(
        Layer(weights.tolist(), bias.tolist(), activation)
        for (weights, bias), activation in zip(views, activations)
    )
    return TrainedAutoencoder(Autoencoder(scaler, layers), history)
