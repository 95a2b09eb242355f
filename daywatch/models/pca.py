"""A PCA model of normal behaviour, used as an inexpensive linear baseline for the autoencoder."""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from daywatch.functions.sql import columns, weighted_sum
from daywatch.models.scaling import Scaler
from daywatch.models.splitting import IS_COMPLETE


@dataclass(frozen=True)
class PrincipalPlane:
    """The PCA subspace through `centre` and orthogonal to `normals`; both are None if fitted on too few rows."""

    scaler: Scaler
    centre: np.ndarray | None = None
    normals: np.ndarray | None = None

    def with_raw_score(self, df: DataFrame) -> DataFrame:
        """Add `raw_score`: the scaled row's squared distance from the plane, divided by the number of features."""
        if self.normals is None:
            return df.withColumns(columns(raw_score="double(NULL)"))
        scaled_exprs = self.scaler.expressions()
        squared_residuals = (
            f"pow({weighted_sum(scaled_exprs, normal, -normal @ self.centre)}, 2)"
            for normal in self.normals
        )
        return df.withColumns(
            columns(
                raw_score=f"({' + '.join(squared_residuals)}) / {len(scaled_exprs)}"
            )
        )


def fit_principal_plane(
    features_df: DataFrame, num_components: int = 2
) -> PrincipalPlane:
    """Fit the scaler on all rows with complete features, then fit PCA on those labelled 0."""
    complete_df = features_df.filter(IS_COMPLETE)
    scaler = Scaler.fit(complete_df)
    feature_cols = scaler.feature_cols
    num_rows, centre, upper_triangle = (
        scaler.transform(complete_df.filter("is_anomaly = 0"))
        .selectExpr(
            "count(*)",
            f"array({', '.join(f'avg({name})' for name in feature_cols)})",
            f"array({', '.join(f'covar_pop({a}, {b})' for a, b in combinations_with_replacement(feature_cols, 2))})",
        )
        .first()
    )
    if num_rows <= num_components:
        return PrincipalPlane(scaler)
    covariance = np.zeros((len(feature_cols), len(feature_cols)))
    covariance[np.triu_indices(len(feature_cols))] = upper_triangle
    eigenvectors = np.linalg.eigh(covariance, UPLO="U").eigenvectors.T
    return PrincipalPlane(scaler, np.array(centre), eigenvectors[:-num_components])
