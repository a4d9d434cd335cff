"""Shared feature engineering and model training helpers."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Imputed for missing or out-of-range ages so that every patient can be scored.
DEFAULT_AGE = 45
MAX_AGE = 120


def age_sql(birthdate: str, as_of_date: str) -> str:
    """Return a SQL expression for age in years on ``as_of_date``, using ``DEFAULT_AGE`` if null or out of range."""
    years_sql = f"datediff({as_of_date}, {birthdate}) / 365.25D"
    return f"IF({years_sql} BETWEEN 0 AND {MAX_AGE}, {years_sql}, {DEFAULT_AGE})"


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the SQL expressions in ``features`` into a Spark ML feature vector."""
    return array_to_vector(
        F.expr(f"CAST(array({', '.join(features)}) AS ARRAY<DOUBLE>)")
    )


def fit_and_reload(
    estimator: Estimator, train_df: DataFrame, path: str, min_rows: int = 1
) -> Model | None:
    """Fit a model, save it to ``path`` and reload it, so that predictions come from the persisted model.

    Logs a warning and returns ``None`` if there are fewer than ``min_rows`` training rows.
    """
    if len(train_df.take(min_rows)) < min_rows:
        log.warning(
            "There are too few training rows for %s; its job falls back to a constant.",
            path,
        )
        return None
    model = estimator.fit(train_df)
    model.write().overwrite().save(path)
    return type(model).load(path)
