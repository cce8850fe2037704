"""Saved model parameters: one-row tables read as driver-side floats.

The tables hold one row by construction (a parameter set); reading that row
is the only value that crosses to the driver, and it becomes literals in the
scoring expressions, which Catalyst folds.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from clvspark.sources.sheets import table_path
from clvspark.sources.tables import write_table


@dataclass(frozen=True)
class BgNbdParams:
    r: float
    alpha: float
    a: float
    b: float


@dataclass(frozen=True)
class GammaGammaParams:
    p: float
    q: float
    v: float


def _one_row(df: DataFrame, name: str):
    rows = df.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"{name} must hold exactly one parameter row, found {len(rows)}")
    return rows[0]


def load_bgnbd_params(spark: SparkSession, path: str) -> BgNbdParams:
    """The parameters that a fit or ``save_params`` wrote to ``path``."""
    row = _one_row(spark.read.parquet(path).select("r", "alpha", "a", "b", "time_unit"), path)
    if row["time_unit"] not in ("week", "weeks", "W"):
        raise ValueError(f"BG/NBD parameters are in {row['time_unit']!r}; the jobs work in weeks")
    return BgNbdParams(float(row["r"]), float(row["alpha"]), float(row["a"]), float(row["b"]))


def load_gamma_gamma_params(spark: SparkSession, path: str) -> GammaGammaParams:
    row = _one_row(spark.read.parquet(path).select("p", "q", "v"), path)
    return GammaGammaParams(float(row["p"]), float(row["q"]), float(row["v"]))


def save_params(spark: SparkSession, params: BgNbdParams | GammaGammaParams, path: str) -> str:
    """Write the parameters as a one-row table that the loaders above read."""
    row = {"model_id": "fitted", **asdict(params)}
    if isinstance(params, BgNbdParams):
        row["time_unit"] = "week"
    return write_table(spark.createDataFrame([Row(**row)]).coalesce(1), path)


def read_bgnbd_params(spark: SparkSession, data_dir: str, table: str = "bgnbd_params") -> BgNbdParams:
    return load_bgnbd_params(spark, table_path(data_dir, table))


def read_gamma_gamma_params(
    spark: SparkSession, data_dir: str, table: str = "gamma_gamma_params"
) -> GammaGammaParams:
    return load_gamma_gamma_params(spark, table_path(data_dir, table))
