"""Shared inputs of the jobs, built lazily from one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvspark.config import DEFAULT, JobConfig
from clvspark.operators import clean as cl
from clvspark.operators import rfm as rf
from clvspark.session import ensure_checkpoint_dir
from clvspark.sources.params import read_bgnbd_params, read_gamma_gamma_params
from clvspark.sources.sheets import SHEET_TABLES, read_lines, table_path


class Inputs:
    """Lazy DataFrames over one data folder.  Nothing runs until an action."""

    def __init__(self, spark: SparkSession, data_dir: str, config: JobConfig = DEFAULT):
        self.spark = spark
        self.data_dir = data_dir
        self.config = config
        self.periods = config.periods
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        # Model tables carry both t (recency) and T (age) columns.
        spark.conf.set("spark.sql.caseSensitive", "true")
        ensure_checkpoint_dir(spark)

    @property
    def sheet_paths(self) -> list[str]:
        return [table_path(self.data_dir, table) for table in SHEET_TABLES.values()]

    @cached_property
    def raw(self) -> DataFrame:
        return read_lines(self.spark, self.data_dir)

    @cached_property
    def clean(self) -> DataFrame:
        return cl.clean(self.raw)

    @cached_property
    def window(self) -> DataFrame:
        return rf.observation_window(self.clean, self.periods)

    @cached_property
    def calibration_lines(self) -> DataFrame:
        return rf.calibration(self.window, self.periods)

    @cached_property
    def holdout_lines(self) -> DataFrame:
        return rf.holdout(self.window, self.periods)

    @cached_property
    def rfm(self) -> DataFrame:
        """Weekly calibration RFM with holdout counts."""
        return rf.calibration_rfm(self.window, self.periods)

    @cached_property
    def fit_input(self) -> DataFrame:
        return rf.fit_input(self.rfm)

    @cached_property
    def customer_frequency(self) -> DataFrame:
        from clvspark.operators.profile import customer_frequency

        return customer_frequency(self.clean)

    @cached_property
    def bgnbd(self):
        return read_bgnbd_params(self.spark, self.data_dir)

    @cached_property
    def gamma_gamma(self):
        return read_gamma_gamma_params(self.spark, self.data_dir)
