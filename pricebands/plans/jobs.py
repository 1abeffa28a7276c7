"""The band job as a runnable job: inputs checked, stages saved, report written and published."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricebands.config import DEFAULT_CONFIG, BandConfig
from pricebands.operators.bands import REPORT_COLUMNS
from pricebands.plans.band_job import BandRun
from pricebands.sources.csv import CSV_FILES, read_csv_inputs, read_csv_table, write_report_csv
from pricebands.sources.files import path_exists
from pricebands.sources.tables import BandInputs, read_inputs, table_path

INPUTS = ("market_posts", "phone_main", "phone_models", "price_targets", "band_overrides")
REPORT_FOLDER = "band_report"
STAGES = ("targets", "listings", "clean", "enriched", "weighted", "trimmed", "bands", "scores", "summary", "report")


class StageStop(Exception):
    """Raised to stop a staged run after a named stage (used to exercise restarts)."""


class StagedBandRun(BandRun):
    """A band run whose finished stages are saved under ``work_dir`` and reused on restart.

    A stage's output is written as Parquet and then recorded in a commit log; a restarted run
    reads every recorded stage back instead of recomputing it from the raw input.
    """

    def __init__(self, spark: SparkSession, inputs, work_dir: str, cfg: BandConfig = DEFAULT_CONFIG,
                 stop_after: str | None = None):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.stop_after = stop_after
        self._done = set(self._finished())
        super().__init__(inputs, cfg, validate=True, materialize=False)

    def _finished(self) -> list[str]:
        try:
            return [r["stage"] for r in self.spark.read.parquet(f"{self.work_dir}/_stages").collect()]
        except AnalysisException:
            return []

    def _stage(self, name, build):
        if name in self._cache:
            return self._cache[name]
        path = f"{self.work_dir}/{name}"
        if name not in self._done:
            build().write.mode("overwrite").parquet(path)
            self.spark.createDataFrame([(name,)], "stage string").write.mode("append").parquet(
                f"{self.work_dir}/_stages")
            self._done.add(name)
        df = self.spark.read.parquet(path)
        self._cache[name] = df
        if self.stop_after == name:
            raise StageStop(name)
        return df


@dataclass
class JobResult:
    ok: bool
    mean_error: float | None
    std: float | None
    rows_written: int
    seconds: float

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.ok, self.mean_error, self.std, self.rows_written, self.seconds)],
            "ok boolean, mean_error double, std double, rows_written bigint, seconds double",
        )


FAILED = JobResult(False, 0.0, 0.0, 0, 0.0)


def inputs_exist(spark: SparkSession, input_dir: str, csv: bool = False) -> bool:
    """Whether every input of the job exists; nothing is read."""
    if csv:
        return all(path_exists(spark, f"{input_dir.rstrip('/')}/{file}") for file in CSV_FILES.values())
    return all(path_exists(spark, table_path(input_dir, name)) for name in INPUTS)


def write_band_report(spark: SparkSession, inputs: BandInputs, output_dir: str, cfg: BandConfig = DEFAULT_CONFIG,
                      work_dir: str | None = None, stop_after: str | None = None) -> JobResult:
    """Run the band job and write its report into ``<output_dir>/band_report``, replacing the last.

    Raises ValueError when a kept target bound is not a whole number; an earlier report then
    stays as it was. With ``work_dir`` every finished stage is saved there and a rerun continues
    from the last one.
    """
    start = time.time()
    run = StagedBandRun(spark, inputs, work_dir, cfg, stop_after) if work_dir else BandRun(inputs, cfg)
    folder = f"{output_dir.rstrip('/')}/{REPORT_FOLDER}"
    # The rows are counted while they are written.
    written = Observation()
    write_report_csv(run.report.observe(written, F.count(F.lit(1)).alias("rows")), folder)
    summary = run.summary.first()
    return JobResult(True, summary["mean_error"], summary["std"], written.get["rows"], time.time() - start)


def run_band_job(spark: SparkSession, input_dir: str, output_dir: str, cfg: BandConfig = DEFAULT_CONFIG,
                 csv: bool = False, overrides: DataFrame | None = None) -> JobResult:
    """Run the whole band job from an input folder to the written report.

    The folder holds Parquet tables or, with ``csv``, the four CSV files of ``sources.csv``; the
    manual corrections then come as ``overrides``. Returns ok=False and zeros, and writes
    nothing, when an input is missing or a kept target bound is not a whole number. An error
    summary without any scored listing is None.
    """
    if not inputs_exist(spark, input_dir, csv):
        return FAILED
    inputs = read_csv_inputs(spark, input_dir, overrides) if csv else read_inputs(spark, input_dir)
    try:
        return write_band_report(spark, inputs, output_dir, cfg)
    except ValueError:
        return FAILED


def read_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """A written band report, typed by column name."""
    from pyspark.sql import types as T

    types = {"phone_id": T.LongType(), "phone_model_id": T.LongType(), "cleaned_posts_count": T.LongType(),
             "beginning_posts_count": T.LongType(), "preprocess_posts_count": T.LongType(),
             "nickname": T.StringType(), "ram": T.StringType(), "internal_memory": T.StringType()}
    schema = T.StructType([T.StructField(c, types.get(c, T.DoubleType()), True) for c in REPORT_COLUMNS])
    return read_csv_table(spark, folder, schema)


def partitioned_monthly_write(clean: DataFrame, folder: str) -> None:
    """Write listings partitioned by posting month; a rerun replaces the months it writes."""
    from pricebands.functions.expressions import month_start

    rows = clean.withColumn("month", month_start("created_at"))
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(folder)
    )
