"""Read and write CSV files with lossless round trips."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from motelake.session import create_scratch_dir

logger = logging.getLogger(__name__)

REPORT_DIR_CONF_KEY = "spark.motelake.reportDir"

# RFC 4180 quoting (embedded quotes are doubled) and UTC timestamps with microsecond precision.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to a new directory. Nulls become empty fields and empty strings are quoted."""
    df.write.options(**_CSV_OPTIONS, nullValue="", emptyValue='""').csv(path)


def write_job_report(report: DataFrame, name: str) -> str:
    """Write a job's side output, such as counters or errors, to a new directory and return its path.

    The directory is created under ``spark.motelake.reportDir``, or under a scratch directory if that is unset.
    """
    spark = report.sparkSession
    path = f"{spark.conf.get(REPORT_DIR_CONF_KEY, None) or create_scratch_dir(spark, 'report')}/{name}-{uuid.uuid4().hex}"
    write_csv(report, path)
    logger.info("The report %s is in %s", name, path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_csv`, failing on any row that does not match ``schema``."""
    # Spark reads an empty field as `nullValue`. With the default "", quoted empty strings would also become null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, nullValue=null_sentinel)
    return reader.csv(path, multiLine=True, mode="FAILFAST")
