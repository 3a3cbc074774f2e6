"""Readers for the network operator's tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellmeter import schemas
from cellmeter.session import enable_overflow_checks
from cellmeter.sources.topic import FileTopic, stream_files


class Dataset:
    """Reads the input tables from one directory using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        enable_overflow_checks(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    @property
    def usage(self) -> DataFrame:
        """Decoded usage messages in the hourly archive's schema."""
        return self._read("stored_usage", schemas.STORED_USAGE)

    @property
    def records(self) -> DataFrame:
        """Usage topic records that have not been archived yet."""
        return self.topic.batch()

    @property
    def topic(self) -> FileTopic:
        """A file-backed topic for streaming the same data as ``records``."""
        return FileTopic(self.spark, self.path("usage_messages"))

    @property
    def users(self) -> DataFrame:
        return self._read("user_metadata", schemas.USER)

    @property
    def feed(self) -> DataFrame:
        """Upsert requests that have not been applied to the user table yet."""
        return self._read("user_feed", schemas.USER_REQUEST)

    @property
    def reports(self) -> DataFrame:
        """Antenna telemetry: status, temperature and connections."""
        return self._read("antenna_reports", schemas.ANTENNA_REPORT)

    @property
    def report_stream(self) -> DataFrame:
        return stream_files(
            self.spark, self.path("antenna_reports"), schemas.ANTENNA_REPORT
        )

    @property
    def antennas(self) -> DataFrame:
        """Antenna equipment metadata."""
        return self._read("antenna_metadata", schemas.ANTENNA)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))
