"""Readers for the Parquet tables that describe an object store."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from lakeseal.schemas import (
    CHANGE_SCHEMA,
    OBJECT_SCHEMA,
    RANGE_REQUEST_SCHEMA,
    SEGMENT_SCHEMA,
    SEGMENTED_OBJECT_SCHEMA,
    VERSION_SCHEMA,
)
from lakeseal.sources.keyrings import Keyring, get_current_keyring, read_secrets
from lakeseal.sources.manifests import (
    Manifest,
    parse_load_manifest,
    parse_rotation_manifest,
    read_manifest_lines,
)


def read_objects(spark: SparkSession, path: str) -> DataFrame:
    """Read an object table: one row per bucket and key, with metadata and payload."""
    return spark.read.schema(OBJECT_SCHEMA).parquet(path)


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """Read a change feed of puts (with payloads) and deletes."""
    return spark.read.schema(CHANGE_SCHEMA).parquet(path)


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """Read a version feed of all puts and deletes, without payloads."""
    return spark.read.schema(VERSION_SCHEMA).parquet(path)


def read_segmented_objects(spark: SparkSession, path: str) -> DataFrame:
    """Read the metadata of objects that are encrypted in segments."""
    objects = spark.read.schema(SEGMENTED_OBJECT_SCHEMA).parquet(path)
    return objects.where("segment_bytes IS NOT NULL")


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read the content segments of segmented objects."""
    return spark.read.schema(SEGMENT_SCHEMA).parquet(path)


def read_range_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read byte-range requests for segmented objects."""
    return spark.read.schema(RANGE_REQUEST_SCHEMA).parquet(path)


def file_metadata(df: DataFrame, field: str) -> Column | None:
    """Return a field of Spark's ``_metadata`` column, or ``None`` if it is unavailable."""
    try:
        column = df.metadataColumn("_metadata")[field]
        df.select(column)
    except AnalysisException:
        return None
    return column


@dataclass(frozen=True)
class Tables:
    """A data folder that holds each table of a store as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @cached_property
    def objects(self) -> DataFrame:
        return read_objects(self.spark, self.path("stored_objects"))

    @cached_property
    def changes(self) -> DataFrame:
        return read_changes(self.spark, self.path("object_changes"))

    @cached_property
    def versions(self) -> DataFrame:
        return read_versions(self.spark, self.path("object_versions"))

    @cached_property
    def client_objects(self) -> DataFrame:
        return read_objects(self.spark, self.path("client_objects"))

    @cached_property
    def segmented_objects(self) -> DataFrame:
        return read_segmented_objects(self.spark, self.path("segmented_objects"))

    @cached_property
    def segments(self) -> DataFrame:
        return read_segments(self.spark, self.path("object_segments"))

    @cached_property
    def range_requests(self) -> DataFrame:
        return read_range_requests(self.spark, self.path("range_requests"))

    @cached_property
    def secrets(self) -> DataFrame:
        return read_secrets(self.spark, self.path("secrets_documents"))

    @cached_property
    def ring(self) -> Keyring:
        return get_current_keyring(self.secrets)

    @cached_property
    def rotation_lines(self) -> DataFrame:
        return read_manifest_lines(self.spark, self.path("rotation_manifest"))

    @cached_property
    def load_lines(self) -> DataFrame:
        return read_manifest_lines(self.spark, self.path("load_manifest"))

    @cached_property
    def rotation_manifest(self) -> Manifest:
        return parse_rotation_manifest(self.rotation_lines)

    @cached_property
    def load_manifest(self) -> Manifest:
        return parse_load_manifest(self.load_lines)
