"""Checks that objects still decrypt and match their metadata. No plaintext is retained."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, row_number

from lakeseal.functions.common import digest, total
from lakeseal.functions.descriptors import descriptor_text
from lakeseal.functions.names import object_path
from lakeseal.operators.envelope import decrypt_payloads, open_objects
from lakeseal.operators.keys import with_descriptor
from lakeseal.operators.marks import union_parts, broadcast_join_in_parts
from lakeseal.plans.decryption import plan_decryption
from lakeseal.schemas import KEY_ID_COLUMNS, OBJECT_ID_COLUMNS
from lakeseal.sources.keyrings import Keyring
from lakeseal.sources.tables import Tables

# Checks run independently. Comparing against null metadata or null plaintext yields no finding.
FINDINGS = {
    "READ_FAILED": "content IS NULL",
    "SIZE_WRONG": "octet_length(content) != size",
    "NO_KEY": "sealed AND own_secret IS NULL",
    "DECRYPT_FAILED": "sealed AND own_secret IS NOT NULL AND content IS NOT NULL AND clear IS NULL",
    "WRAPPED_KEY_LOST": "NOT sealed AND kek_label IS NOT NULL",
    "LENGTH_WRONG": "content_length != octet_length(clear)",
    "MD5_WRONG": "content_md5 != base64(unhex(md5(clear)))",
}


def scrub(objects: DataFrame, keyring: Keyring) -> DataFrame:
    """Return one row per object and failed integrity check. Valid objects produce no rows."""
    findings = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in FINDINGS.items()
    )
    return (
        open_objects(objects, keyring)
        .withColumn("sealed", expr("wrapped_key IS NOT NULL"))
        .withColumn(
            "clear", expr("if(sealed OR kek_label IS NOT NULL, plaintext, content)")
        )
        .selectExpr(
            *OBJECT_ID_COLUMNS, f"explode(array({findings})) AS finding", "version_id"
        )
        .where("finding IS NOT NULL")
    )


def spot_check(objects: DataFrame, keyring: Keyring, per_key: int) -> DataFrame:
    """Decrypt the ``per_key`` encrypted objects with the lowest path hashes for each key.

    Sampling is based on object names alone, and each task shuffles only its local top candidates.
    Payloads are then read only from files that contain a sampled object.
    """
    encrypted = objects.where("wrapped_key IS NOT NULL")
    sample_window = Window.partitionBy(KEY_ID_COLUMNS).orderBy(
        digest(object_path()), "bucket"
    )
    sample = (
        with_descriptor(encrypted)
        .where("kek_label IS NOT NULL")
        .select(*OBJECT_ID_COLUMNS, *KEY_ID_COLUMNS)
        .withColumn("sample_rank", row_number().over(sample_window))
        .where(col("sample_rank") <= per_key)
    )
    populations = (
        with_descriptor(encrypted.groupBy(descriptor_text()).count())
        .groupBy(KEY_ID_COLUMNS)
        .agg(total("count").alias("population"))
    )
    sample_with_population = sample.join(populations, KEY_ID_COLUMNS).drop(
        *KEY_ID_COLUMNS
    )
    output_columns = [
        *OBJECT_ID_COLUMNS,
        *KEY_ID_COLUMNS,
        "population",
        "sample_rank",
        "status",
    ]
    return union_parts(
        decrypt_payloads(plan_decryption(part, keyring), "kek").select(output_columns)
        for part in broadcast_join_in_parts(encrypted, sample_with_population, "inner")
    )


def integrity_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt the whole store and report unreadable objects and metadata mismatches."""
    tables = Tables(spark, data_dir)
    return scrub(tables.objects, tables.ring)


def sampled_decrypt_check(
    spark: SparkSession, data_dir: str, *, per_key: int = 10
) -> DataFrame:
    """Spot-check every key in use by decrypting a small, deterministic sample of its objects."""
    tables = Tables(spark, data_dir)
    return spot_check(tables.objects, tables.ring, per_key)
