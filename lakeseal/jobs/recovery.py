"""Recover the keys of undecryptable objects by trying every key that was ever published."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from lakeseal.execution import materialize, repartition_small_scan, with_column_once
from lakeseal.filesystem import create_scratch_folder
from lakeseal.functions import crypto
from lakeseal.functions.common import digest
from lakeseal.functions.descriptors import canonical_descriptor
from lakeseal.functions.status import first_matching_status
from lakeseal.operators.envelope import envelope_id, unwrap_data_key
from lakeseal.operators.keys import key_columns, with_effective_key
from lakeseal.schemas import KEY_ID_COLUMNS, OBJECT_ID_COLUMNS
from lakeseal.sources.keyrings import get_current_keyring, get_published_keys
from lakeseal.sources.runs import Run, new_run
from lakeseal.sources.tables import Tables

KEYS_PER_PASS = 10_000


def recover_keys(
    objects: DataFrame,
    secrets: DataFrame,
    output_dir: str,
    keys_per_pass: int = KEYS_PER_PASS,
) -> Run:
    """Write the correct descriptor for each recoverable object to ``metadata_updates``.

    Objects that no published key decrypts are written to ``lost``. Each pass sends about
    ``keys_per_pass`` candidates to the tasks as a single array, and the search for an object stops
    at the first match. This avoids a cross join of objects and keys.
    """
    candidates = (
        get_published_keys(secrets)
        .groupBy(*key_columns("kek"))
        .agg(F.max("revision").alias("revision"))
        .withColumn("descriptor", canonical_descriptor(*KEY_ID_COLUMNS))
    )
    num_passes = candidates.count() // keys_per_pass + 1
    search_state = _find_undecryptable_objects(repartition_small_scan(objects), secrets)
    for pass_index in range(num_passes):
        if pass_index:
            search_state = materialize(search_state, "key-search")
        key_batch = candidates.where(
            pmod(xxhash64(*KEY_ID_COLUMNS, "revision"), lit(num_passes)) == pass_index
        )
        search_state = _try_candidate_keys(search_state, key_batch)

    status = first_matching_status(
        LOST="found IS NULL",
        IN_RING="found.revision = ring_revision",
        otherwise="IN_OLD_REVISION",
    )
    outcomes = (
        search_state.withColumn(
            "ring_revision", secrets.agg(F.max("revision")).scalar()
        )
        .withColumn("status", status)
        .selectExpr(
            *OBJECT_ID_COLUMNS,
            "envelope_id",
            "status",
            "found.label AS found_label",
            "found.version AS found_version",
            "found.revision AS found_revision",
            "found.plain_sha256",
            "found.descriptor AS key_descriptor",
        )
    )
    with new_run(objects.sparkSession, output_dir) as run:
        run.write_split(outcomes, lost="status = 'LOST'", otherwise="metadata_updates")
    return run


def _find_undecryptable_objects(objects: DataFrame, secrets: DataFrame) -> DataFrame:
    """Return encrypted objects with non-null content that their effective key cannot decrypt.

    If that key unwraps the data key, the key is correct and the content is flagged as ``damaged``.
    """
    encrypted = objects.where("wrapped_key IS NOT NULL AND content IS NOT NULL")
    with_keys = with_effective_key(encrypted, get_current_keyring(secrets))
    return (
        with_column_once(with_keys, "data_key", unwrap_data_key("own"))
        .where(crypto.decrypt("content", "data_key").isNull())
        .select("*", envelope_id())
        .selectExpr(
            *OBJECT_ID_COLUMNS,
            "envelope_id",
            "content",
            "wrapped_key",
            "own_label",
            "data_key IS NOT NULL AS damaged",
            "NULL AS found",
        )
    )


def _try_candidate_keys(objects: DataFrame, candidates: DataFrame) -> DataFrame:
    """Populate ``found`` for each object that one of the candidate keys decrypts."""

    def keep_first_match(acc: Column, key: Column) -> Column:
        return coalesce(acc, when(unwrap_with(key).isNotNull(), key))

    def unwrap_with(key: Column) -> Column:
        return crypto.decrypt("wrapped_key", key.kek_secret, key.descriptor)

    # A wrapped key is bound to its label, version and secret, so at most one candidate matches
    # regardless of order. Try keys with the object's own label first, as they are the most likely.
    candidate_array = candidates.agg(collect_list(struct("*"))).scalar()
    same_label_keys = F.filter(
        "candidates", lambda key: key.kek_label == col("own_label")
    )
    first_match = aggregate(
        concat(same_label_keys, "candidates"),
        lit(None).cast(candidates.schema),
        keep_first_match,
    )
    matched_key = when(expr("found IS NULL AND NOT damaged"), first_match)
    with_matches = with_column_once(
        objects.withColumn("candidates", candidate_array), "hit", matched_key
    )
    plain_sha256 = digest(crypto.decrypt("content", unwrap_with(col("hit"))))
    found_expr = (
        "struct(hit.kek_label AS label, hit.kek_version AS version, hit.revision, hit.descriptor,"
        " plain_sha256)"
    )
    return (
        with_column_once(with_matches, "plain_sha256", plain_sha256)
        .withColumn("found", expr(f"nvl2(plain_sha256, {found_expr}, found)"))
        .select(objects.columns)
    )


def recover_lost_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the keys of objects with a missing or incorrect descriptor, or a missing secret."""
    tables = Tables(spark, data_dir)
    run = recover_keys(
        tables.objects, tables.secrets, create_scratch_folder(spark, "key-recovery")
    )
    return run.read("metadata_updates", "lost").drop("envelope_id", "key_descriptor")
