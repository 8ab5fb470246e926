"""Recovery of objects that were encrypted multiple times by repeated loads.

A load that reprocesses its own output writes ``encrypted/encrypted/x`` from ``encrypted/x``. Each
copy stores only its outermost wrapped key. Inner wrapped keys are stored on the preceding copies.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    expr,
    length,
    regexp_extract,
    reverse,
    struct,
    substr,
    when,
)

from lakeseal.execution import with_column_once
from lakeseal.functions import crypto
from lakeseal.functions.common import byte_count, digest, bind_once
from lakeseal.functions.key_material import derive_arn_key
from lakeseal.functions.names import LOADED_PREFIX, is_under
from lakeseal.functions.status import first_matching_status, if_ok
from lakeseal.operators.envelope import unwrap_data_key
from lakeseal.operators.keys import with_effective_key
from lakeseal.schemas import OBJECT_ID_COLUMNS
from lakeseal.sources.keyrings import Keyring, build_secret_map
from lakeseal.sources.tables import Tables


def decrypt_nested_layers(objects: DataFrame, keyring: Keyring) -> DataFrame:
    """Decrypt all layers of each object under ``encrypted/`` and summarize the result.

    A single shuffle co-locates each chain of copies, regardless of depth. A chain has at most as
    many members as its longest object key has layers. The shuffle contains no plaintext keys and
    only multi-layer payloads, because single-layer objects are decrypted beforehand.
    """
    window = Window.partitionBy("bucket", "base_key").orderBy("layers")
    copies = _build_copy_chains(objects, keyring).withColumn(
        "holders", collect_list("holder").over(window)
    )
    initial_state = expr("struct(content AS bytes, layers AS remaining)")
    decrypted = with_column_once(
        copies.withColumn(
            "secrets", when(expr("layers > 1"), build_secret_map(keyring))
        ),
        "peeled",
        aggregate(reverse("holders"), initial_state, _decrypt_layer, _summarize_state),
    ).withColumn("peeled", coalesce("single_layer", "peeled"))
    status = first_matching_status(
        READ_FAILED="NOT has_content",
        OK="peeled.remaining = 0",
        DECRYPT_FAILED="array_contains(holders.layers, peeled.remaining)",
        otherwise="NO_HOLDER",
    )
    return decrypted.withColumn("status", status).select(
        *OBJECT_ID_COLUMNS,
        "layers",
        "base_key",
        expr("layers - peeled.remaining AS layers_removed"),
        "status",
        if_ok(col("peeled.plain_bytes")).alias("plain_bytes"),
        if_ok(col("peeled.plain_sha256")).alias("plain_sha256"),
    )


def _build_copy_chains(objects: DataFrame, keyring: Keyring) -> DataFrame:
    """Return each loaded copy with its chain position and the key metadata later copies need."""
    prefix_length = length(regexp_extract("object_key", f"^(?:{LOADED_PREFIX})++", 0))
    copies = with_effective_key(
        objects.where(is_under(LOADED_PREFIX)), keyring
    ).withColumns(
        {
            "layers": (prefix_length / len(LOADED_PREFIX)).cast("int"),
            "base_key": substr("object_key", prefix_length + 1),
        }
    )
    is_single_layer = expr("layers = 1")
    plaintext = when(is_single_layer, crypto.decrypt("content", unwrap_data_key("own")))
    single_layer_state = expr(
        "struct(plaintext AS bytes, nvl2(plaintext, 0, 1) AS remaining)"
    )
    return (
        with_column_once(copies, "plaintext", plaintext)
        .withColumn(
            "single_layer", when(is_single_layer, _summarize_state(single_layer_state))
        )
        .selectExpr(
            *OBJECT_ID_COLUMNS,
            "layers",
            "base_key",
            "single_layer",
            "content IS NOT NULL AS has_content",
            "if(layers > 1, content, NULL) AS content",
            "struct(layers, wrapped_key, own_label, own_version, is_loader_object,"
            " if(is_loader_object, sse_kms_key_id, NULL) AS key_arn) AS holder",
        )
    )


def _decrypt_layer(state: Column, holder: Column) -> Column:
    """Decrypt the outermost layer if ``holder`` has its key, or return ``state`` unchanged."""
    keyring_secret = col("secrets")[array(holder.own_label, holder.own_version)]
    secret = when(holder.is_loader_object, derive_arn_key(holder.key_arn)).otherwise(
        keyring_secret
    )
    data_key = crypto.unwrap(
        holder.wrapped_key, holder.own_label, holder.own_version, secret
    )
    is_next_layer = (holder.layers == state.remaining) & state.bytes.isNotNull()

    def update_state(decrypted: Column) -> Column:
        next_state = struct(
            decrypted.alias("bytes"), (state.remaining - 1).alias("remaining")
        )
        return when(decrypted.isNull(), state).otherwise(next_state)

    return bind_once(
        when(is_next_layer, crypto.decrypt(state.bytes, data_key)), update_state
    )


def _summarize_state(state: Column) -> Column:
    return struct(
        state.remaining.alias("remaining"),
        byte_count(state.bytes).alias("plain_bytes"),
        digest(state.bytes).alias("plain_sha256"),
    )


def peel_nested_encryption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt objects encrypted one or more times, and report their plaintext size and hash."""
    tables = Tables(spark, data_dir)
    return decrypt_nested_layers(tables.objects, tables.ring)
