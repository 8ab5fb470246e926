"""Plan a point-in-time rollback of the store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeseal.functions.common import timestamp_literal
from lakeseal.functions.status import first_matching_status
from lakeseal.operators.keys import with_descriptor, with_key_usable
from lakeseal.operators.versions import latest
from lakeseal.schemas import KEY_ID_COLUMNS, OBJECT_ID_COLUMNS
from lakeseal.sources.keyrings import Keyring
from lakeseal.sources.tables import Tables


def plan_rollback(
    versions: DataFrame, ring: Keyring, restore_point: datetime
) -> DataFrame:
    """Return objects to ``RESTORE`` or ``DELETE``, and whether each restore has a usable key.

    ``restore_point`` is in UTC. The past and current states are computed in a single aggregation.
    """
    as_of_filter = col("last_modified") <= timestamp_literal(restore_point)
    states_df = versions.groupBy(OBJECT_ID_COLUMNS).agg(
        latest("is_delete_marker", "key_descriptor", among=as_of_filter).alias("past"),
        latest("is_delete_marker").alias("present"),
    )
    action = first_matching_status(
        RESTORE="NOT past.is_delete_marker AND past.version_id != present.version_id",
        DELETE="past.is_delete_marker IS NOT FALSE AND NOT present.is_delete_marker",
    )
    actions_df = (
        states_df.withColumn("action", action)
        .where("action IS NOT NULL")
        .selectExpr(
            *OBJECT_ID_COLUMNS,
            "action",
            "present.version_id AS current_version_id",
            "if(action = 'RESTORE', past.version_id, NULL) AS restore_version_id",
            "if(action = 'RESTORE', past.key_descriptor, NULL) AS key_descriptor",
        )
    )
    return with_key_usable(with_descriptor(actions_df), ring).select(
        *OBJECT_ID_COLUMNS,
        "action",
        "current_version_id",
        "restore_version_id",
        *KEY_ID_COLUMNS,
        "key_usable",
    )


def rollback_plan(
    spark: SparkSession, data_dir: str, *, restore_point: str = "2025-06-01 00:00:00"
) -> DataFrame:
    """Plan the rollback of a bad run, and check that the restored versions' keys still exist."""
    tables = Tables(spark, data_dir)
    return plan_rollback(
        tables.versions, tables.ring, datetime.fromisoformat(restore_point)
    )
