"""Reports on key rotation progress and on regressions caused by later writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lakeseal.execution import Lookup
from lakeseal.functions.common import total
from lakeseal.functions.status import first_matching_status
from lakeseal.operators.copies import COPY_IS_CURRENT, list_rotated_copies
from lakeseal.operators.keys import with_descriptor
from lakeseal.operators.selection import with_winning_rule
from lakeseal.operators.versions import latest
from lakeseal.plans.rotation import with_rotation_keys
from lakeseal.schemas import KEY_ID_COLUMNS, OBJECT_ID_COLUMNS
from lakeseal.sources.keyrings import get_published_keys
from lakeseal.sources.manifests import Manifest
from lakeseal.sources.tables import Tables


def progress_by_bucket(objects: DataFrame, manifest: Manifest) -> DataFrame:
    """Aggregate the selected objects by bucket and rotation ``stage``, using metadata alone.

    An object is ``DONE`` once it uses its target key, and ``COPIED`` while it has an up-to-date
    copy awaiting promotion. Otherwise its copy is ``OUTDATED`` or it has ``NO_COPY``.
    """
    sources = with_rotation_keys(with_winning_rule(objects, manifest))
    stage = first_matching_status(
        DONE="old_label = new_label AND old_version = new_version",
        COPIED=COPY_IS_CURRENT,
        OUTDATED="had_copy",
        otherwise="NO_COPY",
    )
    return (
        sources.join(list_rotated_copies(objects), OBJECT_ID_COLUMNS, "left")
        .groupBy("bucket", stage.alias("stage"))
        .agg(
            count("*").alias("objects"),
            total("size").alias("bytes"),
            F.max("copy_modified").alias("last_copy"),
        )
    )


def find_regressed_objects(versions: DataFrame, secrets: DataFrame) -> DataFrame:
    """Return live objects that previously used a newer published key than they do now.

    Keys are ordered by the first revision in which they are usable. ``finding`` indicates whether
    the latest version references an ``OLDER_KEY``, an ``UNPUBLISHED_KEY`` or has ``NO_DESCRIPTOR``.
    The ``best`` columns identify the object's last version written with its newest key.
    """
    first_revisions = (
        get_published_keys(secrets)
        .groupBy(KEY_ID_COLUMNS)
        .agg(F.min("revision").alias("born"))
    )
    newest_key_put = expr(
        "max(struct(born, last_modified, version_id, kek_label, kek_version))"
        " FILTER (WHERE born IS NOT NULL AND NOT is_delete_marker)"
    )
    finding = first_matching_status(
        NO_DESCRIPTOR="now.kek_label IS NULL",
        UNPUBLISHED_KEY="now.born IS NULL",
        OLDER_KEY="now.born < best.born",
    )
    version_columns = ["version_id", *KEY_ID_COLUMNS]
    return (
        with_descriptor(versions)
        .join(Lookup.pinned(first_revisions).join_side, KEY_ID_COLUMNS, "left")
        .groupBy(OBJECT_ID_COLUMNS)
        .agg(
            latest("is_delete_marker", "born", *KEY_ID_COLUMNS).alias("now"),
            newest_key_put.alias("best"),
        )
        .withColumn("finding", finding)
        .where("finding IS NOT NULL AND best IS NOT NULL AND NOT now.is_delete_marker")
        .selectExpr(
            *OBJECT_ID_COLUMNS,
            "finding",
            *(f"now.{name}" for name in version_columns),
            *(f"best.{name} AS best_{name}" for name in version_columns),
        )
    )


def rotation_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per bucket how much of a rotation is done, copied, outdated or not yet started."""
    tables = Tables(spark, data_dir)
    return progress_by_bucket(tables.objects, tables.rotation_manifest)


def key_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects whose rotation was reverted by a later write with an older key or no key."""
    tables = Tables(spark, data_dir)
    return find_regressed_objects(tables.versions, tables.secrets)
