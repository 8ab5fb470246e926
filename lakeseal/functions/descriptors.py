"""Key descriptors: the JSON metadata that identifies an object's key encryption key."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    create_map,
    lit,
    map_concat,
    map_filter,
    named_struct,
    substring_index,
    to_json,
)

from lakeseal.functions.common import ColumnOrName

# Names fixed by the storage format: the descriptor's metadata key and the two case variants of
# its field names. The LOWER_* variants are also used as metadata keys on loaded objects.
DESCRIPTOR_ENTRY = "x-amz-matdesc"
UPPER_LABEL = "dpKeKLabel"
UPPER_VERSION = "dpKeKVersion"
LOWER_LABEL = "dpKekLabel"
LOWER_VERSION = "dpKekVersion"


def metadata_entry(name: str) -> Column:
    """Return the ``user_metadata`` value for ``name``, or null if it is missing."""
    return F.col("user_metadata")[name]


def descriptor_text() -> Column:
    """Return an object's raw descriptor, aliased to match the version feed's column name."""
    return metadata_entry(DESCRIPTOR_ENTRY).alias("key_descriptor")


def canonical_descriptor(label: ColumnOrName, version: ColumnOrName) -> Column:
    """Build the canonical descriptor JSON, used for all writes and as the AAD for wrapped keys.

    The JSON is compact and uses only required escapes, with any hex digits in uppercase.
    """
    return to_json(named_struct(lit(UPPER_LABEL), label, lit(UPPER_VERSION), version))


def metadata_with_descriptor(descriptor: ColumnOrName) -> Column:
    """Return ``user_metadata`` with the descriptor entry set, preserving all other entries."""
    entry = create_map(lit(DESCRIPTOR_ENTRY), descriptor)
    other_entries = map_filter(
        "user_metadata", lambda name, _: name != DESCRIPTOR_ENTRY
    )
    return coalesce(map_concat(other_entries, entry), entry)


def last_token(col: ColumnOrName, separator: str) -> Column:
    """Return the last non-empty token of ``col`` split on ``separator``, or the empty string."""
    return substring_index(btrim(col, lit(separator)), separator, -1)


def family(label: ColumnOrName) -> Column:
    """Extract the key family, which rotation preserves: ``billing`` for ``kek_billing``."""
    return last_token(label, "_")


def target_label(prefix: ColumnOrName, old_label: ColumnOrName) -> Column:
    """Build the rotation target label: prefix ``next`` maps ``kek_billing`` to ``next_billing``."""
    return concat(prefix, lit("_"), family(old_label))
