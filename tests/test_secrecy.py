"""Keys and plaintext must not leak into query plans, outputs, temporary tables or checkpoints."""

import pytest

from lakeseal.catalog import named_queries
from lakeseal.filesystem import SHARED_FOLDER_SETTING
from lakeseal.operators.copies import rotation_outcomes
from lakeseal.plans.rotation import plan_rotation
from lakeseal.sources.runs import new_run
from tests.support.client_objects import client_object
from tests.support.rows import NEW_KEY, OLD_KEY, b64, sealed, secret
from tests.support.segmented import segmented

# Dummy test values, not real secrets.
PLAINTEXT = b"the confidential payload"
DATA_KEY = b"a data key of thirty-two bytes.."
KEYS = [secret(OLD_KEY), secret(NEW_KEY), DATA_KEY]
ENCODED_KEYS = [
    text for key in KEYS for text in (b64(key), key.hex(), key.hex().upper())
]


def assert_no_secrets_in_files(folder):
    contents = b"".join(
        path.read_bytes() for path in folder.rglob("*") if path.is_file()
    )
    assert b"lake" in contents
    sensitive_values = [PLAINTEXT, *KEYS, *(text.encode() for text in ENCODED_KEYS)]
    assert not [value for value in sensitive_values if value in contents]


def test_plans_and_reprs_do_not_leak_keys(make_tables, capsys):
    tables = make_tables(sealed("a"))
    plan_df = plan_rotation(tables.objects, tables.rotation_manifest, tables.ring)
    for mode in ("extended", "formatted", "codegen"):
        rotation_outcomes(plan_df).explain(mode)
    captured = capsys.readouterr().out + repr(tables.ring)
    assert "aesEncrypt" in captured
    assert not [text for text in ENCODED_KEYS if text[:16] in captured]


def test_write_rejects_table_with_key_material(make_tables, output):
    tables = make_tables(sealed("a"))
    with pytest.raises(ValueError, match="key material"), new_run(
        tables.spark, output
    ) as run:
        run.write(
            "plan", plan_rotation(tables.objects, tables.rotation_manifest, tables.ring)
        )


@pytest.mark.parametrize(
    "name",
    [
        "data_key_reuse_audit",
        "import_client_library_objects",
        "key_sharing_groups",
        "promote_rotated_copies",
        "recover_lost_keys",
        "replace_leaked_key",
        "rewrap_data_keys",
        "rotate_manifest",
        "rotate_segmented_objects",
        "stream_rotate_changes",
    ],
)
def test_query_does_not_write_keys_or_plaintext(name, make_tables, setting, tmp_path):
    rows = [
        sealed(key, PLAINTEXT, data_key=DATA_KEY) for key in ("a", "re-encrypted/a")
    ]
    rows.append(sealed("lost", PLAINTEXT, data_key=DATA_KEY, user_metadata=None))
    segmented_row, segments = segmented("a", PLAINTEXT * 2, len(PLAINTEXT))
    extra_tables = {
        "segmented_objects": [segmented_row],
        "client_objects": [client_object("a", PLAINTEXT, "V2")],
    }
    tables = make_tables(*rows, changes=rows, object_segments=segments, **extra_tables)
    with (
        setting(SHARED_FOLDER_SETTING, str(tmp_path)),
        setting("spark.sql.parquet.compression.codec", "none"),
    ):
        assert named_queries()[name](tables.spark, tables.folder).collect()
    assert_no_secrets_in_files(tmp_path)
