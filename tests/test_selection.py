import pytest

from lakeseal.operators.selection import (
    filter_exclude,
    filter_prefix,
    with_winning_rule,
)
from lakeseal.sources.keyrings import get_current_keyring, read_secrets
from lakeseal.sources.manifests import parse_rotation_manifest, read_manifest_lines
from tests.support.rows import collect_by_key, plain, rotation_line, tuples

CASES = [
    ("data/a", "", "tmp/", True),
    ("database/a", "data", "tmp/", True),
    ("Data/a", "data/", "tmp/", False),
    ("aXb", "a_", "tmp/", False),
    ("data/a", "data/*", None, False),
    ("data/a", "d%", None, False),
    ("data/skip/a", "data/", "skip/", True),
    ("data/skip/a", "data/", "data/skip/", False),
    ("data/a", "data/", "", False),
    ("data/a", "data/", None, True),
    ("re-encrypted/a", "re-encrypted/", "tmp/", False),
    ("data/re-encrypted/a", "data/", "tmp/", True),
    ("it's \\ é", "it's \\ é", None, True),
]


def test_prefixes_and_excludes_match_literally_against_full_key(make_tables):
    cases_by_bucket = {str(index): case for index, case in enumerate(CASES)}
    lines = [
        rotation_line(case[1], bucket, exclude=case[2])
        for bucket, case in cases_by_bucket.items()
    ]
    objects = [
        plain(case[0], bucket=bucket) for bucket, case in cases_by_bucket.items()
    ]
    tables = make_tables(*objects, rotation=lines)
    selected = collect_by_key(
        with_winning_rule(tables.objects, tables.rotation_manifest), "bucket"
    )
    assert set(selected) == {
        bucket for bucket, case in cases_by_bucket.items() if case[3]
    }


def test_last_matching_rule_takes_precedence_over_longer_prefix(make_tables):
    lines = [
        rotation_line("a/b/"),
        rotation_line("a/", exclude="a/b/c"),
        rotation_line("a/x"),
    ]
    tables = make_tables(*map(plain, ["a/b/1", "a/b/c", "a/x", "b"]), rotation=lines)
    result_df = with_winning_rule(
        tables.objects, tables.rotation_manifest, keep_unselected=True
    )
    expected = {"a/b/1": 1, "a/b/c": 0, "a/x": 2, "b": None}
    assert dict(tuples(result_df.select("object_key", "rule_id"))) == expected


def test_selection_is_unchanged_when_manifest_exceeds_max_pinned_rows(
    make_tables, monkeypatch
):
    monkeypatch.setattr("lakeseal.execution.MAX_PINNED_ROWS", 2)
    tables = make_tables(*map(plain, "abcd"), rotation=list(map(rotation_line, "abc")))
    assert tables.rotation_manifest.scope == {"lake": ["a", "b", "c"]}
    assert set(
        collect_by_key(with_winning_rule(tables.objects, tables.rotation_manifest))
    ) == set("abc")


def test_prefix_and_exclude_filters(make_tables):
    objects_df = make_tables(
        plain("a/1"), plain("a/2", bucket="other"), plain("b")
    ).objects
    assert set(collect_by_key(filter_prefix(objects_df, "lake", "a"))) == {"a/1"}
    assert set(collect_by_key(filter_prefix(objects_df, prefix="a"))) == {"a/1", "a/2"}
    assert [
        filter_exclude(objects_df, prefix).count() for prefix in (None, "a", "")
    ] == [3, 1, 0]


def test_manifest_rule_ids_are_line_numbers(spark, tmp_path):
    path = tmp_path / "rules.jsonl"
    path.write_bytes(f"{rotation_line('a')}\r\n\n[]\n{rotation_line('b')}\n".encode())
    lines_df = parse_rotation_manifest(read_manifest_lines(spark, str(path))).lines
    expected = [(0, "OK", "a"), (2, "BAD_JSON", None), (3, "OK", "b")]
    assert sorted(tuples(lines_df.select("rule_id", "status", "prefix"))) == expected


@pytest.mark.parametrize("read", [read_manifest_lines, read_secrets])
def test_hidden_file_raises_instead_of_reading_as_empty(spark, tmp_path, read):
    path = tmp_path / "_hidden.json"
    path.write_text("{}")
    with pytest.raises(ValueError, match="one file"):
        read(spark, str(path))


def test_duplicate_names_in_secrets_yield_one_key(spark, tmp_path):
    path = tmp_path / "secrets.json"
    path.write_text(
        '{"a": {"v1": null, "v1": "x"}, "a": {"v1": "y"}, "note": "not a label"}'
    )
    keyring = get_current_keyring(read_secrets(spark, str(path)))
    assert tuples(keyring.table.select("kek_label", "kek_version")) == [("a", "v1")]
