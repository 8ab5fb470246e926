"""Path-based entry points for all jobs, each exposed as a CLI command of the same name.

``store`` is an object table and ``root`` is a file tree. ``manifest`` is a JSON Lines file and
``secrets`` is a JSON file; either may also be a ``.parquet`` table. Runs are written to ``output``.
``segments`` is the segments table of a segmented ``store``. ``remote_store`` references
a ``RemoteStore`` object as ``module:attribute``.
"""

from collections.abc import Callable
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from lakeseal.jobs import (
    client_objects,
    exposure,
    files,
    finish,
    metadata_updates,
    remote,
    resume,
    segment_reads,
    segment_rotation,
    steps,
    tree_conversion,
)
from lakeseal.jobs import decrypt as decryption
from lakeseal.jobs import load as loading
from lakeseal.jobs import rewrap as rewrapping
from lakeseal.jobs import rotate as rotation
from lakeseal.jobs import segments as segmenting
from lakeseal.jobs.listing import write_listing
from lakeseal.jobs.merge import add_objects, merge_changes
from lakeseal.jobs.recovery import recover_keys
from lakeseal.jobs.strict import rotate_strictly
from lakeseal.learning.ciphertext import detect_ciphertext
from lakeseal.learning.key_family import suggest_families
from lakeseal.operators.segments import SegmentedStore
from lakeseal.operators.selection import filter_key_range, filter_prefix
from lakeseal.schemas import CHANGE_SCHEMA, VERSION_SCHEMA
from lakeseal.sources.keyrings import (
    Keyring,
    get_current_keyring,
    read_secrets,
    read_single_key,
)
from lakeseal.sources.manifests import (
    Manifest,
    parse_load_manifest,
    parse_rotation_manifest,
    read_manifest_lines,
    single_rotation_rule,
)
from lakeseal.sources.runs import Run
from lakeseal.sources.tables import (
    read_changes,
    read_objects,
    read_range_requests,
    read_segmented_objects,
    read_segments,
    read_versions,
)
from lakeseal.streaming.activity import track_rotation_runs, track_write_rates
from lakeseal.streaming.alerts import alert_on_bad_writes
from lakeseal.streaming.copies import encrypt_changes, rotate_changes
from lakeseal.streaming.feeds import StreamJob, read_feed
from lakeseal.streaming.lag import track_encryption_lag
from lakeseal.streaming.usage import track_key_usage

Command = Callable[..., Run | StreamJob | DataFrame]

COMMANDS: dict[str, Command] = {}


def command(function: Command) -> Command:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _read_keyring(spark: SparkSession, secrets: str) -> Keyring:
    return get_current_keyring(read_secrets(spark, secrets))


def _read_rotation_inputs(
    spark: SparkSession, manifest: str, secrets: str
) -> tuple[Manifest, Keyring]:
    return parse_rotation_manifest(read_manifest_lines(spark, manifest)), _read_keyring(
        spark, secrets
    )


def _read_load_inputs(
    spark: SparkSession, manifest: str, secrets: str
) -> tuple[Manifest, Keyring]:
    return _read_load_manifest(spark, manifest), _read_keyring(spark, secrets)


def _read_load_manifest(spark: SparkSession, manifest: str) -> Manifest:
    return parse_load_manifest(read_manifest_lines(spark, manifest))


def _read_segmented_store(
    spark: SparkSession, store: str, segments: str
) -> SegmentedStore:
    return SegmentedStore(
        read_segmented_objects(spark, store), read_segments(spark, segments)
    )


def _read_change_feed(spark: SparkSession, feed: str) -> DataFrame:
    return read_feed(spark, feed, CHANGE_SCHEMA)


def _read_version_feed(spark: SparkSession, feed: str) -> DataFrame:
    return read_feed(spark, feed, VERSION_SCHEMA)


@command
def rotate(
    spark: SparkSession,
    store: str,
    manifest: str,
    secrets: str,
    output: str,
    bucket: str | None = None,
    first_key: str | None = None,
    last_key: str | None = None,
) -> Run:
    """Re-encrypt objects matching a manifest and optional key range, quarantining failures."""
    bucket_objects = filter_prefix(read_objects(spark, store), bucket)
    objects = filter_key_range(bucket_objects, first_key, last_key)
    return rotation.rotate(
        objects, *_read_rotation_inputs(spark, manifest, secrets), output
    )


@command
def rotate_in_steps(
    spark: SparkSession,
    store: str,
    manifest: str,
    secrets: str,
    output: str,
    step_bytes: int = steps.STEP_BYTES,
) -> Run:
    """Rotate a large store in resumable steps. A rerun skips completed steps."""
    objects = read_objects(spark, store)
    inputs = _read_rotation_inputs(spark, manifest, secrets)
    return steps.rotate_in_steps(objects, *inputs, output, step_bytes)


@command
def rotate_prefix(
    spark: SparkSession,
    store: str,
    secrets: str,
    output: str,
    bucket: str,
    prefix: str,
    label: str,
    version: str,
    exclude: str | None = None,
) -> Run:
    """Re-encrypt the objects under one bucket and prefix with a new key label and version."""
    rule = single_rotation_rule(spark, bucket, prefix, label, version, exclude)
    return rotation.rotate(
        read_objects(spark, store), rule, _read_keyring(spark, secrets), output
    )


@command
def rotate_strict(
    spark: SparkSession, store: str, manifest: str, secrets: str, output: str
) -> Run:
    """Rotate in manifest order, and fail at the first bad line or object."""
    return rotate_strictly(
        read_objects(spark, store),
        *_read_rotation_inputs(spark, manifest, secrets),
        output
    )


@command
def rotate_resume(
    spark: SparkSession, store: str, manifest: str, secrets: str, output: str
) -> Run:
    """Rotate only the objects whose copy is missing or outdated."""
    objects = read_objects(spark, store)
    return resume.resume_rotation(
        objects, *_read_rotation_inputs(spark, manifest, secrets), output
    )


@command
def rotate_files(
    spark: SparkSession,
    root: str,
    manifest: str,
    secrets: str,
    copy_root: str,
    output: str,
    strict: bool = False,
) -> Run:
    """Write a rotated copy of a file tree. Strict mode stops at the first bad line or file."""
    job = files.rotate_tree_strictly if strict else files.rotate_tree
    return job(
        spark, root, *_read_rotation_inputs(spark, manifest, secrets), copy_root, output
    )


@command
def preview_files(
    spark: SparkSession, root: str, manifest: str, secrets: str
) -> DataFrame:
    """Preview the rotation of a file tree, reading only file headers."""
    return files.preview_tree_rotation(
        spark, root, *_read_rotation_inputs(spark, manifest, secrets)
    )


@command
def rotate_client_objects(
    spark: SparkSession, store: str, manifest: str, secrets: str, output: str
) -> Run:
    """Rotate objects in the format of the storage vendor's encryption client."""
    objects = read_objects(spark, store)
    inputs = _read_rotation_inputs(spark, manifest, secrets)
    return client_objects.rotate_client_objects(objects, *inputs, output)


@command
def import_client_objects(
    spark: SparkSession, store: str, secrets: str, output: str
) -> Run:
    """Convert objects from the storage vendor's encryption client to an authenticated table."""
    objects = read_objects(spark, store)
    formats = ("V1", "V2", "V2_GCM")
    return client_objects.import_client_objects(
        objects, _read_keyring(spark, secrets), output, formats
    )


@command
def rewrap(
    spark: SparkSession, store: str, manifest: str, secrets: str, output: str
) -> Run:
    """Rewrap data keys without re-encrypting content, and write a table of metadata updates."""
    objects = read_objects(spark, store)
    return rewrapping.rewrap(
        objects, *_read_rotation_inputs(spark, manifest, secrets), output
    )


@command
def rewrap_store(
    spark: SparkSession, store: str, manifest: str, secrets: str, output: str
) -> Run:
    """Write a copy of the store with the selected objects' data keys rewrapped under new keys."""
    objects = read_objects(spark, store)
    return metadata_updates.rewrap_store(
        objects, *_read_rotation_inputs(spark, manifest, secrets), output
    )


@command
def promote(
    spark: SparkSession, store: str, manifest: str, secrets: str, output: str
) -> Run:
    """Write a copy of the store with source objects replaced by their verified rotated copies."""
    return finish.promote(
        read_objects(spark, store),
        *_read_rotation_inputs(spark, manifest, secrets),
        output
    )


@command
def encrypt(
    spark: SparkSession, store: str, manifest: str, secrets: str, output: str
) -> Run:
    """Encrypt the plaintext objects matching a load manifest, using keys from the keyring."""
    return loading.load(
        read_objects(spark, store), *_read_load_inputs(spark, manifest, secrets), output
    )


@command
def encrypt_with_arn_keys(
    spark: SparkSession, store: str, manifest: str, output: str
) -> Run:
    """Encrypt with keys derived from the manifest's ARNs, which are not secret."""
    objects = read_objects(spark, store)
    return loading.load_with_arn_keys(
        objects, _read_load_manifest(spark, manifest), output
    )


@command
def encrypt_resume(
    spark: SparkSession, store: str, manifest: str, secrets: str, output: str
) -> Run:
    """Encrypt only the plaintext objects whose copy is missing or outdated."""
    return resume.resume_load(
        read_objects(spark, store), *_read_load_inputs(spark, manifest, secrets), output
    )


@command
def encrypt_files(
    spark: SparkSession,
    root: str,
    manifest: str,
    secrets: str,
    copy_root: str,
    output: str,
) -> Run:
    """Write an encrypted copy of a plaintext file tree."""
    return files.load_tree(
        spark, root, *_read_load_inputs(spark, manifest, secrets), copy_root, output
    )


@command
def encrypt_segments(
    spark: SparkSession,
    store: str,
    manifest: str,
    secrets: str,
    output: str,
    segment_bytes: int = segmenting.SEGMENT_BYTES,
) -> Run:
    """Encrypt plaintext objects as separately authenticated segments."""
    objects = read_objects(spark, store)
    inputs = _read_load_inputs(spark, manifest, secrets)
    return segmenting.load_in_segments(objects, *inputs, output, segment_bytes)


@command
def encrypt_file_segments(
    spark: SparkSession,
    root: str,
    manifest: str,
    secrets: str,
    output: str,
    segment_bytes: int = segmenting.SEGMENT_BYTES,
) -> Run:
    """Encrypt plaintext files of any size as separately authenticated segments."""
    inputs = _read_load_inputs(spark, manifest, secrets)
    return segmenting.load_tree_in_segments(spark, root, *inputs, output, segment_bytes)


@command
def rotate_segments(
    spark: SparkSession,
    store: str,
    segments: str,
    manifest: str,
    secrets: str,
    output: str,
) -> Run:
    """Rotate each segmented object atomically: either all of its segments or none."""
    inputs = _read_rotation_inputs(spark, manifest, secrets)
    return segment_rotation.rotate_segments(
        _read_segmented_store(spark, store, segments), *inputs, output
    )


@command
def decrypt_segments(
    spark: SparkSession,
    store: str,
    segments: str,
    secrets: str,
    root: str,
    output: str,
    bucket: str | None = None,
    prefix: str = "",
) -> Run:
    """Decrypt each segmented object into a single plaintext file."""
    tables = _read_segmented_store(spark, store, segments)
    keyring = _read_keyring(spark, secrets)
    return segment_reads.export_segments(tables, keyring, root, output, bucket, prefix)


@command
def read_ranges(
    spark: SparkSession,
    store: str,
    segments: str,
    requests: str,
    secrets: str,
    output: str,
) -> Run:
    """Decrypt the byte ranges of segmented objects listed in a requests table."""
    tables = _read_segmented_store(spark, store, segments)
    ranges = read_range_requests(spark, requests)
    return segment_reads.read_ranges(
        tables, ranges, _read_keyring(spark, secrets), output
    )


@command
def decrypt_files(
    spark: SparkSession,
    root: str,
    secrets: str,
    plain_root: str,
    output: str,
    bucket: str | None = None,
    prefix: str = "",
) -> Run:
    """Write a decrypted copy of an encrypted file tree."""
    keyring = _read_keyring(spark, secrets)
    return files.decrypt_tree(spark, root, keyring, plain_root, output, bucket, prefix)


@command
def purge(spark: SparkSession, store: str, secrets: str, output: str) -> Run:
    """Write a copy of the store without plaintext objects that have a verified encrypted copy."""
    return finish.purge_plaintext(
        read_objects(spark, store), _read_keyring(spark, secrets), output
    )


@command
def decrypt(
    spark: SparkSession,
    store: str,
    secrets: str,
    output: str,
    bucket: str | None = None,
    prefix: str = "",
) -> Run:
    """Decrypt encrypted objects into a table."""
    objects = read_objects(spark, store)
    return decryption.decrypt(
        objects, _read_keyring(spark, secrets), output, bucket, prefix
    )


@command
def decrypt_to_files(
    spark: SparkSession,
    store: str,
    secrets: str,
    root: str,
    output: str,
    bucket: str | None = None,
    prefix: str = "",
) -> Run:
    """Decrypt encrypted objects into plaintext files."""
    objects = read_objects(spark, store)
    return decryption.export_plaintext(
        objects, _read_keyring(spark, secrets), root, output, bucket, prefix
    )


@command
def download(
    spark: SparkSession,
    store: str,
    label: str,
    version: str,
    secret_file: str,
    root: str,
    output: str,
    bucket: str | None = None,
    prefix: str = "",
) -> Run:
    """Decrypt the objects under one key into files, reading its base64 secret from a file."""
    objects = read_objects(spark, store)
    key = read_single_key(spark, secret_file, label, version)
    return decryption.download(
        objects, key, label, version, root, output, bucket, prefix
    )


@command
def rotate_remote(
    spark: SparkSession,
    remote_store: str,
    manifest: str,
    secrets: str,
    output: str,
    client_format: bool = False,
    strict: bool = False,
) -> Run:
    """Rotate a remote store rule by rule. Strict mode stops at the first bad line or object."""
    store = resolve_name(remote_store)
    inputs = _read_rotation_inputs(spark, manifest, secrets)
    return remote.rotate_remote(store, *inputs, output, client_format, strict)


@command
def preview_remote(
    spark: SparkSession, remote_store: str, manifest: str, secrets: str
) -> DataFrame:
    """Preview the rotation of a remote store, reading only object metadata."""
    inputs = _read_rotation_inputs(spark, manifest, secrets)
    return remote.preview_remote_rotation(resolve_name(remote_store), *inputs)


@command
def encrypt_remote(
    spark: SparkSession,
    remote_store: str,
    manifest: str,
    secrets: str,
    output: str,
    client_format: bool = False,
) -> Run:
    """Encrypt the plaintext objects in a remote store, writing the copies back to its buckets."""
    inputs = _read_load_inputs(spark, manifest, secrets)
    return remote.load_remote(
        resolve_name(remote_store), *inputs, output, client_format
    )


@command
def encrypt_remote_with_arn_keys(
    spark: SparkSession,
    remote_store: str,
    manifest: str,
    output: str,
    client_format: bool = False,
) -> Run:
    """Encrypt a remote store with keys derived from the manifest's ARNs, which are not secret."""
    store = resolve_name(remote_store)
    rules = _read_load_manifest(spark, manifest)
    return remote.load_remote(store, rules, None, output, client_format)


@command
def download_remote(
    spark: SparkSession,
    remote_store: str,
    secrets: str,
    bucket: str,
    prefix: str,
    root: str,
    output: str,
    client_format: bool = False,
) -> Run:
    """Decrypt the objects under one prefix of a remote store into plaintext files."""
    store = resolve_name(remote_store)
    keyring = _read_keyring(spark, secrets)
    return remote.download_remote(
        spark, store, keyring, bucket, prefix, root, output, client_format
    )


@command
def download_remote_with_key(
    spark: SparkSession,
    remote_store: str,
    label: str,
    version: str,
    secret_file: str,
    bucket: str,
    prefix: str,
    root: str,
    output: str,
    client_format: bool = False,
) -> Run:
    """Decrypt one key's objects under a remote prefix, reading its base64 secret from a file."""
    store = resolve_name(remote_store)
    keyring = read_single_key(spark, secret_file, label, version)
    paths = (bucket, prefix, root, output)
    return remote.download_remote(
        spark, store, keyring, *paths, client_format, key=(label, version)
    )


@command
def replace_key(
    spark: SparkSession,
    store: str,
    secrets: str,
    output: str,
    leaked_label: str,
    leaked_version: str,
    label: str,
    version: str,
) -> Run:
    """Write a copy of the store with all objects under a leaked key re-encrypted."""
    objects = read_objects(spark, store)
    keyring = _read_keyring(spark, secrets)
    return exposure.replace_key(
        objects, keyring, leaked_label, leaked_version, label, version, output
    )


@command
def migrate(spark: SparkSession, store: str, secrets: str, output: str) -> Run:
    """Copy objects under ARN-derived keys, migrating them to keyring keys with the same label."""
    return exposure.migrate_to_ring_keys(
        read_objects(spark, store), _read_keyring(spark, secrets), output
    )


@command
def recover(spark: SparkSession, store: str, secrets: str, output: str) -> Run:
    """Try every published key on the objects that fail to decrypt."""
    return recover_keys(
        read_objects(spark, store), read_secrets(spark, secrets), output
    )


@command
def update_metadata(spark: SparkSession, store: str, updates: str, output: str) -> Run:
    """Write a copy of the store with the metadata updates from a rewrap or recovery applied."""
    objects = read_objects(spark, store)
    return metadata_updates.apply_updates(objects, spark.read.parquet(updates), output)


@command
def merge(spark: SparkSession, store: str, changes: str, output: str) -> Run:
    """Merge a table of puts and deletes into a copy of the store."""
    return merge_changes(
        read_objects(spark, store), read_changes(spark, changes), output
    )


@command
def add_copies(spark: SparkSession, store: str, copies: str, output: str) -> Run:
    """Merge the objects written by a rotation or load into a copy of the store."""
    return add_objects(read_objects(spark, store), read_objects(spark, copies), output)


@command
def list_objects(
    spark: SparkSession,
    versions: str,
    output: str,
    bucket: str | None = None,
    prefix: str = "",
) -> Run:
    """Write the current object listing from a versions table."""
    return write_listing(read_versions(spark, versions), output, bucket, prefix)


@command
def export_files(spark: SparkSession, store: str, root: str, output: str) -> Run:
    """Export an object table as a file tree, without decrypting."""
    return tree_conversion.export_tree(read_objects(spark, store), root, output)


@command
def import_files(
    spark: SparkSession,
    root: str,
    output: str,
    value_bytes: int = tree_conversion.VALUE_BYTES,
) -> Run:
    """Import a file tree as an object table without decrypting; split large files into spans."""
    return tree_conversion.import_tree(spark, root, output, value_bytes)


@command
def suggest_key_families(spark: SparkSession, store: str, output: str) -> Run:
    """Suggest a key family for each object without a descriptor."""
    return suggest_families(read_objects(spark, store), output)


@command
def find_mislabelled(spark: SparkSession, store: str, output: str) -> Run:
    """Find plaintext marked as encrypted and ciphertext not marked as encrypted."""
    return detect_ciphertext(read_objects(spark, store), output)


@command
def stream_rotate(
    spark: SparkSession, feed: str, manifest: str, secrets: str, output: str
) -> StreamJob:
    """Re-encrypt objects from a change feed as they arrive."""
    return rotate_changes(
        _read_change_feed(spark, feed),
        *_read_rotation_inputs(spark, manifest, secrets),
        output
    )


@command
def stream_encrypt(
    spark: SparkSession, feed: str, manifest: str, secrets: str, output: str
) -> StreamJob:
    """Encrypt plaintext objects from a change feed as they arrive."""
    return encrypt_changes(
        _read_change_feed(spark, feed),
        *_read_load_inputs(spark, manifest, secrets),
        output
    )


@command
def stream_alerts(
    spark: SparkSession, feed: str, manifest: str, secrets: str, output: str
) -> StreamJob:
    """Alert on puts in a change feed that are unreadable or left unencrypted."""
    return alert_on_bad_writes(
        _read_change_feed(spark, feed),
        *_read_load_inputs(spark, manifest, secrets),
        output
    )


@command
def stream_lag(spark: SparkSession, feed: str, manifest: str, output: str) -> StreamJob:
    """Track the lag between plaintext puts and their encrypted copies in a version feed."""
    return track_encryption_lag(
        _read_version_feed(spark, feed), _read_load_manifest(spark, manifest), output
    )


@command
def stream_key_usage(spark: SparkSession, feed: str, output: str) -> StreamJob:
    """Track live objects per encryption key in a version feed."""
    return track_key_usage(_read_version_feed(spark, feed), output)


@command
def stream_write_rates(spark: SparkSession, feed: str, output: str) -> StreamJob:
    """Track daily write volume per bucket in a version feed."""
    return track_write_rates(_read_version_feed(spark, feed), output)


@command
def stream_rotation_runs(spark: SparkSession, feed: str, output: str) -> StreamJob:
    """Track rotation runs in a version feed."""
    return track_rotation_runs(_read_version_feed(spark, feed), output)
