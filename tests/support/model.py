"""Reference model that computes each decrypting query's expected rows per object, without Spark."""

import base64
import hashlib
import json
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow.parquet as pq

from tests.support import aes

ROTATED, LOADED = "re-encrypted/", "encrypted/"


def sha256_hex(data):
    return None if data is None else hashlib.sha256(data).hexdigest()


def canonical(key):
    fields = {"dpKeKLabel": key[0], "dpKeKVersion": key[1]}
    text = json.dumps(fields, separators=(",", ":"), ensure_ascii=False)
    return re.sub(
        r"\\(u....|.)", lambda escape: escape[0][:2] + escape[0][2:].upper(), text
    )


def parse_json_object(text):
    try:
        parsed = json.loads(text)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def pair(label, version):
    return None if label is None or version is None else (label, version)


def parse_descriptor(text):
    fields = parse_json_object(text) or {}
    prefix = "dpKeK" if "dpKeKLabel" in fields else "dpKek"
    return pair(fields.get(f"{prefix}Label"), fields.get(f"{prefix}Version"))


def family(label):
    return ([""] + [token for token in label.split("_") if token])[-1]


def arn_key(arn):
    segment = ([""] + [part for part in (arn or "").split("/") if part])[-1]
    key = segment.replace("-", "").encode()
    return key if len(key) in (16, 24, 32) else None


def parse_usable_keys(body):
    keys = {}
    for label, versions in (parse_json_object(body) or {}).items():
        for version, secret in (versions or {}).items():
            unpadded = re.sub("[ \t\r\n]", "", secret or "").rstrip("=")
            if re.fullmatch("[A-Za-z0-9+/_-]*", unpadded) and len(unpadded) in (
                22,
                32,
                43,
            ):
                keys[label, version] = base64.urlsafe_b64decode(unpadded + "==")
    return keys


def unwrap(wrapped_key, key, secret):
    return aes.decrypt(secret, wrapped_key, canonical(key).encode())


def segment_aad(segment_no, is_last):
    return segment_no.to_bytes(8) + bytes([is_last])


def first(otherwise="OK", **conditions):
    return next(
        (name for name, condition in conditions.items() if condition), otherwise
    )


def size_and_digest(data, condition=True):
    return (len(data), sha256_hex(data)) if condition else (None, None)


def values_or_nulls(condition, *values):
    return values if condition else (None,) * len(values)


@dataclass
class Rule:
    number: int
    bucket: str
    prefix: str
    exclude: str | None
    key: tuple[str, str]
    arn: str | None

    def selects(self, item):
        return (
            item.bucket == self.bucket
            and item.object_key.startswith(self.prefix)
            and not (
                self.exclude is not None and item.object_key.startswith(self.exclude)
            )
            and not (self.arn is None and item.object_key.startswith(ROTATED))
        )

    def target(self, item):
        return item.descriptor and (
            f"{self.key[0]}_{family(item.descriptor[0])}",
            self.key[1],
        )


def parse_rule(line_no, line, is_load):
    fields = parse_json_object(line) or {}
    bucket = fields.get("loadBucket" if is_load else "bucket")
    key = pair(fields.get("dpKekLabel"), fields.get("dpKekVersion"))
    arn = fields.get("keyArn") if is_load else None
    if None in (bucket, fields.get("prefix"), key) or (is_load and arn is None):
        return None
    return Rule(line_no, bucket, fields["prefix"], fields.get("exclude"), key, arn)


def find_winning_rule(rules, item):
    return next(
        (rule for rule in reversed(rules.values()) if rule and rule.selects(item)), None
    )


class ObjectRecord:
    """An object store or change feed row with its derived attributes."""

    def __init__(self, row, model):
        vars(self).update(row)
        self.name = (self.bucket, self.object_key)
        self.metadata = dict(self.user_metadata or ())
        self.sealed = self.wrapped_key is not None
        self.descriptor = parse_descriptor(self.metadata.get("x-amz-matdesc"))
        self.entries = pair(
            self.metadata.get("dpKekLabel"), self.metadata.get("dpKekVersion")
        )
        self.is_loader = bool(self.sealed and not self.descriptor and self.entries)
        kek_id = self.entries if self.is_loader else self.descriptor
        self.secret = (
            arn_key(self.sse_kms_key_id) if self.is_loader else model.ring.get(kek_id)
        )
        self.data_key = kek_id and unwrap(self.wrapped_key, kek_id, self.secret)
        self.plaintext = aes.decrypt(self.data_key, self.content)
        self.opens = self.plaintext is not None
        self.read_faults = {
            "READ_FAILED": self.content is None,
            "DECRYPT_FAILED": not self.opens,
        }
        self.labels = self.descriptor or (None, None)

        self.rule = find_winning_rule(model.rotation_lines, self)
        self.target = self.rule and self.rule.target(self)
        self.key_faults = {
            "NO_DESCRIPTOR": not self.descriptor,
            "MISSING_OLD_KEY": self.descriptor not in model.ring,
            "MISSING_NEW_KEY": self.target not in model.ring,
        }
        self.status = first(**self.key_faults, **self.read_faults)
        self.moves = self.status == "OK"

        self.load_rule = find_winning_rule(model.load_lines, self)
        self.is_original = not self.sealed and not self.object_key.startswith(LOADED)
        self.loadable = bool(self.is_original and self.load_rule)
        self.load_status = self.loadable and first(
            MISSING_NEW_KEY=self.load_rule.key not in model.ring,
            READ_FAILED=self.content is None,
        )
        self.loads = self.load_status == "OK"


class ClientObjectRecord(ObjectRecord):
    """An object written by the encryption client."""

    def __init__(self, row, model):
        metadata = {k: v for k, v in row["user_metadata"] or () if v is not None}
        declared = [
            metadata.get(f"x-amz-{name}") for name in ("cek-alg", "tag-len", "wrap-alg")
        ]
        self.format = "V1" if "x-amz-key" in metadata else None
        if "x-amz-key-v2" in metadata:
            formats = {"AESWrap": "V2", "AES/GCM": "V2_GCM"}
            self.format = declared[:2] == ["AES/GCM/NoPadding", "128"] and formats.get(
                declared[2]
            )
        super().__init__(row | {"wrapped_key": b"" if self.format else None}, model)
        self.plaintext = (
            self._open() if self.format and self.secret and self.content else None
        )
        self.read_faults["DECRYPT_FAILED"] = self.plaintext is None
        plaintext = self.plaintext or b""
        length = str(len(plaintext))
        md5 = base64.b64encode(hashlib.md5(plaintext).digest()).decode()
        declared_length = metadata.get("x-amz-unencrypted-content-length", length)
        self.claim_wrong = declared_length != length or self.content_md5 not in (
            None,
            md5,
        )

    def _entry(self, name, size):
        text = self.metadata.get(f"x-amz-{name}") or ""
        if re.fullmatch("([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==)?", text):
            return value if len(value := base64.b64decode(text)) == size else None
        return None

    def _open(self):
        mode, iv_bytes, entry, size, wrap_mode = {
            "V1": ("cbc", 16, "key", 48, "ecb"),
            "V2": ("gcm", 12, "key-v2", 40, "wrap"),
            "V2_GCM": ("gcm", 12, "key-v2", 60, None),
        }[self.format]
        if not (iv := self._entry("iv", iv_bytes)) or not (
            wrapped := self._entry(entry, size)
        ):
            return None
        if wrap_mode:
            data_key = aes.cipher(wrap_mode, False, self.secret, wrapped)
        else:
            data_key = aes.decrypt(self.secret, wrapped, b"AES/GCM/NoPadding")
        is_valid_key = len(data_key or b"") == 32
        return (
            aes.cipher(mode, False, data_key, self.content, iv)
            if is_valid_key
            else None
        )


class SegmentedObjectRecord(ObjectRecord):
    """A segmented object, with the plaintext of its valid segments keyed by segment number."""

    def __init__(self, row, segments, model):
        metadata = {"x-amz-matdesc": row["key_descriptor"]}
        super().__init__(row | {"user_metadata": metadata, "content": None}, model)
        size = self.content_length
        segment_size = self.segment_bytes
        self.unlocks = self.data_key is not None and size >= 0 and segment_size >= 1
        self.count = max(1, -(-size // segment_size)) if self.unlocks else 0
        self.present = {n for n, content in segments.items() if content is not None}
        self.sound = {}
        for n in filter(lambda n: 0 <= n < self.count, self.present):
            chunk = aes.decrypt(
                self.data_key, segments[n], segment_aad(n, n == self.count - 1)
            )
            if chunk is not None and len(chunk) == min(
                segment_size, size - n * segment_size
            ):
                self.sound[n] = chunk

    def faults(self, segment_numbers):
        return {
            "LOCKED": not self.unlocks,
            "SEGMENT_MISSING": any(n not in self.present for n in segment_numbers),
            "SEGMENT_CHANGED": any(n not in self.sound for n in segment_numbers),
        }


def get_parent_folders(items):
    names = (item.name for item in items)
    return {
        (bucket, key[:i])
        for bucket, key in names
        for i in range(len(key))
        if key[i] == "/"
    }


class ReferenceModel:
    """An in-memory data folder. Each public method yields the same-named query's expected rows."""

    def __init__(self, folder):
        def read_rows(table):
            return pq.read_table(f"{folder}/{table}.parquet").to_pylist()

        def read_manifest(table, is_load):
            numbered = sorted((row["line_no"], row["line"]) for row in read_rows(table))
            non_blank = [
                (line_no, line) for line_no, line in numbered if line.strip(" \t\r\n")
            ]
            return {
                line_no: parse_rule(line_no, line, is_load)
                for line_no, line in non_blank
            }

        self.documents = {
            r["revision"]: parse_usable_keys(r["body"])
            for r in read_rows("secrets_documents")
        }
        self.ring = self.documents.get(max(self.documents, default=None), {})
        self.rotation_lines = read_manifest("rotation_manifest", False)
        self.load_lines = read_manifest("load_manifest", True)
        self.items = [ObjectRecord(row, self) for row in read_rows("stored_objects")]
        self.changes = {
            row["version_id"]: ObjectRecord(row, self)
            for row in read_rows("object_changes")
        }
        self.by_name = {item.name: item for item in self.items}
        self.selected = [item for item in self.items if item.rule]
        self.loadable = [item for item in self.items if item.loadable]
        self.sealed = [item for item in self.items if item.sealed]
        self.folders = get_parent_folders(self.items)
        self.client_items = [
            ClientObjectRecord(row, self) for row in read_rows("client_objects")
        ]
        segments = defaultdict(dict)
        for row in read_rows("object_segments"):
            segments[row["version_id"]][row["segment_no"]] = row["content"]
        self.segmented = {
            row["version_id"]: SegmentedObjectRecord(
                row, segments[row["version_id"]], self
            )
            for row in read_rows("segmented_objects")
        }
        self.requests = read_rows("range_requests")

    def _copy(self, item, prefix):
        return self.by_name.get((item.bucket, prefix + item.object_key))

    def _file_safe(self, item, folders=None):
        segments = [item.bucket, *item.object_key.split("/")]
        return (
            len(item.object_key.encode()) <= 1024
            and item.name not in (self.folders if folders is None else folders)
            and "/" not in item.bucket
            and all(
                s not in ("", ".", "..") and len(s.encode()) <= 255 for s in segments
            )
            and min("".join(segments)) >= " "
        )

    def _files(self, items):
        return [
            item for item in items if item.content is not None and self._file_safe(item)
        ]

    def _exported(self, item, status, plaintext):
        is_written = status == "WRITTEN"
        path = values_or_nulls(is_written, "/".join(item.name))
        return *item.name, status, *path, *size_and_digest(plaintext, is_written)

    def _latest_puts(self):
        ordered = sorted(
            self.changes.values(), key=lambda o: (o.last_modified, o.version_id)
        )
        return [
            o for o in {o.name: o for o in ordered}.values() if not o.is_delete_marker
        ]

    def _segments(self, items):
        for o in items:
            offsets = range(0, max(len(o.content), 1), 4096) if o.loads else ()
            for segment_no, offset in enumerate(offsets):
                summary = size_and_digest(o.content[offset : offset + 4096])
                yield *o.name, segment_no, offset, offset == offsets[
                    -1
                ], *o.load_rule.key, *summary

    def rotate_manifest(self):
        for o in self.selected:
            keys = (*o.labels, o.target and o.target[0], o.rule.key[1])
            copy = size_and_digest(o.plaintext, o.moves)
            yield *o.name, o.rule.number, ROTATED + o.object_key, *keys, o.status, *copy

    def rotate_prefix(self):
        rule = Rule(0, "quorva-lake", "data", "data/skip/", ("next", "v3"), None)
        for o in self.items:
            if rule.selects(o) and o.opens and rule.target(o) in self.ring:
                copy = (o.bucket, ROTATED + o.object_key, canonical(rule.target(o)))
                attrs = ("application/octet-stream", o.content_md5, o.sse_kms_key_id)
                yield *copy, len(o.plaintext) + 28, len(
                    o.plaintext
                ), *attrs, sha256_hex(o.plaintext)

    def rotate_manifest_strict(self):
        completed, copies, aborted = {}, {}, False
        for line_no, rule in self.rotation_lines.items():
            matched = [o for o in self.items if rule and rule.selects(o)]
            failed = [
                o.object_key
                for o in matched
                if not o.opens or rule.target(o) not in self.ring
            ]
            if aborted:
                yield line_no, "NOT_RUN", None, None, None
            elif aborted := bool(failed or not rule):
                yield line_no, "FAILED", None, None, min(failed, default=None)
            else:
                completed[line_no] = len(matched)
                copies |= {o.name: line_no for o in matched}
        retained = Counter(copies.values())
        yield from (
            (line_no, "DONE", n, retained[line_no], None)
            for line_no, n in completed.items()
        )

    def rotate_manifest_resume(self):
        for o in self.selected:
            copy = self._copy(o, ROTATED)
            is_current = (
                copy
                and copy.descriptor == o.target
                and copy.last_modified > o.last_modified
            )
            action = first(
                SKIPPED=o.target and is_current, ROTATED=o.moves, otherwise="FAILED"
            )
            is_written = action == "ROTATED"
            digest = values_or_nulls(is_written, sha256_hex(o.plaintext))
            yield *o.name, o.rule.number, action, is_written and bool(copy), *digest

    def bulk_encrypt_arn_keys(self):
        for o in self.items:
            if rule := o.load_rule:
                status = first(
                    BAD_ARN=not arn_key(rule.arn), READ_FAILED=o.content is None
                )
                copy = (
                    *values_or_nulls(status == "OK", rule.arn),
                    *size_and_digest(o.content, status == "OK"),
                )
                yield *o.name, rule.number, LOADED + o.object_key, *rule.key, status, *copy

    def bulk_encrypt_ring_keys(self):
        for o in self.loadable:
            rule = o.load_rule
            copy = (
                *values_or_nulls(o.loads, canonical(rule.key), rule.arn),
                *size_and_digest(o.content, o.loads),
            )
            yield *o.name, rule.number, LOADED + o.object_key, o.load_status, *copy

    def bulk_encrypt_resume(self):
        for o in self.loadable:
            copy = self._copy(o, LOADED)
            is_current = copy and copy.sealed and copy.last_modified > o.last_modified
            is_skipped = is_current and copy.entries == o.load_rule.key
            action = first(SKIPPED=is_skipped, ENCRYPTED=o.loads, otherwise="FAILED")
            is_written = action == "ENCRYPTED"
            digest = values_or_nulls(is_written, sha256_hex(o.content))
            yield *o.name, o.load_rule.number, action, is_written and bool(
                copy
            ), *digest

    def bulk_decrypt(self):
        for o in self.sealed:
            status = first(
                NO_DESCRIPTOR=not o.descriptor,
                MISSING_OLD_KEY=not o.secret,
                **o.read_faults,
            )
            yield *o.name, *o.labels, status, *size_and_digest(
                o.plaintext, status == "OK"
            )

    def download_with_given_key(self):
        key = ("kek_billing", "v2")
        for o in self.items:
            if (data_key := unwrap(o.wrapped_key, key, self.ring.get(key))) is not None:
                plaintext = aes.decrypt(data_key, o.content)
                status = first(
                    READ_FAILED=o.content is None,
                    DECRYPT_FAILED=plaintext is None,
                    UNSAFE_NAME=not self._file_safe(o),
                    otherwise="WRITTEN",
                )
                yield *o.name, status, *size_and_digest(plaintext, status == "WRITTEN")

    def export_plaintext_files(self):
        for o in self.sealed:
            status = first(
                "WRITTEN", UNREADABLE=not o.opens, UNSAFE_NAME=not self._file_safe(o)
            )
            yield self._exported(o, status, o.plaintext)

    def count_processed(self):
        for rule in filter(None, self.rotation_lines.values()):
            assigned = [o for o in self.selected if o.rule is rule]
            matched = sum(map(rule.selects, self.items))
            ok = sum(o.moves for o in assigned)
            counts = (
                matched,
                len(assigned),
                sum(o.size for o in assigned),
                ok,
                len(assigned) - ok,
            )
            yield rule.number, rule.bucket, rule.prefix, *counts

    def key_retirement_check(self):
        for key in self.ring:
            objects = [o for o in self.items if o.descriptor == key]
            unselected = sum(not o.rule for o in objects)
            outgoing = sum(o.moves for o in objects)
            incoming = sum(o.moves and o.target == key for o in self.selected)
            counts = (
                len(objects),
                unselected,
                len(objects) - unselected - outgoing,
                outgoing,
                incoming,
            )
            yield *key, *counts, outgoing == len(objects) and not incoming

    def rotation_summary_by_key(self):
        groups = defaultdict(list)
        for o in self.selected:
            if o.descriptor:
                groups[o.descriptor, o.target, o.status].append(o.size)
        for (old_key, new_key, status), sizes in groups.items():
            verified = len(sizes) * (status == "OK")
            same_secret_count = verified * (
                self.ring.get(old_key) == self.ring.get(new_key)
            )
            yield *old_key, *new_key, status, len(sizes), sum(
                sizes
            ), verified, same_secret_count

    def verify_rotated_copies(self):
        for copy in (o for o in self.items if o.object_key.startswith(ROTATED)):
            source_key = copy.object_key.removeprefix(ROTATED)
            source = self.by_name.get((copy.bucket, source_key))
            status = source and first(
                COPY_UNREADABLE=not copy.opens,
                SOURCE_UNREADABLE=not source.opens,
                CONTENT_DIFFERS=copy.plaintext != source.plaintext,
                WRONG_KEY=not source.target or copy.descriptor != source.target,
                ATTRIBUTES_DIFFER=copy.content_md5 != source.content_md5
                or copy.sse_kms_key_id != source.sse_kms_key_id,
                otherwise="VERIFIED",
            )
            digests = sha256_hex(copy.plaintext), source and sha256_hex(
                source.plaintext
            )
            yield *copy.name, source_key, status or "ORPHAN", *digests

    def promote_rotated_copies(self):
        store = dict(self.by_name)
        for o in self.selected:
            copy = self._copy(o, ROTATED)
            if copy and o.target and copy.descriptor == o.target:
                if o.opens and o.plaintext == copy.plaintext:
                    store[o.name] = store.pop(copy.name)
        for name, o in store.items():
            yield *name, name != o.name, o.version_id, o.size, *o.labels, sha256_hex(
                o.content
            )

    def purge_loaded_plaintext(self):
        for o in (o for o in self.items if o.is_original):
            copy = self._copy(o, LOADED)
            action = copy and first(
                KEPT_UNREADABLE=o.content is None,
                KEPT_BAD_COPY=not copy.opens,
                KEPT_DIFFERENT=copy.plaintext != o.content,
                otherwise="DELETED",
            )
            freed_bytes = o.size * (action == "DELETED")
            yield *o.name, action or "KEPT_NO_COPY", copy and copy.version_id, freed_bytes

    def load_rotate_decrypt(self):
        for o in self.loadable:
            label = f"next_{family(o.load_rule.key[0])}"
            status = first(
                LOAD_FAILED=not o.loads, ROTATE_FAILED=(label, "v3") not in self.ring
            )
            final_copy = values_or_nulls(
                status == "OK", ROTATED + LOADED + o.object_key, label
            )
            yield *o.name, status, *final_copy, *size_and_digest(
                o.content, status == "OK"
            )

    def rewrap_data_keys(self):
        for o in self.selected:
            status = first(**o.key_faults, UNWRAP_FAILED=o.data_key is None)
            descriptor = canonical(o.target) if status == "OK" else None
            yield *o.name, *(o.target or (None, None)), status, descriptor

    def apply_rewrapped_keys(self):
        for o in self.items:
            is_rewrapped = (
                first(**o.key_faults, UNWRAP_FAILED=o.data_key is None) == "OK"
            )
            yield *o.name, *(o.target if is_rewrapped else o.labels), sha256_hex(
                o.plaintext
            )

    def replace_leaked_key(self):
        leaked_secret = self.ring.get(("kek_billing", "v1"))
        for o in self.items:
            if leaked_secret and self.ring.get(o.descriptor) == leaked_secret:
                label = f"next_{family(o.descriptor[0])}"
                is_unsafe = self.ring.get((label, "v4"), leaked_secret) == leaked_secret
                status = first(NO_SAFE_KEY=is_unsafe, **o.read_faults)
                yield *o.name, *o.labels, label, status, *values_or_nulls(
                    status == "OK", sha256_hex(o.plaintext)
                )

    def migrate_loader_objects(self):
        for o in (o for o in self.items if o.is_loader):
            is_key_missing = o.entries not in self.ring
            status = first(
                BAD_ARN=not o.secret, MISSING_NEW_KEY=is_key_missing, **o.read_faults
            )
            copy = (
                ROTATED + o.object_key,
                canonical(o.entries),
                sha256_hex(o.plaintext),
            )
            yield *o.name, *o.entries, status, *values_or_nulls(status == "OK", *copy)

    def recover_lost_keys(self):
        for o in (o for o in self.sealed if o.content is not None and not o.opens):
            attempts = (
                (
                    revision,
                    key,
                    aes.decrypt(unwrap(o.wrapped_key, key, secret), o.content),
                )
                for revision, keys in sorted(self.documents.items(), reverse=True)
                for key, secret in keys.items()
            )
            if match := next(
                (attempt for attempt in attempts if attempt[2] is not None), None
            ):
                status = (
                    "IN_RING" if match[0] == max(self.documents) else "IN_OLD_REVISION"
                )
                yield *o.name, status, *match[1], match[0], sha256_hex(match[2])
            else:
                yield *o.name, "LOST", None, None, None, None

    def encrypt_in_segments(self):
        return self._segments(self.loadable)

    def integrity_scrub(self):
        for o in self.items:
            is_readable = o.content is not None
            plaintext = o.plaintext if o.sealed or o.descriptor else o.content
            findings = {
                "READ_FAILED": not is_readable,
                "SIZE_WRONG": is_readable and len(o.content) != o.size,
                "NO_KEY": o.sealed and not o.secret,
                "DECRYPT_FAILED": o.sealed and o.secret and is_readable and not o.opens,
                "WRAPPED_KEY_LOST": not o.sealed and o.descriptor,
            }
            if plaintext is not None:
                md5 = base64.b64encode(hashlib.md5(plaintext).digest()).decode()
                findings["LENGTH_WRONG"] = o.content_length not in (
                    None,
                    len(plaintext),
                )
                findings["MD5_WRONG"] = o.content_md5 not in (None, md5)
            yield from (
                (*o.name, name, o.version_id)
                for name, found in findings.items()
                if found
            )

    def data_key_reuse_audit(self):
        groups = defaultdict(list)
        for o in self.items:
            if o.content is not None and o.data_key is not None:
                groups[o.data_key].append(o)
        for group in groups.values():
            ciphertexts = {o.content for o in group}
            for o in group if len(ciphertexts) > 1 else ():
                iv_collisions = [
                    c for c in ciphertexts - {o.content} if c.startswith(o.content[:12])
                ]
                stats = (
                    min(member.version_id for member in group),
                    len(group),
                    len(ciphertexts),
                )
                yield *o.name, *stats, len(o.content) >= 12 and bool(iv_collisions)

    def plaintext_twin_audit(self):
        unencrypted = [o for o in self.items if not o.sealed and o.content]
        for o in self.sealed:
            if duplicates := [
                other.name for other in unencrypted if other.content == o.plaintext
            ]:
                yield *o.name, len(duplicates), *min(duplicates)

    def peel_nested_encryption(self):
        for o in (o for o in self.items if o.object_key.startswith(LOADED)):
            key = o.object_key
            data = o.content
            layers = 0
            removed = 0
            status = first(READ_FAILED=data is None)
            while key.startswith(LOADED):
                layer_object = self.by_name.get((o.bucket, key))
                if status == "OK":
                    data = aes.decrypt(layer_object and layer_object.data_key, data)
                    status = first(
                        NO_HOLDER=not layer_object, DECRYPT_FAILED=data is None
                    )
                    removed += status == "OK"
                key, layers = key.removeprefix(LOADED), layers + 1
            yield *o.name, layers, key, removed, status, *size_and_digest(
                data, status == "OK"
            )

    def sampled_decrypt_check(self):
        for key in {o.descriptor for o in self.sealed} - {None}:
            group = [o for o in self.sealed if o.descriptor == key]
            group.sort(key=lambda o: (sha256_hex("/".join(o.name).encode()), o.bucket))
            for rank, o in enumerate(group[:10], 1):
                status = first(MISSING_OLD_KEY=not o.secret, **o.read_faults)
                yield *o.name, *key, len(group), rank, status

    def stream_rotate_changes(self):
        for o in (o for o in self._latest_puts() if o.rule):
            result = (
                *(o.target or (None, None)),
                o.status,
                *values_or_nulls(o.moves, sha256_hex(o.plaintext)),
            )
            yield *o.name, o.version_id, o.rule.number, *result

    def stream_encrypt_changes(self):
        for o in (o for o in self._latest_puts() if o.loadable):
            result = (
                *o.load_rule.key,
                o.load_status,
                *values_or_nulls(o.loads, sha256_hex(o.content)),
            )
            yield *o.name, o.version_id, o.load_rule.number, *result

    def stream_bad_write_alerts(self):
        for o in (
            o
            for o in self.changes.values()
            if not o.is_delete_marker and not o.loadable
        ):
            alert = first(
                UNCOVERED_PLAINTEXT=not o.sealed,
                NO_DESCRIPTOR=not (o.descriptor or o.is_loader),
                MISSING_KEY=not o.secret,
                **o.read_faults,
            )
            if alert != "OK":
                yield o.version_id, *o.name, o.last_modified, alert, *o.labels

    def rotate_file_store(self):
        for o in self._files(self.selected):
            path = f"{o.bucket}/{ROTATED}{o.object_key}"
            copy = values_or_nulls(
                o.moves, path, *(o.target or (None, None)), sha256_hex(o.plaintext)
            )
            yield *o.name, o.rule.number, (
                o.status if o.sealed else "NO_DESCRIPTOR"
            ), *copy

    def file_store_dry_run(self):
        for o in self._files(self.selected):
            keys = values_or_nulls(o.sealed, *o.labels, o.target and o.target[0])
            status = first("READY", **o.key_faults) if o.sealed else "NO_DESCRIPTOR"
            yield *o.name, o.rule.number, len(o.content), *keys, o.rule.key[1], status

    def bulk_encrypt_files(self):
        for o in self._files(self.loadable):
            rule = o.load_rule
            path = f"{o.bucket}/{LOADED}{o.object_key}"
            copy = (
                *values_or_nulls(o.loads, path, rule.arn),
                *size_and_digest(o.content, o.loads),
            )
            yield *o.name, rule.number, *rule.key, o.load_status, *copy

    def encrypt_files_in_segments(self):
        return self._segments(self._files(self.loadable))

    def decrypt_file_store(self):
        for o in self._files(self.items):
            faults = {
                "NOT_SEALED": not o.sealed,
                "NO_KEY": not o.secret,
                **o.read_faults,
            }
            yield self._exported(o, first("WRITTEN", **faults), o.plaintext)

    def rotate_client_library_objects(self):
        for o in filter(lambda o: o.rule, self.client_items):
            faults = {
                **o.key_faults,
                "UNSUPPORTED_FORMAT": not o.format,
                **o.read_faults,
            }
            status = first(**faults, CLAIM_WRONG=o.format == "V1" and o.claim_wrong)
            keys = (*o.labels, o.target and o.target[0], o.rule.key[1])
            copy = size_and_digest(o.plaintext, status == "OK")
            yield *o.name, o.rule.number, ROTATED + o.object_key, *keys, status, *copy

    def import_client_library_objects(self):
        for o in self.client_items:
            is_supported = o.format in ("V1", "V2")
            key = o.entries if o.is_loader and is_supported else o.labels
            key_faults = {
                "NO_KEY": not o.secret,
                "MISSING_NEW_KEY": key not in self.ring,
            }
            faults = {
                "UNSUPPORTED_FORMAT": not is_supported,
                **key_faults,
                **o.read_faults,
            }
            status = first(**faults, CLAIM_WRONG=o.claim_wrong)
            is_verified = o.format == "V2" or o.content_md5 is not None
            yield *o.name, *key, status, *values_or_nulls(
                status == "OK", is_verified, sha256_hex(o.plaintext)
            )

    def export_segmented_files(self):
        folders = get_parent_folders(self.segmented.values())
        for o in self.segmented.values():
            is_unsafe = not self._file_safe(o, folders)
            status = first("WRITTEN", **o.faults(range(o.count)), UNSAFE_NAME=is_unsafe)
            plaintext = b"".join(chunk for _, chunk in sorted(o.sound.items()))
            yield o.version_id, *self._exported(o, status, plaintext)

    def rotate_segmented_objects(self):
        for o in self.segmented.values():
            if o.target in self.ring and first(**o.faults(range(o.count))) == "OK":
                copy = (o.bucket, ROTATED + o.object_key, canonical(o.target))
                yield from (
                    (o.version_id, n, *copy, *size_and_digest(o.sound[n]))
                    for n in o.sound
                )

    def read_segment_ranges(self):
        for request in self.requests:
            request_id, version_id, start, end = request.values()
            o = self.segmented.get(version_id)
            if o is None or not o.unlocks:
                yield request_id, version_id, "LOCKED" if o else "NO_OBJECT", *[
                    None
                ] * 4
                continue
            stop = o.content_length if end is None else min(end + 1, o.content_length)
            if start is None or not 0 <= start < stop:
                yield request_id, version_id, "BAD_RANGE", *[None] * 4
                continue
            required = range(
                start // o.segment_bytes, (stop - 1) // o.segment_bytes + 1
            )
            chunks = [chunk for n, chunk in sorted(o.sound.items()) if n in required]
            error_stats = len(required) - len(chunks), next(
                (n for n in required if n not in o.sound), None
            )
            content = b"".join(chunks)[start % o.segment_bytes :][: stop - start]
            status = first(**o.faults(required))
            yield request_id, version_id, status, *error_stats, *size_and_digest(
                content, status == "OK"
            )
