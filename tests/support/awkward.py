"""Generate a small object store of edge cases. All data, corruption and secrets are synthetic."""

import base64
import hashlib
import json
import random
from datetime import datetime, timedelta

from tests.support.client_objects import FORMATS, client_object
from tests.support.model import LOADED, ROTATED, arn_key, canonical, family
from tests.support.rows import (
    ARN,
    NOON,
    b64,
    load_line,
    plain,
    rotation_line,
    sealed,
    secret,
    secrets_body,
    write_folder,
)
from tests.support.segmented import inject_fault, range_requests, segmented

BUCKETS = ["quorva-lake"] * 6 + ["007", "Größe =%:", "", "a/b", "..", "x" * 300]
FOLDERS = [
    "",
    "data/",
    "data/",
    "database/",
    "data/skip/",
    "Data/",
    "a_/",
    "aX/",
    "_h/",
    "d=1/z/",
]
EDGE_CASE_FOLDERS = [
    "data//",
    "data/../",
    "/",
    "./",
    "data/" + "é" * 128 + "/",
    "data/" * 210,
]
FILES = [
    "_SUCCESS",
    ".dot",
    "x._COPYING_",
    "sp ace+%20.txt",
    "*[a]?{b}",
    "～",
    "😀",
    "a:b",
    "x\n",
]
LABELS = ["kek_billing"] * 3 + [
    "twin_billing",
    "kek_ledger_",
    "plain",
    "",
    "__",
    'kek_"q\\\n😀',
]
OLD_KEYS = [(label, version) for label in LABELS for version in ("v1", "v2")]
NEW_KEYS = [
    (f"next_{family(label)}", version) for label in LABELS for version in ("v3", "v4")
]
DROPPED = ("kek_gone", "v1")
CHANGED = ("kek_changed", "v1")
BROKEN = ("kek_broken", "v1")
KEY_ALIASES = {
    ("twin_billing", "v1"): ("kek_billing", "v1"),
    ("plain", "v1"): ("kek_billing", "v1"),
    ("next_plain", "v4"): ("kek_billing", "v1"),
}
BAD_DESCRIPTORS = [
    None,
    "",
    "{}",
    "[]",
    "null",
    '{"dpKeKLabel":"kek_bil',
    '{"dpKeKLabel":"kek_billing","dpKekVersion":"v1"}',
    '{"dpKeKLabel":null,"dpKeKVersion":"v1","dpKekLabel":"kek_billing","dpKekVersion":"v1"}',
    canonical(("KEK_BILLING", "v1")),
    canonical(("kek_billing", "v2")),
]

ROTATION_LINES = [
    rotation_line(bucket="clean"),
    " \t\r",
    rotation_line("b", "clean", version="v4", exclude=None, note={"nested": [1]})
    + "\r",
    rotation_line("nothing/", "clean"),
    *(rotation_line("", bucket, exclude="aX/") for bucket in BUCKETS[5:]),
    "# a comment",
    rotation_line("data", "quorva-lake", version="v4", exclude="data/skip/"),
    rotation_line("data", "quorva-lake", version="v4", exclude="data/skip/"),
    rotation_line("a_", "quorva-lake", version="v9"),
    rotation_line("Data/", "quorva-lake", exclude=""),
    rotation_line(ROTATED, "quorva-lake"),
    rotation_line(None, "quorva-lake"),
    "[" + rotation_line("", "quorva-lake") + "]",
    " ",
]
LOAD_LINES = [
    *(load_line("", bucket, exclude="aX/") for bucket in BUCKETS[5:]),
    load_line(
        "data/", "quorva-lake", ("kek_ledger_", "v2"), ARN + "//", exclude="data/skip/"
    ),
    load_line("Data/", "quorva-lake", BROKEN, "arn:example/short"),
    load_line("_h", "quorva-lake", CHANGED, "ü" * 8),
    load_line("d=1", "quorva-lake", ("kek_ledger_", "v2"), ARN.replace("4", "5")),
    load_line("a_", "quorva-lake", arn=None),
    "",
    "{",
]


def key_bytes(key):
    length = {"kek_ledger_": 16, "": 24}.get(key[0], 32)
    return secret(KEY_ALIASES.get(key, key))[:length]


def secrets_documents():
    initial = {
        key: b64(key_bytes(key)) for key in [*OLD_KEYS[::2], DROPPED, CHANGED, BROKEN]
    }
    updated = initial | {key: b64(key_bytes(key)) for key in OLD_KEYS}
    reencoded = {
        key: " "
        + base64.urlsafe_b64encode(key_bytes(key)).decode().rstrip("=")
        + "\r\n"
        for key in OLD_KEYS + NEW_KEYS
    }
    faults = {
        CHANGED: b64(bytes(32)),
        BROKEN: "not base64!",
        ("next_ledger", "v4"): None,
        ("short", "v1"): "AAAA",
        ("short", "v2"): "",
        ("short", "v3"): "A" * 11 + "=" + "A" * 10,
        ("loose", "v1"): "B" * 22 + "= = =",
    }
    keyring = json.loads(secrets_body(reencoded | faults)) | {
        "unused": {},
        "void": None,
    }
    bodies = [
        secrets_body(initial),
        secrets_body(updated),
        "[1]",
        secrets_body(updated),
    ]
    timestamps = [NOON + timedelta(hours=hours) for hours in (2, 10, 40, 30, 60)]
    return [
        {"revision": 3 * i, "published_at": timestamps[i], "body": body}
        for i, body in reversed(list(enumerate([*bodies, json.dumps(keyring)])))
    ]


class EdgeCaseGenerator(random.Random):
    def moment(self):
        """Return a random timestamp near a DST transition or month boundary.

        Values fall on a 30-minute boundary or one microsecond to either side.
        """
        start = self.choice([NOON, NOON, NOON, datetime(2025, 5, 31)])
        jitter = timedelta(microseconds=self.choice([0, 0, 0, 1, -1]))
        return start + self.randrange(160) * timedelta(minutes=30) + jitter

    def key(self):
        prefix = self.choice(EDGE_CASE_FOLDERS if self.random() < 0.06 else FOLDERS)
        number = self.randrange(300)
        name = self.choice(
            [f"f{number}"] * 5 + [f"f{number}/", f"f{number}/{self.choice(FILES)}"]
        )
        return prefix + (self.choice(FILES) if self.random() < 0.1 else name)

    def payload(self):
        return self.randbytes(
            self.choice([0, 1, 15, 16, 17, 70, 70, 300, 4096, 4097, 8192])
        )

    def descriptor(self, key):
        alt_case = {"dpKekLabel": key[0], "dpKekVersion": key[1]}
        mixed = {"dpKekLabel": "x", "dpKekVersion": "y", "extra": [{}]} | json.loads(
            canonical(key)
        )
        variants = [canonical(key)] * 6 + [
            json.dumps(alt_case),
            json.dumps(mixed, indent=1),
        ]
        return self.choice([*variants, self.choice(BAD_DESCRIPTORS)])

    def ring_object(self, name, plaintext, kek_id=None):
        kek_id = kek_id or self.choice([*OLD_KEYS, DROPPED, CHANGED, BROKEN])
        key_override = self.choice(
            [{}] * 12 + [{"data_key": bytes(32)}, {"data_key": b"k" * 32}]
        )
        iv = self.choice([None, bytes(12)]) if key_override else None
        row = sealed(name, plaintext, kek_id, key_bytes(kek_id), iv=iv, **key_override)
        metadata = self.choice(
            [{}, {"owner": "é"}, {"owner": "", "Owner": None}, {"text/csv": "x"}]
        )
        return row | {
            "user_metadata": {"x-amz-matdesc": self.descriptor(kek_id), **metadata}
        }

    def loader_object(self, name, plaintext):
        kek_id = self.choice([("kek_billing", "v1"), ("kek_ledger_", "v2"), BROKEN])
        metadata = {"dpKekLabel": kek_id[0], "dpKekVersion": kek_id[1]}
        if self.random() < 0.3:
            row = self.ring_object(name, plaintext, kek_id)
            return row | {"user_metadata": row["user_metadata"] | metadata}
        arn = self.choice(
            [ARN] * 12 + [None, "arn:example/short", ARN.replace("4", "5")]
        )
        row = sealed(name, plaintext, kek_id, arn_key(ARN), sse_kms_key_id=arn)
        return row | {"user_metadata": metadata}

    def weathered(self, row, bucket, plaintext):
        md5 = b64(hashlib.md5(plaintext).digest())
        system_metadata = {
            "content_length": self.choice([len(plaintext)] * 5 + [None, 3]),
            "content_md5": self.choice([md5] * 8 + [None, md5.rstrip("=")]),
            "content_type": self.choice(
                [None, "", "text/csv", "application/octet-stream"]
            ),
            "sse_kms_key_id": self.choice([ARN] * 8 + [None, ""]),
        }
        content = row["content"]
        wrapped_key = row.get("wrapped_key") or b""
        faults = [
            {"content": None},
            {"content": content[:-1]},
            {"content": content[: self.choice([0, 5, 12])]},
            {"content": content[::-1]},
            {"wrapped_key": None},
            {"wrapped_key": wrapped_key[:-1]},
            {"user_metadata": None},
            {"size": 40_000},
        ]
        fault = self.choice(faults) if self.random() < 0.2 else {}
        return (
            system_metadata
            | row
            | {"bucket": bucket, "last_modified": self.moment()}
            | fault
        )

    def source_and_copies(self, bucket, name):
        plaintext = self.payload()
        if self.random() < 0.65:
            source_kek_id = self.choice([*OLD_KEYS, DROPPED, CHANGED, BROKEN])
            target_kek_id = (
                f"next_{family(source_kek_id[0])}",
                self.choice(["v3", "v4"]),
            )
            copy_plaintext = self.choice([plaintext] * 6 + [b"outdated"])
            rows = [self.ring_object(name, plaintext, source_kek_id)]
            for depth in range(1, self.choice([1, 2, 2, 2, 3])):
                rows.append(
                    self.ring_object(
                        ROTATED * depth + name, copy_plaintext, target_kek_id
                    )
                )
        else:
            rows = [plain(name, plaintext)]
            for _ in range(self.choice([0, 1, 1, 2, 4, 9])):
                inner = rows[-1]
                rows.append(
                    self.loader_object(LOADED + inner["object_key"], inner["content"])
                )
        return [
            self.weathered(row, bucket, plaintext)
            for row in rows
            if self.random() < 0.93
        ]

    def feed(self, store, size):
        names = [(row["bucket"], row["object_key"]) for row in store[: size // 4]]
        names += [("quorva-lake", key) for key in ("hot", LOADED + "hot")] * (
            size // 16
        )
        rows = self.sample(store, size // 3)
        for bucket, name in self.choices(names, k=size):
            row = self.choice(
                [plain, self.ring_object, self.ring_object, self.loader_object]
            )
            row = self.weathered(row(name, self.payload()), bucket, b"")
            overrides = self.choice(
                [{}] * 6 + [{"size": None}, {"is_delete_marker": True}]
            )
            rows.append(row | overrides)
        delays = [timedelta(0), timedelta(hours=1), timedelta(hours=1, microseconds=1)]
        rows = [
            row
            | {"published_at": row["last_modified"] + self.choice(delays)}
            | {"key_descriptor": (row.get("user_metadata") or {}).get("x-amz-matdesc")}
            | self.choice([{}] * 20 + [{"size": 7}])
            for row in rows
        ]
        rows += self.sample(rows, size // 8)
        self.shuffle(rows)
        return rows

    def client_object(self, bucket, name):
        kek_id = self.choice([*OLD_KEYS, DROPPED, CHANGED, BROKEN])
        plaintext = self.payload()
        kek = key_bytes(kek_id)
        metadata = {"x-amz-matdesc": self.descriptor(kek_id)}
        if self.random() < 0.2:
            kek = arn_key(ARN)
            metadata = {
                "x-amz-matdesc": "{}",
                "dpKekLabel": kek_id[0],
                "dpKekVersion": kek_id[1],
            }
        row = client_object(
            name, plaintext, self.choice([*FORMATS, "V1", "V2"]), kek, **metadata
        )
        if self.random() < 0.3:
            field, value = self.choice(
                [*row["user_metadata"].items(), ("x-amz-key", "stale")]
            )
            value = value or ""
            corrupt = [
                None,
                "",
                value[:-1],
                value + "\n",
                "0" + value,
                value.swapcase(),
            ]
            row["user_metadata"][field] = self.choice(
                corrupt if "matdesc" not in field else [None]
            )
        return self.weathered(row, bucket, plaintext)

    def segmented_store(self, names):
        objects, segments = [], []
        for bucket, name in names:
            kek_id = (
                self.choice([*OLD_KEYS, DROPPED, CHANGED]) if objects else OLD_KEYS[0]
            )
            plaintext = self.randbytes(
                self.choice([0, 1, 16, 17, 70, 160]) if objects else 500
            )
            intact = segmented(
                name, plaintext, 16, kek_id, key_bytes(kek_id), bucket=bucket
            )
            row, object_segments = (
                inject_fault(self, *intact)
                if objects and self.random() < 0.6
                else intact
            )
            objects.append(
                row | ({"key_descriptor": self.descriptor(kek_id)} if objects else {})
            )
            segments += object_segments
        self.shuffle(segments)
        requests = range_requests(self, objects, 1500)
        return dict(
            segmented_objects=objects, object_segments=segments, range_requests=requests
        )


def write_edge_case_folder(output_dir, seed=0):
    generator = EdgeCaseGenerator(seed)
    rows = [sealed(name, bucket="clean") for name in ("a", "b1", "b2")]
    rows += [plain("", bucket="quorva-lake"), plain("alone", bucket="unruled")]
    for _ in range(500):
        rows += generator.source_and_copies(generator.choice(BUCKETS), generator.key())
    store = list({(row["bucket"], row["object_key"]): row for row in rows}.values())
    changes = generator.feed(store, 400)
    versions = generator.feed(store, 1200)
    names = [(row["bucket"], row["object_key"]) for row in store]
    extra_tables = generator.segmented_store(names[:400])
    extra_tables["client_objects"] = [
        generator.client_object(*name) for name in names[:700]
    ]
    config_inputs = (ROTATION_LINES, LOAD_LINES, secrets_documents())
    return write_folder(
        output_dir, store, changes, versions, *config_inputs, **extra_tables
    )
