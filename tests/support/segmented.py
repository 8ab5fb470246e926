"""Builders for segmented objects encrypted with OpenSSL. All corruption here is synthetic."""

import os

from tests.support import aes
from tests.support.model import canonical, segment_aad
from tests.support.rows import OLD_KEY, plain, secret

MAX_INT64 = 2**63 - 1


def segmented(key, plaintext, segment_bytes=10, under=OLD_KEY, kek=None, **columns):
    """Return an object row and its encrypted segment rows."""
    data_key = os.urandom(32)
    offsets = range(0, max(len(plaintext), 1), segment_bytes)
    row = plain(key, content_length=len(plaintext), segment_bytes=segment_bytes) | {
        "key_descriptor": canonical(under),
        "wrapped_key": aes.encrypt(
            kek or secret(under), data_key, canonical(under).encode()
        ),
    }
    segments = []
    for index, offset in enumerate(offsets):
        aad = segment_aad(index, offset == offsets[-1])
        content = aes.encrypt(data_key, plaintext[offset : offset + segment_bytes], aad)
        segments.append(
            {"version_id": row["version_id"], "segment_no": index, "content": content}
        )
    return row | columns, segments


def inject_fault(rng, row, segments):
    """Return the object row and its segments with one random fault or harmless anomaly."""
    index = rng.randrange(len(segments))
    target = segments[index]
    others = segments[:index] + segments[index + 1 :]
    row_patches = [
        *(
            {"content_length": n}
            for n in (row["content_length"] + 1, 0, -1, MAX_INT64, ~MAX_INT64)
        ),
        *({"segment_bytes": n} for n in (0, -3, 1, MAX_INT64)),
        *({"wrapped_key": key} for key in (None, row["wrapped_key"][::-1])),
    ]
    segment_variants = [
        [],
        others,
        segments * 2,
        *(
            [*others, target | {"content": value}]
            for value in (None, b"", target["content"][::-1])
        ),
        [*others, target | {"content": segments[0]["content"]}],
        *(
            [*segments, target | {"segment_no": n}]
            for n in (-1, len(segments), MAX_INT64)
        ),
        [*segments, target | {"version_id": -row["version_id"]}],
    ]
    cases = [(row | patch, segments) for patch in row_patches] + [
        (row, v) for v in segment_variants
    ]
    return rng.choice(cases)


def range_requests(rng, objects, count):
    """Yield range requests with offsets at or near segment, object and bigint boundaries."""
    for request_id in range(count):
        row = rng.choice([objects[0], *[rng.choice(objects)] * 4])
        size, step = (
            min(max(row[name], 1), 500) for name in ("content_length", "segment_bytes")
        )
        offsets = [
            0,
            0,
            1,
            step - 1,
            step,
            size - 1,
            size,
            *rng.choices(range(size), k=4),
        ]
        yield {
            "request_id": request_id,
            "version_id": rng.choice([row["version_id"]] * 20 + [None, 0]),
            "first_byte": rng.choice([*offsets, *offsets, None, -1, MAX_INT64]),
            "last_byte": rng.choice([*offsets, None, None, -1, MAX_INT64]),
        }
