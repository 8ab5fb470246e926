"""An in-process fake of an object store client."""

import io
import pickle
import sys
import time
import uuid

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class StoreError(Exception):
    def __init__(self, code):
        self.response = {"Error": {"Code": code}}


class FakeClient:
    """Serves the same objects from two buckets, three per page, and logs gets and puts to disk."""

    def __init__(self, objects, log_dir):
        self.objects, self.log = objects, log_dir

    def record(self, operation, **kwargs):
        (self.log / f"{time.time_ns()}-{uuid.uuid4()}").write_bytes(
            pickle.dumps((operation, kwargs))
        )

    def list_objects_v2(self, Bucket, Prefix, StartAfter="", ContinuationToken=""):
        if Bucket not in ("lake", "pond"):
            raise StoreError("NoSuchBucket")
        marker = StartAfter or ContinuationToken
        keys = sorted(
            key for key in self.objects if key.startswith(Prefix) and key > marker
        )
        page = {"Contents": [{"Key": key, "Size": 1} for key in keys[:3]]}
        return page | (
            {"IsTruncated": True, "NextContinuationToken": keys[2]} if keys[3:] else {}
        )

    def head_object(self, Bucket, Key):
        if self.objects[Key] is None:
            raise StoreError("404")
        return self.objects[Key] | {"Body": None, "ContentLength": 1}

    def get_object(self, Bucket, Key):
        self.record("get", Key=Key)
        if self.objects[Key]["Body"] is None:
            raise StoreError("NoSuchKey")
        return self.objects[Key] | {"Body": io.BytesIO(self.objects[Key]["Body"])}

    def put_object(self, **kwargs):
        self.record("put", **kwargs)


def read_calls(log_dir, operation):
    calls = [pickle.loads(path.read_bytes()) for path in sorted(log_dir.iterdir())]
    return [kwargs for name, kwargs in calls if name == operation]
