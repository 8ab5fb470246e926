import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from lakeseal.learning.byte_statistics import byte_statistics
from lakeseal.learning.ciphertext import detect_ciphertext, learn_ciphertext_detector
from lakeseal.learning.key_family import learn_key_family, suggest_families
from lakeseal.learning.split import is_held_out
from lakeseal.sources.tables import Tables
from tests.support.model import ReferenceModel, family, sha256_hex
from tests.support.rows import assert_same_rows, collect_by_key, plain, sealed, tuples


def held_out(key):
    return sha256_hex(key.encode())[0] in "0123"


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def realistic(request, spark):
    return Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


def test_predicts_families_for_objects_held_out_or_missing_descriptors(spark, data_dir):
    objects = ReferenceModel(data_dir).items
    labels = {o.name: o.descriptor and family(o.descriptor[0]) for o in objects}
    to_predict = {o.name for o in objects if not o.descriptor or held_out(o.object_key)}
    rows = tuples(learn_key_family(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows], [(*name, labels[name]) for name in to_predict]
    )
    assert {row[3] for row in rows} <= {
        labels[name] for name in labels.keys() - to_predict
    }


def majority_accuracy(data_dir):
    """Return held-out accuracy of the majority family per second key segment (fallback: bucket)."""

    def get_group_keys(obj):
        return [(obj.bucket, *obj.object_key.split("/")[1:2]), obj.bucket]

    labelled = [o for o in ReferenceModel(data_dir).items if o.descriptor]
    votes, correct = defaultdict(Counter), []
    for o in (o for o in labelled if not held_out(o.object_key)):
        for group in get_group_keys(o):
            votes[group][family(o.descriptor[0])] += 1
    for o in (o for o in labelled if held_out(o.object_key)):
        counts = next((votes[group] for group in get_group_keys(o) if votes[group]), {})
        correct.append(
            max(sorted(counts), key=counts.get, default=None) == family(o.descriptor[0])
        )
    return np.mean(correct)


def test_family_model_outperforms_majority_baseline(realistic, output):
    report = suggest_families(realistic.objects, output).read("accuracy").first()
    assert report.accuracy > majority_accuracy(realistic.folder)


def test_family_model_is_robust_to_noisy_folder_features(make_tables, output):
    randrange = random.Random(0).randrange
    objects = []
    for i in range(3000):
        dataset = randrange(5)
        label = f"kek_{dataset if randrange(2) else randrange(5)}"
        key = f"{randrange(5)}/{dataset}/day-{randrange(700)}/{i}"
        objects.append(sealed(key, under=(label, "v1")))
    tables = make_tables(*objects)
    report = suggest_families(tables.objects, output).read("accuracy").first()
    assert report.held_out == sum(held_out(row["object_key"]) for row in objects)
    assert report.accuracy >= majority_accuracy(tables.folder) - 0.01


def test_predicted_family_is_null_without_training_data(make_tables):
    tables = make_tables(plain("a"))
    assert tuples(learn_key_family(tables.spark, tables.folder)) == [
        ("lake", "a", None, None)
    ]


def test_scores_all_objects_meeting_minimum_content_length(spark, data_dir):
    objects = [o for o in ReferenceModel(data_dir).items if len(o.content or b"") >= 64]
    rows = tuples(learn_ciphertext_detector(spark, data_dir))
    expected = [(*o.name, o.sealed, held_out(o.object_key)) for o in objects]
    assert_same_rows([row[:4] for row in rows], expected)
    for _, _, is_encrypted, _, score, is_suspect in rows:
        assert 0 <= score <= 1 and is_suspect == (is_encrypted != (score >= 0.5))


def test_detector_has_low_held_out_error(realistic, output):
    errors = collect_by_key(
        detect_ciphertext(realistic.objects, output).read("errors"), "sealed"
    )
    assert (errors[True]["error"] + errors[False]["error"]) / 2 <= 0.08


def test_scores_are_deterministic_and_independent_of_held_out_labels(
    spark, folders, output
):
    objects_df = Tables(spark, folders["sample"]).objects
    relabelled_df = objects_df.withColumn(
        "wrapped_key", when(~is_held_out(), col("wrapped_key"))
    )
    original_scores, relabelled_scores = (
        tuples(
            detect_ciphertext(df, output).read("scores")[
                "bucket", "object_key", "score"
            ]
        )
        for df in (objects_df, relabelled_df.repartition(5))
    )
    assert_same_rows(original_scores, relabelled_scores)


def test_single_class_dataset_has_no_suspects(make_tables):
    tables = make_tables(*(sealed(str(i), bytes(100)) for i in range(10)))
    scores_df = learn_ciphertext_detector(tables.spark, tables.folder)
    assert tuples(scores_df.select("score", "suspect").distinct()) == [(1.0, False)]


def test_byte_statistics_cover_full_payloads_regardless_of_batching(monkeypatch):
    monkeypatch.setattr("lakeseal.learning.byte_statistics._WINDOW_BYTES", 100)
    random_bytes = random.Random(0).randbytes(5000)
    payloads = [b"skipped", random_bytes, bytes(64), random_bytes + bytes(5000)]
    stats = byte_statistics(pa.array(payloads)[1:]).to_pylist()
    assert stats == [
        byte_statistics(pa.array([p])).to_pylist()[0] for p in payloads[1:]
    ]
    assert max(stats[0].values()) < 0.05
    assert set(stats[1].values()) == {1.0}
    assert stats[2]["zero_share"] == payloads[3].count(0) / 10_000
