"""Resumable key rotation that publishes each step, so that progress survives an interruption."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, struct, to_json, xxhash64

from lakeseal.jobs.results import publish_outcomes
from lakeseal.operators.copies import rotation_outcomes
from lakeseal.operators.marks import group_files_by_size
from lakeseal.plans.rotation import plan_rotation
from lakeseal.sources.keyrings import Keyring
from lakeseal.sources.manifests import Manifest
from lakeseal.sources.runs import Run, combine_runs, new_run, list_published_runs
from lakeseal.sources.tables import file_metadata

STEP_BYTES = 1 << 40


def rotate_in_steps(
    objects: DataFrame,
    manifest: Manifest,
    ring: Keyring,
    output: str,
    step_bytes: int = STEP_BYTES,
) -> Run:
    """Rotate the store's files in steps of about ``step_bytes``, skipping completed steps.

    ``output`` must be dedicated to this rotation: a restart with different files, rules or steps
    is rejected, since it could miss objects. The returned run combines all steps and has the same
    tables as ``rotate``, with ``rule_counts`` and ``rejected_lines`` rows repeated for each step.
    """
    spark = objects.sparkSession
    file_path = file_metadata(objects, "file_path")
    if file_path is None:
        raise ValueError(
            "Only a table that is read straight from files can be rotated in steps"
        )
    files = (
        objects.select(file_path, file_metadata(objects, "file_size"))
        .distinct()
        .collect()
    )
    rules_hash = manifest.lines.agg(bit_xor(xxhash64(to_json(struct("*"))))).first()[0]
    steps = list(group_files_by_size(files, step_bytes))

    plan = {
        (n, path, size, rules_hash)
        for n, (_, paths, size) in enumerate(steps)
        for path in paths
    }
    if not (plan_runs := list_published_runs(spark, f"{output}/plan")):
        schema = "step bigint, file string, step_bytes bigint, rules_hash bigint"
        with new_run(spark, f"{output}/plan") as run:
            run.write("files", spark.createDataFrame(list(plan), schema).coalesce(1))
    elif set(map(tuple, plan_runs[0].read("files").collect())) != plan:
        raise ValueError(f"{output} holds a rotation of other files, rules or steps")

    completed = {run.number: run for run in list_published_runs(spark, output)}
    with_source_file = objects.withColumn("source_file", file_path)
    for step_no, (step_filter, _, _) in enumerate(steps):
        if step_no not in completed:
            step_plan = plan_rotation(
                with_source_file.where(step_filter).drop("source_file"), manifest, ring
            )
            completed[step_no] = publish_outcomes(
                rotation_outcomes(step_plan), manifest, output, step_no
            )
    return combine_runs(list(completed.values()))
