"""Build a globally sorted index of web captures with an external merge sort.

Each task sorts its index lines into runs of bounded length and splits each run into blocks at key
range boundaries. All runs of a range are then shuffled to one task and merged with a loser tree.
Blocks arrive in the order in which the merge consumes them (Knuth's forecasting), so the task
buffers only one block per run.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count, groupby, islice, pairwise
from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_sort,
    broadcast,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    ifnull,
    inline,
    lit,
    lower,
    lpad,
    max_by,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    rpad,
    split,
    struct,
    to_json,
    when,
    xxhash64,
)

from lakeseal.execution import materialize, shuffle_partitions, working_tables
from lakeseal.sources.file_trees import map_rows

INDEX_FIELDS = (
    "page_id",
    "url",
    "record_type",
    "refers_to",
    "payload_bytes",
    "payload_digest",
    "file",
    "offset",
    "length",
)
SAMPLES_PER_RANGE = 32


class _Block(NamedTuple):
    """A chunk of one sorted run within one key range.

    ``after`` is the preceding line in the same run and range, or empty for the first block.
    """

    range_no: int
    after: str
    run: int
    first_line: int
    continued: bool
    lines: bytes


_BLOCK_SCHEMA = "range_no int, after string, run long, first_line long, continued boolean, lines binary"


def url_key(url: Column | str) -> Column:
    """A URL in the sort-friendly form of web archives, such as ``com,example)/path?a=1&b=2``.

    It is in lower case, with the host reversed and the query sorted, and without scheme, user,
    ``www``, default port, fragment and trailing slash. Text that is no URL with a host stands for
    itself, and null or empty text gives ``-``.
    """
    text = regexp_replace(lower(url), r"[\x00-\x20]", "%20")
    pattern = r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]+)(:\d+)?([^?#]*)\??([^#]*)"
    host, port, path, query = (
        regexp_extract(text, pattern, group) for group in range(1, 5)
    )
    labels = split(regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    sorted_query = array_join(array_sort(array_remove(split(query, "&"), "")), "&")
    key = concat(
        array_join(reverse(labels), ","),
        regexp_replace(port, "^:(80|443)$", ""),
        lit(")/"),
        regexp_replace(path, "^/|/$", ""),
        regexp_replace(sorted_query, "^(?=.)", "?"),
    )
    return when(host != "", key).when(text != "", text).otherwise("-")


def index_captures(
    records: DataFrame,
    run_lines: int = 200_000,
    block_lines: int = 256,
    range_lines: int = 1_000_000,
) -> DataFrame:
    """Sort archive records by ``url_key``, then ``timestamp``, then ``page_id``.

    Each row has the sort keys, the ``INDEX_FIELDS``, its global ``position`` and its ``capture_no``
    within its URL key, both zero-based. Ranges of about ``range_lines`` lines may end anywhere, so
    even a single URL's captures can be merged by many tasks. Null IDs and dates sort first,
    duplicate rows are adjacent, and empty input produces no rows.
    """
    fields_schema = records.select(*INDEX_FIELDS).schema
    unsigned_id = col("page_id").cast("long").bitwiseXOR(lit(-(2**63)))
    line = concat_ws(
        " ",
        url_key("url"),
        rpad(regexp_replace(ifnull("date", lit("")), r"\D", ""), 14, "0"),
        ifnull(lpad(F.hex(unsigned_id), 16, "0"), lit("-")),
        to_json(struct(*INDEX_FIELDS)),
    )
    with working_tables(records.sparkSession, "capture-runs") as materialize_temp:
        lines = materialize_temp(records.select(line.alias("line")))
        boundaries = _sample_range_boundaries(lines, range_lines)
        build_runs = partial(
            _sorted_runs,
            borders=boundaries,
            run_lines=run_lines,
            block_lines=block_lines,
        )
        blocks = (
            map_rows(lines, build_runs, _BLOCK_SCHEMA)
            .repartitionById(len(boundaries) + 1, "range_no")
            .sortWithinPartitions("range_no", "after", "run", "first_line")
        )
        schema = "range_no int, position long, capture_no long, url_key string, timestamp string"
        merged = materialize(
            map_rows(blocks, _merge_ranges, f"{schema}, fields string"), "capture-index"
        )
    # Only a range's first URL key (where capture_no = position) can have earlier captures.
    return merged.join(broadcast(_compute_range_offsets(merged)), "range_no").select(
        expr("position + earlier_lines AS position"),
        expr(
            "capture_no + if(capture_no = position, earlier_captures, 0) AS capture_no"
        ),
        "url_key",
        "timestamp",
        inline(array(from_json("fields", fields_schema))),
    )


def loser_tree_merge(runs: list[Iterator[str]]) -> Iterator[str]:
    """Merge sorted runs with one comparison per line and tree level. Ties go to the earlier run.

    Each internal node stores the loser of its comparison, so the next line of the winning run only
    needs to be compared with the losers on the path from its leaf to the root.
    """

    def next_entry(run: int) -> tuple[bool, str, int]:
        line = next(runs[run], None)
        return line is None, line or "", run

    size = len(runs)
    winners = [None] * size + [next_entry(run) for run in range(size)]
    losers = [None] * size
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, line, run = winners[1] if runs else (True, "", 0)
    while not exhausted:
        yield line
        winner, node = next_entry(run), (size + run) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        exhausted, line, run = winner


def _sample_range_boundaries(lines: DataFrame, range_lines: int) -> list[str]:
    """Estimate boundaries that split the index evenly, using a fixed sample size per range."""
    num_lines = lines.count()
    num_ranges = max(shuffle_partitions(lines), math.ceil(num_lines / range_lines))
    sample_interval = max(1, num_lines // (num_ranges * SAMPLES_PER_RANGE))
    sample = lines.where(pmod(xxhash64("line"), lit(sample_interval)) == 0).distinct()
    sorted_sample = sorted(sample.toArrow()["line"].to_pylist())
    step = max(1, math.ceil(len(sorted_sample) / num_ranges))
    return sorted_sample[step::step]


def _sorted_runs(
    rows: Iterable[tuple], borders: list[str], run_lines: int, block_lines: int
) -> Iterator[_Block]:
    input_lines = (line for (line,) in rows)
    run_ids = count(TaskContext.get().partitionId() << 32)
    while lines := sorted(islice(input_lines, run_lines)):
        run_id = next(run_ids)
        split_points = [
            0,
            *(bisect_left(lines, boundary) for boundary in borders),
            len(lines),
        ]
        for range_no, (start, end) in enumerate(pairwise(split_points)):
            for block_start in range(start, end, block_lines):
                block_end = min(block_start + block_lines, end)
                prev_line = lines[block_start - 1] if block_start > start else ""
                payload = "\n".join(lines[block_start:block_end]).encode()
                yield _Block(
                    range_no, prev_line, run_id, block_start, block_end < end, payload
                )


def _merge_ranges(rows: Iterable[tuple]) -> Iterator[tuple]:
    for range_no, blocks in groupby(
        map(_Block._make, rows), lambda block: block.range_no
    ):
        entries = (line.split(" ", 3) for line in loser_tree_merge(_open_runs(blocks)))
        positions = count()
        for key, captures in groupby(entries, lambda entry: entry[0]):
            for capture_no, (_, timestamp, _, fields) in enumerate(captures):
                yield range_no, next(positions), capture_no, key, timestamp, fields


def _open_runs(blocks: Iterator[_Block]) -> list[Iterator[str]]:
    """Return a line iterator for each run in a range.

    Relies on the block order: when a run needs another block, it must be the next in the stream.
    """

    def iter_lines(block: _Block) -> Iterator[str]:
        yield from block.lines.decode().split("\n")
        while block.continued:
            block = next(remaining_blocks)
            yield from block.lines.decode().split("\n")

    runs, remaining_blocks = [], iter(())
    for block in blocks:
        if block.after:
            remaining_blocks = chain([block], blocks)
            break
        runs.append(iter_lines(block))
    return runs


def _compute_range_offsets(merged: DataFrame) -> DataFrame:
    """For each range, count the preceding lines and the preceding captures of its first URL key."""
    range_stats = merged.groupBy("range_no").agg(
        F.count("*"),
        F.min("url_key"),
        F.max("url_key"),
        max_by("capture_no", "position") + 1,
    )
    offsets = []
    num_lines = 0
    prev_key = None
    num_captures = 0
    for range_no, size, first_key, last_key, last_key_captures in sorted(
        range_stats.collect()
    ):
        offsets.append(
            (range_no, num_lines, num_captures if first_key == prev_key else 0)
        )
        num_captures = last_key_captures + (num_captures if last_key == prev_key else 0)
        num_lines, prev_key = num_lines + size, last_key
    schema = "range_no int, earlier_lines long, earlier_captures long"
    return merged.sparkSession.createDataFrame(offsets, schema)
