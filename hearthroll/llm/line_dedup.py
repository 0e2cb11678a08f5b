"""Line deduplication by pairwise alignment of overlapping documents.

Documents are paired and aligned on their *fingerprints*, the hash and length of each line, so texts are
shuffled only once, for the final edit. Joins read staged tables on both sides, which lets adaptive query
execution split skewed partitions caused by a very common line or a heavily duplicated document.

Candidate pairs are found by joining on *runs*, the shortest line sequences long enough to be removed. Every
line of a duplicate block lies in a run within that block, so only earlier documents containing a run can
contribute more deletions, and none can once all of the run's lines are removed.

In each pair, the shorter document is shuffled to the partition of the longer one, the ``host``. This avoids
replicating or rereading a very long document for each of the many documents it overlaps.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthroll.llm.arrays import to_numpy_views, merge_spans, lengths_to_offsets
from hearthroll.llm.documents import annotate_with_matches, document_key, text_or_empty
from hearthroll.llm.patience import IndexedSequence, find_common_blocks
from hearthroll.llm.tasks import group_slices, map_groups, map_rows
from hearthroll.storage.workspace import keeps_only_result, stage

_PADDING = " \t\r"
# Every alignment has a fixed overhead, so even the shortest candidate counts as a minimum fraction of its batch.
_CANDIDATES_PER_BATCH = 64
# Initial bucket size (documents tried per run after the earliest), and its growth factor until all have been tried.
_FIRST_CIRCLE, _CIRCLE_GROWTH = 16, 32
_DOC_FIELD = "doc struct<id: bigint, digest: bigint, lines: int>"
_RUN_SCHEMA = f"{_DOC_FIELD}, run bigint, start int, end int, is_brief boolean"


def _hash_document_lines(docs: DataFrame) -> DataFrame:
    """Return line ``hashes`` and ``lengths`` for each non-blank ``doc``, adding a ``lines`` count to that key."""
    lines = F.transform(
        F.split(text_or_empty(), "\n"), lambda line: F.btrim(line, F.lit(_PADDING))
    )
    fingerprints = docs.select(
        document_key().alias("doc"), lines.alias("lines")
    ).select(
        F.col("doc").withField("lines", F.size("lines")).alias("doc"),
        F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
        F.transform("lines", lambda line: F.length(line)).alias("lengths"),
    )
    return stage(fingerprints.distinct()).filter(F.array_max("lengths") > 0)


def _hash_line_runs(
    docs: pa.Array, hashes: pa.Array, lengths: pa.Array, least_chars: int
) -> tuple:
    """Hash the runs that start and end at each line, and return each with the line range a match could remove.

    The whole document is emitted as an extra run, which pairs an exact duplicate with its original immediately.
    A document too short for a run (``is_brief``) is matched on individual lines. All documents emit their short
    lines, but the removable range is non-empty only for ``is_brief`` documents.
    """
    line_counts = lengths.value_lengths().to_numpy()
    line_lengths = lengths.flatten().to_numpy()
    doc_offsets = lengths_to_offsets(line_counts)
    char_offsets = lengths_to_offsets(line_lengths)
    line_idx = np.arange(len(line_lengths))
    doc_idx = np.repeat(np.arange(len(docs)), line_counts)
    forward_ends = np.searchsorted(char_offsets, char_offsets[:-1] + least_chars)
    backward_starts = (
        np.searchsorted(char_offsets, char_offsets[1:] - least_chars, "right") - 1
    )
    is_run_start = forward_ends <= doc_offsets[doc_idx + 1]
    is_run_end = (backward_starts >= doc_offsets[doc_idx]) & (
        forward_ends[backward_starts] != line_idx + 1
    )
    short_lines = line_idx[(line_lengths > 0) & (line_lengths < least_chars)]
    starts = np.concatenate(
        [
            short_lines,
            line_idx[is_run_start],
            backward_starts[is_run_end],
            doc_offsets[:-1],
        ]
    )
    ends = np.concatenate(
        [
            short_lines + 1,
            forward_ends[is_run_start],
            line_idx[is_run_end] + 1,
            doc_offsets[1:],
        ]
    )

    # A run's hash is the position-weighted sum of its line hashes. A collision only costs an extra alignment.
    line_hashes = hashes.flatten().to_numpy()
    prefix_sums = lengths_to_offsets(line_hashes)
    weighted_sums = lengths_to_offsets(line_hashes * (line_idx + 1))
    run_hashes = (
        weighted_sums[ends]
        - weighted_sums[starts]
        - starts * (prefix_sums[ends] - prefix_sums[starts])
    )

    rows = doc_idx[starts]
    is_short_line = np.arange(len(starts)) < len(short_lines)
    is_short_doc = (
        is_short_line & (np.diff(char_offsets[doc_offsets]) < least_chars)[rows]
    )
    removable_starts = np.where(is_short_line, 0, starts - doc_offsets[rows])
    removable_ends = np.where(
        is_short_line, line_counts[rows] * is_short_doc, ends - doc_offsets[rows]
    )
    return docs.take(rows), run_hashes, removable_starts, removable_ends, is_short_doc


def _find_shared_runs(fingerprints: DataFrame, least_block_chars: int) -> DataFrame:
    """Return each ``doc``'s runs that also occur in other documents, plus all ``is_brief`` runs.

    Shared runs include their earliest document (``first``) and document frequency (``holders``).
    """
    runs = stage(
        map_rows(
            fingerprints,
            partial(_hash_line_runs, least_chars=max(least_block_chars, 1)),
            _RUN_SCHEMA,
        )
    )
    shared_runs = stage(
        runs.groupBy("run")
        .agg(F.min("doc").alias("first"), F.count_distinct("doc").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    return stage(
        runs.join(shared_runs, "run", "left").filter(
            F.col("holders").isNotNull() | F.col("is_brief")
        )
    )


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that also occur in an earlier document.

    An ``is_brief`` document can only be removed in full, so it is represented by its least frequent line.
    """
    rarest = F.min_by(F.struct(*runs.columns), F.coalesce("holders", F.lit(1)))
    short_doc_runs = (
        runs.filter("is_brief")
        .groupBy("doc")
        .agg(rarest.alias("rarest"))
        .select("rarest.*")
    )
    other_runs = runs.filter(~F.col("is_brief") & (F.col("start") < F.col("end")))
    return other_runs.unionByName(short_doc_runs).filter(F.col("first") < F.col("doc"))


def _filter_uncovered_runs(runs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Keep the runs with at least one line not covered by their document's blocks."""
    spans = blocks.select(
        "doc", F.col("block")[0].alias("start"), F.col("block")[1].alias("block_end")
    ).distinct()
    doc_window = Window.partitionBy("doc").orderBy("start", F.desc("block_end"))
    prev_max_end = F.max("block_end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.unionByName(spans, allowMissingColumns=True)
        .withColumn("follows_gap", F.col("start") > F.coalesce(prev_max_end, F.lit(-1)))
        .withColumn(
            "gaps",
            F.count_if("follows_gap").over(
                doc_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn(
            "covered_to", F.max("block_end").over(Window.partitionBy("doc", "gaps"))
        )
        .filter(F.col("end") > F.coalesce("covered_to", F.lit(0)))
        .select(*runs.columns)
    )


def _generate_candidate_pairs(
    pending_runs: DataFrame, runs: DataFrame, bucket_size: int
) -> DataFrame:
    """Pair each document that has a pending run with the ``earlier`` documents in the same bucket.

    The documents containing a run are hashed into buckets of about ``bucket_size``.
    """
    # With a power-of-two bucket count, runs from the same passage mostly produce the same candidate pairs.
    num_buckets = F.pow(2, F.ceil(F.log2(F.ceil(F.col("holders") / bucket_size)))).cast(
        "bigint"
    )
    bucket = F.pmod(F.xxhash64("doc"), num_buckets).alias("circle")
    queries = pending_runs.select("run", bucket, "doc").distinct()
    candidates = (
        runs.join(pending_runs, "run", "semi")
        .select("run", bucket, F.col("doc").alias("earlier"))
        .distinct()
    )
    pairs = queries.join(candidates, ["run", "circle"]).filter(
        F.col("earlier") < F.col("doc")
    )
    return pairs.select("doc", "earlier").distinct()


def _build_alignment_batches(
    pairs: DataFrame, fingerprints: DataFrame, parcel_lines: int
) -> DataFrame:
    """Assign fingerprints to alignment batches keyed by ``parcel``.

    Each batch has one host, plus candidates totalling about ``parcel_lines`` lines or the host's line count,
    whichever is greater.
    """
    doc, earlier = F.col("doc"), F.col("earlier")
    longer_first = F.when(
        doc["lines"] > earlier["lines"], F.array(doc, earlier)
    ).otherwise(F.array(earlier, doc))
    host_pairs = stage(
        pairs.select(longer_first[0].alias("host"), longer_first[1].alias("doc"))
    )
    batch_capacity = F.greatest(F.max("host.lines"), F.lit(parcel_lines))
    total_cost = F.sum(
        F.greatest(doc["lines"], F.lit(parcel_lines // _CANDIDATES_PER_BATCH))
    )
    hosts = stage(
        host_pairs.groupBy("host").agg(
            F.ceil(total_cost / batch_capacity).alias("parcels")
        )
    )
    candidates = host_pairs.join(hosts, "host").select(
        "host", "doc", F.pmod(F.xxhash64("doc"), "parcels").alias("number")
    )
    members = candidates.union(
        hosts.select(
            "host", "host", F.explode(F.sequence(F.lit(0), F.col("parcels") - 1))
        )
    )
    batch_key = F.col("host").withField("number", F.col("number"))
    is_host = doc == F.col("host")
    return members.join(fingerprints, "doc").select(
        batch_key.alias("parcel"), is_host.alias("is_host"), "doc", "hashes", "lengths"
    )


def _align_batches(
    parcels: pa.Array,
    is_host: pa.Array,
    docs: pa.Array,
    hashes: pa.Array,
    lengths: pa.Array,
    least_block_chars: int,
) -> tuple:
    """Align each candidate with its host and return the matching blocks, keyed by the later document."""
    sort_keys = list(zip(*(field.to_pylist() for field in docs.flatten())))
    host_flags = is_host.to_pylist()
    line_hashes = to_numpy_views(hashes)
    line_lengths = to_numpy_views(lengths)
    min_chars = [max(1, min(least_block_chars, chars.sum())) for chars in line_lengths]

    def index_lines(row: int) -> tuple[int, IndexedSequence]:
        return row, IndexedSequence(
            zip(line_hashes[row].tolist(), line_lengths[row].tolist())
        )

    rows, blocks = [], []
    for batch in group_slices(parcels):
        host = index_lines(host_flags.index(True, batch.start, batch.stop))
        for candidate in (
            index_lines(row)
            for row in range(batch.start, batch.stop)
            if not host_flags[row]
        ):
            (_, earlier), (row, later) = sorted(
                (host, candidate), key=lambda side: sort_keys[side[0]]
            )
            for start, end in find_common_blocks(earlier, later):
                if line_lengths[row][start:end].sum() >= min_chars[row]:
                    rows.append(row)
                    blocks.append((start, end))
    return docs.take(pa.array(rows, pa.int64())), blocks


@keeps_only_result
def copied_blocks(
    docs: DataFrame, least_block_chars: int, parcel_lines: int
) -> DataFrame:
    """Return each ``doc`` that repeats earlier documents, with its duplicate ``blocks`` as half-open line ranges."""
    fingerprints = _hash_document_lines(docs)
    align_kernel = partial(_align_batches, least_block_chars=least_block_chars)

    def align_pairs(pairs: DataFrame) -> DataFrame:
        batches = _build_alignment_batches(pairs, fingerprints, parcel_lines)
        return stage(
            map_groups(
                batches, "parcel", align_kernel, f"{_DOC_FIELD}, block array<int>"
            )
        )

    runs = _find_shared_runs(fingerprints, least_block_chars)
    pending_runs = _find_duplicate_runs(runs)
    blocks = align_pairs(
        pending_runs.select("doc", F.col("first").alias("earlier")).distinct()
    )
    # A run shared by only two documents has no earlier candidate other than the first.
    searched_size, bucket_size = 2, _FIRST_CIRCLE
    while not (
        remaining_runs := pending_runs.filter(F.col("holders") > searched_size)
    ).isEmpty():
        pending_runs = stage(_filter_uncovered_runs(remaining_runs, blocks))
        if not pending_runs.isEmpty():
            blocks = blocks.union(
                align_pairs(_generate_candidate_pairs(pending_runs, runs, bucket_size))
            )
        searched_size = bucket_size
        bucket_size = bucket_size * _CIRCLE_GROWTH
    return blocks.groupBy(F.col("doc").dropFields("lines").alias("doc")).agg(
        F.collect_set("block").alias("blocks")
    )


def _remove_blocks(
    text: str | None, blocks: list[list[int]] | None
) -> tuple[str | None, int, int]:
    if not blocks:
        return text, text.count("\n") + 1 if text else 0, 0
    lines = text.split("\n")
    line_count = len(lines)
    for start, end in reversed(merge_spans(blocks)):
        del lines[start:end]
    return "\n".join(lines), line_count, line_count - len(lines)


def _remove_blocks_batch(texts: pa.Array, blocks: pa.Array) -> tuple:
    return tuple(zip(*map(_remove_blocks, texts.to_pylist(), blocks.to_pylist())))


def remove_duplicate_lines(
    docs: DataFrame, *, least_block_chars: int = 40, parcel_lines: int = 2048
) -> DataFrame:
    """Remove from each ``text`` the blocks of lines that align with an earlier document.

    Adds ``n_lines`` and ``n_removed_lines``. Lines are split on LF and compared after trimming spaces, tabs and CRs.

    The result is equivalent to running patience diff between each document and every earlier one, on the original
    texts. An aligned block is removed if it has at least ``least_block_chars`` characters or is the document's entire
    content, regardless of how many documents contain it. As in any diff, if two blocks are swapped, only one of
    them is aligned in a given pair.

    Each document is first paired with the earliest documents containing its lines, so n copies produce n - 1 pairs.
    Remaining lines are checked against progressively more candidates until they align or no candidates remain.
    ``parcel_lines`` limits the alignment batch size and does not affect the result.

    Returns one row per input row, so empty input gives empty output. Texts are aligned without truncation. Null and
    blank texts are unchanged, and an exact duplicate becomes empty. Identical rows count as one document and get the
    same result; documents are ordered by ID, nulls last, with ties broken by text hash. Existing columns named like
    the output columns are overwritten; all others pass through unchanged, including nulls.
    """
    blocks = copied_blocks(docs, least_block_chars, parcel_lines)
    return annotate_with_matches(
        docs,
        blocks,
        _remove_blocks_batch,
        "text string, n_lines bigint, n_removed_lines bigint",
    )
