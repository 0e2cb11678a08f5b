"""Tests for how much file data a Python worker holds in memory at once."""

import hashlib
import random
from datetime import date

import pyarrow as pa
from hearthroll.sources.decoding import decode_batches
from tests.support import encode_utf16

MAX_BATCH_BYTES = 2 * 1024 * 1024


def test_decoded_batches_stay_within_size_limit():
    text = "дом на улице\n" * 300_000
    input_batch = pa.RecordBatch.from_pylist(
        [{"file_id": 1, "content": encode_utf16(text), "member": None, "fault": None}]
    )
    batches = list(decode_batches([input_batch]))
    assert (
        "".join(
            f"{block}\n" for batch in batches for block in batch["text"].to_pylist()
        )
        == text
    )
    assert max(batch.nbytes for batch in batches) <= MAX_BATCH_BYTES
