"""Test that archive decompression uses bounded memory."""

import gzip

import pyarrow as pa

from pagesift.sources.compression import _decompress_batches


def test_decompression_yields_size_limited_batches():
    # Synthetic archives with a compression ratio of about 1000:1, plus one intentionally corrupt file.
    text = "x" * 2**20
    contents = [*[gzip.compress(text.encode())] * 30, b"damaged"]
    input_batch = pa.record_batch(
        {"n": range(31), "_compression": ["gzip"] * 31, "content": contents}
    )
    output_batches = list(_decompress_batches(iter([input_batch])))
    assert max(batch.nbytes for batch in output_batches) < 6 * 2**20
    decompressed = pa.Table.from_batches(output_batches).to_pydict()
    assert decompressed == {"n": list(range(31)), "payload": [*[text] * 30, None]}
