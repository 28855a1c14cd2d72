"""Long texts reach Python tasks a few megabytes at a time."""

import pyarrow as pa

from slidewise.llm.common import BATCH_BYTES, id_and_text


def test_long_texts_come_in_small_batches(documents):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["rows", "bytes"])

    texts = documents(*((k, "x" * 100_000) for k in range(120))).coalesce(1)
    found = id_and_text(texts).mapInArrow(sizes, "rows long, bytes long").collect()
    assert sum(row.rows for row in found) == 120
    assert max(row.bytes for row in found) < BATCH_BYTES + 200_000
