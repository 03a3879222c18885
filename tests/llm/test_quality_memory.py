"""The quality rules measure long batches of text in little memory."""

import random
import tracemalloc

import pyarrow as pa

from tapline.llm.quality_rules import measured_slices


def test_memory_does_not_grow_with_the_batch():
    dice = random.Random(4)
    texts = [" ".join(dice.choices(["one", "two", "three", "four", "five"], k=400)) for _ in range(2_000)]

    def peak(rows):
        batch = pa.RecordBatch.from_arrays([pa.array(range(rows)), pa.array(texts[:rows])], ["id", "text"])
        tracemalloc.start()
        assert sum(part.num_rows for part, _ in measured_slices([batch])) == rows
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    small, large = peak(500), peak(2_000)
    assert large < 2 * small
