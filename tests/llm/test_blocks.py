"""Property-based tests that sorting and block packing preserve records."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from wattledger.llm.arrays import sort_with_indices
from wattledger.llm.blocks import pack_blocks, unpack_blocks

UINT64_STRATEGY = st.integers(0, 3) | st.integers(0, 2**64 - 1)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(UINT64_STRATEGY, UINT64_STRATEGY)), min_size=1, max_size=3
    )
)
def test_each_shard_receives_its_records_from_all_batches(batches):
    arrays = [np.array(records, np.uint64).reshape(-1, 2).T for records in batches]
    blocks = pa.Table.from_batches(
        [pack_blocks(cols[1], 3, cols, kind=7) for cols in arrays]
    )
    for shard in range(3):
        unpacked = unpack_blocks(blocks.filter(pc.field("shard") == shard), 2, kind=7)
        expected = [
            record
            for records in batches
            for record in records
            if record[1] % 3 == shard
        ]
        assert list(zip(*(column.tolist() for column in unpacked))) == expected
    assert not len(unpack_blocks(blocks, 2, kind=1)[0])


@settings(deadline=None)
@given(st.lists(UINT64_STRATEGY))
def test_sort_with_indices_is_exact_and_stable(numbers):
    values, indices = sort_with_indices(np.array(numbers, np.uint64))
    assert list(zip(values.tolist(), indices)) == sorted(
        zip(numbers, range(len(numbers)))
    )
