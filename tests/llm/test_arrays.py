"""Tests for the array and batch helpers shared by all task code."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from calltrail.llm import arrays, batches
from calltrail.llm.training import sample_per_label
from tests.llm.corpus import documents, create_df

ragged_arrays = st.lists(st.lists(st.integers(0, 2**59), max_size=5), max_size=6)


def flat(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    return values, arrays.sizes_to_offsets([len(row) for row in rows])


@given(ragged_arrays, st.integers(0, 3))
def test_encoded_rows_round_trip_after_slicing(rows, start):
    values, offsets = flat(rows[start:])
    assert arrays.from_varints(arrays.to_varints(*flat(rows))[start:]).tolist() == list(
        values
    )
    decoded = arrays.from_binary(arrays.to_binary(*flat(rows))[start:], np.int64)
    assert [part.tolist() for part in decoded] == [values.tolist(), offsets.tolist()]


@given(ragged_arrays)
def test_row_sums(rows):
    assert arrays.row_sums(*flat(rows)).tolist() == [sum(row) for row in rows]


def test_slices_respect_size_limits_except_for_single_rows():
    sizes = pa.array(
        [1, None, 3 * batches.SLICE_BYTES, *[1] * (batches.SLICE_ROWS + 5)]
    )
    assert [len(part) for part in batches.slice_rows(sizes, sizes)] == [
        2,
        1,
        batches.SLICE_ROWS,
        5,
    ]


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    docs_df = documents(spark, [f"text {n}" for n in range(500)])
    rows = [(n, int(n < 3)) for n in range(600)] + [(None, 1), (4, None), (0, 1)]
    labels_df = create_df(spark, rows, "doc_id long, toxic int")
    sample = sorted(sample_per_label(docs_df, labels_df, "toxic", 10).collect())
    assert [row.label for row in sample] == [0] * 10 + [1] * 3
    assert sample == sorted(
        sample_per_label(docs_df, labels_df.repartition(5), "toxic", 10).collect()
    )
