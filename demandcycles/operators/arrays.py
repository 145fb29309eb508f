"""Conversions between Arrow list columns and numpy matrices, for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Columns = Mapping[str, "np.ndarray | pa.Array | pa.ChunkedArray"]


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One matrix row per list; shorter lists are padded with zeros. The result may be read-only."""
    lengths = list_lengths(lists)
    flat = np.asarray(pc.list_flatten(lists))
    shape = (len(lengths), lengths.max(initial=0))
    if flat.size == shape[0] * int(shape[1]):
        return flat.reshape(shape)
    matrix = np.zeros(shape, flat.dtype)
    matrix[np.arange(shape[1]) < lengths[:, None]] = flat
    return matrix


def to_list_array(
    matrix: np.ndarray, lengths: np.ndarray | None = None
) -> pa.ListArray:
    """One list per matrix row, cut to ``lengths`` if those are given."""
    if lengths is None:
        lengths = np.full(len(matrix), matrix.shape[1])
        flat = matrix.ravel()
    else:
        flat = matrix[np.arange(matrix.shape[1]) < lengths[:, None]]
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), flat
    )


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The length of every list."""
    return np.asarray(pc.list_value_length(lists))


def get_column_ddl(rows: DataFrame, *names: str, **renamed: str) -> list[str]:
    """``name type`` declarations for columns of ``rows``; ``new=old`` gives ``new`` the type of ``old``."""
    sources = {**{name: name for name in names}, **renamed}
    return [
        f"`{name}` {rows.schema[source].dataType.simpleString()}"
        for name, source in sources.items()
    ]


def map_groups(
    rows: DataFrame,
    groups: Sequence[str],
    compute: Callable[[pa.Table], Columns],
    schema: Sequence[str],
) -> DataFrame:
    """Apply ``compute`` to each group, whose size the caller has bounded, and keep the group columns."""
    columns = ", ".join([*get_column_ddl(rows, *groups), *schema])
    return rows.groupBy(*groups).applyInArrow(
        lambda group: with_group_columns(compute(group), group, groups), columns
    )


def with_group_columns(
    columns: Columns, group: pa.Table, groups: Sequence[str]
) -> pa.Table:
    """The ``columns`` as a table, behind the values that the rows of ``group`` have in ``groups``."""
    result = pa.table(dict(columns))
    for name in reversed(groups):
        result = result.add_column(0, name, pa.repeat(group[name][0], result.num_rows))
    return result
