"""Keyed ``DataFrame -> DataFrame`` operators.

A *series* is a DataFrame with at most one row per ``keys`` and ``begin_of_week``, as produced by
:func:`demandcycles.operators.series.aggregate_weekly`. That is the only step that reads raw rows,
and it partially aggregates them before the shuffle. Downstream operators process one row per
series and week, so hot keys in the raw data do not cause skew.
"""
