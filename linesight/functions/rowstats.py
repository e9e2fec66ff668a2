"""Row-wise statistics across sensor columns, as SQL expression text.

A row's sensors are packed into one array; present cells are those that
are neither NULL nor NaN nor infinite.  Statistics skip missing cells and
are NULL when nothing is present (the standard deviation is the sample
one, NULL below two values).  The non-zero count follows the raw data's
convention: a missing or infinite cell is "not equal to zero".

Two modes exist: ``independent`` statistics all read the sensors only;
``chained`` statistics each also read the statistics computed before them
(mean, then std, min, max, range, non-zero), which is how the training
scripts derived their features.  The mode is a parameter of the feature
stage, so training and scoring always agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from linesight.functions.columns import q

FINITE = "(x > double('-Infinity') AND x < double('Infinity'))"


def array_sql(columns: Sequence[str], extra: Sequence[str] = ()) -> str:
    items = [f"CAST({q(c)} AS DOUBLE)" for c in columns] + list(extra)
    return "array(" + ", ".join(items) + ")"


def present_sql(arr: str) -> str:
    return f"filter({arr}, x -> {FINITE})"


def mean_sql(p: str) -> str:
    return f"CASE WHEN size({p}) > 0 THEN aggregate({p}, CAST(0 AS DOUBLE), (a, x) -> a + x) / size({p}) END"


def std_sql(p: str) -> str:
    """Sample standard deviation of an array of present values (NULL below two).

    One pass with Welford's update, which is as stable as two passes and
    never re-reads the array per element.
    """
    step = (
        "(a, x) -> named_struct('n', a.n + 1, 'm', a.m + (x - a.m) / (a.n + 1), "
        "'s', a.s + (x - a.m) * (x - (a.m + (x - a.m) / (a.n + 1))))"
    )
    start = "named_struct('n', CAST(0 AS DOUBLE), 'm', CAST(0 AS DOUBLE), 's', CAST(0 AS DOUBLE))"
    return f"aggregate({p}, {start}, {step}, a -> CASE WHEN a.n > 1 THEN sqrt(a.s / (a.n - 1)) END)"


def nonzero_sql(arr: str, n: int) -> str:
    """Cells not equal to 0, missing and infinite cells included."""
    return f"CAST({n} - size(filter({arr}, x -> x = 0)) AS BIGINT)"


def independent_stage(columns: Sequence[str], keep: Sequence[str], prefix: str = "row") -> list[list[str]]:
    """Projections (applied in order) adding ``{prefix}_mean/_std/_min/_max/_range/_nonzero``,
    ``missing_count`` and ``missing_ratio`` computed over ``columns``.

    Returns a list of selectExpr argument lists; ``keep`` columns pass through.
    """
    n = len(columns)
    arr = array_sql(columns)
    k = [q(c) for c in keep]
    first = [*k, f"{present_sql(arr)} AS `_p`", f"{nonzero_sql(arr, n)} AS `_nz`"]
    second = [*k, "`_p`", "`_nz`", f"{mean_sql('`_p`')} AS `_mean`"]
    third = [
        *k,
        f"`_mean` AS {q(prefix + '_mean')}",
        f"{std_sql('`_p`')} AS {q(prefix + '_std')}",
        f"array_min(`_p`) AS {q(prefix + '_min')}",
        f"array_max(`_p`) AS {q(prefix + '_max')}",
        f"array_max(`_p`) - array_min(`_p`) AS {q(prefix + '_range')}",
        f"`_nz` AS {q(prefix + '_nonzero')}",
        f"CAST({n} - size(`_p`) AS BIGINT) AS `missing_count`",
        f"CAST({n} - size(`_p`) AS DOUBLE) / CAST({n or 1} AS DOUBLE) AS `missing_ratio`",
    ]
    return [first, second, third]


def chained_stage(columns: Sequence[str], keep: Sequence[str], with_nonzero: bool = True) -> list[list[str]]:
    """Projections adding chained row statistics: each reads the sensors and those before it."""
    arr = array_sql(columns)
    k = [q(c) for c in keep]
    p0 = present_sql(arr)
    s1 = [*k, f"{arr} AS `_a`", f"{p0} AS `_p`"]
    s2 = [*k, "`_a`", "`_p`", f"{mean_sql('`_p`')} AS `row_mean`"]
    p1 = f"{present_sql('concat(`_p`, array(`row_mean`))')}"
    s3 = [*k, "`_a`", "`_p`", "`row_mean`", f"{p1} AS `_p1`"]
    s4 = [*k, "`_a`", "`_p`", "`row_mean`", f"{std_sql('`_p1`')} AS `row_std`"]
    p2 = present_sql("concat(`_p`, array(`row_mean`, `row_std`))")
    s5 = [*k, "`_a`", "`_p`", "`row_mean`", "`row_std`", f"array_min({p2}) AS `row_min`"]
    p3 = present_sql("concat(`_p`, array(`row_mean`, `row_std`, `row_min`))")
    s6 = [*k, "`_a`", "`row_mean`", "`row_std`", "`row_min`", f"array_max({p3}) AS `row_max`"]
    last = [*k, "`row_mean`", "`row_std`", "`row_min`", "`row_max`", "`row_max` - `row_min` AS `row_range`"]
    if with_nonzero:
        derived = "array(`row_mean`, `row_std`, `row_min`, `row_max`, `row_max` - `row_min`)"
        last.append(f"{nonzero_sql(f'concat(`_a`, {derived})', len(columns) + 5)} AS `row_nonzero`")
    return [s1, s2, s3, s4, s5, s6, last]


def group_stats_sql(columns: Sequence[str], name: str) -> list[str]:
    """Mean, std, missing and non-zero counts of one column group (for example a line).

    One pass over the group's array: count, sum, Welford moments and zeros.
    """
    n = len(columns)
    arr = array_sql(columns)
    step = (
        f"(a, x) -> CASE WHEN {FINITE} THEN named_struct('n', a.n + 1, 'sum', a.sum + x, "
        "'m', a.m + (x - a.m) / (a.n + 1), 's', a.s + (x - a.m) * (x - (a.m + (x - a.m) / (a.n + 1))), "
        "'z', a.z + IF(x = 0, 1, 0)) ELSE a END"
    )
    start = (
        "named_struct('n', CAST(0 AS DOUBLE), 'sum', CAST(0 AS DOUBLE), 'm', CAST(0 AS DOUBLE), "
        "'s', CAST(0 AS DOUBLE), 'z', CAST(0 AS DOUBLE))"
    )
    acc = f"aggregate({arr}, {start}, {step})"
    return [
        f"{acc} AS {q('_acc_' + name)}",
        f"CASE WHEN {q('_acc_' + name)}.n > 0 THEN {q('_acc_' + name)}.sum / {q('_acc_' + name)}.n END AS {q(name + '_mean')}",
        f"CASE WHEN {q('_acc_' + name)}.n > 1 THEN sqrt({q('_acc_' + name)}.s / ({q('_acc_' + name)}.n - 1)) END AS {q(name + '_std')}",
        f"CAST({n} - {q('_acc_' + name)}.n AS BIGINT) AS {q(name + '_missing')}",
        f"CAST({n} - {q('_acc_' + name)}.z AS BIGINT) AS {q(name + '_nonzero')}",
    ]
