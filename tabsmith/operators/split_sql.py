"""Reference SQL (DuckDB dialect) for the exact stratified split.

The same definition as :mod:`tabsmith.operators.split`, written as a single ranking
query: quotas by largest remainder, then rows ranked within their class by
``md5('<seed>:<id>')`` and id.
"""

from __future__ import annotations


def stratified_split_sql(source: str, label: str, id_col: str, seed: int = 42,
                         test_parts: int = 1, parts: int = 5) -> str:
    """SELECT of every row of ``source`` plus ``split`` ('train' or 'test').

    The test share is ``test_parts / parts`` (0.2 by default), kept exact in integers.
    """
    return f"""
WITH src AS (SELECT *, md5('{seed}:' || CAST({id_col} AS VARCHAR)) AS _h FROM {source}),
tot AS (SELECT count(*) AS n FROM src),
sizes AS (SELECT n, n - (n * {test_parts} + {parts} - 1) // {parts} AS n_train FROM tot),
cls AS (SELECT {label} AS _c, count(*) AS n_c FROM src GROUP BY {label}),
base AS (SELECT _c, (n_train * n_c) // n AS q, (n_train * n_c) % n AS rem, n_train
         FROM cls, sizes),
ranked AS (SELECT *, row_number() OVER (ORDER BY rem DESC, _c) AS r,
                  n_train - sum(q) OVER () AS leftover FROM base),
quota AS (SELECT _c, q + CASE WHEN r <= leftover THEN 1 ELSE 0 END AS quota FROM ranked),
pos AS (SELECT src.*, row_number() OVER (PARTITION BY {label} ORDER BY _h, {id_col}) AS _pos
        FROM src)
SELECT pos.* EXCLUDE (_h, _pos),
       CASE WHEN _pos <= quota.quota THEN 'train' ELSE 'test' END AS split
FROM pos JOIN quota ON pos.{label} = quota._c
"""
