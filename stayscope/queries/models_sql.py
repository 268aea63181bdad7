"""DuckDB SQL for feature encoding. Fitted models are tested against a dense solver instead."""

from stayscope.queries.inputs_sql import TRAINING, union
from stayscope.schema import BLANK_LABELS, CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS


def _numeric_encoding_sql(column: str) -> str:
    return f"""
    SELECT '{column}' AS feature, '' AS level, max(fill) AS if_null, avg(x) AS center,
        if(min(x) = max(x), 1, stddev_pop(x)) AS scale
    FROM (
        SELECT coalesce(median({column}::DOUBLE) OVER (), 0) AS fill, coalesce({column}, fill) AS x
        FROM training)
    HAVING count(*) > 0"""


def _categorical_encoding_sql(column: str) -> str:
    mode_sql = f"""(SELECT {column} FROM training WHERE {column} NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""
    fill_value_sql = repr(BLANK_LABELS[column]) if column in BLANK_LABELS else mode_sql
    return f"""
    SELECT '{column}', level, (level = {fill_value_sql})::DOUBLE, 0, 1
    FROM (SELECT DISTINCT {column} AS level FROM training WHERE {column} NOT NULL)
    QUALIFY count(*) OVER () <> 2 OR level = max(level) OVER ()"""


FIT_ENCODING = f"WITH training AS MATERIALIZED {TRAINING}" + union(
    [
        *map(_numeric_encoding_sql, NUMERIC_PREDICTORS),
        *map(_categorical_encoding_sql, CATEGORICAL_PREDICTORS),
    ]
)
