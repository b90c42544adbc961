"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They implement each definition as directly as possible, without optimising for scale, so that they
provide an independent check on the Spark plans.
"""

from collections.abc import Sequence

RATED_CTE = "rated AS (SELECT * FROM ratings WHERE rating IS NOT NULL)"
DEDUPLICATED_EVENTS_CTE = (
    "events_once AS (SELECT DISTINCT * FROM rating_feed WHERE rating IS NOT NULL)"
)
UTC_DATE = "(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER))"
UTC_YEAR = f"CAST(year({UTC_DATE}) AS INTEGER)"
UNNEST_GENRES = "unnest(coalesce(string_split(genres, '|'), [NULL]))"
PENALTY_GRID = "list_transform(range(41), lambda step: step / 4)"

CATALOGUE_CTE = """catalogue AS (
    SELECT *, left(title, -7) AS clean_title,
           CASE WHEN regexp_full_match(right(left(title, -1), 4), '[0-9]{4}')
                THEN CAST(right(left(title, -1), 4) AS INTEGER) END AS release_year
    FROM movies)"""

# `base` adds features to every ratings row; `rated` filters it to non-null ratings.
BASE_CTE = f"""{CATALOGUE_CTE},
base AS (SELECT *, {UTC_YEAR} AS rating_year FROM ratings LEFT JOIN catalogue USING (movie_id)),
rated AS (SELECT * FROM base WHERE rating IS NOT NULL)"""


def holdout_cte(
    name: str,
    source: str,
    denominator: int,
    seed: int,
    hash_columns: str = "user_id, movie_id",
) -> str:
    """Build the CTE `name`, which adds `stratum`, `is_held` and `is_known` to `source`."""
    return f"""{name}_breaks AS (
    SELECT list(DISTINCT edge) FILTER (edge > lowest) AS edges
    FROM (SELECT min(rating) AS lowest, unnest(quantile_cont(rating, [0.25, 0.5, 0.75])) AS edge
          FROM {source})),
{name}_strata AS (
    SELECT * EXCLUDE (edges),
           CAST(coalesce(len(list_filter(edges, lambda edge: edge < rating)), 0) AS INTEGER)
               AS stratum
    FROM (SELECT *, (SELECT edges FROM {name}_breaks) AS edges FROM {source})),
{name}_drawn AS MATERIALIZED (
    SELECT *, row_number() OVER (
                  PARTITION BY stratum
                  ORDER BY md5(concat_ws(':', {seed}, {hash_columns})), rating, ts NULLS FIRST
              ) <= ceil(count(*) OVER (PARTITION BY stratum) / {denominator}) AS is_held
    FROM {name}_strata),
{name} AS (
    SELECT *, user_id IN (SELECT user_id FROM {name}_drawn WHERE NOT is_held)
              AND movie_id IN (SELECT movie_id FROM {name}_drawn WHERE NOT is_held) AS is_known
    FROM {name}_drawn)"""


_SOURCE_COLUMNS = "* EXCLUDE (stratum, is_held, is_known)"


def dev_and_validation_cte(denominator: int = 10, seed: int = 1) -> str:
    """Build the `dev` and `validation` CTEs with a holdout fraction of 1 / `denominator`."""
    return f"""{holdout_cte("outer_split", "rated", denominator, seed)},
dev AS (SELECT {_SOURCE_COLUMNS} FROM outer_split WHERE NOT (is_held AND is_known)),
validation AS (SELECT {_SOURCE_COLUMNS} FROM outer_split WHERE is_held AND is_known)"""


DEV_AND_VALIDATION_CTE = dev_and_validation_cte()


def train_and_test_cte(
    source: str = "rated", denominator: int = 5, seed: int = 157
) -> str:
    """Build the `train` and `test` CTEs with a holdout fraction of 1 / `denominator`."""
    return f"""{holdout_cte("inner_split", source, denominator, seed)},
train AS (SELECT {_SOURCE_COLUMNS} FROM inner_split WHERE NOT is_held),
test AS (SELECT {_SOURCE_COLUMNS} FROM inner_split WHERE is_held AND is_known)"""


def effects(
    name: str, train: str, test: str, keys: Sequence[str], penalties: str = "[5]"
) -> str:
    """Build the CTE `name`: each `test` row per `penalty`, with `mu` and effects `e1`, `e2`, ...

    The effects are fitted on `train` and defined as the CTEs `<name>_1`, `<name>_2` and so on.
    """

    def select_baseline(table: str) -> str:
        return f"""SELECT *, CAST(unnest({penalties}) AS DOUBLE) AS penalty,
           (SELECT avg(rating) FROM {train}) AS mu FROM {table}"""

    def join_effect(subquery: str, level: int, key: str) -> str:
        return f"""SELECT r.*, t.effect AS e{level} FROM ({subquery}) r LEFT JOIN {name}_{level} t
    ON r.penalty = t.penalty AND r.{key} IS NOT DISTINCT FROM t.{key}"""

    ctes = []
    train_sql = select_baseline(train)
    test_sql = select_baseline(test)
    residual = "rating - mu"
    for level, key in enumerate(keys, start=1):
        ctes.append(f"""{name}_{level} AS (
    SELECT penalty, {key}, count(*) AS n, sum({residual}) / (count(*) + penalty) AS effect
    FROM ({train_sql}) GROUP BY penalty, {key})""")
        train_sql = join_effect(train_sql, level, key)
        test_sql = join_effect(test_sql, level, key)
        residual += f" - e{level}"
    return ",\n".join([*ctes, f"{name} AS ({test_sql})"])


def rmse(prediction: str) -> str:
    """Build a SQL expression for the root mean squared error of `prediction`."""
    return f"sqrt(avg(pow(rating - ({prediction}), 2)))"


def histogram(
    values_sql: str, width: str, edge_template: str = "{}", bin_type: str = "INTEGER"
) -> str:
    """Build a histogram query over column `x` of `values_sql`, including empty bins."""
    return f"""
SELECT bin, {edge_template.format("origin + bin * w")} AS lower_edge,
       {edge_template.format("origin + (bin + 1) * w")} AS upper_edge, coalesce(n, 0) AS n
FROM (
    WITH sized AS (
        SELECT x, low, CAST(coalesce(nullif({width}, 0), 0.1) AS DOUBLE) AS w
        FROM (SELECT x, min(x) OVER () AS low, max(x) OVER () AS high FROM ({values_sql}))),
    counts AS (
        SELECT w, origin, greatest(ceil((x - origin) / w - 1e-8) - 1, 0) AS own_bin, count(*) AS n
        FROM (SELECT *, w / 2 + w * floor((low - w / 2) / w) AS origin FROM sized) GROUP BY ALL),
    bins AS (
        SELECT w, origin, CAST(unnest(range(CAST(max(own_bin) AS BIGINT) + 1)) AS {bin_type})
                   AS bin
        FROM counts GROUP BY w, origin)
    SELECT bins.*, n FROM bins LEFT JOIN counts ON bin = own_bin)
"""


def effect_histograms(cte_name: str) -> str:
    """Build a histogram per effect `kind` from the three CTEs `effects` defines for `cte_name`."""
    return " UNION ALL ".join(
        f"SELECT '{kind}' AS kind, * FROM"
        f" ({histogram(f'SELECT effect AS x FROM {cte_name}_{level}', '(high - low) / 19')})"
        for level, kind in enumerate(["movie", "user", "year"], start=1)
    )


def parse_number(field: str, sql_type: str = "BIGINT") -> str:
    """Build a SQL expression that strictly parses a text field as a BIGINT or a DOUBLE."""
    fraction_pattern = r"(\.[0-9]+)?" if sql_type == "DOUBLE" else ""
    return (
        f"CASE WHEN regexp_full_match({field}, ' *-?[0-9]{{1,18}}{fraction_pattern} *')"
        f" THEN CAST(trim({field}) AS {sql_type}) END"
    )


PARSED_RATINGS_CTE = f"""rating_fields AS (
    SELECT file_name,
           CASE WHEN len(string_split(line, '::')) = 4 THEN string_split(line, '::') END AS f
    FROM rating_lines),
parsed_ratings AS (
    SELECT file_name, {parse_number("f[1]")} AS user_id, {parse_number("f[2]")} AS movie_id,
           {parse_number("f[3]", "DOUBLE")} AS rating, {parse_number("f[4]")} AS ts,
           CASE WHEN f IS NULL THEN 'field_count'
                WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id' ELSE 'ok' END AS status
    FROM rating_fields)"""

PARSED_MOVIES_CTE = f"""parsed_movies AS (
    SELECT line_id, file_name, {parse_number("f[1]")} AS movie_id, coalesce(f[2], '') AS title,
           coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT *, string_split(line, '::') AS f FROM movie_lines))"""
