"""Shared common table expressions (CTEs) for building the jobs' reference SQL (DuckDB dialect).

The queries favour simplicity over scalability, so that they verify the Spark plans independently rather than
duplicate their logic.
"""

USABLE_PREDICATE = "user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)"

HISTORY_CTE = f"history AS (SELECT * FROM ratings WHERE {USABLE_PREDICATE})"
EVENTS_CTE = f"feed AS (SELECT DISTINCT * FROM rating_feed WHERE {USABLE_PREDICATE})"
TITLES_CTE = (
    "titles AS (SELECT item_id, min(title) AS title FROM movies GROUP BY item_id)"
)
GENRES_CTE = """item_genres AS (
    SELECT DISTINCT item_id, trim(piece, ' ') AS genre
    FROM (SELECT item_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE trim(piece, ' ') <> '')"""
GRID_CTE = "grid AS (SELECT step::DOUBLE / 4 AS lam FROM range(41) AS steps(step))"


def model(train_table: str = "history", lam: float | str = 3, prefix: str = "") -> str:
    """Build the additive model's ``overall``, ``item_fx`` and ``user_fx`` CTEs, each prefixed with ``prefix``."""
    return f"""{prefix}overall AS (SELECT avg(rating) AS mu, count(*) AS n_fitted FROM {train_table}),
    {prefix}item_fx AS (
        SELECT item_id, count(*) AS n_i, sum(rating - mu) AS s, sum(rating - mu) / (count(*) + {lam}) AS b_i
        FROM {train_table}, {prefix}overall GROUP BY item_id),
    {prefix}user_fx AS (
        SELECT user_id, count(*) AS n_u, sum(rating - mu - b_i) / (count(*) + {lam}) AS b_u
        FROM {train_table} JOIN {prefix}item_fx USING (item_id), {prefix}overall GROUP BY user_id)"""


def scored(source_table: str, prefix: str = "") -> str:
    """Build the ``{prefix}scored`` CTE, which adds predictions from the model with the same prefix."""
    return f"""{prefix}scored AS (
        SELECT *, mu + b_i + b_u AS pred, mu + coalesce(b_i, 0) + coalesce(b_u, 0) AS fallback_pred
        FROM {source_table} LEFT JOIN {prefix}item_fx USING (item_id) LEFT JOIN {prefix}user_fx USING (user_id),
             {prefix}overall)"""


def rmse(prediction_expr: str) -> str:
    """Build an aggregate expression for the root mean squared error of ``prediction_expr``."""
    return f"sqrt(avg(pow(rating - ({prediction_expr}), 2)))"


def identified(ratings_table: str = "history") -> str:
    """Build the ``identified`` CTE, which adds a unique ``rating_id`` to each rating."""
    return f"""identified AS MATERIALIZED (
        SELECT concat_ws(':', user_id, item_id, row_number() OVER (
                   PARTITION BY user_id, item_id ORDER BY rated_at NULLS FIRST, rating)) AS rating_id,
               user_id, item_id, rating, rated_at
        FROM {ratings_table})"""


def strata_cte(name: str, source_table: str) -> str:
    """Build the CTE ``name``, which adds the quartile ``breaks`` and each row's ``stratum``."""
    return f"""{name} AS (
        SELECT *, greatest(1, len(list_filter(breaks, lambda edge: edge < rating)))::INT AS stratum
        FROM {source_table}, (SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS breaks
                      FROM {source_table}))"""


def holdout_cte(name: str, source_table: str, percent: int, seed: int) -> str:
    """Build the stratified holdout CTE ``name``, which adds ``stratum``, ``held`` and ``known``.

    ``source_table`` must have a ``rating_id`` column.
    """
    return f"""{strata_cte(f"{name}_bands", source_table)},
    {name}_sides AS MATERIALIZED (
        SELECT rating_id, user_id, item_id, rating, rated_at, stratum,
               row_number() OVER (PARTITION BY stratum ORDER BY md5('{seed}:' || rating_id), rating_id)
                   <= ({percent} * count(*) OVER (PARTITION BY stratum) + 99) // 100 AS held
        FROM {name}_bands),
    {name} AS MATERIALIZED (
        SELECT *, user_id IN (SELECT user_id FROM {name}_sides WHERE NOT held)
                  AND item_id IN (SELECT item_id FROM {name}_sides WHERE NOT held) AS known
        FROM {name}_sides)"""


def nested_split(
    ratings_table: str = "history",
    first: tuple[int, int] = (10, 1),
    second: tuple[int, int] = (20, 2),
) -> str:
    """Build the ``labelled``, ``train``, ``test``, ``dev`` and ``validation`` CTEs.

    ``first`` and ``second`` are the ``(percent, seed)`` of the validation and test samples, respectively.
    """
    columns = "rating_id, user_id, item_id, rating, rated_at"
    return f"""{identified(ratings_table)}, {holdout_cte("first_draw", "identified", *first)},
    validation AS (SELECT {columns} FROM first_draw WHERE held AND known),
    dev AS (SELECT {columns} FROM first_draw WHERE NOT (held AND known)),
    {holdout_cte("second_draw", "dev", *second)},
    labelled AS MATERIALIZED (
        SELECT *, 'validation' AS split FROM validation UNION ALL
        SELECT {columns}, CASE WHEN NOT held THEN 'train' WHEN known THEN 'test' ELSE 'dropped' END FROM second_draw),
    train AS (SELECT * FROM labelled WHERE split = 'train'),
    test AS (SELECT * FROM labelled WHERE split = 'test')"""


def sweep_cte(name: str, train_table: str, test_table: str) -> str:
    """Build the CTE ``name``, which fits and evaluates a separate model for each penalty in ``grid``.

    Its columns are ``lam, n_scored, rmse_mean, rmse_item, rmse``.
    """
    return f"""{name}_items AS (
        SELECT lam, item_id, mu, sum(rating - mu) / (count(*) + lam) AS b_i
        FROM {train_table}, grid, (SELECT avg(rating) AS mu FROM {train_table}) GROUP BY lam, item_id, mu),
    {name}_users AS (
        SELECT lam, user_id, sum(rating - mu - b_i) / (count(*) + lam) AS b_u
        FROM {train_table} JOIN {name}_items USING (item_id) GROUP BY lam, user_id),
    {name} AS MATERIALIZED (
        SELECT lam, count(rating) AS n_scored, {rmse("mu")} AS rmse_mean, {rmse("mu + b_i")} AS rmse_item,
               {rmse("mu + b_i + b_u")} AS rmse
        FROM grid LEFT JOIN (
            SELECT * FROM {test_table} JOIN {name}_items USING (item_id) JOIN {name}_users USING (lam, user_id)) USING (lam)
        GROUP BY lam)"""


def is_best(error_expr: str, tie_breakers: str = "lam") -> str:
    """Build a predicate that is true for the row with the lowest non-null error."""
    return f"({error_expr} IS NOT NULL AND row_number() OVER (ORDER BY round({error_expr}, 9) NULLS LAST, {tie_breakers}) = 1)"


def histogram_sql(values_query: str, bins: int, min_values: int = 1) -> str:
    """Build a histogram query returning ``bin, lower, upper, n`` from a query with a single column ``x``."""
    return f"""
    WITH points AS MATERIALIZED ({values_query}),
    extent AS (SELECT min(x) AS low, max(x) AS high FROM points HAVING count(*) >= {min_values}),
    layout AS (SELECT (high - low) / {bins - 1} AS w, (floor(low / w - 0.5) + 0.5) * w AS origin
               FROM extent WHERE high - low >= 1e-12)
    SELECT bin::INT AS bin, origin + (bin - 1) * w AS lower, origin + bin * w AS upper,
           count(*) FILTER (greatest(1, ceil((x - origin) / w - 1e-8)) = bin) AS n
    FROM layout, points, range(1, {bins + 1}) AS numbers(bin) GROUP BY ALL
    UNION ALL SELECT 1, low, high, (SELECT count(*) FROM points) FROM extent WHERE high - low < 1e-12"""


def _parse_field_sql(field_expr: str, pattern: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({field_expr}, ' '), '{pattern}') THEN try_cast(trim({field_expr}) AS {data_type}) END"


PARSED_RATINGS_CTE = f"""parsed_ratings AS (
    SELECT file_name, line_text,
           {_parse_field_sql("fields[1]", "[0-9]{1,18}", "BIGINT")} AS user_id,
           {_parse_field_sql("fields[2]", "[0-9]{1,18}", "BIGINT")} AS item_id,
           {_parse_field_sql("fields[3]", "[0-9]{1,9}([.][0-9]+)?", "DOUBLE")} AS rating,
           make_timestamp({_parse_field_sql("fields[4]", "[0-9]{1,10}", "BIGINT")} * 1000000) AS rated_at,
           user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AS accepted
    FROM (SELECT *, if(len(string_split(line_text, '::')) = 4, string_split(line_text, '::'), NULL) AS fields
          FROM rating_lines))"""

PARSED_MOVIES_CTE = f"""parsed_movies AS (
    SELECT file_name, line_no, {_parse_field_sql("fields[1]", "[0-9]{1,18}", "BIGINT")} AS item_id,
           coalesce(fields[2], '') AS title, coalesce(array_to_string(fields[3:], '::'), '') AS genres
    FROM (SELECT *, string_split(line_text, '::') AS fields FROM movie_lines))"""
