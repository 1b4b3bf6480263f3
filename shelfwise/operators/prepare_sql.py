"""DuckDB SQL stating what the preparation queries return, over views named after the tables.

The k-core is written out as 20 explicit passes, so the SQL needs no loop.
"""

from __future__ import annotations

_TRIMMED = r"regexp_replace(rating, '^\s+|\s+$', '', 'g')"
_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

FINITE_RATINGS = f"""
SELECT user_id, book_id, try_cast({_TRIMMED} AS DOUBLE) AS rating
FROM interactions
WHERE regexp_full_match({_TRIMMED}, {_DECIMAL}) AND isfinite(try_cast({_TRIMMED} AS DOUBLE))
"""


def _core_ctes(k: int = 20, passes: int = 20) -> str:
    ctes = [f"finite AS ({FINITE_RATINGS})", "p0 AS (SELECT * FROM finite WHERE rating > 0)"]
    for i in range(1, passes + 1):
        ctes.append(
            f"u{i} AS (SELECT * FROM p{i - 1} WHERE user_id IN "
            f"(SELECT user_id FROM p{i - 1} GROUP BY user_id HAVING count(*) >= {k}))")
        ctes.append(
            f"p{i} AS (SELECT * FROM u{i} WHERE book_id IN "
            f"(SELECT book_id FROM u{i} GROUP BY book_id HAVING count(*) >= {k}))")
    counts = " UNION ALL ".join(f"SELECT {i} AS pass, (SELECT count(*) FROM p{i}) AS n" for i in range(0, passes + 1))
    ctes.append(f"counts AS ({counts})")
    ctes.append(
        "conv AS (SELECT min(c.pass) AS first_equal FROM counts c JOIN counts d "
        "ON c.pass = d.pass + 1 AND c.n = d.n)")
    ctes.append(
        f"run AS (SELECT CAST(coalesce(first_equal, {passes}) AS INTEGER) AS passes, "
        "first_equal IS NOT NULL AS converged FROM conv)")
    ctes.append(f"core AS (SELECT * FROM p{passes})")
    return "WITH " + ",\n".join(ctes)


K_CORE_ROWS = _core_ctes() + """
SELECT user_id, book_id, rating, passes, converged FROM core CROSS JOIN run
"""

CORE_STATISTICS = _core_ctes() + """,
b AS (SELECT count(*) AS original_ratings, count(DISTINCT user_id) AS original_users,
             count(DISTINCT book_id) AS original_items FROM finite),
a AS (SELECT count(*) AS filtered_ratings, count(DISTINCT user_id) AS filtered_users,
             count(DISTINCT book_id) AS filtered_items, avg(rating) AS m, stddev_samp(rating) AS s,
             min(rating) AS lo, max(rating) AS hi FROM core),
j AS (SELECT *, CAST(round(CAST(1 - filtered_ratings / (filtered_users * filtered_items) AS DECIMAL(38,18)), 6) AS DOUBLE)
                 AS sparsity FROM b CROSS JOIN a)
SELECT original_ratings, original_users, original_items, filtered_ratings, filtered_users, filtered_items,
       sparsity,
       CAST(round(CAST(m AS DECIMAL(38,18)), 4) AS DOUBLE) AS rating_mean,
       CAST(round(CAST(s AS DECIMAL(38,18)), 4) AS DOUBLE) AS rating_std,
       CAST(trunc(lo) AS INTEGER) AS rating_min, CAST(trunc(hi) AS INTEGER) AS rating_max,
       CAST(CAST(round(CAST(sparsity * 100 AS DECIMAL(38,18)), 2) AS DECIMAL(38,2)) AS VARCHAR) || '%' AS sparsity_pct,
       CAST(CAST(round(CAST((1 - sparsity) * 100 AS DECIMAL(38,18)), 4) AS DECIMAL(38,4)) AS VARCHAR) || '%' AS density_pct,
       CASE WHEN filtered_ratings > 0 THEN CAST(CAST(round(CAST(100.0 * filtered_ratings / original_ratings
            AS DECIMAL(38,18)), 2) AS DECIMAL(38,2)) AS VARCHAR) || '%' END AS retention_pct
FROM j
"""

CORE_RETENTION = _core_ctes() + """,
b AS (SELECT count(*) AS r, count(DISTINCT user_id) AS u, count(DISTINCT book_id) AS i FROM finite),
a AS (SELECT count(*) AS r, count(DISTINCT user_id) AS u, count(DISTINCT book_id) AS i FROM core)
SELECT 'ratings' AS measure, b.r AS before, a.r AS after, CASE WHEN b.r > 0 THEN 100.0 * a.r / b.r END AS kept_pct FROM b, a
UNION ALL
SELECT 'users', b.u, a.u, CASE WHEN b.u > 0 THEN 100.0 * a.u / b.u END FROM b, a
UNION ALL
SELECT 'items', b.i, a.i, CASE WHEN b.i > 0 THEN 100.0 * a.i / b.i END FROM b, a
"""

REJECTED_RATINGS = f"""
SELECT user_id, book_id, rating AS raw_rating,
       CASE WHEN rating IS NULL OR {_TRIMMED} = '' THEN 'missing'
            WHEN NOT regexp_full_match({_TRIMMED}, {_DECIMAL})
                 OR NOT isfinite(try_cast({_TRIMMED} AS DOUBLE)) THEN 'unparseable'
            ELSE 'not_positive' END AS reason
FROM interactions
WHERE rating IS NULL OR {_TRIMMED} = ''
   OR NOT regexp_full_match({_TRIMMED}, {_DECIMAL})
   OR NOT isfinite(try_cast({_TRIMMED} AS DOUBLE))
   OR try_cast({_TRIMMED} AS DOUBLE) <= 0
"""

RATING_HISTOGRAM = _core_ctes() + """,
e AS (SELECT * FROM finite WHERE rating > 0),
b AS (SELECT rating, count(*) AS before_count FROM e GROUP BY rating),
a AS (SELECT rating, count(*) AS after_count FROM core GROUP BY rating),
t AS (SELECT (SELECT count(*) FROM e) AS bt, (SELECT count(*) FROM core) AS at)
SELECT b.rating, b.before_count, coalesce(a.after_count, 0) AS after_count,
       b.before_count / t.bt AS before_share,
       CASE WHEN t.at > 0 THEN coalesce(a.after_count, 0) / t.at END AS after_share
FROM b LEFT JOIN a ON a.rating = b.rating CROSS JOIN t
"""

ITEM_POPULARITY = _core_ctes() + """,
per_item AS (SELECT book_id, count(*) AS ratings, avg(rating) AS rating_mean FROM core GROUP BY book_id)
SELECT book_id, ratings, rating_mean, ratings / (SELECT count(*) FROM core) AS share,
       row_number() OVER (ORDER BY ratings DESC, book_id ASC) AS popularity_rank
FROM per_item
"""

SIMILAR_BOOKS = _core_ctes() + """,
own AS (SELECT user_id, book_id, avg(rating) AS r FROM core GROUP BY ALL),
v AS (SELECT user_id, book_id, round(r - avg(r) OVER (PARTITION BY user_id), 12) AS x FROM own),
norm AS (SELECT book_id, sqrt(sum(x * x)) AS size FROM v GROUP BY ALL),
pair AS (SELECT a.book_id AS book_id, b.book_id AS similar_book_id, sum(a.x * b.x) AS dot, count(*) AS readers
         FROM v a JOIN v b ON a.user_id = b.user_id AND a.book_id <> b.book_id GROUP BY ALL),
alike AS (SELECT p.book_id, similar_book_id, round(dot / (m.size * n.size), 9) AS similarity, readers
          FROM pair p JOIN norm m ON p.book_id = m.book_id JOIN norm n ON similar_book_id = n.book_id WHERE dot > 0)
SELECT book_id, CAST(row_number() OVER (PARTITION BY book_id ORDER BY similarity DESC, similar_book_id) AS INTEGER) AS rank,
       similar_book_id, similarity, readers
FROM alike WHERE similarity > 0 QUALIFY rank <= 10
"""
