"""DuckDB SQL stating what the metric-log analytics return, over views ``metrics`` and ``experiments``.

Log order is (round_number ASC NULLS LAST, recorded_at, id).
"""

_LOG = "round_number ASC NULLS LAST, recorded_at, id"
_LIVE = "SELECT * FROM metrics WHERE experiment_id IN (SELECT id FROM experiments)"
_LAST = "ORDER BY round_number DESC NULLS FIRST, recorded_at DESC, id DESC"

EXPERIMENTS_WITH_METRICS = """
SELECT e.id, e.name, e.status, count(m.id) AS metric_count,
       coalesce(list(m.id ORDER BY m.id) FILTER (WHERE m.id IS NOT NULL), []) AS metric_ids
FROM experiments e LEFT JOIN metrics m ON m.experiment_id = e.id
GROUP BY e.id, e.name, e.status
"""

FILTER_METRICS = f"""
SELECT *, row_number() OVER (ORDER BY experiment_id, {_LOG}) AS position FROM metrics
"""

SPLIT_TIMELINE = """
WITH c AS (SELECT experiment_id, list(DISTINCT client_id ORDER BY client_id) AS clients FROM metrics
           WHERE context = 'client' AND client_id IS NOT NULL GROUP BY 1)
SELECT m.id, m.experiment_id,
       CASE WHEN m.context = 'client' AND m.client_id IS NOT NULL THEN 'client' ELSE 'timeline' END AS scope,
       coalesce(c.clients, []) AS clients
FROM metrics m LEFT JOIN c USING (experiment_id)
"""

METRIC_STATISTICS = f"""
SELECT experiment_id, name, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       count(*) AS count
FROM ({_LIVE}) GROUP BY 1, 2
"""

CLIENT_COMPARISON = f"""
WITH c AS (
  SELECT experiment_id, name, client_id, avg(value) AS mean_value, min(value) AS best_value,
         count(*) AS updates FROM ({_LIVE}) WHERE client_id IS NOT NULL GROUP BY 1, 2, 3),
l AS (
  SELECT experiment_id, name, client_id, value AS latest_value FROM ({_LIVE}) WHERE client_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY experiment_id, name, client_id {_LAST}) = 1)
SELECT c.experiment_id, c.name, c.client_id, mean_value, best_value, latest_value, updates,
       CAST(row_number() OVER (PARTITION BY c.experiment_id, c.name ORDER BY mean_value, c.client_id) AS INTEGER)
         AS mean_rank
FROM c JOIN l USING (experiment_id, name, client_id)
"""

CONTRIBUTION_VARIANCE = """
WITH pc AS (SELECT experiment_id, client_id, count(*) AS n FROM metrics
            WHERE context = 'client' AND client_id IS NOT NULL GROUP BY 1, 2),
pr AS (SELECT experiment_id, count(*) AS clients, var_pop(n) AS v FROM pc GROUP BY 1)
SELECT e.id AS experiment_id, coalesce(pr.clients, 0) AS clients,
       CASE WHEN pr.clients >= 2 THEN pr.v END AS variance
FROM experiments e LEFT JOIN pr ON pr.experiment_id = e.id
"""

ROUND_SUMMARY = f"""
SELECT experiment_id, name, CAST(coalesce(round_number, 0) AS INTEGER) AS round,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
       count(DISTINCT client_id) AS clients
FROM ({_LIVE}) GROUP BY 1, 2, 3
"""


CLIENT_CURVES = f"""
SELECT experiment_id, name, round_number, coalesce(client_id, 'aggregate') AS series, value
FROM ({_LIVE}) WHERE round_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment_id, name, round_number, coalesce(client_id, 'aggregate')
                           {_LAST}) = 1
"""


def _cell(alias: str, name: str, cond: str, first: bool = False) -> str:
    order = ("ORDER BY round_number ASC NULLS LAST, recorded_at, id" if first else _LAST)
    return (f"{alias} AS (SELECT experiment_id, CAST(coalesce(round_number, 0) AS INTEGER) AS epoch, value FROM "
            f"({_LIVE}) WHERE name = '{name}' AND ({cond}) QUALIFY row_number() OVER "
            f"(PARTITION BY experiment_id, coalesce(round_number, 0) {order}) = 1)")


_HIST_ERR = "context IN ('validation', 'centralized_test') OR context IS NULL"

HISTORY_TABLE = f"""
WITH {_cell('lo', 'loss', "context = 'training'")},
{_cell('r', 'rmse', _HIST_ERR)},
{_cell('ma', 'mae', _HIST_ERR)},
k AS (SELECT experiment_id, epoch FROM lo UNION SELECT experiment_id, epoch FROM r
      UNION SELECT experiment_id, epoch FROM ma)
SELECT k.experiment_id, k.epoch, lo.value AS loss, r.value AS rmse, ma.value AS mae
FROM k LEFT JOIN lo USING (experiment_id, epoch) LEFT JOIN r USING (experiment_id, epoch)
       LEFT JOIN ma USING (experiment_id, epoch)
"""

_PROG_ERR = ("client_id IS NULL OR context IN ('validation', 'centralized_test', 'client_aggregated') "
             "OR context IS NULL")

PROGRESS_TABLE = f"""
WITH {_cell('lt', 'loss', "context = 'training'")},
{_cell('lc', 'loss', "context = 'centralized_test'", first=True)},
{_cell('r', 'rmse', _PROG_ERR)},
{_cell('ma', 'mae', _PROG_ERR)},
k AS (SELECT experiment_id, epoch FROM lt UNION SELECT experiment_id, epoch FROM lc
      UNION SELECT experiment_id, epoch FROM r UNION SELECT experiment_id, epoch FROM ma)
SELECT k.experiment_id, k.epoch, coalesce(lt.value, lc.value) AS loss, r.value AS rmse, ma.value AS mae
FROM k LEFT JOIN lt USING (experiment_id, epoch) LEFT JOIN lc USING (experiment_id, epoch)
       LEFT JOIN r USING (experiment_id, epoch) LEFT JOIN ma USING (experiment_id, epoch)
"""

BEST_EPOCH = f"""
WITH h AS ({HISTORY_TABLE}),
b AS (SELECT experiment_id, epoch AS best FROM h WHERE rmse IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY rmse, epoch) = 1)
SELECT h.experiment_id, h.epoch, h.rmse, coalesce(h.epoch = b.best AND h.rmse IS NOT NULL, false) AS is_best
FROM h LEFT JOIN b USING (experiment_id)
"""

EPOCH_HISTORY = f"""
WITH rows AS (SELECT * FROM ({_LIVE}) WHERE context IN ('training', 'validation') AND round_number IS NOT NULL),
cells AS (SELECT experiment_id, context AS phase, round_number AS epoch, name, value FROM rows
          QUALIFY row_number() OVER (PARTITION BY experiment_id, context, round_number, name
                                     ORDER BY recorded_at DESC, id DESC) = 1),
runs AS (SELECT experiment_id, CAST(count(DISTINCT round_number) AS INTEGER) AS n_epochs,
                max(round_number) FILTER (WHERE context = 'validation') AS last_val FROM rows GROUP BY 1)
SELECT experiment_id, phase, epoch, name, value, n_epochs,
       coalesce(phase = 'validation' AND epoch = last_val, false) AS last_validation
FROM cells JOIN runs USING (experiment_id)
"""

FINAL_METRICS = f"""
WITH top AS (
  SELECT experiment_id, name, value FROM ({_LIVE}) WHERE name IN ('rmse', 'mae')
  QUALIFY row_number() OVER (PARTITION BY experiment_id, name
          ORDER BY coalesce(round_number, 0) DESC, round_number IS NULL DESC, recorded_at DESC, id DESC) = 1)
SELECT r.experiment_id, r.value AS final_rmse, m.value AS final_mae
FROM top r JOIN top m ON r.experiment_id = m.experiment_id AND r.name = 'rmse' AND m.name = 'mae'
"""

RUN_OUTCOME = f"""
WITH fed AS (SELECT id AS experiment_id, n_rounds FROM experiments WHERE experiment_type = 'federated'),
rows AS (SELECT m.* FROM metrics m JOIN fed USING (experiment_id)
         WHERE m.name IN ('rmse', 'mae') AND m.context IN ('centralized_test', 'client_aggregated')
           AND m.round_number >= 1 AND (fed.n_rounds IS NULL OR m.round_number <= fed.n_rounds)),
last AS (SELECT experiment_id, context, round_number, name, value FROM rows
         QUALIFY row_number() OVER (PARTITION BY experiment_id, context, round_number, name
                                    ORDER BY recorded_at DESC, id DESC) = 1),
pr AS (SELECT experiment_id, context, round_number,
              max(value) FILTER (WHERE name = 'rmse') AS rmse, max(value) FILTER (WHERE name = 'mae') AS mae
       FROM last GROUP BY 1, 2, 3),
src AS (SELECT experiment_id, CASE WHEN bool_or(context = 'centralized_test') THEN 'centralized_test'
                                   ELSE 'client_aggregated' END AS source
        FROM pr WHERE rmse IS NOT NULL GROUP BY 1),
s AS (SELECT pr.* FROM pr JOIN src ON pr.experiment_id = src.experiment_id AND pr.context = src.source),
best AS (SELECT experiment_id, round_number AS best_round, mae AS best_mae FROM s WHERE rmse IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY rmse, round_number) = 1),
agg AS (SELECT experiment_id, context AS source,
          arg_max(rmse, round_number) FILTER (WHERE rmse IS NOT NULL) AS final_rmse,
          arg_max(mae, round_number) FILTER (WHERE mae IS NOT NULL) AS final_mae,
          min(rmse) AS best_rmse,
          arg_min(rmse, round_number) FILTER (WHERE rmse IS NOT NULL) AS first_rmse
        FROM s GROUP BY 1, 2)
SELECT agg.experiment_id, source, final_rmse, final_mae, best_rmse, CAST(best_round AS INTEGER) AS best_round,
       best_mae, first_rmse - final_rmse AS improvement
FROM agg JOIN best USING (experiment_id)
"""

CONVERGENCE_SERIES = f"""
SELECT experiment_id, CAST(row_number() OVER (PARTITION BY experiment_id ORDER BY {_LOG}) AS INTEGER) AS position,
       round_number, value, id
FROM ({_LIVE}) WHERE name = 'rmse' AND round_number IS NOT NULL
"""

STREAM_METRICS = _LIVE

STREAM_CURVES = f"""
SELECT experiment_id, name, context, round_number, value, recorded_at FROM ({_LIVE})
WHERE round_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment_id, name, context, round_number
                           ORDER BY recorded_at DESC, id DESC) = 1
"""
