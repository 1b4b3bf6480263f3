"""DuckDB SQL stating what the run-table analytics return (default parameters), over a view ``experiments``.

Comparisons list every run in creation order (ties by id); the first is the baseline.
"""

_COMPLETED = "SELECT * FROM experiments WHERE status = 'completed'"

FEDERATION_HISTOGRAMS = """
SELECT 'clients' AS dimension, coalesce(CAST(n_clients AS VARCHAR), 'Unknown') AS bucket, count(*) AS runs
FROM experiments WHERE experiment_type = 'federated' GROUP BY 2
UNION ALL
SELECT 'rounds', coalesce(CAST(n_rounds AS VARCHAR), 'Unknown'), count(*)
FROM experiments WHERE experiment_type = 'federated' GROUP BY 2
"""

_TYPE_MEANS = """
SELECT {cols} FROM experiments WHERE status = 'completed'
""".format(cols=", ".join(
    f"coalesce(avg(CASE WHEN experiment_type = '{t}' THEN coalesce({src}, 0) END), 0) AS {t}_{dst}"
    for t in ("centralized", "federated")
    for src, dst in (("final_rmse", "rmse"), ("final_mae", "mae"), ("training_time_seconds", "seconds"))))

SUMMARY_REPORT = f"""
WITH counts AS (
  SELECT count(*) AS total_runs, count(*) FILTER (WHERE status = 'completed') AS completed_runs,
         count(*) FILTER (WHERE experiment_type = 'centralized') AS centralized_runs,
         count(*) FILTER (WHERE experiment_type = 'federated') AS federated_runs FROM experiments),
means AS ({_TYPE_MEANS}),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY coalesce(final_rmse, 0), created_at DESC, id) AS INTEGER) AS position,
         id, name, final_rmse
  FROM ({_COMPLETED}) ORDER BY position LIMIT 5),
best AS (SELECT coalesce(list({{'position': position, 'id': id, 'name': name, 'final_rmse': final_rmse}}
                                ORDER BY position), []) AS best_runs FROM top)
SELECT total_runs, completed_runs, centralized_runs, federated_runs,
       centralized_rmse, centralized_mae, centralized_seconds, federated_rmse, federated_mae, federated_seconds,
       best_runs
FROM counts, means, best
"""

LEADERBOARD = f"""
SELECT CAST(row_number() OVER (ORDER BY coalesce(final_rmse, 0), created_at DESC, id) AS INTEGER) AS rank,
       id, name, experiment_type, final_rmse, final_mae, training_time_seconds, created_at
FROM ({_COMPLETED}) QUALIFY rank <= 10
"""


def _fixed(col: str, d: int) -> str:
    return f"coalesce(CAST(CAST(round(CAST({col} AS DECIMAL(38,18)), {d}) AS DECIMAL(38,{d})) AS VARCHAR), 'N/A')"


EXPORT_LEADERBOARD = f"""
SELECT CAST(rank AS VARCHAR) AS rank, name, experiment_type,
       {_fixed('final_rmse', 4)} AS final_rmse, {_fixed('final_mae', 4)} AS final_mae,
       {_fixed('training_time_seconds', 2)} AS training_time_seconds
FROM ({LEADERBOARD})
"""

_CHOSEN = """
chosen AS (SELECT CAST(row_number() OVER (ORDER BY created_at, id) AS INTEGER) AS position, * FROM experiments),
base AS (SELECT * FROM chosen WHERE position = 1)
"""

COMPARE_ACCURACY = f"""
WITH {_CHOSEN},
long AS (
  SELECT c.position, c.id, 'rmse' AS metric, c.final_rmse AS value, b.final_rmse AS baseline FROM chosen c, base b
  UNION ALL
  SELECT c.position, c.id, 'mae', c.final_mae, b.final_mae FROM chosen c, base b),
d AS (SELECT *, CASE WHEN value IS NOT NULL AND baseline IS NOT NULL AND baseline <> 0
                     THEN 100.0 * (value - baseline) / baseline END AS delta_pct FROM long)
SELECT position, id, metric, value, baseline, delta_pct,
       CASE WHEN delta_pct IS NULL OR abs(delta_pct) < 0.5 THEN 'same' WHEN delta_pct < 0 THEN 'better'
            ELSE 'worse' END AS verdict
FROM d
"""

COMPARE_DURATION = f"""
WITH {_CHOSEN},
d AS (SELECT c.position, c.id, c.training_time_seconds AS seconds,
             CASE WHEN c.training_time_seconds IS NOT NULL AND b.training_time_seconds IS NOT NULL
                   AND b.training_time_seconds <> 0
                  THEN 100.0 * (c.training_time_seconds - b.training_time_seconds) / b.training_time_seconds
             END AS delta_pct
      FROM chosen c, base b),
f AS (SELECT position AS fastest_position FROM d
      ORDER BY seconds IS NULL, seconds, position LIMIT 1),
t AS (SELECT *, CAST(floor(seconds) AS BIGINT) AS total FROM d)
SELECT position, id, seconds, delta_pct,
       CASE WHEN delta_pct IS NULL OR abs(delta_pct) < 0.5 THEN 'same' WHEN delta_pct < 0 THEN 'better'
            ELSE 'worse' END AS verdict,
       position = fastest_position AS fastest,
       CASE WHEN seconds IS NULL THEN NULL
            WHEN total >= 3600 THEN printf('%dh %dm %ds', total // 3600, (total % 3600) // 60, total % 60)
            WHEN total >= 60 THEN printf('%dm %ds', total // 60, total % 60)
            ELSE printf('%ds', total) END AS duration
FROM t, f
"""

COMPARE_SCALE = f"""
WITH {_CHOSEN.replace('FROM experiments', "FROM experiments WHERE experiment_type = 'federated'")}
SELECT c.position, c.id, c.n_clients, c.n_rounds,
       CASE WHEN c.n_clients IS NOT NULL AND b.n_clients IS NOT NULL AND b.n_clients <> 0
            THEN 100.0 * (c.n_clients - b.n_clients) / b.n_clients END AS clients_delta_pct,
       CASE WHEN c.n_rounds IS NOT NULL AND b.n_rounds IS NOT NULL AND b.n_rounds <> 0
            THEN 100.0 * (c.n_rounds - b.n_rounds) / b.n_rounds END AS rounds_delta_pct,
       CASE WHEN coalesce(c.n_rounds, 1) = 0 THEN 0.0
            ELSE 100.0 * coalesce(c.final_rmse, 0) / coalesce(c.n_rounds, 1) END AS efficiency
FROM chosen c, base b
"""

FILTER_EXPERIMENTS = """
SELECT *, CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INTEGER) AS position FROM experiments
"""

SEARCH_EXPERIMENTS = """
SELECT id, name, experiment_type, status, created_at FROM experiments
WHERE strpos(lower(name), lower('{query}')) > 0
"""

AUDIT_EXPERIMENTS = r"""
WITH e AS (
  SELECT *, json_valid(config) AND json_type(config) = 'OBJECT' AS is_obj,
         try_cast(json_extract(config, '$.n_factors') AS DOUBLE) AS nf,
         try_cast(json_extract(config, '$.learning_rate') AS DOUBLE) AS lr,
         try_cast(json_extract(config, '$.regularization') AS DOUBLE) AS reg,
         try_cast(json_extract(config, '$.n_epochs') AS DOUBLE) AS ep,
         try_cast(json_extract(config, '$.batch_size') AS DOUBLE) AS bs,
         experiment_type = 'federated' AS fed
  FROM experiments),
r AS (
  SELECT id, unnest([
    CASE WHEN regexp_replace(name, '^\s+|\s+$', '', 'g') = '' THEN 'blank_name' END,
    CASE WHEN length(name) > 100 THEN 'name_too_long' END,
    CASE WHEN NOT is_obj THEN 'bad_config' END,
    CASE WHEN is_obj AND (nf < 1 OR nf > 200) THEN 'bad_n_factors' END,
    CASE WHEN is_obj AND (lr <= 0 OR lr > 1) THEN 'bad_learning_rate' END,
    CASE WHEN is_obj AND (reg < 0 OR reg > 1) THEN 'bad_regularization' END,
    CASE WHEN is_obj AND ep <= 0 THEN 'bad_n_epochs' END,
    CASE WHEN is_obj AND bs <= 0 THEN 'bad_batch_size' END,
    CASE WHEN fed AND (n_clients < 2 OR n_clients > 100) THEN 'bad_n_clients' END,
    CASE WHEN fed AND (n_rounds < 1 OR n_rounds > 500) THEN 'bad_n_rounds' END,
    CASE WHEN final_rmse < 0 THEN 'bad_final_rmse' END,
    CASE WHEN final_mae < 0 THEN 'bad_final_mae' END,
    CASE WHEN training_time_seconds <= 0 THEN 'bad_training_time' END]) AS rule
  FROM e)
SELECT id, rule FROM r WHERE rule IS NOT NULL
"""

DECODE_EXPERIMENTS = """
WITH e AS (
  SELECT *, json_valid(config) AND json_type(config) = 'OBJECT' AS is_obj FROM experiments),
v AS (
  SELECT *,
    CASE WHEN is_obj THEN try_cast(json_extract(config, '$.n_factors') AS DOUBLE) END AS nf,
    CASE WHEN is_obj THEN try_cast(json_extract(config, '$.n_epochs') AS DOUBLE) END AS ep,
    CASE WHEN is_obj THEN try_cast(json_extract(config, '$.batch_size') AS DOUBLE) END AS bs,
    CASE WHEN is_obj THEN try_cast(json_extract(config, '$.learning_rate') AS DOUBLE) END AS lr,
    CASE WHEN is_obj THEN try_cast(json_extract(config, '$.regularization') AS DOUBLE) END AS reg
  FROM e)
SELECT id, name, experiment_type, status,
  CASE WHEN microsecond(created_at) % 1000000 = 0 THEN strftime(created_at, '%Y-%m-%dT%H:%M:%S')
       ELSE strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f') END AS created_at,
  CASE WHEN completed_at IS NULL THEN NULL
       WHEN microsecond(completed_at) % 1000000 = 0 THEN strftime(completed_at, '%Y-%m-%dT%H:%M:%S')
       ELSE strftime(completed_at, '%Y-%m-%dT%H:%M:%S.%f') END AS completed_at,
  CASE WHEN nf = floor(nf) THEN CAST(nf AS INTEGER) END AS n_factors,
  CASE WHEN ep = floor(ep) THEN CAST(ep AS INTEGER) END AS n_epochs,
  CASE WHEN bs = floor(bs) THEN CAST(bs AS INTEGER) END AS batch_size,
  lr AS learning_rate, reg AS regularization,
  final_rmse,
  CASE WHEN final_rmse IS NOT NULL THEN coalesce(final_mae, 0) END AS final_mae,
  CASE WHEN final_rmse IS NOT NULL THEN coalesce(training_time_seconds, 0) END AS training_time_seconds,
  CASE WHEN experiment_type = 'federated' THEN coalesce(nullif(n_clients, 0), 5) END AS n_clients,
  CASE WHEN experiment_type = 'federated' THEN coalesce(nullif(n_rounds, 0), 10) END AS n_rounds,
  aggregation_strategy
FROM v
"""

RECENT_EXPERIMENTS = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INTEGER) AS position,
       id, name, experiment_type, status, created_at
FROM experiments QUALIFY position <= 5
"""

STATUS_COUNTS = """
SELECT count(*) AS total, count(*) FILTER (WHERE status = 'running') AS running,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       count(*) FILTER (WHERE status = 'failed') AS failed
FROM experiments
"""

OVERVIEW = f"""
SELECT count(*) AS completed, coalesce(avg(coalesce(final_rmse, 0)), 0) AS mean_rmse,
       coalesce(min(nullif(final_rmse, 0)), 0) AS best_rmse,
       coalesce(avg(coalesce(training_time_seconds, 0)), 0) AS mean_time
FROM ({_COMPLETED})
"""

TYPE_DISTRIBUTION = """
SELECT experiment_type, count(*) AS runs, 100.0 * count(*) / (SELECT count(*) FROM experiments) AS share_pct
FROM experiments GROUP BY experiment_type
"""

TYPE_ACCURACY = f"""
SELECT centralized_rmse, centralized_mae, federated_rmse, federated_mae,
       CASE WHEN centralized_rmse > 0 THEN 100.0 * (federated_rmse - centralized_rmse) / centralized_rmse ELSE 0 END
         AS gap_pct,
       CASE WHEN centralized_rmse > 0 AND federated_rmse > 0 THEN
            CASE WHEN 100.0 * (federated_rmse - centralized_rmse) / centralized_rmse < 0 THEN 'federated'
                 ELSE 'centralized' END END AS winner
FROM ({_TYPE_MEANS})
"""

TYPE_DURATION = """
WITH t(experiment_type) AS (VALUES ('centralized'), ('federated')),
s AS (SELECT experiment_type, count(*) AS runs, avg(coalesce(training_time_seconds, 0)) AS m,
             min(coalesce(training_time_seconds, 0)) AS lo, max(coalesce(training_time_seconds, 0)) AS hi
      FROM experiments WHERE status = 'completed' GROUP BY 1)
SELECT t.experiment_type, coalesce(runs, 0) AS runs,
       CAST(round(CAST(coalesce(m, 0) AS DECIMAL(38,18)), 2) AS DOUBLE) AS mean_seconds,
       CAST(round(CAST(coalesce(lo, 0) AS DECIMAL(38,18)), 2) AS DOUBLE) AS min_seconds,
       CAST(round(CAST(coalesce(hi, 0) AS DECIMAL(38,18)), 2) AS DOUBLE) AS max_seconds
FROM t LEFT JOIN s USING (experiment_type)
"""
