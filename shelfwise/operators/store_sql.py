"""DuckDB SQL stating what the run-store jobs return over the tables (default parameters)."""

APPEND_METRICS = """
SELECT m.id, e.id IS NOT NULL AND coalesce(trim(m.name), '') <> '' AS accepted,
       CASE WHEN e.id IS NULL THEN 'unknown_run' WHEN coalesce(trim(m.name), '') = '' THEN 'no_name' END AS reason
FROM metrics m LEFT JOIN experiments e ON e.id = m.experiment_id
"""

APPLY_TRANSITIONS = """
WITH cmds AS (SELECT DISTINCT ON (event_id) r.* FROM run_events r
              WHERE kind IN ('start', 'complete', 'fail') AND experiment_id IN (SELECT id FROM experiments)
              ORDER BY event_id),
c AS (SELECT cmds.*, e.status AS s0 FROM cmds JOIN experiments e ON e.id = cmds.experiment_id),
st AS (SELECT experiment_id, seq AS start_seq, event_id AS start_event FROM c
       WHERE kind = 'start' AND s0 = 'pending'
       QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY seq, event_id) = 1),
en AS (SELECT c.* FROM c LEFT JOIN st USING (experiment_id)
       WHERE c.kind IN ('complete', 'fail')
         AND (c.s0 = 'running' OR (c.s0 = 'pending' AND st.start_seq IS NOT NULL
              AND (c.seq, c.event_id) > (st.start_seq, st.start_event)))
       QUALIFY row_number() OVER (PARTITION BY c.experiment_id ORDER BY c.seq, c.event_id) = 1),
applied AS (SELECT experiment_id, start_event AS event_id FROM st UNION ALL SELECT experiment_id, event_id FROM en),
rej AS (SELECT experiment_id, count(*) AS n FROM cmds
        WHERE (experiment_id, event_id) NOT IN (SELECT (experiment_id, event_id) FROM applied) GROUP BY 1)
SELECT e.id,
  CASE WHEN en.kind = 'complete' THEN 'completed' WHEN en.kind = 'fail' THEN 'failed'
       WHEN st.start_event IS NOT NULL THEN 'running' ELSE e.status END AS status,
  CASE WHEN en.event_id IS NOT NULL THEN en.at ELSE e.completed_at END AS completed_at,
  CASE WHEN en.kind = 'complete' THEN en.rmse ELSE e.final_rmse END AS final_rmse,
  CASE WHEN en.kind = 'complete' THEN en.mae ELSE e.final_mae END AS final_mae,
  CASE WHEN en.kind = 'complete' THEN en.seconds ELSE e.training_time_seconds END AS training_time_seconds,
  coalesce(rej.n, 0) AS rejected
FROM experiments e LEFT JOIN st ON st.experiment_id = e.id LEFT JOIN en ON en.experiment_id = e.id
LEFT JOIN rej ON rej.experiment_id = e.id
"""

PURGE_FAILED_RUNS = """
WITH gone AS (SELECT id FROM experiments WHERE status = 'failed')
SELECT (SELECT count(*) FROM gone) AS runs_deleted,
       (SELECT count(*) FROM metrics WHERE experiment_id IN (SELECT id FROM gone)) AS metrics_deleted,
       (SELECT count(*) FROM experiments WHERE id NOT IN (SELECT id FROM gone)) AS runs_left,
       (SELECT count(*) FROM metrics WHERE experiment_id NOT IN (SELECT id FROM gone)) AS metrics_left
"""

SNAPSHOT_TABLES = """
SELECT 'experiments' AS table_name, count(*) AS rows FROM experiments
UNION ALL SELECT 'metrics', count(*) FROM metrics
"""

MIGRATE_METRICS = """
SELECT row_number() OVER (ORDER BY id) AS id, experiment_id, lower(name) AS name, value,
       CAST(coalesce(round_number, 0) AS INTEGER) AS round_number, recorded_at
FROM metrics WHERE experiment_id IN (SELECT id FROM experiments)
"""

# Applying the commands to the whole table: the end state of the streamed run table.
APPLY_TRANSITIONS_FULL = APPLY_TRANSITIONS
