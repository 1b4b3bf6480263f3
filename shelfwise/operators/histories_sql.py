"""DuckDB SQL stating what the history-document operators return, over ``run_histories``/``run_summaries``."""

_VALID = "SELECT path, body FROM run_histories WHERE json_valid(body) AND json_type(body, '$.history') = 'OBJECT'"

ALIGN_ROUNDS = f"""
WITH d AS ({_VALID}),
keys AS (SELECT path, s, unnest(json_keys(body, '$.history.' || s)) AS k
         FROM d, (VALUES ('centralized_eval'), ('client_eval'), ('train')) v(s)
         WHERE json_type(body, '$.history.' || s) = 'OBJECT'),
r AS (SELECT path, max(try_cast(k AS INTEGER)) AS rmax FROM keys GROUP BY 1),
g AS (SELECT d.path, d.body, unnest(range(1, r.rmax + 1)) AS round FROM d JOIN r USING (path) WHERE r.rmax >= 1)
SELECT path, CAST(round AS INTEGER) AS round,
  try_cast(json_extract(body, '$.history.centralized_eval."' || round || '".rmse') AS DOUBLE) AS test_rmse,
  try_cast(json_extract(body, '$.history.centralized_eval."' || round || '".mae') AS DOUBLE) AS test_mae,
  try_cast(json_extract(body, '$.history.centralized_eval."' || round || '".loss') AS DOUBLE) AS test_loss,
  try_cast(json_extract(body, '$.history.client_eval."' || round || '".rmse') AS DOUBLE) AS client_eval_rmse,
  try_cast(json_extract(body, '$.history.client_eval."' || round || '".mae') AS DOUBLE) AS client_eval_mae,
  try_cast(json_extract(body, '$.history.train."' || round || '".loss') AS DOUBLE) AS train_loss
FROM g
"""

HISTORY_TO_METRICS = f"""
WITH d AS ({_VALID}),
s AS (SELECT path, body, unnest(json_keys(body, '$.history')) AS section FROM d),
r AS (SELECT path, body, section, unnest(json_keys(body, '$.history."' || section || '"')) AS rk FROM s
      WHERE json_type(body, '$.history."' || section || '"') = 'OBJECT'),
c AS (SELECT path, body, section, rk,
             unnest(json_keys(body, '$.history."' || section || '"."' || rk || '"')) AS name FROM r
      WHERE json_type(body, '$.history."' || section || '"."' || rk || '"') = 'OBJECT')
SELECT path, section, try_cast(rk AS INTEGER) AS round_number, name,
       try_cast(json_extract(body, '$.history."' || section || '"."' || rk || '"."' || name || '"') AS DOUBLE) AS value,
       CASE WHEN section IN ('validation', 'training') THEN 'epoch_' ELSE 'round_' END || rk AS context
FROM c
WHERE ((section = 'validation' AND name IN ('rmse', 'mae')) OR (section = 'training' AND name = 'loss')
    OR (section = 'centralized_eval' AND name IN ('rmse', 'mae', 'loss')) OR (section = 'train' AND name = 'loss'))
  AND try_cast(json_extract(body, '$.history."' || section || '"."' || rk || '"."' || name || '"') AS DOUBLE)
      IS NOT NULL
"""
