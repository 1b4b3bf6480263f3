"""DuckDB SQL stating what the federated table operators return."""

WEIGHTED_CLIENT_METRICS = """
WITH r AS (SELECT *, CAST(coalesce(num_examples, 1) AS DOUBLE) AS w FROM client_replies WHERE ok),
a AS (SELECT experiment_id, round, sum(coalesce(num_examples, 1)) AS total_examples,
             sum(CASE WHEN eval_rmse IS NOT NULL THEN w * eval_rmse ELSE 0 END) AS rs,
             sum(CASE WHEN eval_rmse IS NOT NULL THEN w * coalesce(eval_mae, 0) ELSE 0 END) AS ms,
             sum(CASE WHEN eval_rmse IS NOT NULL THEN w * coalesce(eval_loss, 0)
                      ELSE w * coalesce(train_loss, 0) END) AS ls
      FROM r GROUP BY 1, 2)
SELECT experiment_id, round, CAST(total_examples AS BIGINT) AS total_examples,
       CASE WHEN rs > 0 THEN rs / total_examples END AS rmse,
       CASE WHEN rs > 0 THEN ms / total_examples END AS mae,
       CASE WHEN ls > 0 THEN ls / total_examples END AS loss
FROM a WHERE total_examples <> 0
"""

SPLIT_PARAMETERS = """
SELECT experiment_id, round, client_id, side, idx,
       CASE WHEN side IN ('global', 'item') THEN 'shared' WHEN side = 'user' THEN 'private' END AS part
FROM parameters
"""

MODEL_SUMMARY = """
WITH a AS (SELECT experiment_id, round, count(*) FILTER (WHERE side = 'user') AS n_users,
                  count(*) FILTER (WHERE side = 'item') AS n_items,
                  max(len(factors)) FILTER (WHERE side = 'item') AS n_factors,
                  max(bias) FILTER (WHERE side = 'global') AS global_mean
           FROM parameters WHERE client_id IS NULL GROUP BY 1, 2)
SELECT experiment_id, round, n_users, n_items, CAST(n_factors AS INTEGER) AS n_factors, global_mean,
       1 + n_items * (coalesce(n_factors, 0) + 1) AS shared_params,
       n_users * (coalesce(n_factors, 0) + 1) AS private_params,
       1 + n_items * (coalesce(n_factors, 0) + 1) + n_users * (coalesce(n_factors, 0) + 1) AS total_params
FROM a
"""

AVERAGE_PARAMETERS = """
WITH up AS (SELECT p.*, CAST(coalesce(r.num_examples, 1) AS DOUBLE) AS w
            FROM parameters p LEFT JOIN client_replies r USING (experiment_id, round, client_id)
            WHERE p.client_id IS NOT NULL AND p.side IN ('global', 'item') AND coalesce(r.ok, true)),
k AS (SELECT experiment_id, round, count(DISTINCT client_id) AS n FROM up GROUP BY 1, 2),
cover AS (SELECT experiment_id, round, side, idx, len(factors) AS l, count(DISTINCT client_id) AS c
          FROM up GROUP BY 1, 2, 3, 4, 5),
broken AS (SELECT DISTINCT experiment_id, round FROM cover JOIN k USING (experiment_id, round) WHERE c <> n),
good AS (SELECT * FROM up WHERE (experiment_id, round) NOT IN (SELECT (experiment_id, round) FROM broken)),
b AS (SELECT experiment_id, round, side, idx,
             CASE WHEN sum(w) <> 0 THEN sum(w * bias) / sum(w) END AS bias, max(len(factors)) AS l
      FROM good GROUP BY 1, 2, 3, 4),
e AS (SELECT experiment_id, round, side, idx, pos,
             CASE WHEN sum(w) <> 0 THEN sum(w * x) / sum(w) END AS v
      FROM (SELECT experiment_id, round, side, idx, w, unnest(factors) AS x,
                   generate_subscripts(factors, 1) AS pos FROM good)
      GROUP BY 1, 2, 3, 4, 5),
f AS (SELECT experiment_id, round, side, idx, list(v ORDER BY pos) AS factors FROM e GROUP BY 1, 2, 3, 4)
SELECT b.experiment_id, b.round, b.side, b.idx, b.bias,
       CASE WHEN b.l = 0 THEN CAST([] AS DOUBLE[]) ELSE f.factors END AS factors
FROM b LEFT JOIN f USING (experiment_id, round, side, idx)
"""

MERGE_PARAMETERS = """
WITH single AS (SELECT * FROM parameters QUALIFY row_number() OVER (
    PARTITION BY experiment_id, round, client_id, side, idx ORDER BY bias DESC, factors DESC) = 1),
server AS (SELECT * FROM single WHERE client_id IS NULL),
own AS (SELECT * FROM single WHERE client_id IS NOT NULL),
clients AS (SELECT DISTINCT experiment_id, round, client_id FROM own)
SELECT s.experiment_id, s.round, c.client_id, s.side, s.idx,
       CASE WHEN o.idx IS NOT NULL THEN o.bias ELSE s.bias END AS bias,
       CASE WHEN o.idx IS NOT NULL THEN o.factors ELSE s.factors END AS factors,
       CASE WHEN o.idx IS NOT NULL THEN 'client' ELSE 'server' END AS source
FROM server s JOIN clients c ON s.experiment_id = c.experiment_id AND s.round = c.round
LEFT JOIN own o ON o.experiment_id = s.experiment_id AND o.round = s.round AND o.client_id = c.client_id
               AND o.side = s.side AND o.idx = s.idx
"""
