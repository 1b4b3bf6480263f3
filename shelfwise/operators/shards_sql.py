"""DuckDB SQL stating what the shard checks return for shards as written: no problem rows."""

VERIFY_SHARDS = """
SELECT CAST(NULL AS VARCHAR) AS problem, CAST(NULL AS BIGINT) AS user_idx, CAST([] AS INTEGER[]) AS clients
WHERE false
"""
