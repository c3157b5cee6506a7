SELECT load_id, run_at, run_at - INTERVAL 120 MINUTE AS lookback_at FROM load_runs
