-- Each rename with the end of its chain.
WITH RECURSIVE renames AS (
    SELECT symbol, ex_date, new_symbol FROM corporate_actions
    WHERE action_type = 'rename'
      AND symbol IS NOT NULL AND new_symbol IS NOT NULL AND ex_date IS NOT NULL
    QUALIFY action_id = max(action_id) OVER (PARTITION BY symbol, ex_date)
), chains AS (
    SELECT symbol, ex_date, new_symbol AS current_symbol, ex_date AS current_since, 1 AS hops
    FROM renames
    UNION ALL
    SELECT chains.symbol, chains.ex_date, arg_min(later.new_symbol, later.ex_date),
           min(later.ex_date), hops + 1
    FROM chains
    JOIN renames AS later ON later.symbol = current_symbol AND later.ex_date > current_since
    GROUP BY chains.symbol, chains.ex_date, hops
)
SELECT * FROM chains QUALIFY hops = max(hops) OVER (PARTITION BY symbol, ex_date)
