WITH a AS (SELECT * FROM st_allocation),
m AS (
  SELECT MAX(CASE WHEN is_selected THEN cumulative_cost END) AS max_sel,
         SUM(CASE WHEN is_selected THEN offer_cost END) AS total_sel,
         COUNT(*) FILTER (WHERE is_selected AND expected_value <= 0) AS bad_sel,
         COUNT(*) FILTER (WHERE expected_value IS NULL) AS null_ev,
         COUNT(*) FILTER (WHERE cumulative_cost IS NULL) AS null_cum,
         COUNT(*) FILTER (WHERE ev_per_cost IS NULL AND offer_cost <> 0) AS null_eff,
         arg_max(CASE WHEN is_selected THEN cumulative_cost END, CASE WHEN is_selected THEN allocation_rank END) AS last_sel,
         arg_min(CASE WHEN NOT is_selected THEN cumulative_cost END, CASE WHEN NOT is_selected THEN allocation_rank END) AS first_unsel,
         (SELECT COUNT(*) FROM (SELECT 1 FROM a GROUP BY customer_unique_id, anchor_date HAVING COUNT(*) > 1)) AS rep,
         (SELECT COUNT(*) FROM a x JOIN a y ON y.allocation_rank = x.allocation_rank - 1
           WHERE x.cumulative_cost < y.cumulative_cost) AS dec
  FROM a)
SELECT 'repeated_anchors' AS check_name, CAST(rep AS DOUBLE) AS value, rep = 0 AS passed FROM m
UNION ALL SELECT 'max_selected_cost', max_sel, max_sel IS NULL OR max_sel <= {budget} FROM m
UNION ALL SELECT 'total_selected_cost', total_sel, total_sel IS NULL OR total_sel <= {budget} FROM m
UNION ALL SELECT 'bad_selected', CAST(bad_sel AS DOUBLE), bad_sel = 0 FROM m
UNION ALL SELECT 'null_ev', CAST(null_ev AS DOUBLE), null_ev = 0 FROM m
UNION ALL SELECT 'null_cum', CAST(null_cum AS DOUBLE), null_cum = 0 FROM m
UNION ALL SELECT 'null_eff', CAST(null_eff AS DOUBLE), null_eff = 0 FROM m
UNION ALL SELECT 'decreasing_cost', CAST(dec AS DOUBLE), dec = 0 FROM m
UNION ALL SELECT 'last_selected_cost', last_sel, CAST(NULL AS BOOLEAN) FROM m
UNION ALL SELECT 'first_unselected_cost', first_unsel, CAST(NULL AS BOOLEAN) FROM m
UNION ALL SELECT 'budget_boundary', CAST({budget} AS DOUBLE),
       (last_sel IS NULL OR last_sel <= {budget}) AND (first_unsel IS NULL OR {budget} < first_unsel) FROM m
