SELECT 'baseline_anchors' AS export_name, CAST(COUNT(*) AS BIGINT) AS n_rows FROM st_baseline_anchors
UNION ALL SELECT 'freight_baseline', COUNT(*) FROM st_freight_baseline
UNION ALL SELECT 'offer_economics', COUNT(*) FROM st_offer_economics
UNION ALL SELECT 'budget_decisions', COUNT(*) FROM st_budget_decisions
UNION ALL SELECT 'budget_curve', COUNT(*) FROM st_budget_curve
UNION ALL SELECT 'budget_landscape', COUNT(*) FROM st_budget_landscape
UNION ALL SELECT 'offer_mix_by_bucket', COUNT(*) FROM st_offer_mix_by_bucket
UNION ALL SELECT 'budget_summary', COUNT(*) FROM st_budget_summary
