-- uses: unit_economics_report
SELECT component, amount, CASE WHEN total = 0 THEN NULL ELSE 100.0 * amount / total END AS pct FROM (
  SELECT 'depreciation' AS component, sum(depreciation_cost) AS amount, sum(total_costs) AS total FROM unit_economics_report
  UNION ALL SELECT 'maintenance', sum(maintenance_cost), sum(total_costs) FROM unit_economics_report
  UNION ALL SELECT 'insurance', sum(insurance_cost), sum(total_costs) FROM unit_economics_report
  UNION ALL SELECT 'storage', sum(storage_cost), sum(total_costs) FROM unit_economics_report
  UNION ALL SELECT 'marketing', sum(marketing_cost), sum(total_costs) FROM unit_economics_report)
