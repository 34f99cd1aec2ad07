-- uses: unit_economics_report, sensitivity_grid
SELECT count(*) AS scenarios, avg(profit) AS avg_profit, min(roi) AS min_roi, max(roi) AS max_roi FROM sensitivity_grid
