-- uses: unit_economics_report
SELECT bike_id, category, flavor, profit, roi_percent FROM unit_economics_report WHERE profit > 0
