-- uses: unit_economics_report
SELECT category, flavor, count(*) AS bikes, sum(profit) AS total_profit FROM unit_economics_report GROUP BY 1, 2
