-- uses: trips, priced_trips, bike_rollup
SELECT bikeid, early_trips, late_trips, early_years, late_months,
  75.0::DOUBLE * early_years * (early_trips::DOUBLE / n) + 9.95::DOUBLE * late_months * (late_trips::DOUBLE / n)
    AS subscription_revenue
FROM bike_rollup
