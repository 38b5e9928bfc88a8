-- Revenue per pickup day and borough.
SELECT pickup_date, pickup_borough, total_revenue FROM mart ORDER BY pickup_date NULLS LAST
