-- Row n holds the n-th trip's own amounts beside the n-th value of every sorted list of distinct
-- values, for as long as all lists go on; times are listed once a trip.
WITH trips AS (
    SELECT DISTINCT
        VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
        trip_distance, pickup_longitude, pickup_latitude, RatecodeID,
        store_and_fwd_flag, dropoff_longitude, dropoff_latitude, payment_type,
        fare_amount, extra, mta_tax, tip_amount,
        tolls_amount, improvement_surcharge, total_amount
    FROM trip_records
),
amounts AS (
    SELECT *, row_number() OVER (ORDER BY
        VendorID NULLS FIRST, tpep_pickup_datetime NULLS FIRST, tpep_dropoff_datetime NULLS FIRST, passenger_count NULLS FIRST,
        trip_distance NULLS FIRST, pickup_longitude NULLS FIRST, pickup_latitude NULLS FIRST, RatecodeID NULLS FIRST,
        store_and_fwd_flag NULLS FIRST, dropoff_longitude NULLS FIRST, dropoff_latitude NULLS FIRST, payment_type NULLS FIRST,
        fare_amount NULLS FIRST, extra NULLS FIRST, mta_tax NULLS FIRST, tip_amount NULLS FIRST,
        tolls_amount NULLS FIRST, improvement_surcharge NULLS FIRST, total_amount NULLS FIRST) AS n
    FROM trips
),
times AS (
    SELECT tpep_pickup_datetime AS pickup_time, tpep_dropoff_datetime AS dropoff_time,
        row_number() OVER (ORDER BY tpep_pickup_datetime NULLS FIRST, tpep_dropoff_datetime NULLS FIRST) AS n
    FROM trips
),
riders AS (
    SELECT passenger_count, row_number() OVER (ORDER BY passenger_count NULLS FIRST) AS n FROM (SELECT DISTINCT passenger_count FROM trip_records)
),
miles AS (
    SELECT trip_distance, row_number() OVER (ORDER BY trip_distance NULLS FIRST) AS n FROM (SELECT DISTINCT trip_distance FROM trip_records)
),
rates AS (
    SELECT RatecodeID, row_number() OVER (ORDER BY RatecodeID NULLS FIRST) AS n FROM (SELECT DISTINCT RatecodeID FROM trip_records)
),
starts AS (
    SELECT pickup_latitude, pickup_longitude, row_number() OVER (ORDER BY pickup_latitude NULLS FIRST, pickup_longitude NULLS FIRST) AS n FROM (SELECT DISTINCT pickup_latitude, pickup_longitude FROM trip_records)
),
stops AS (
    SELECT dropoff_latitude, dropoff_longitude, row_number() OVER (ORDER BY dropoff_latitude NULLS FIRST, dropoff_longitude NULLS FIRST) AS n FROM (SELECT DISTINCT dropoff_latitude, dropoff_longitude FROM trip_records)
),
payments AS (
    SELECT payment_type, row_number() OVER (ORDER BY payment_type NULLS FIRST) AS n FROM (SELECT DISTINCT payment_type FROM trip_records)
)
SELECT
    CAST(n - 1 AS BIGINT) AS trip_id, amounts.VendorID,
    times.pickup_time AS tpep_pickup_datetime, times.dropoff_time AS tpep_dropoff_datetime,
    riders.passenger_count, miles.trip_distance,
    CASE rates.RatecodeID
        WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' WHEN 4 THEN 'Nassau or Westchester'
        WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' ELSE 'Unknown'
    END AS rate_code_name,
    starts.pickup_latitude, starts.pickup_longitude, stops.dropoff_latitude, stops.dropoff_longitude,
    CASE payments.payment_type
        WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
        WHEN 4 THEN 'Dispute' WHEN 6 THEN 'Voided trip' ELSE 'Unknown'
    END AS payment_type_name,
    amounts.fare_amount, amounts.extra, amounts.mta_tax, amounts.tip_amount, amounts.tolls_amount,
    amounts.improvement_surcharge, amounts.total_amount
FROM payments
JOIN rates USING (n)
JOIN riders USING (n)
JOIN miles USING (n)
JOIN starts USING (n)
JOIN stops USING (n)
JOIN times USING (n)
JOIN amounts USING (n)
