"""Reference SQL (DuckDB dialect) for the hotel booking reports."""

_U = "(SELECT * FROM hotels_2018 UNION SELECT * FROM hotels_2019 UNION SELECT * FROM hotels_2020)"

HOTEL_BOOKINGS_UNION_SQL = f"SELECT * FROM {_U}"

BOOKING_STATUS_DATE_SPAN_SQL = f"""
SELECT arrival_date_year, min(CAST(reservation_status_date AS DATE)) AS min_,
       max(CAST(reservation_status_date AS DATE)) AS max_
FROM {_U} GROUP BY arrival_date_year
"""

BOOKINGS_ON_STATUS_DATE_SQL = f"""
SELECT *, CAST(reservation_status_date AS DATE) AS reservation_status_date_upd FROM {_U}
WHERE CAST(reservation_status_date AS DATE) = DATE '2014-10-17' AND arrival_date_year = 2019
"""

DEPOSIT_STATUS_PAIRS_SQL = """
SELECT DISTINCT deposit_type, reservation_status FROM
(SELECT deposit_type, reservation_status FROM hotels_2018 UNION ALL
 SELECT deposit_type, reservation_status FROM hotels_2019 UNION ALL
 SELECT deposit_type, reservation_status FROM hotels_2020)
"""

REFUNDABLE_BOOKINGS_SQL = f"""
SELECT *, CAST(reservation_status_date AS DATE) AS reservation_status_date_upd FROM {_U}
WHERE lower(rtrim(deposit_type, ' ')) IN ('non refund', 'refundable')
"""

HOTEL_REVENUE_SQL = f"""
SELECT arrival_date_year, hotel, deposit_type,
       sum((stays_in_weekend_nights + stays_in_week_nights) * adr) AS revenue
FROM {_U} WHERE lower(rtrim(deposit_type, ' ')) <> 'no deposit'
GROUP BY arrival_date_year, hotel, deposit_type
"""

ENRICHED_BOOKINGS_SQL = f"""
SELECT h.*, s.Discount, m.Cost
FROM (SELECT *, CAST(reservation_status_date AS DATE) AS reservation_status_date_upd FROM {_U}) h
LEFT JOIN market_segments s ON h.market_segment = s.market_segment
LEFT JOIN meal_costs m ON h.meal = m.meal
"""

HOTEL_NIGHTLY_OCCUPANCY_SQL = f"""
WITH s AS (SELECT *, stays_in_weekend_nights + stays_in_week_nights AS nights,
                  CAST(try_strptime(concat_ws(' ', arrival_date_year, arrival_date_month, arrival_date_day_of_month), '%Y %B %d') AS DATE) AS arrival
           FROM {_U} WHERE is_canceled = 0),
     n AS (SELECT *, unnest(range(nights)) AS nth FROM s WHERE arrival IS NOT NULL AND nights > 0)
SELECT hotel, CAST(arrival + CAST(nth AS INTEGER) AS DATE) AS night, count(*) AS rooms_occupied, count(*) FILTER (WHERE nth = 0) AS arrivals,
       sum(coalesce(adults, 0) + coalesce(children, 0) + coalesce(babies, 0)) AS guests, sum(adr) AS room_revenue
FROM n GROUP BY 1, 2
"""

HOTEL_BOOKING_PACE_SQL = f"""
WITH b AS (SELECT *, CAST(try_strptime(concat_ws(' ', arrival_date_year, arrival_date_month, arrival_date_day_of_month), '%Y %B %d') AS DATE) AS arrival,
                  stays_in_weekend_nights + stays_in_week_nights AS nights FROM {_U}),
     m AS (SELECT *, CAST(arrival - lead_time AS DATE) AS made_on FROM b WHERE arrival IS NOT NULL),
     e AS (SELECT hotel, arrival, made_on AS day, 1 AS made, 0 AS cancelled, nights FROM m
           UNION ALL SELECT hotel, arrival, greatest(made_on, CAST(reservation_status_date AS DATE)), 0, 1, -nights FROM m WHERE is_canceled = 1),
     d AS (SELECT hotel, CAST(date_trunc('month', arrival) AS DATE) AS arrival_month, day,
                  sum(made) AS made, sum(cancelled) AS cancelled, sum(nights) AS nights FROM e GROUP BY ALL)
SELECT hotel, arrival_month, day, made, cancelled, sum(made - cancelled) OVER w AS on_hand, sum(nights) OVER w AS nights_on_hand
FROM d WINDOW w AS (PARTITION BY hotel, arrival_month ORDER BY day)
"""
