SELECT visitorid, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS clicks,
       arg_max(customerid, (created_at, click_id)) FILTER (customerid IS NOT NULL) AS customerid,
       count(DISTINCT orderid) AS orders
FROM visit_clicks GROUP BY visitorid, visit
