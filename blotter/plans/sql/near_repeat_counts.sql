-- uses: placed_incidents
SELECT own.unique_key, count(other.x) AS near_count,
       count(*) FILTER (other.x = own.x AND other.y = own.y) AS same_point_count
FROM placed_incidents own
LEFT JOIN (SELECT x, y, full_date + unnest([1, 2, 3, 4, 5, 6, 7]) AS later_day
           FROM placed_incidents) other
       ON later_day = own.full_date
      AND sqrt((own.x - other.x) ** 2 + (own.y - other.y) ** 2) <= 500
GROUP BY own.unique_key
