SELECT age_band, city, purchase, count(*) AS rated_count, avg(stars) AS mean_stars
FROM (
    SELECT stars,
           CASE WHEN age <= 120 THEN concat(age // 10 * 10, '-', age // 10 * 10 + 9) ELSE 'unknown' END AS age_band,
           CASE WHEN buyer_location NOT IN ('', 'NE', 'n/a') THEN buyer_location ELSE 'unknown' END AS city,
           CASE verified WHEN true THEN 'verified' WHEN false THEN 'unverified' ELSE 'unknown' END AS purchase
    FROM distinct_reviews WHERE source = 'hb' AND stars IS NOT NULL
)
GROUP BY CUBE (age_band, city, purchase)
HAVING count(*) > 0
