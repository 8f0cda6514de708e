"""Reference SQL (DuckDB dialect) for the jobs in ``discovery``: it compares every pair."""

from venuelens.plans.popularity_sql import KEPT_REVIEWS, RESTAURANT_REVIEWS, RESTAURANTS

NEARBY_RESTAURANTS = f"""
WITH {RESTAURANTS},
places AS (
  SELECT business_id, name, radians(latitude) AS lat, radians(longitude) AS lon FROM businesses
  WHERE business_id IN (SELECT business_id FROM restaurants)
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (
  SELECT a.business_id, b.business_id AS neighbor_id, b.name,
         CAST(round(2 * 6371000 * asin(least(1.0, sqrt(
           sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2)))) AS BIGINT) AS distance_m
  FROM places a JOIN places b ON a.business_id <> b.business_id)
SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY distance_m, neighbor_id) AS rank,
       neighbor_id, name, distance_m
FROM pairs QUALIFY rank <= 10"""

ALSO_LIKED_RESTAURANTS = f"""
WITH {KEPT_REVIEWS}, {RESTAURANTS}, {RESTAURANT_REVIEWS},
likes AS (SELECT business_id, user_id FROM restaurant_reviews WHERE stars >= 3),
fans AS (SELECT business_id, count(*) AS fans FROM likes GROUP BY business_id),
pairs AS (
  SELECT a.business_id, b.business_id AS similar_id, count(*) AS common
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.business_id <> b.business_id GROUP BY ALL),
scored AS (
  SELECT p.*, common / (a.fans + b.fans - common) AS similarity
  FROM pairs p JOIN fans a ON a.business_id = p.business_id JOIN fans b ON b.business_id = similar_id)
SELECT s.business_id,
       row_number() OVER (PARTITION BY s.business_id ORDER BY similarity DESC, common DESC, similar_id) AS rank,
       similar_id, r.name, common, similarity
FROM scored s JOIN restaurants r ON r.business_id = similar_id QUALIFY rank <= 10"""

RESTAURANT_SIMILAR_NAMES = f"""
WITH {RESTAURANTS},
both_tables AS (
  SELECT city_key, name FROM restaurants
  UNION ALL
  SELECT lower(replace(city, ' ', '')), name FROM openings
  WHERE coalesce(len(list_filter(categories, lambda c: contains(c, 'Restaurants'))) > 0, false)),
names AS (SELECT city_key, name, count(*) AS restaurants FROM both_tables GROUP BY ALL)
SELECT a.city_key, a.name AS name_a, b.name AS name_b, levenshtein(a.name, b.name) AS distance,
       a.restaurants AS restaurants_a, b.restaurants AS restaurants_b
FROM names a JOIN names b ON a.city_key = b.city_key AND a.name <= b.name
WHERE CASE WHEN a.name = b.name THEN a.restaurants > 1 ELSE levenshtein(a.name, b.name) <= 2 END"""

RESTAURANT_TRENDING = f"""
WITH {KEPT_REVIEWS}, {RESTAURANTS},
events AS (
  SELECT business_id, 'checkins' AS measure, date_trunc('month', checked_in_at) AS month
  FROM (SELECT DISTINCT visit_id, business_id, checked_in_at FROM visits)
  UNION ALL
  SELECT business_id, 'reviews', date_trunc('month', date) FROM kept_reviews),
monthly AS (
  SELECT business_id, measure, CAST(month AS DATE) AS month, count(*) AS n
  FROM events WHERE business_id IN (SELECT business_id FROM restaurants) GROUP BY ALL),
spans AS (
  SELECT business_id, measure, min(month) AS first,
         (SELECT max(month) FROM monthly l WHERE l.measure = m.measure) AS last FROM monthly m GROUP BY ALL),
filled AS (
  SELECT s.*, CAST(t.month AS DATE) AS month, coalesce(n, 0) AS n
  FROM (SELECT *, unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS month FROM spans) t
  JOIN spans s USING (business_id, measure)
  LEFT JOIN monthly m ON m.business_id = t.business_id AND m.measure = t.measure AND m.month = t.month),
grown AS (
  SELECT business_id, measure, sum(n) AS total,
         median(n) FILTER (WHERE month > last - INTERVAL 3 MONTH) AS recent,
         avg(n) FILTER (WHERE month <= last - INTERVAL 3 MONTH) AS earlier
  FROM filled GROUP BY ALL)
SELECT city_key, measure,
       row_number() OVER (PARTITION BY city_key, measure ORDER BY round((recent + 1) / (earlier + 1), 9) DESC, total DESC, business_id) AS rank,
       business_id, name, recent, earlier, round((recent + 1) / (earlier + 1), 9) AS growth
FROM grown JOIN restaurants USING (business_id)
WHERE round((recent + 1) / (earlier + 1), 9) > 1 QUALIFY rank <= 20"""

REFERENCE_SQL = {
    "nearby_restaurants": NEARBY_RESTAURANTS,
    "also_liked_restaurants": ALSO_LIKED_RESTAURANTS,
    "restaurant_similar_names": RESTAURANT_SIMILAR_NAMES,
    "restaurant_trending": RESTAURANT_TRENDING,
}
