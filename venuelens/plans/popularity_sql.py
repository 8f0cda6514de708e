"""Reference SQL (DuckDB dialect) for the relational jobs in ``popularity``.

Each statement runs over views named like the input tables (``businesses``,
``reviews``, ``checkins``, ``tips``, ``reviewers``, ``posts``, ``requests``)
and states, independently of the Spark code, what the job returns. The test
suite compares the jobs with these statements.
"""

# Reviews accepted by validation, normalized, and reduced to one per key.
KEPT_REVIEWS = """
accepted_reviews AS (
  SELECT review_id, business_id, user_id, stars, replace(text, chr(10), '') AS text,
         CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date
  FROM reviews
  WHERE business_id IS NOT NULL AND user_id IS NOT NULL AND stars IS NOT NULL AND text IS NOT NULL
    AND regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    AND try_strptime(date, '%Y-%m-%d') IS NOT NULL),
kept_reviews AS (
  SELECT business_id, user_id, stars, text, date FROM accepted_reviews
  QUALIFY row_number() OVER (PARTITION BY business_id, user_id
                             ORDER BY date DESC, stars DESC, text DESC) = 1)"""

# Restaurants: a category containing `Restaurants`, with the city key.
RESTAURANTS = """
restaurants AS (
  SELECT business_id, name, city, lower(replace(city, ' ', '')) AS city_key, categories
  FROM businesses
  WHERE coalesce(len(list_filter(categories, lambda c: contains(c, 'Restaurants'))) > 0, false))"""

RESTAURANT_REVIEWS = """
restaurant_reviews AS (
  SELECT business_id, user_id, text, stars FROM kept_reviews
  WHERE business_id IN (SELECT business_id FROM restaurants))"""

SENTIMENT = """
sentiment AS (
  SELECT business_id, count(*) FILTER (WHERE stars >= 3) AS good_count,
         count(*) FILTER (WHERE stars < 3) AS bad_count
  FROM restaurant_reviews GROUP BY business_id)"""

# Check-ins: one histogram per business (largest total, then most entries,
# then greatest sorted entries), exploded over valid hour-day keys.
CHECKIN_SLOTS = """
kept_checkins AS (
  SELECT business_id, checkin_info FROM checkins WHERE checkin_info IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY
      coalesce(list_sum(map_values(checkin_info)), 0) DESC, cardinality(checkin_info) DESC,
      list_sort(map_entries(checkin_info)) DESC) = 1),
entries AS (
  SELECT business_id, unnest(map_entries(checkin_info)) AS e FROM kept_checkins),
slots AS (
  SELECT business_id,
         TRY_CAST(regexp_extract(e.key, '^([0-9]+)-([0-9]+)$', 1) AS INTEGER) AS hour,
         TRY_CAST(regexp_extract(e.key, '^([0-9]+)-([0-9]+)$', 2) AS INTEGER) AS day,
         e.value AS n
  FROM entries WHERE regexp_full_match(e.key, '[0-9]+-[0-9]+')),
exploded AS (
  SELECT business_id, hour, day, CAST(sum(n) AS BIGINT) AS count FROM slots
  WHERE hour BETWEEN 0 AND 23 AND day BETWEEN 0 AND 6 GROUP BY ALL),
daily AS (
  SELECT e.business_id, r.city_key, e.day, CAST(sum(e.count) AS BIGINT) AS count
  FROM exploded e JOIN restaurants r USING (business_id) GROUP BY ALL)"""

CANDIDATES = """
candidates AS (
  SELECT d.city_key, d.day, d.business_id, r.name, d.count AS checkins, s.good_count, s.bad_count
  FROM daily d JOIN sentiment s USING (business_id) JOIN restaurants r USING (business_id)
  WHERE s.good_count > 0 AND s.bad_count > 0)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


RESTAURANT_FILTER_SQL = _with(RESTAURANTS) + """
SELECT business_id, name, city, city_key, categories FROM restaurants"""

DISTINCT_CITIES_SQL = _with(RESTAURANTS) + """
SELECT city_key, count(*) AS restaurants FROM restaurants GROUP BY city_key"""

LOAD_REVIEWS_SQL = _with(KEPT_REVIEWS) + """
SELECT business_id, user_id, stars, text, date FROM kept_reviews"""

RESTAURANT_REVIEWS_SQL = _with(KEPT_REVIEWS, RESTAURANTS, RESTAURANT_REVIEWS) + """
SELECT * FROM restaurant_reviews"""

SENTIMENT_COUNTS_SQL = _with(KEPT_REVIEWS, RESTAURANTS, RESTAURANT_REVIEWS, SENTIMENT) + """
SELECT * FROM sentiment"""

GOOD_BAD_REVIEWS_SQL = _with(KEPT_REVIEWS, RESTAURANTS, RESTAURANT_REVIEWS, SENTIMENT) + """
SELECT * FROM sentiment WHERE good_count > 0 AND bad_count > 0"""

EXPLODE_CHECKINS_SQL = _with(RESTAURANTS, CHECKIN_SLOTS) + """
SELECT business_id, hour, day, count FROM exploded"""

CHECKINS_BY_DAY_SQL = _with(RESTAURANTS, CHECKIN_SLOTS) + """
SELECT business_id, city_key, day, count FROM daily"""

BUSIEST_DAYS_SQL = _with(RESTAURANTS, CHECKIN_SLOTS) + """
SELECT business_id, day, city_key, count,
       row_number() OVER (ORDER BY count DESC, business_id, day) AS rank FROM daily"""

CITY_WEEKDAY_POPULARITY_SQL = _with(RESTAURANTS, CHECKIN_SLOTS) + """
SELECT city_key, day, count(*) AS restaurants, CAST(sum(count) AS BIGINT) AS checkins
FROM daily GROUP BY ALL"""

CITY_DAY_LEADERBOARD_SQL = _with(KEPT_REVIEWS, RESTAURANTS, RESTAURANT_REVIEWS, SENTIMENT,
                                 CHECKIN_SLOTS, CANDIDATES) + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY checkins DESC, good_count DESC, bad_count, business_id) AS rank,
         business_id, name, checkins, good_count, bad_count
  FROM candidates WHERE city_key = 'waterloo' AND day = 0) WHERE rank <= 20"""

ANSWER_REQUESTS_BY_POPULARITY_SQL = _with(KEPT_REVIEWS, RESTAURANTS, RESTAURANT_REVIEWS,
                                          SENTIMENT, CHECKIN_SLOTS, CANDIDATES) + """
, boards AS (
  SELECT *, row_number() OVER (PARTITION BY city_key, day
         ORDER BY checkins DESC, good_count DESC, bad_count, business_id) AS rank FROM candidates)
SELECT q.request_id, b.rank, b.business_id, b.name, b.checkins, b.good_count, b.bad_count
FROM requests q JOIN boards b
  ON b.city_key = lower(replace(q.city, ' ', '')) AND b.day = q.day
WHERE b.rank <= 20 AND q.day BETWEEN 0 AND 6"""

CITY_SENTIMENT_SUMMARY_SQL = _with(KEPT_REVIEWS, RESTAURANTS, RESTAURANT_REVIEWS) + """
SELECT r.city_key, count(DISTINCT r.business_id) AS restaurants,
       count(DISTINCT rr.business_id) AS reviewed, count(rr.business_id) AS reviews,
       count(*) FILTER (WHERE rr.stars >= 3) AS good_reviews,
       count(*) FILTER (WHERE rr.stars < 3) AS bad_reviews, avg(rr.stars) AS mean_stars
FROM restaurants r LEFT JOIN restaurant_reviews rr USING (business_id) GROUP BY r.city_key"""

TOP_RESTAURANTS_PER_CITY_SQL = _with(RESTAURANTS, CHECKIN_SLOTS) + """
, weekly AS (SELECT business_id, city_key, CAST(sum(count) AS BIGINT) AS weekly_checkins
             FROM daily GROUP BY ALL)
SELECT city_key, rank, business_id, name, weekly_checkins FROM (
  SELECT w.*, r.name, row_number() OVER (PARTITION BY w.city_key
         ORDER BY weekly_checkins DESC, w.business_id) AS rank
  FROM weekly w JOIN restaurants r USING (business_id)) WHERE rank <= 10"""

CATEGORY_POPULARITY_SQL = _with(KEPT_REVIEWS) + """
, labels AS (SELECT DISTINCT business_id, unnest(categories) AS category FROM businesses),
per_business AS (SELECT business_id, count(*) AS n, sum(stars) AS s FROM kept_reviews GROUP BY 1)
SELECT category, count(*) AS businesses, CAST(coalesce(sum(n), 0) AS BIGINT) AS reviews,
       sum(s) / sum(n) AS mean_stars
FROM labels LEFT JOIN per_business USING (business_id) WHERE category IS NOT NULL GROUP BY 1"""

BUSINESS_STAR_DRIFT_SQL = _with(KEPT_REVIEWS) + """
SELECT b.business_id, b.stars AS listed_stars, b.review_count AS listed_review_count,
       count(*) AS counted_reviews, avg(k.stars) AS mean_review_stars,
       avg(k.stars) - b.stars AS drift
FROM businesses b JOIN kept_reviews k USING (business_id)
GROUP BY b.business_id, b.stars, b.review_count"""

MONTHLY_REVIEW_TREND_SQL = _with(KEPT_REVIEWS, RESTAURANTS) + """
, monthly AS (
  SELECT business_id, date_trunc('month', date) AS month, count(*) AS reviews,
         avg(stars) AS mean_stars
  FROM kept_reviews WHERE business_id IN (SELECT business_id FROM restaurants) GROUP BY ALL)
SELECT *, sum(reviews) OVER (PARTITION BY business_id ORDER BY month) AS cumulative_reviews
FROM monthly"""

REVIEWER_PROFILES_SQL = _with(KEPT_REVIEWS) + """
, listed AS (SELECT DISTINCT user_id, review_count, average_stars FROM reviewers),
counted AS (SELECT user_id, count(*) AS n, avg(stars) AS m FROM kept_reviews GROUP BY 1)
SELECT l.user_id, l.review_count AS listed_review_count, l.average_stars AS listed_average_stars,
       coalesce(c.n, 0) AS counted_reviews, c.m AS counted_mean_stars
FROM listed l LEFT JOIN counted c USING (user_id)"""

DUPLICATE_REVIEW_KEYS_SQL = _with(KEPT_REVIEWS) + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY business_id, user_id
         ORDER BY date DESC, stars DESC, text DESC, review_id) AS r FROM accepted_reviews)
SELECT business_id, user_id, count(DISTINCT review_id) AS versions, min(date) AS first_date,
       max(date) AS last_date, min(review_id) FILTER (WHERE r = 1) AS kept_review_id
FROM ranked GROUP BY ALL HAVING count(DISTINCT review_id) >= 2"""

ORPHAN_REFERENCES_SQL = """
SELECT 'reviews' AS table_name, 'business_id' AS column_name, count(*) AS rows FROM reviews
  WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM businesses)
UNION ALL SELECT 'tips', 'business_id', count(*) FROM tips
  WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM businesses)
UNION ALL SELECT 'checkins', 'business_id', count(*) FROM checkins
  WHERE business_id IS NOT NULL AND business_id NOT IN (SELECT business_id FROM businesses)
UNION ALL SELECT 'reviews', 'user_id', count(*) FROM reviews
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM reviewers)
UNION ALL SELECT 'tips', 'user_id', count(*) FROM tips
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM reviewers)
UNION ALL SELECT 'posts', 'user_id', count(*) FROM posts
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM reviewers)"""

INGEST_REJECTS_SQL = """
SELECT table_name, reason, count(*) AS rows FROM (
  SELECT 'review' AS table_name, CASE
      WHEN business_id IS NULL THEN 'missing_business_id' WHEN user_id IS NULL THEN 'missing_user_id'
      WHEN stars IS NULL THEN 'missing_stars' WHEN text IS NULL THEN 'missing_text'
      WHEN date IS NULL THEN 'missing_date'
      WHEN NOT regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
           OR try_strptime(date, '%Y-%m-%d') IS NULL THEN 'bad_date' END AS reason
  FROM reviews
  UNION ALL
  SELECT 'tip', CASE
      WHEN business_id IS NULL THEN 'missing_business_id' WHEN user_id IS NULL THEN 'missing_user_id'
      WHEN text IS NULL THEN 'missing_text' WHEN likes IS NULL THEN 'missing_likes'
      WHEN date IS NULL THEN 'missing_date'
      WHEN NOT regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
           OR try_strptime(date, '%Y-%m-%d') IS NULL THEN 'bad_date' END
  FROM tips
  UNION ALL
  SELECT 'checkin', CASE WHEN checkin_info IS NULL THEN 'missing_checkin_info' END FROM checkins)
WHERE reason IS NOT NULL GROUP BY ALL"""

FORMAT_ANSWER_SQL = _with(KEPT_REVIEWS, RESTAURANTS, RESTAURANT_REVIEWS, SENTIMENT,
                          CHECKIN_SLOTS, CANDIDATES) + """
SELECT rank, 'name =' || name || ', no of checkin =' || checkins || ',  no of good review ='
       || good_count || ', no of bad review =' || bad_count AS line
FROM (SELECT *, row_number() OVER (ORDER BY checkins DESC, good_count DESC, bad_count,
                                   business_id) AS rank
      FROM candidates WHERE city_key = 'waterloo' AND day = 0) WHERE rank <= 20"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "restaurant_filter": RESTAURANT_FILTER_SQL,
    "distinct_cities": DISTINCT_CITIES_SQL,
    "load_reviews": LOAD_REVIEWS_SQL,
    "restaurant_reviews": RESTAURANT_REVIEWS_SQL,
    "sentiment_counts": SENTIMENT_COUNTS_SQL,
    "good_bad_reviews": GOOD_BAD_REVIEWS_SQL,
    "explode_checkins": EXPLODE_CHECKINS_SQL,
    "checkins_by_day": CHECKINS_BY_DAY_SQL,
    "busiest_days": BUSIEST_DAYS_SQL,
    "city_weekday_popularity": CITY_WEEKDAY_POPULARITY_SQL,
    "city_day_leaderboard": CITY_DAY_LEADERBOARD_SQL,
    "answer_requests_by_popularity": ANSWER_REQUESTS_BY_POPULARITY_SQL,
    "city_sentiment_summary": CITY_SENTIMENT_SUMMARY_SQL,
    "top_restaurants_per_city": TOP_RESTAURANTS_PER_CITY_SQL,
    "category_popularity": CATEGORY_POPULARITY_SQL,
    "business_star_drift": BUSINESS_STAR_DRIFT_SQL,
    "monthly_review_trend": MONTHLY_REVIEW_TREND_SQL,
    "reviewer_profiles": REVIEWER_PROFILES_SQL,
    "duplicate_review_keys": DUPLICATE_REVIEW_KEYS_SQL,
    "orphan_references": ORPHAN_REFERENCES_SQL,
    "ingest_rejects": INGEST_REJECTS_SQL,
    "format_answer": FORMAT_ANSWER_SQL,
}
