"""Reports on how users move from looking to buying."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import behavior
from eventlens.operators.segments import Segments, fit_segments, user_features
from eventlens.session import materialize, run_dir
from eventlens.sources.tables import ACTIVITY_LOG, read_table


def conversion_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewers of each category by day, and how many of them went on to a cart and a purchase."""
    return behavior.conversion_funnel(read_table(spark, base_dir, ACTIVITY_LOG))


CONVERSION_FUNNEL_SQL = """
WITH rows AS (
  SELECT user_id, product_category, event_type, "timestamp" AS ts
  FROM activity_log WHERE user_id IS NOT NULL AND product_category IS NOT NULL),
viewed AS (
  SELECT user_id, product_category, min(ts) AS viewed_at
  FROM rows WHERE event_type = 'view' GROUP BY ALL),
carted AS (
  SELECT v.*, (SELECT min(ts) FROM rows r WHERE r.user_id = v.user_id AND r.product_category = v.product_category
               AND r.event_type = 'add_to_cart' AND r.ts > v.viewed_at) AS carted_at
  FROM viewed v)
SELECT c.product_category, CAST(timezone('UTC', viewed_at) AS DATE) AS view_date, count(*) AS viewers, count(carted_at) AS carted,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM rows r WHERE r.user_id = c.user_id AND r.product_category = c.product_category
         AND r.event_type = 'purchase' AND r.ts > c.carted_at)) AS bought
FROM carted c GROUP BY ALL
"""


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten products that share most users with each product."""
    return behavior.product_recommendations(read_table(spark, base_dir, ACTIVITY_LOG))


PRODUCT_RECOMMENDATIONS_SQL = """
WITH members AS (
  SELECT DISTINCT user_id, product_id FROM activity_log WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
users AS (SELECT product_id, count(*) AS n FROM members GROUP BY 1),
pairs AS (
  SELECT a.product_id, b.product_id AS recommended_id, count(*) AS common_users
  FROM members a JOIN members b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2),
scored AS (
  SELECT p.*, common_users / (x.n + y.n - common_users) AS similarity
  FROM pairs p JOIN users x ON x.product_id = p.product_id JOIN users y ON y.product_id = p.recommended_id)
SELECT * FROM (
  SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, recommended_id) AS rank,
         recommended_id, common_users, similarity
  FROM scored)
WHERE rank <= 10
"""


def user_segments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every user's segment; the centres are stored for assigning new users later."""
    users = materialize(user_features(read_table(spark, base_dir, ACTIVITY_LOG)))
    found = fit_segments(users) or Segments([[0.0] * 3], [0.0] * 3, [0.0] * 3)
    path = f"{run_dir(spark, 'user_segments_job')}/segment_centres"
    found.save(spark, path)
    return Segments.load(spark, path).assign(users)
