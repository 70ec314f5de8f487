"""Reference SQL (DuckDB dialect) for the warehouse reports and analyses.

Each constant states, over the tables registered as views under their own names, what
the job of the same name in :mod:`voxstar.plans.warehouse_jobs` returns. The tests run
both and compare them.
"""

CONSISTENTLY_HIGH_RATED_PRODUCTS_SQL = """
WITH s AS (
  SELECT f.ProductID, any_value(p.ProductName) AS ProductName,
         any_value(p.ProductCategory) AS ProductCategory, COUNT(f.Rating) AS rating_count,
         SUM(f.Rating)::DOUBLE / COUNT(*) AS avg_rating,
         SQRT((COUNT(*) * SUM(f.Rating * f.Rating) - SUM(f.Rating) * SUM(f.Rating))::DOUBLE / (COUNT(*) * (COUNT(*) - 1)))
           AS rating_stddev,
         SUM(CASE WHEN f.Rating >= 4 THEN 1 ELSE 0 END)::DOUBLE / COUNT(f.Rating) AS high_share
  FROM feedback_fact f JOIN product_dim p ON f.ProductID = p.ProductID
  WHERE f.Rating IS NOT NULL
  GROUP BY f.ProductID
  HAVING COUNT(f.Rating) >= 10)
SELECT *, CAST(row_number() OVER (ORDER BY avg_rating DESC, rating_stddev ASC NULLS FIRST,
                                   ProductID ASC) AS INTEGER) AS rank
FROM s
"""

AMOUNT_RATING_CORRELATION_SQL = """
WITH x AS (
  SELECT o.TotalAmount::DOUBLE AS a, f.Rating::DOUBLE AS r
  FROM feedback_fact f JOIN order_dim o ON f.OrderID = o.OrderID
  WHERE o.TotalAmount IS NOT NULL AND f.Rating IS NOT NULL)
SELECT COUNT(*) AS n,
       CASE WHEN COUNT(*) >= 2 AND VAR_SAMP(a) > 0 AND VAR_SAMP(r) > 0 THEN CORR(a, r) END AS correlation,
       AVG(a) AS mean_amount, AVG(r) AS mean_rating
FROM x
"""

RATING_BY_FEEDBACK_TOPIC_SQL = """
SELECT c.CategoryName, COUNT(*) AS feedback_count, AVG(f.Rating::DOUBLE) AS avg_rating,
       COUNT(*) FILTER (WHERE f.Rating = 1) AS rating_1, COUNT(*) FILTER (WHERE f.Rating = 2) AS rating_2,
       COUNT(*) FILTER (WHERE f.Rating = 3) AS rating_3, COUNT(*) FILTER (WHERE f.Rating = 4) AS rating_4,
       COUNT(*) FILTER (WHERE f.Rating = 5) AS rating_5
FROM feedback_fact f JOIN category_dim c ON f.CategoryID = c.CategoryID
GROUP BY c.CategoryName
"""

CUSTOMER_FEEDBACK_PROFILE_SQL = """
WITH facts AS (
  SELECT f.*, r.Sentiment, d.FeedbackDate, o.TotalAmount
  FROM feedback_fact f
  JOIN customer_dim c ON f.CustomerID = c.CustomerID
  LEFT JOIN review_dim r ON f.ReviewID = r.ReviewID
  LEFT JOIN date_dim d ON f.DateID = d.DateID
  LEFT JOIN order_dim o ON f.OrderID = o.OrderID),
orders AS (
  SELECT CustomerID, OrderID, any_value(TotalAmount) AS amount
  FROM facts WHERE OrderID IS NOT NULL GROUP BY CustomerID, OrderID),
spend AS (
  SELECT CustomerID, COUNT(*) AS distinct_orders, CAST(SUM(amount) AS DECIMAL(20, 2)) AS order_amount
  FROM orders GROUP BY CustomerID)
SELECT f.CustomerID, COUNT(*) AS feedback_count, AVG(f.Rating::DOUBLE) AS avg_rating,
       COUNT(*) FILTER (WHERE Sentiment = 'positive') AS positive,
       COUNT(*) FILTER (WHERE Sentiment = 'neutral') AS neutral,
       COUNT(*) FILTER (WHERE Sentiment = 'negative') AS negative,
       MIN(FeedbackDate) AS first_feedback, MAX(FeedbackDate) AS last_feedback,
       COALESCE(any_value(s.distinct_orders), 0) AS distinct_orders, any_value(s.order_amount) AS order_amount
FROM facts f LEFT JOIN spend s ON f.CustomerID = s.CustomerID
GROUP BY f.CustomerID
"""

MONTHLY_FEEDBACK_KPIS_SQL = """
SELECT d.Year, d.Month, COUNT(*) AS feedback_count, AVG(f.Rating::DOUBLE) AS avg_rating,
       (COUNT(*) FILTER (WHERE r.Sentiment = 'positive'))::DOUBLE / COUNT(*) AS positive_share,
       COUNT(DISTINCT f.CustomerID) AS distinct_customers, COUNT(DISTINCT f.ProductID) AS distinct_products
FROM feedback_fact f JOIN date_dim d ON f.DateID = d.DateID
LEFT JOIN review_dim r ON f.ReviewID = r.ReviewID
GROUP BY d.Year, d.Month
"""

ORDER_STATUS_BY_SENTIMENT_SQL = """
SELECT o.OrderStatus, r.Sentiment, COUNT(*) AS n, AVG(f.Rating::DOUBLE) AS avg_rating
FROM feedback_fact f JOIN order_dim o ON f.OrderID = o.OrderID JOIN review_dim r ON f.ReviewID = r.ReviewID
GROUP BY o.OrderStatus, r.Sentiment
"""

WEEKLY_RATING_TREND_SQL = """
WITH w AS (
  SELECT d.Year, d.Week, COUNT(*) AS feedback_count, SUM(f.Rating) AS s, COUNT(f.Rating) AS c
  FROM feedback_fact f JOIN date_dim d ON f.DateID = d.DateID
  GROUP BY d.Year, d.Week)
SELECT Year, Week, feedback_count, CASE WHEN c > 0 THEN s::DOUBLE / c END AS avg_rating,
       CASE WHEN SUM(c) OVER t > 0 THEN (SUM(s) OVER t)::DOUBLE / SUM(c) OVER t END AS moving_avg
FROM w
WINDOW t AS (ORDER BY Year ASC NULLS LAST, Week ASC NULLS LAST ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH p AS (
  SELECT f.ProductID, any_value(d.ProductName) AS ProductName, any_value(d.ProductCategory) AS ProductCategory,
         COUNT(*) AS feedback_count, AVG(f.Rating::DOUBLE) AS avg_rating
  FROM feedback_fact f JOIN product_dim d ON f.ProductID = d.ProductID
  GROUP BY f.ProductID),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY ProductCategory
                                        ORDER BY feedback_count DESC, ProductID) AS INTEGER) AS rank FROM p)
SELECT ProductCategory, rank, ProductID, ProductName, feedback_count, avg_rating FROM r WHERE rank <= 3
"""

CUSTOMER_FEEDBACK_GAPS_SQL = """
WITH x AS (
  SELECT f.CustomerID, d.FeedbackDate,
         d.FeedbackDate - lag(d.FeedbackDate) OVER (PARTITION BY f.CustomerID ORDER BY d.FeedbackDate) AS gap
  FROM feedback_fact f JOIN date_dim d ON f.DateID = d.DateID
  WHERE f.CustomerID IS NOT NULL AND d.FeedbackDate IS NOT NULL)
SELECT CustomerID, COUNT(gap) AS n_gaps, AVG(gap::DOUBLE) AS avg_gap_days, CAST(MAX(gap) AS INTEGER) AS max_gap_days
FROM x GROUP BY CustomerID HAVING COUNT(*) >= 2
"""

TOP_CUSTOMER_SHARE_SQL = """
WITH c AS (SELECT CustomerID, COUNT(*) AS feedback_count FROM feedback_fact GROUP BY CustomerID),
r AS (SELECT *, row_number() OVER (ORDER BY feedback_count DESC, CustomerID ASC NULLS LAST) AS rank,
             feedback_count::DOUBLE / (SELECT COUNT(*) FROM feedback_fact) AS share FROM c)
SELECT CAST(rank AS INTEGER) AS rank, CustomerID, feedback_count, share,
       SUM(share) OVER (ORDER BY rank) AS cumulative_share
FROM r WHERE rank <= 10
"""

PRODUCT_SENTIMENT_SUMMARY_SQL = """
SELECT f.ProductID, COUNT(*) AS total,
       COUNT(*) FILTER (WHERE r.Sentiment = 'positive') AS positive,
       COUNT(*) FILTER (WHERE r.Sentiment = 'neutral') AS neutral,
       COUNT(*) FILTER (WHERE r.Sentiment = 'negative') AS negative,
       ((COUNT(*) FILTER (WHERE r.Sentiment = 'positive')) - (COUNT(*) FILTER (WHERE r.Sentiment = 'negative')))::DOUBLE
         / COUNT(*) AS net_sentiment,
       AVG(f.Rating::DOUBLE) AS avg_rating
FROM feedback_fact f JOIN review_dim r ON f.ReviewID = r.ReviewID
GROUP BY f.ProductID
"""

CATEGORY_QUARTER_RATING_CHANGE_SQL = """
WITH q AS (
  SELECT p.ProductCategory, d.Year, d.Quarter, COUNT(*) AS feedback_count, AVG(f.Rating::DOUBLE) AS avg_rating
  FROM feedback_fact f JOIN product_dim p ON f.ProductID = p.ProductID JOIN date_dim d ON f.DateID = d.DateID
  GROUP BY p.ProductCategory, d.Year, d.Quarter)
SELECT a.*, a.avg_rating - b.avg_rating AS change
FROM q a LEFT JOIN q b
  ON a.ProductCategory IS NOT DISTINCT FROM b.ProductCategory
 AND b.Year * 4 + b.Quarter = a.Year * 4 + a.Quarter - 1
"""

SENTIMENT_RATING_MATRIX_SQL = """
SELECT r.Sentiment, f.Rating, COUNT(*) AS n
FROM feedback_fact f JOIN review_dim r ON f.ReviewID = r.ReviewID
GROUP BY r.Sentiment, f.Rating
"""

NAMESAKE_CUSTOMERS_SQL = """
WITH per AS (SELECT CustomerID, COUNT(*) AS n FROM feedback_fact WHERE CustomerID IS NOT NULL GROUP BY CustomerID)
SELECT c.FirstName, c.LastName, COUNT(c.CustomerID) AS n_customers, CAST(COALESCE(SUM(per.n), 0) AS BIGINT) AS fact_rows
FROM customer_dim c LEFT JOIN per ON c.CustomerID = per.CustomerID
GROUP BY c.FirstName, c.LastName
HAVING COUNT(c.CustomerID) > 1
"""

FACT_ORPHAN_KEYS_SQL = """
SELECT FeedbackID, 'CustomerID' AS fk_column, CustomerID AS fk_value FROM feedback_fact f
 WHERE CustomerID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_dim d WHERE d.CustomerID = f.CustomerID)
UNION ALL
SELECT FeedbackID, 'CategoryID', CategoryID FROM feedback_fact f
 WHERE CategoryID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM category_dim d WHERE d.CategoryID = f.CategoryID)
UNION ALL
SELECT FeedbackID, 'DateID', DateID FROM feedback_fact f
 WHERE DateID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.DateID = f.DateID)
UNION ALL
SELECT FeedbackID, 'OrderID', OrderID FROM feedback_fact f
 WHERE OrderID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_dim d WHERE d.OrderID = f.OrderID)
UNION ALL
SELECT FeedbackID, 'ProductID', ProductID FROM feedback_fact f
 WHERE ProductID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_dim d WHERE d.ProductID = f.ProductID)
UNION ALL
SELECT FeedbackID, 'ReviewID', ReviewID FROM feedback_fact f
 WHERE ReviewID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM review_dim d WHERE d.ReviewID = f.ReviewID)
"""

REPEATED_DATES_IN_DATE_DIM_SQL = """
WITH per AS (SELECT DateID, COUNT(*) AS n FROM feedback_fact WHERE DateID IS NOT NULL GROUP BY DateID)
SELECT d.FeedbackDate, COUNT(d.DateID) AS n_ids, MIN(d.DateID) AS first_date_id,
       CAST(COALESCE(SUM(per.n), 0) AS BIGINT) AS fact_rows
FROM date_dim d LEFT JOIN per ON d.DateID = per.DateID
GROUP BY d.FeedbackDate HAVING COUNT(d.DateID) > 1
"""

RATING_RULE_PAIRS_SQL = """
SELECT r.Sentiment AS truth,
       CASE WHEN f.Rating IN (4, 5) THEN 'positive' WHEN f.Rating = 3 THEN 'neutral'
            WHEN f.Rating IN (1, 2) THEN 'negative' END AS predicted
FROM review_dim r JOIN feedback_fact f ON r.ReviewID = f.ReviewID
WHERE f.Rating IS NOT NULL AND r.Sentiment IS NOT NULL AND f.Rating BETWEEN 1 AND 5
"""

RATING_RULE_CONFUSION_MATRIX_SQL = f"""
WITH p AS ({RATING_RULE_PAIRS_SQL}),
labels AS (SELECT truth AS label FROM p UNION SELECT predicted FROM p),
c AS (SELECT truth, predicted, COUNT(*) AS n FROM p GROUP BY truth, predicted)
SELECT t.label AS truth, q.label AS predicted, COALESCE(c.n, 0) AS n
FROM labels t CROSS JOIN labels q LEFT JOIN c ON c.truth = t.label AND c.predicted = q.label
"""

RATING_RULE_REPORT_SQL = f"""
WITH m AS ({RATING_RULE_CONFUSION_MATRIX_SQL}),
per AS (
  SELECT l.label,
         (SELECT SUM(n) FROM m WHERE truth = l.label AND predicted = l.label) AS tp,
         (SELECT SUM(n) FROM m WHERE predicted = l.label) AS pred,
         (SELECT SUM(n) FROM m WHERE truth = l.label) AS support
  FROM (SELECT DISTINCT truth AS label FROM m) l),
s AS (
  SELECT label, CASE WHEN pred > 0 THEN tp::DOUBLE / pred ELSE 0 END AS precision,
         CASE WHEN support > 0 THEN tp::DOUBLE / support ELSE 0 END AS recall, support, tp FROM per),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM s),
t AS (SELECT SUM(support) AS total, SUM(tp) AS correct FROM f)
SELECT label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, correct::DOUBLE / total, CAST(total AS BIGINT) FROM t
UNION ALL SELECT 'macro avg', AVG(precision), AVG(recall), AVG(f1), CAST((SELECT total FROM t) AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', SUM(precision * support) / (SELECT total FROM t),
                 SUM(recall * support) / (SELECT total FROM t), SUM(f1 * support) / (SELECT total FROM t),
                 CAST((SELECT total FROM t) AS BIGINT) FROM f
"""

APPROX_DISTINCT_CUSTOMERS_BY_MONTH_EXACT_SQL = """
SELECT d.Year, d.Month, COUNT(DISTINCT f.CustomerID) AS approx_customers, COUNT(*) AS feedback_count
FROM feedback_fact f JOIN date_dim d ON f.DateID = d.DateID
GROUP BY d.Year, d.Month
"""

ALSO_LIKED_PRODUCTS_SQL = """
WITH likes AS (SELECT DISTINCT CustomerID, ProductID FROM feedback_fact
               WHERE Rating IN (4, 5) AND CustomerID IS NOT NULL AND ProductID IS NOT NULL),
sizes AS (SELECT ProductID, COUNT(*) AS n FROM likes GROUP BY ProductID),
pairs AS (SELECT a.ProductID, b.ProductID AS AlsoLikedID, COUNT(*) AS both_liked FROM likes a JOIN likes b USING (CustomerID)
          WHERE a.ProductID <> b.ProductID GROUP BY ALL HAVING COUNT(*) >= 2),
scored AS (SELECT p.ProductID, AlsoLikedID, both_liked, both_liked / (s.n + o.n - both_liked) AS likeness
           FROM pairs p JOIN sizes s ON s.ProductID = p.ProductID JOIN sizes o ON o.ProductID = AlsoLikedID)
SELECT ProductID, CAST(row_number() OVER (PARTITION BY ProductID ORDER BY likeness DESC, AlsoLikedID) AS INT) AS rank,
       AlsoLikedID, both_liked, likeness
FROM scored QUALIFY rank <= 5
"""
