"""Reference SQL (DuckDB dialect) for the landing, raw-layer, cleaning and load jobs.

Each constant states, over the tables registered as views under their own names, what
the job of the same name returns. The typing rules are spelled out once as a common
table expression (``TYPED_LANDING_CTE``) and reused. The tests run both and compare.
"""

from __future__ import annotations

from ..functions.parse import MISSING_TOKENS
from ..schemas import (
    CLEAN_COLUMNS, DATE_FIELDS, INT_FIELDS, LANDING_FIELDS, LONG_FIELDS, MAX_TEXT_LENGTH,
    MONEY_FIELDS, RAW_CATEGORY_COLUMNS, RAW_CUSTOMER_COLUMNS, RAW_FEEDBACK_COLUMNS,
)

_SPACE = r"[\t\n\x0B\f\r \x{85}\p{Z}]"


def _missing(f: str) -> str:
    tokens = ", ".join(f"'{t}'" for t in MISSING_TOKENS)
    return f"({f} IS NULL OR {f} = '' OR {f} IN ({tokens}))"


def _trimmed(f: str) -> str:
    return f"regexp_replace({f}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _typed(f: str) -> str:
    t = _trimmed(f)
    if f in LONG_FIELDS or f in INT_FIELDS:
        kind = "BIGINT" if f in LONG_FIELDS else "INTEGER"
        return (f"CASE WHEN NOT {_missing(f)} AND regexp_full_match({t}, '-?[0-9]+(\\.0+)?') "
                f"THEN TRY_CAST(regexp_replace({t}, '\\.0+$', '') AS {kind}) END")
    if f in DATE_FIELDS:
        return (f"CASE WHEN NOT {_missing(f)} AND regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"AND substr({t}, 1, 4) <> '0000' THEN TRY_CAST({t} AS DATE) END")
    if f in MONEY_FIELDS:
        return (f"CASE WHEN NOT {_missing(f)} AND regexp_full_match({t}, '-?[0-9]+(\\.[0-9]{{1,2}})?') "
                f"THEN TRY_CAST({t} AS DECIMAL(10, 2)) END")
    return f"CASE WHEN NOT {_missing(f)} THEN {f} END"


_TYPED_NAMES = sorted(LONG_FIELDS + INT_FIELDS + DATE_FIELDS + MONEY_FIELDS)

TYPED_LANDING_CTE = (
    "typed AS (SELECT src_file, src_line, CAST(arrived_at AS TIMESTAMP) AS arrived_at, "
    + ", ".join(f"{_typed(f)} AS {f}" for f in LANDING_FIELDS)
    + ", list_filter(["
    + ", ".join(f"CASE WHEN NOT {_missing(f)} AND ({_typed(f)}) IS NULL THEN '{f}' END" for f in _TYPED_NAMES)
    + "], lambda e: e IS NOT NULL) AS bad_fields FROM feedback_landing)"
)

LANDING_TYPED_READ_SQL = f"WITH {TYPED_LANDING_CTE} SELECT * FROM typed"

_REASONS = (
    "list_filter(list_concat("
    "[CASE WHEN FeedbackID IS NULL THEN 'missing_key' END], "
    "[CASE WHEN Rating IS NOT NULL AND (Rating < 1 OR Rating > 5) THEN 'rating_range' END], "
    "list_transform(list_filter(bad_fields, lambda x: x NOT IN ('FeedbackDate', 'OrderDate')), "
    "lambda x: 'bad_' || x), ["
    + ", ".join(f"CASE WHEN length({f}) > {n} THEN 'too_long_{f}' END" for f, n in MAX_TEXT_LENGTH.items())
    + "]), lambda e: e IS NOT NULL)"
)

REASONS_CTE = f"{TYPED_LANDING_CTE}, judged AS (SELECT *, {_REASONS} AS reasons FROM typed)"

ACCEPTED_CTE = f"{REASONS_CTE}, accepted AS (SELECT * FROM judged WHERE len(reasons) = 0)"

LANDING_QUARANTINE_SQL = f"""
WITH {REASONS_CTE}
SELECT DISTINCT src_file, src_line, unnest(reasons) AS reason FROM judged WHERE len(reasons) > 0
"""


def _first_per_key(key: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return (f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY arrived_at, src_file, src_line) AS rn FROM accepted WHERE {key} IS NOT NULL) WHERE rn = 1")


RAW_FEEDBACK_LOAD_SQL = f"WITH {ACCEPTED_CTE} {_first_per_key('FeedbackID', RAW_FEEDBACK_COLUMNS)}"
RAW_CUSTOMER_LOAD_SQL = f"WITH {ACCEPTED_CTE} {_first_per_key('CustomerID', RAW_CUSTOMER_COLUMNS)}"
RAW_CATEGORY_LOAD_SQL = f"WITH {ACCEPTED_CTE} {_first_per_key('CategoryID', RAW_CATEGORY_COLUMNS)}"


def _skipped(table: str, key: str) -> str:
    return (f"SELECT DISTINCT '{table}' AS table_name, src_file, src_line, {key} AS key_value FROM accepted a "
            f"WHERE {key} IS NOT NULL AND (src_file, src_line) <> (SELECT (src_file, src_line) FROM accepted b "
            f"WHERE b.{key} = a.{key} ORDER BY arrived_at, src_file, src_line LIMIT 1)")


RAW_LOAD_SKIP_REPORT_SQL = (
    f"WITH {ACCEPTED_CTE} "
    + " UNION ALL ".join(_skipped(t, k) for t, k in
                         [("Feedback", "FeedbackID"), ("Customer", "CustomerID"), ("Category", "CategoryID")])
)

RAW_TABLES_CTE = (
    f"{ACCEPTED_CTE}, raw_feedback AS ({_first_per_key('FeedbackID', RAW_FEEDBACK_COLUMNS)}), "
    f"raw_customer AS ({_first_per_key('CustomerID', RAW_CUSTOMER_COLUMNS)}), "
    f"raw_category AS ({_first_per_key('CategoryID', RAW_CATEGORY_COLUMNS)})"
)

_JOINED = ("SELECT f.*, " + ", ".join(f"c.{c}" for c in RAW_CUSTOMER_COLUMNS[1:]) + ", "
           + ", ".join(f"g.{c}" for c in RAW_CATEGORY_COLUMNS[1:])
           + " FROM raw_feedback f LEFT JOIN raw_customer c ON f.CustomerID = c.CustomerID "
           + "LEFT JOIN raw_category g ON f.CategoryID = g.CategoryID")

_FILTERS = [
    ("dates_present", "FeedbackDate IS NOT NULL AND OrderDate IS NOT NULL"),
    ("order_not_after_feedback", "OrderDate <= FeedbackDate"),
    ("required_fields", "FirstName IS NOT NULL AND LastName IS NOT NULL AND Email IS NOT NULL "
                        "AND ProductCategory IS NOT NULL AND ReviewText IS NOT NULL"),
    ("order_status", "OrderStatus IN ('Shipped', 'Delivered', 'Cancelled', 'Pending', 'Returned')"),
    ("sentiment", "Sentiment IN ('positive', 'neutral', 'negative')"),
]

_REPAIRED = {
    "Age": "CASE WHEN Age < 18 THEN 18 WHEN Age > 80 THEN 80 ELSE Age END",
    "Rating": "CASE WHEN Rating < 1 THEN 1 WHEN Rating > 5 THEN 5 ELSE Rating END",
    "Email": "CASE WHEN contains(Email, '@') THEN Email END",
    "PhoneNumber": "CASE WHEN regexp_full_match(PhoneNumber, '[0-9]{10,}') THEN PhoneNumber END",
    "Year": "year(FeedbackDate)", "Month": "month(FeedbackDate)", "Day": "day(FeedbackDate)",
    "Week": "weekofyear(FeedbackDate)", "Quarter": "quarter(FeedbackDate)",
}

CLEAN_CTE = (
    f"{RAW_TABLES_CTE}, joined AS ({_JOINED}), clean AS (SELECT "
    + ", ".join(f"CAST({_REPAIRED[c]} AS INTEGER) AS {c}" if c in ("Age", "Rating", "Year", "Month", "Day", "Week", "Quarter")
                else (f"{_REPAIRED[c]} AS {c}" if c in _REPAIRED else c) for c in CLEAN_COLUMNS)
    + " FROM joined WHERE " + " AND ".join(f"({cond})" for _, cond in _FILTERS) + ")"
)

CLEAN_FEEDBACK_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

CLEAN_STAGE_COUNTS_SQL = (
    f"WITH {RAW_TABLES_CTE}, joined AS ({_JOINED}) "
    "SELECT 1 AS step, 'raw' AS stage, (SELECT COUNT(*) FROM raw_feedback) AS rows "
    "UNION ALL SELECT 2, 'customer_join', (SELECT COUNT(*) FROM raw_feedback f LEFT JOIN raw_customer c "
    "ON f.CustomerID = c.CustomerID) "
    "UNION ALL SELECT 3, 'category_join', (SELECT COUNT(*) FROM joined) "
    + " ".join(
        f"UNION ALL SELECT {i + 4}, '{name}', (SELECT COUNT(*) FROM joined WHERE "
        + " AND ".join(f"({c})" for _, c in _FILTERS[: i + 1]) + ")"
        for i, (name, _) in enumerate(_FILTERS))
)


def _dimension_load(table: str, key: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return (f"WITH {CLEAN_CTE} SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY FeedbackID) AS rn FROM clean WHERE {key} IS NOT NULL) x "
            f"WHERE rn = 1 AND {key} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)")


CUSTOMER_DIM_LOAD_SQL = _dimension_load("customer_dim", "CustomerID", RAW_CUSTOMER_COLUMNS)
CATEGORY_DIM_LOAD_SQL = _dimension_load("category_dim", "CategoryID", RAW_CATEGORY_COLUMNS)
PRODUCT_DIM_LOAD_SQL = _dimension_load(
    "product_dim", "ProductID", ["ProductID", "ProductName", "ProductCategory", "ProductPrice", "CategoryID"])
ORDER_DIM_LOAD_SQL = _dimension_load("order_dim", "OrderID", ["OrderID", "OrderDate", "OrderStatus", "TotalAmount"])
REVIEW_DIM_LOAD_SQL = _dimension_load("review_dim", "ReviewID", ["ReviewID", "ReviewText", "Sentiment"])

_NEW_DATES = ("new_dates AS (SELECT (SELECT COALESCE(MAX(DateID), 0) FROM date_dim) "
              "+ row_number() OVER (ORDER BY FeedbackID) AS DateID, FeedbackDate, Year, Month, Day, Week, Quarter "
              "FROM clean)")

DATE_DIM_LOAD_SQL = f"WITH {CLEAN_CTE}, {_NEW_DATES} SELECT * FROM new_dates"

FEEDBACK_FACT_LOAD_SQL = (
    f"WITH {CLEAN_CTE}, {_NEW_DATES}, lookup AS (SELECT FeedbackDate, MIN(DateID) AS DateID FROM "
    "(SELECT FeedbackDate, DateID FROM date_dim UNION ALL SELECT FeedbackDate, DateID FROM new_dates) "
    "WHERE FeedbackDate IS NOT NULL GROUP BY FeedbackDate) "
    "SELECT c.FeedbackID, c.CustomerID, c.CategoryID, l.DateID, c.OrderID, c.ProductID, c.ReviewID, c.Rating "
    "FROM clean c LEFT JOIN lookup l ON c.FeedbackDate = l.FeedbackDate "
    "WHERE c.FeedbackID NOT IN (SELECT FeedbackID FROM feedback_fact)"
)

REDELIVERED_FILES_SQL = """
WITH l AS (SELECT src_file, src_line, COUNT(*) AS copies, MIN(arrived_at) AS arrived_at
           FROM feedback_landing GROUP BY src_file, src_line)
SELECT src_file, CAST(MIN(arrived_at) AS TIMESTAMP) AS arrived_at, COUNT(*) AS lines, MAX(copies) AS copies
FROM l GROUP BY src_file HAVING MAX(copies) > 1
"""

FEEDBACK_ARRIVAL_LAG_SQL = f"""
WITH {TYPED_LANDING_CTE},
r AS (SELECT DISTINCT ON (src_file, src_line) * FROM typed),
b AS (SELECT CASE WHEN FeedbackDate IS NULL THEN 'unknown'
                  WHEN CAST(arrived_at AS DATE) - FeedbackDate < 0 THEN 'negative'
                  WHEN CAST(arrived_at AS DATE) - FeedbackDate <= 3 THEN '0-3'
                  WHEN CAST(arrived_at AS DATE) - FeedbackDate <= 7 THEN '4-7'
                  WHEN CAST(arrived_at AS DATE) - FeedbackDate <= 30 THEN '8-30'
                  WHEN CAST(arrived_at AS DATE) - FeedbackDate <= 90 THEN '31-90'
                  ELSE '91+' END AS lag_bucket FROM r)
SELECT lag_bucket, COUNT(*) AS records, COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM r) AS share
FROM b GROUP BY lag_bucket
"""

LANDING_DAILY_ARRIVALS_SQL = f"""
WITH {TYPED_LANDING_CTE},
r AS (SELECT DISTINCT ON (src_file, src_line) * FROM typed),
a AS (SELECT CAST(arrived_at AS DATE) AS arrival_date, COUNT(DISTINCT src_file) AS files, COUNT(*) AS rows,
             COUNT(DISTINCT FeedbackID) AS distinct_feedback_ids FROM typed GROUP BY 1),
b AS (SELECT CAST(arrived_at AS DATE) AS arrival_date, COUNT(*) AS records,
             COUNT(*) FILTER (WHERE CAST(arrived_at AS DATE) - FeedbackDate > 7) AS late_records FROM r GROUP BY 1)
SELECT a.arrival_date, files, rows, records, distinct_feedback_ids, late_records
FROM a JOIN b ON a.arrival_date = b.arrival_date
"""

CUSTOMER_ATTRIBUTE_DRIFT_SQL = f"""
WITH {ACCEPTED_CTE},
v AS (
  SELECT CustomerID, 'FirstName' AS attribute, FirstName AS value FROM accepted
  UNION ALL SELECT CustomerID, 'LastName', LastName FROM accepted
  UNION ALL SELECT CustomerID, 'Email', Email FROM accepted
  UNION ALL SELECT CustomerID, 'PhoneNumber', PhoneNumber FROM accepted
  UNION ALL SELECT CustomerID, 'Gender', Gender FROM accepted
  UNION ALL SELECT CustomerID, 'Age', CAST(Age AS VARCHAR) FROM accepted
  UNION ALL SELECT CustomerID, 'Location', Location FROM accepted)
SELECT CustomerID, attribute, COUNT(DISTINCT value) AS n_values
FROM v WHERE CustomerID IS NOT NULL AND value IS NOT NULL
GROUP BY CustomerID, attribute HAVING COUNT(DISTINCT value) > 1
"""

LANDING_KEY_CONFLICTS_SQL = f"""
WITH {ACCEPTED_CTE},
r AS (SELECT DISTINCT ON (src_file, src_line) * FROM accepted WHERE FeedbackID IS NOT NULL),
g AS (SELECT FeedbackID, COUNT(*) AS n_records,
             COUNT(DISTINCT ({", ".join(RAW_FEEDBACK_COLUMNS)})) AS n_versions,
             arg_min(src_file, (arrived_at, src_file, src_line)) AS first_src_file,
             arg_min(src_line, (arrived_at, src_file, src_line)) AS first_src_line
      FROM r GROUP BY FeedbackID)
SELECT * FROM g WHERE n_versions > 1
"""

NEW_ENTITIES_IN_LANDING_SQL = f"""
WITH {ACCEPTED_CTE},
r AS (SELECT DISTINCT ON (src_file, src_line) * FROM accepted)
SELECT 'customer' AS entity, COUNT(DISTINCT CustomerID) AS landed_ids,
       COUNT(DISTINCT CustomerID) FILTER (WHERE CustomerID NOT IN (SELECT CustomerID FROM customer_dim)) AS new_ids,
       COUNT(*) FILTER (WHERE CustomerID IS NOT NULL AND CustomerID NOT IN (SELECT CustomerID FROM customer_dim)) AS new_rows
FROM r
UNION ALL
SELECT 'product', COUNT(DISTINCT ProductID),
       COUNT(DISTINCT ProductID) FILTER (WHERE ProductID NOT IN (SELECT ProductID FROM product_dim)),
       COUNT(*) FILTER (WHERE ProductID IS NOT NULL AND ProductID NOT IN (SELECT ProductID FROM product_dim))
FROM r
UNION ALL
SELECT 'order', COUNT(DISTINCT OrderID),
       COUNT(DISTINCT OrderID) FILTER (WHERE OrderID NOT IN (SELECT OrderID FROM order_dim)),
       COUNT(*) FILTER (WHERE OrderID IS NOT NULL AND OrderID NOT IN (SELECT OrderID FROM order_dim))
FROM r
UNION ALL
SELECT 'category', COUNT(DISTINCT CategoryID),
       COUNT(DISTINCT CategoryID) FILTER (WHERE CategoryID NOT IN (SELECT CategoryID FROM category_dim)),
       COUNT(*) FILTER (WHERE CategoryID IS NOT NULL AND CategoryID NOT IN (SELECT CategoryID FROM category_dim))
FROM r
"""

STREAMING_CUSTOMER_FEEDBACK_COUNTS_SQL = (
    f"WITH {ACCEPTED_CTE}, raw_feedback AS ({_first_per_key('FeedbackID', RAW_FEEDBACK_COLUMNS)}) "
    "SELECT CustomerID, COUNT(*) AS feedback_count, MAX(FeedbackDate) AS last_feedback_date "
    "FROM raw_feedback GROUP BY CustomerID"
)

STREAMING_DAILY_SENTIMENT_COUNTS_SQL = f"""
WITH {ACCEPTED_CTE},
files AS (SELECT src_file, MIN(arrived_at) AS first_arrival FROM feedback_landing GROUP BY src_file),
ordered AS (SELECT src_file, row_number() OVER (ORDER BY first_arrival, src_file) AS file_no FROM files),
r AS (SELECT DISTINCT ON (a.src_file, a.src_line) a.*, o.file_no
      FROM accepted a JOIN ordered o ON a.src_file = o.src_file WHERE a.FeedbackDate IS NOT NULL),
per_file AS (SELECT file_no, MAX(FeedbackDate) AS latest FROM r GROUP BY file_no),
marks AS (SELECT o.file_no, (SELECT MAX(latest) FROM per_file p WHERE p.file_no < o.file_no) - INTERVAL 7 DAY AS watermark
          FROM ordered o)
SELECT r.FeedbackDate, r.Sentiment, COUNT(*) AS n
FROM r JOIN marks m ON r.file_no = m.file_no
WHERE m.watermark IS NULL OR r.FeedbackDate >= m.watermark
GROUP BY r.FeedbackDate, r.Sentiment
"""


def _profile_row(f: str) -> str:
    bad = f"(NOT {_missing(f)} AND ({_typed(f)}) IS NULL)" if f in _TYPED_NAMES else "false"
    token = f"CASE WHEN length({f}) <= 64 THEN 'v:' || {f} ELSE 'h:' || sha256({f}) END"
    return (f"SELECT '{f}' AS field, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {_missing(f)}) AS missing, "
            f"COUNT(*) FILTER (WHERE {bad}) AS bad, "
            f"COUNT(DISTINCT CASE WHEN NOT {_missing(f)} THEN {token} END) AS distinct_values FROM feedback_landing")


LANDING_FIELD_PROFILE_SQL = " UNION ALL ".join(_profile_row(f) for f in LANDING_FIELDS)

QUARANTINE_REASON_SUMMARY_SQL = f"""
WITH {REASONS_CTE},
q AS (SELECT DISTINCT src_file, src_line, CAST(arrived_at AS DATE) AS arrival_date, unnest(reasons) AS reason
      FROM judged WHERE len(reasons) > 0)
SELECT arrival_date, reason, COUNT(*) AS records FROM q GROUP BY arrival_date, reason
"""

FEEDBACK_CSV_READ_SQL = (
    "SELECT src_file, row_number() OVER (PARTITION BY src_file ORDER BY src_line) AS record_no, "
    + ", ".join(f"NULLIF({f}, '') AS {f}" for f in LANDING_FIELDS)
    + " FROM (SELECT DISTINCT ON (src_file, src_line) * FROM feedback_landing)"
)

_WAREHOUSE_NAMES = [("CustomerDim", "customer_dim"), ("CategoryDim", "category_dim"), ("DateDim", "date_dim"),
                    ("OrderDim", "order_dim"), ("ProductDim", "product_dim"), ("ReviewDim", "review_dim"),
                    ("FeedbackFact", "feedback_fact")]

_APPENDED = {
    "customer_dim": CUSTOMER_DIM_LOAD_SQL, "category_dim": CATEGORY_DIM_LOAD_SQL, "date_dim": DATE_DIM_LOAD_SQL,
    "order_dim": ORDER_DIM_LOAD_SQL, "product_dim": PRODUCT_DIM_LOAD_SQL, "review_dim": REVIEW_DIM_LOAD_SQL,
    "feedback_fact": FEEDBACK_FACT_LOAD_SQL,
}

WAREHOUSE_CSV_EXPORT_SQL = " UNION ALL ".join(
    f"SELECT '{display}' AS table_name, COUNT(*) AS rows_written FROM {table}" for display, table in _WAREHOUSE_NAMES)

WAREHOUSE_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{display}' AS table_name, (SELECT COUNT(*) FROM ({_APPENDED[table]})) AS rows_appended"
    for display, table in _WAREHOUSE_NAMES)

FEEDBACK_ETL_RUN_SQL = (
    f"SELECT 'RawFeedback' AS output_name, (SELECT COUNT(*) FROM ({RAW_FEEDBACK_LOAD_SQL})) AS rows "
    f"UNION ALL SELECT 'RawCustomer', (SELECT COUNT(*) FROM ({RAW_CUSTOMER_LOAD_SQL})) "
    f"UNION ALL SELECT 'RawCategory', (SELECT COUNT(*) FROM ({RAW_CATEGORY_LOAD_SQL})) "
    + " ".join(f"UNION ALL SELECT '{display}', (SELECT COUNT(*) FROM {table}) + (SELECT COUNT(*) FROM ({_APPENDED[table]}))"
               for display, table in _WAREHOUSE_NAMES)
    + " UNION ALL SELECT 'predicted_sentiments', (SELECT COUNT(*) FROM review_dim) "
    f"+ (SELECT COUNT(*) FROM ({_APPENDED['review_dim']}))"
)

NEW_WAREHOUSE_FACTS_SQL = f"""
WITH {CLEAN_CTE}
SELECT FeedbackID, CustomerID, CategoryID, OrderID, ProductID, ReviewID, Rating, FeedbackDate
FROM clean WHERE FeedbackID NOT IN (SELECT FeedbackID FROM feedback_fact)
"""

WAREHOUSE_LOAD_PER_DATE_SQL = f"""
WITH {CLEAN_CTE},
used AS (SELECT FeedbackDate, COUNT(*) FILTER (WHERE FeedbackID NOT IN (SELECT FeedbackID FROM feedback_fact)) AS new_facts,
                any_value(Year) AS Year, any_value(Month) AS Month, any_value(Day) AS Day, any_value(Week) AS Week, any_value(Quarter) AS Quarter
         FROM clean GROUP BY FeedbackDate),
known AS (SELECT FeedbackDate, MIN(DateID) AS DateID FROM date_dim_daily WHERE FeedbackDate IS NOT NULL GROUP BY FeedbackDate),
added AS (SELECT FeedbackDate, (SELECT MAX(DateID) FROM date_dim_daily) + row_number() OVER (ORDER BY FeedbackDate) AS DateID
          FROM used WHERE FeedbackDate NOT IN (SELECT FeedbackDate FROM known))
SELECT u.FeedbackDate, COALESCE(k.DateID, a.DateID) AS DateID, Year, Month, Day, Week, Quarter, k.DateID IS NULL AS is_new, new_facts
FROM used u LEFT JOIN known k ON u.FeedbackDate = k.FeedbackDate LEFT JOIN added a ON u.FeedbackDate = a.FeedbackDate
"""

DATE_DIM_COMPACTION_SQL = """
WITH kept AS (SELECT DateID, MIN(DateID) OVER (PARTITION BY FeedbackDate) AS first FROM date_dim WHERE FeedbackDate IS NOT NULL)
SELECT FeedbackID, CustomerID, CategoryID, COALESCE(k.first, f.DateID) AS DateID, OrderID, ProductID, ReviewID, Rating
FROM feedback_fact f LEFT JOIN kept k ON f.DateID = k.DateID
"""

PRODUCT_HISTORY_SQL = f"""
WITH {ACCEPTED_CTE},
r AS (SELECT ProductID, ProductName, ProductCategory, ProductPrice, arrived_at, src_file, src_line, 1 AS n
      FROM (SELECT DISTINCT ON (src_file, src_line) * FROM accepted) WHERE ProductID IS NOT NULL
      UNION ALL SELECT ProductID, ProductName, ProductCategory, ProductPrice, NULL, NULL, NULL, 0 FROM product_dim),
o AS (SELECT *, row_number() OVER (PARTITION BY ProductID ORDER BY arrived_at NULLS FIRST, src_file, src_line) AS place FROM r),
s AS (SELECT o.*, CASE WHEN p.place IS NOT NULL AND o.ProductName IS NOT DISTINCT FROM p.ProductName
             AND o.ProductCategory IS NOT DISTINCT FROM p.ProductCategory AND o.ProductPrice IS NOT DISTINCT FROM p.ProductPrice THEN 0 ELSE 1 END AS starts
      FROM o LEFT JOIN o p ON o.ProductID = p.ProductID AND o.place = p.place + 1),
v AS (SELECT *, SUM(starts) OVER (PARTITION BY ProductID ORDER BY place) AS version FROM s),
g AS (SELECT ProductID, version, any_value(ProductName) AS ProductName, any_value(ProductCategory) AS ProductCategory,
             any_value(ProductPrice) AS ProductPrice, MAX(CASE WHEN starts = 1 THEN arrived_at END) AS valid_from, SUM(n) AS n_records
      FROM v GROUP BY ProductID, version)
SELECT ProductID, CAST(version AS BIGINT) AS version, ProductName, ProductCategory, ProductPrice, valid_from,
       lead(valid_from) OVER (PARTITION BY ProductID ORDER BY version) AS valid_to, CAST(n_records AS BIGINT) AS n_records
FROM g
"""

STRICT_RAW_LOAD_SQL = f"""
WITH {REASONS_CTE},
r AS (SELECT DISTINCT ON (src_file, src_line) *, src_line // 20 AS batch,
             len(list_filter(reasons, lambda x: x <> 'missing_key')) > 0 OR list_contains(bad_fields, 'FeedbackDate') OR list_contains(bad_fields, 'OrderDate') AS bad
      FROM judged),
d AS (SELECT src_file, batch, MIN(arrived_at) AS at, COUNT(*) AS n_records, COUNT(*) FILTER (WHERE bad) AS violations,
             MIN(src_line) FILTER (WHERE bad) AS first_bad_line FROM r GROUP BY src_file, batch),
w AS (SELECT r.src_file, r.batch, row_number() OVER (PARTITION BY FeedbackID ORDER BY d.at, r.src_file, r.batch, r.src_line) AS place
      FROM r JOIN d ON r.src_file = d.src_file AND r.batch = d.batch WHERE violations = 0 AND FeedbackID IS NOT NULL)
SELECT src_file, batch, n_records, violations, first_bad_line, violations = 0 AS loaded,
       (SELECT COUNT(*) FROM w WHERE place = 1 AND w.src_file = d.src_file AND w.batch = d.batch) AS rows_stored
FROM d
"""

LANDED_RECORD_OUTCOMES_SQL = (
    f"WITH {RAW_TABLES_CTE}, joined AS ({_JOINED}), "
    "r AS (SELECT DISTINCT ON (src_file, src_line) * FROM judged), "
    "firsts AS (SELECT src_file, src_line FROM (SELECT *, row_number() OVER (PARTITION BY FeedbackID ORDER BY arrived_at, src_file, src_line) AS place "
    "FROM r WHERE len(reasons) = 0) WHERE place = 1) "
    "SELECT r.src_file, r.src_line, r.FeedbackID, CASE WHEN len(r.reasons) > 0 THEN 'rejected' WHEN f.src_file IS NULL THEN 'repeated_key' "
    + " ".join(f"WHEN NOT COALESCE((SELECT {cond} FROM joined j WHERE j.FeedbackID = r.FeedbackID), false) THEN '{name}'" for name, cond in _FILTERS)
    + " WHEN r.FeedbackID IN (SELECT FeedbackID FROM feedback_fact) THEN 'already_stored' ELSE 'loaded' END AS outcome "
    "FROM r LEFT JOIN firsts f ON r.src_file = f.src_file AND r.src_line = f.src_line"
)


def _latest_contact(column: str, usable: str) -> str:
    return (f"COALESCE((SELECT arg_max(a.{column}, (a.arrived_at, a.src_file, a.src_line)) FROM accepted a "
            f"WHERE a.CustomerID = c.CustomerID AND {usable}), c.{column}) AS {column}")


CUSTOMER_CONTACT_REFRESH_SQL = (
    f"WITH {ACCEPTED_CTE} SELECT CustomerID, FirstName, LastName, "
    + _latest_contact("Email", "contains(a.Email, '@')") + ", "
    + _latest_contact("PhoneNumber", "regexp_full_match(a.PhoneNumber, '[0-9]{10,}')")
    + ", Gender, Age, " + _latest_contact("Location", "a.Location IS NOT NULL") + " FROM customer_dim c"
)
