"""Column layouts of the landed records, the raw layer and the star-schema warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# The 25 text fields of a landed feedback CSV record, in file order.
LANDING_FIELDS = [
    "FeedbackID", "CustomerID", "CategoryID", "OrderID", "ProductID", "ReviewID",
    "FirstName", "LastName", "Email", "PhoneNumber", "Gender", "Age", "Location",
    "CategoryName", "CategoryNumber", "FeedbackDate", "OrderDate", "OrderStatus",
    "TotalAmount", "ProductName", "ProductCategory", "ProductPrice", "ReviewText",
    "Sentiment", "Rating",
]

# Where each landed record came from; landing order is these three, ascending.
LANDING_ORDER = ["arrived_at", "src_file", "src_line"]

LONG_FIELDS = ["FeedbackID", "CustomerID", "CategoryID", "OrderID", "ProductID", "ReviewID"]
INT_FIELDS = ["Age", "CategoryNumber", "Rating"]
DATE_FIELDS = ["FeedbackDate", "OrderDate"]
MONEY_FIELDS = ["TotalAmount", "ProductPrice"]
MONEY_TYPE = T.DecimalType(10, 2)

# Longest text, in characters, that the raw tables accept per field.
MAX_TEXT_LENGTH = {
    "FirstName": 50, "LastName": 50, "PhoneNumber": 50, "ProductCategory": 50, "CategoryName": 50,
    "Email": 100, "Location": 100, "ProductName": 100,
    "Gender": 10,
    "OrderStatus": 20, "Sentiment": 20,
}


def landing_field_type(name: str) -> T.DataType:
    if name in LONG_FIELDS:
        return T.LongType()
    if name in INT_FIELDS:
        return T.IntegerType()
    if name in DATE_FIELDS:
        return T.DateType()
    if name in MONEY_FIELDS:
        return MONEY_TYPE
    return T.StringType()


LANDING_TEXT_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType(), False),
     T.StructField("src_line", T.LongType(), False),
     T.StructField("arrived_at", T.TimestampNTZType(), False)]
    + [T.StructField(f, T.StringType(), True) for f in LANDING_FIELDS]
)

# Raw layer, primary key first.
RAW_FEEDBACK_COLUMNS = [
    "FeedbackID", "CustomerID", "FeedbackDate", "ReviewID", "ReviewText", "Sentiment", "Rating",
    "OrderID", "OrderDate", "OrderStatus", "TotalAmount", "CategoryID", "ProductID",
    "ProductName", "ProductCategory", "ProductPrice",
]
RAW_CUSTOMER_COLUMNS = [
    "CustomerID", "FirstName", "LastName", "Email", "PhoneNumber", "Gender", "Age", "Location",
]
RAW_CATEGORY_COLUMNS = ["CategoryID", "CategoryNumber", "CategoryName"]

RAW_TABLES = {
    "Feedback": ("FeedbackID", RAW_FEEDBACK_COLUMNS),
    "Customer": ("CustomerID", RAW_CUSTOMER_COLUMNS),
    "Category": ("CategoryID", RAW_CATEGORY_COLUMNS),
}

DATE_PARTS = ["Year", "Month", "Day", "Week", "Quarter"]

CLEAN_COLUMNS = (
    RAW_FEEDBACK_COLUMNS
    + RAW_CUSTOMER_COLUMNS[1:]
    + RAW_CATEGORY_COLUMNS[1:]
    + DATE_PARTS
)

# Warehouse tables: folder name, display name, key and columns in table order.
WAREHOUSE_TABLES = {
    "customer_dim": ("CustomerDim", "CustomerID", RAW_CUSTOMER_COLUMNS),
    "category_dim": ("CategoryDim", "CategoryID", RAW_CATEGORY_COLUMNS),
    "date_dim": ("DateDim", "DateID", ["DateID", "FeedbackDate"] + DATE_PARTS),
    "order_dim": ("OrderDim", "OrderID", ["OrderID", "OrderDate", "OrderStatus", "TotalAmount"]),
    "product_dim": ("ProductDim", "ProductID",
                    ["ProductID", "ProductName", "ProductCategory", "ProductPrice", "CategoryID"]),
    "review_dim": ("ReviewDim", "ReviewID", ["ReviewID", "ReviewText", "Sentiment"]),
    "feedback_fact": ("FeedbackFact", "FeedbackID",
                      ["FeedbackID", "CustomerID", "CategoryID", "DateID", "OrderID", "ProductID",
                       "ReviewID", "Rating"]),
}

# Foreign keys of the fact: column -> dimension folder.
FACT_FOREIGN_KEYS = {
    "CustomerID": "customer_dim",
    "CategoryID": "category_dim",
    "DateID": "date_dim",
    "OrderID": "order_dim",
    "ProductID": "product_dim",
    "ReviewID": "review_dim",
}

# Accepted values of the two label-like columns; matching is exact (case and spaces count).
VALID_ORDER_STATUS = ["Shipped", "Delivered", "Cancelled", "Pending", "Returned"]
VALID_SENTIMENTS = ["positive", "neutral", "negative"]
SENTIMENT_SCORE = {"positive": 1, "neutral": 0, "negative": -1}


def column_type(name: str) -> T.DataType:
    """Spark type of a raw-layer or warehouse column."""
    if name == "DateID":
        return T.LongType()
    if name in DATE_PARTS:
        return T.IntegerType()
    return landing_field_type(name)


def table_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, column_type(c), True) for c in columns])
