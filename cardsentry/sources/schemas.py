"""Record layouts of the raw transactions, the saved splits and the scoring requests."""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 anonymised components, then the two raw columns that get scaled.
COMPONENTS = [f"V{i}" for i in range(1, 29)]
# Model features in the fixed order every model expects.
FEATURES = COMPONENTS + ["Amount", "Hour"]
# Raw inputs that must be present and finite for a row to be usable.
RAW_NUMERIC = ["Time"] + COMPONENTS + ["Amount"]
# Columns of the raw record itself, without the loader's key: Time, V1..V28, Amount, Class.
RAW_RECORD = RAW_NUMERIC + ["Class"]

KEY = "txn_id"
LABEL = "Class"

RAW_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in RAW_NUMERIC]
    + [T.StructField(LABEL, T.IntegerType())]
)

# A saved train or test table: scaled features, the row key, the synthetic flag and Class last.
SPLIT_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in FEATURES]
    + [T.StructField("synthetic", T.BooleanType()), T.StructField(LABEL, T.IntegerType())]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Fields a scoring request body must carry, matched case-sensitively.
REQUEST_FIELDS = ["Time", "Amount"] + COMPONENTS

# Declared order of the candidate models; other names follow in ascending order.
DECLARED_MODELS = ["logistic_regression", "random_forest", "boosted_trees"]
