from pyspark.sql import functions as F

from shelfwise.operators.keys import number_rows, surrogate_keys


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("k"))
    rows = number_rows(df.repartition(5), ["k"], start=100).orderBy("k").collect()
    assert [r.row_number for r in rows] == list(range(101, 5101))


def test_surrogate_keys_keep_known_and_extend_in_binary_order(spark):
    existing = spark.createDataFrame([("b", 5), ("b", 3), ("z", 9)], "sku string, surrogate_key bigint")
    incoming = spark.createDataFrame([("b",), ("B",), ("a",), ("a",), (" a",), (None,)], "sku string")
    out = dict(surrogate_keys(existing, incoming).collect())
    assert out == {"b": 3, " a": 10, "B": 11, "a": 12}
    again = dict(surrogate_keys(spark.createDataFrame(list(out.items()), "sku string, surrogate_key bigint"),
                                incoming).collect())
    assert again == out


def test_surrogate_keys_without_existing_start_at_one(spark):
    existing = spark.createDataFrame([], "sku string, surrogate_key bigint")
    incoming = spark.createDataFrame([("x",), ("y",)], "sku string")
    assert dict(surrogate_keys(existing, incoming).collect()) == {"x": 1, "y": 2}
