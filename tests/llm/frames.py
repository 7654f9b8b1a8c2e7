"""Small document tables for the tests."""


def documents(spark, rows):
    """A table of (doc_id, text) with the other document columns and some that clash with result columns."""
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.selectExpr(
        "doc_id", "text", "'en' as lang", "'host' as source", "length(text) as n_chars",
        "'x' as score", "'y' as node", "'z' as kept", "'k' as bucket",
    )
