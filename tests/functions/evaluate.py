from pyspark.sql import functions as F

from driftload.control import create_local_df


def evaluate(spark, column_fn, texts):
    """Apply a column function to each text and return a dict mapping inputs to results."""
    df = create_local_df(spark, zip(texts), "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())
