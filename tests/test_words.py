import pytest
from pyspark.sql import functions as F

from tessera.functions.text import space_tokens


def test_tokenizer_example(spark):
    df = spark.createDataFrame([("a  b  ",), (" a",), ("  ",), ("",)], "value string")
    got = [r[0] for r in df.select(space_tokens(F.col("value"))).collect()]
    assert got == [["a", "", "b"], ["", "a"], [], [""]]
