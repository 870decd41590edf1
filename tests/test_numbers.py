from decimal import Decimal

from pyspark.sql import functions as F

from candlewick.functions import numbers


def test_money_is_rounded_once(spark):
    row = spark.sql("select 0.12499999999999956d a, 0.125d b, 1.005d c").select(
        *[numbers.money(c).alias(c) for c in "abc"],
        numbers.realized("b", F.lit(Decimal("0.10")), F.lit(10)).alias("gain")).first()
    assert tuple(map(str, row)) == ("0.12", "0.13", "1.01", "0.25")
