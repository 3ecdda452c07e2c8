"""Loading, reading and exporting keep every value, or fail."""
import pytest
from marketlens.sources import export
from marketlens.sources.catalog import Tables


def test_a_missing_column_fails(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/order_reviews.parquet").drop("review_score").write.parquet(f"{tmp_path}/order_reviews.parquet")
    with pytest.raises(ValueError, match="missing column review_score"):
        Tables(spark, str(tmp_path)).order_reviews


def test_blanks_survive_the_export(spark, tmp_path):
    rows = [(" LAMP ", 1), ("LAMP", 2), ('a "b", c\n d ', 3)]
    assert export.write_csv(spark, spark.createDataFrame(rows, "name string, n int"), f"{tmp_path}/out") == 3
    back = spark.read.schema("name string, n int").options(multiLine=True, **export.CSV_OPTIONS).csv(f"{tmp_path}/out")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
