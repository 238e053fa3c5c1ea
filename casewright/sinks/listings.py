"""Case listing storage, partitioned and sorted for efficient single-product reads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from casewright.columns import ROW_SEQ
from casewright.sinks.versions import get_current_output_path, replacing_output

LISTING_BUCKETS = 16


def _listing_bucket(product: Column) -> Column:
    return pmod(xxhash64(product), lit(LISTING_BUCKETS))


def write_case_listing(listing: DataFrame, output: str) -> DataFrame:
    """Write a case listing in the layout that ``read_case_listing`` expects, and read it back.

    Partitioning by product would create many small files, so products are hashed into a few buckets and sorted
    across files. A small product then fits in one file, while a very large one is written by many tasks.
    """
    spark = listing.sparkSession
    bucketed = listing.withColumn("bucket", _listing_bucket(col("product")))
    with replacing_output(spark, output) as folder:
        bucketed.orderBy("bucket", "product", ROW_SEQ).write.partitionBy(
            "bucket"
        ).parquet(folder)
    return spark.read.schema(bucketed.schema).parquet(folder).drop("bucket")


def read_case_listing(spark: SparkSession, output: str, product: str) -> DataFrame:
    """Read one product's rows, using partition pruning and row group skipping to limit the scan."""
    listing = spark.read.parquet(get_current_output_path(spark, output))
    in_bucket = col("bucket") == _listing_bucket(lit(product))
    return listing.filter(in_bucket & (col("product") == product)).drop("bucket")
