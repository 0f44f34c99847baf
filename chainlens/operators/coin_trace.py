"""Coins on their way from illicit addresses through all later payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions.columns import coins
from chainlens.session import work_folder, written


def illicit_coin_trace(tx_in: DataFrame, tx_out: DataFrame, illicit: DataFrame) -> DataFrame:
    """(address, distance, n_outputs, value_btc) of every address that illicit coins reach.

    Outputs to ``illicit`` addresses have distance 0. A transaction gives its outputs one more than
    the smallest distance among those it spends. ``n_outputs`` and ``value_btc`` cover the reached
    outputs of the address. Outputs without an address pass coins on; repeated rows count once.

    The search goes from one distance to the next, so each transaction is reached once. A step
    joins only the transactions reached last, by number, so it moves little even when they are many.
    """
    spark = tx_out.sparkSession
    root = work_folder(spark, "coin_trace")
    listed = illicit.select("address").distinct().withColumn("listed", F.lit(True))
    # A transaction's number is the smallest among those of its outputs.
    outputs = written(
        tx_out.select("txid", "indexOut", F.abs("value").alias("value"), "address").repartition("txid").distinct()
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("tx", F.min("row").over(Window.partitionBy("txid"))).drop("row")
        .join(listed, "address", "left"), "traced_outputs", "zstd")
    spent = outputs.select(F.col("txid").alias("hashPrevOut"), F.col("indexOut").alias("indexPrevOut"),
                           F.col("tx").alias("source"), "listed")
    payments = written(
        tx_in.select("txid", "hashPrevOut", "indexPrevOut").join(spent, ["hashPrevOut", "indexPrevOut"])
        .join(outputs.select("txid", "tx").repartition("txid").distinct(), "txid")
        .select("tx", "source", "listed"), "payments", "zstd")

    reached = payments.where("listed").select("tx").distinct()
    schema, distance = "tx long, distance int", 1
    while True:
        reached.write.parquet(f"{root}/reached/distance={distance}")
        last = spark.read.schema("tx long").parquet(f"{root}/reached/distance={distance}")
        if last.isEmpty():
            break
        earlier = spark.read.schema(schema).parquet(f"{root}/reached")
        reached = (payments.join(last.withColumnRenamed("tx", "source"), "source", "left_semi")
                   .select("tx").distinct().join(earlier, "tx", "left_anti"))
        distance += 1

    distances = spark.read.schema(schema).parquet(f"{root}/reached")
    return (outputs.where("address is not null").join(distances, "tx", "left")
            .withColumn("distance", F.when(F.col("listed"), 0).otherwise(F.col("distance")))
            .where("distance is not null").groupBy("address")
            .agg(F.min("distance").alias("distance"), F.count(F.lit(1)).alias("n_outputs"),
                 coins(F.sum("value")).alias("value_btc")))
