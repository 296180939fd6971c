"""Exact duplicates by a streaming registry of digests that never expires.

New texts arrive as a stream of (digest, id, locator). A keyed state on disk
(RocksDB) remembers for each digest the id that stays, where its text lies and
how many texts it stands for, so a later run over new arrivals only looks up
their digests. Equal digests are a hit, not yet a match: the bytes of hit texts
are compared before anything counts as a copy.

Everything is a DataFrame operation. Copies are summed up before each shuffle,
so a text that a third of all rows share is one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.session import work_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def sha256_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def register(spark: SparkSession, arrivals: str, registry: str) -> None:
    """Take what is new in the folder ``arrivals`` into the registry folder.

    ``arrivals`` holds Parquet files of (digest, id, file). Files taken in an
    earlier run are skipped, and a run that was stopped goes on where it was.
    """
    session = spark.newSession()  # the state store settings stay out of the caller's session
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")  # else 4 MB for each small store
    stream = session.readStream.schema(spark.read.parquet(arrivals).schema).parquet(arrivals)
    state = stream.groupBy("digest").agg(
        F.max("id").alias("keep_id"), F.max_by("file", "id").alias("keep_file"), F.count("*").alias("n")
    )

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{registry}/groups/batch={number}")

    query = (
        state.writeStream.outputMode("update").foreachBatch(save)
        .option("checkpointLocation", f"{registry}/state").trigger(availableNow=True).start()
    )
    query.awaitTermination()


def registered(spark: SparkSession, registry: str) -> DataFrame:
    """The registry as it stands: one row per digest with keep_id, keep_file and n."""
    groups = spark.read.parquet(f"{registry}/groups")
    # counts only grow and the id that stays only rises, so the largest is the latest
    return groups.groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"), F.max_by("keep_file", F.struct("keep_id", "batch")).alias("keep_file"), F.max("n").alias("n")
    )


def exact_duplicates(docs: DataFrame, digest=sha256_digest, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row the id of the equal text that stays, the one with the largest id.

    Texts are equal when identical to the byte; null counts as empty. Returns
    ``doc_id`` (the id), ``digest``, ``keep_id``, ``keep_file`` (the file that
    holds the kept text, empty for rows that come from no file), ``group_size``
    and ``kept``. Rows that repeat an id count each, and stay or go together.
    Null ids go wherever an equal text has an id. Other columns are not read.
    ``digest`` maps a text column to its key; texts that merely share a key are
    told apart by their bytes.
    """
    spark = docs.sparkSession
    base = work_dir(spark, "exact-dedup")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.input_file_name().alias("file")).withColumn("digest", digest(F.col("text")))
    rows.select("digest", "id", "file").write.parquet(f"{base}/arrivals")
    register(spark, f"{base}/arrivals", base)
    registered(spark, base).write.parquet(f"{base}/registry")

    registry = spark.read.parquet(f"{base}/registry")
    arrivals = spark.read.parquet(f"{base}/arrivals")
    hits = registry.where("n > 1").select("digest")
    contents = rows.join(hits, "digest", "left_semi").groupBy("text").agg(
        F.first("digest").alias("digest"), F.max("id").alias("keep_id"), F.max_by("file", "id").alias("keep_file"), F.count("*").alias("n")
    )
    # Only digests that stand for several texts need those texts again.
    several = contents.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest")
    several.write.parquet(f"{base}/collisions")
    collisions = spark.read.schema("digest " + registry.schema["digest"].dataType.simpleString()).parquet(f"{base}/collisions")

    if collisions.isEmpty():
        found = arrivals.select("id", "digest").join(registry, "digest")
    else:
        clear = arrivals.select("id", "digest").join(collisions, "digest", "left_anti").join(registry, "digest")
        mixed = rows.join(collisions, "digest", "left_semi").select("id", "digest", "text").join(contents.drop("digest"), "text").drop("text")
        found = clear.unionByName(mixed)
    return found.select(
        F.col("id").alias("doc_id"), "digest", "keep_id", "keep_file", F.col("n").alias("group_size"), F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    )


def known_texts(docs: DataFrame, earlier: DataFrame, registry: str, digest=sha256_digest, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of a new delivery, the id of the equal text that ``registry`` keeps from earlier ones.

    Returns ``doc_id``, ``digest`` and ``known_id``, null for texts that are new. ``earlier`` reads the files
    delivered before. Of these, only texts whose digest is met again are compared, found by the file and the id in the
    registry, so a text that merely shares a digest counts as new. Null counts as empty; rows that repeat stay.
    Call it before :func:`register` takes in the delivery.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumn("digest", digest(F.col("text")))
    kept = registered(docs.sparkSession, registry).join(rows.select("digest").distinct(), "digest", "left_semi")
    stored = earlier.select(F.col(id_col).alias("keep_id"), text.alias("held"), F.input_file_name().alias("keep_file"))
    found = stored.join(kept, ["keep_id", "keep_file"]).where(digest(F.col("held")) == F.col("digest"))
    held = found.select("digest", F.col("held").alias("text"), F.col("keep_id").alias("known_id")).distinct()
    return rows.join(held, ["digest", "text"], "left").select("doc_id", "digest", "known_id")
