"""Readers for landed text files: delimited ratings and titles, review JSON lines, a nested search corpus."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from choicelab.functions.ranking import global_rank
from choicelab.sources.store import materialize, new_job_dir

RATINGS_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
                               T.StructField("rating", T.DoubleType()), T.StructField("ts", T.LongType())])
TITLES_SCHEMA = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("title", T.StringType()),
                              T.StructField("genres", T.StringType())])


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "::",
                   encoding: str = "ISO-8859-1") -> DataFrame:
    """Headerless delimited text with a fixed schema: no quoting, no inference, empty field is null."""
    return (spark.read.schema(schema)
            .option("sep", sep).option("encoding", encoding).option("header", "false")
            .option("quote", "").option("escape", "").option("nullValue", "")
            .option("mode", "FAILFAST").csv(path))


def write_delimited(df: DataFrame, path: str, sep: str = "::", encoding: str = "ISO-8859-1") -> None:
    """Write rows as headerless delimited lines (nulls as empty fields) in ``encoding``."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    (df.select(line.alias("line")).write.option("encoding", encoding).option("quote", "")
     .option("escape", "").option("sep", "\u0001").mode("errorifexists").csv(path))


REVIEW_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("parent_asin", T.StringType()),
                              T.StructField("asin", T.StringType()), T.StructField("rating", T.DoubleType()),
                              T.StructField("timestamp", T.LongType())])


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line, text) for every line of the files at ``path``, numbered from 1 through the files in order of their names."""
    names = sorted(unquote(name) for name in spark.read.text(path).inputFiles())
    rdd = spark.sparkContext.textFile(",".join(names) or path).zipWithIndex().map(lambda t: (t[1] + 1, t[0]))
    return spark.createDataFrame(rdd, "line long, text string")


def dense_ids(df: DataFrame, key: str, order_col: str, name: str) -> DataFrame:
    """Map each distinct ``key`` to 1..n in order of its first ``order_col``."""
    firsts = df.groupBy(key).agg(F.min(order_col).alias("_first"))
    return global_rank(firsts, [F.col("_first"), F.col(key)], name).select(key, name)


def parsed_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Review JSON lines as (line, user, item, rating, timestamp).

    A gzip file is one task's to read, however large it is. The rows are stored
    in a form that splits, so that later tasks share them.
    """
    parsed = numbered_lines(spark, path).select("line", F.from_json("text", REVIEW_SCHEMA).alias("r")).select(
        "line", F.col("r.user_id").alias("user"),
        F.coalesce(F.col("r.parent_asin"), F.col("r.asin"), F.lit("")).alias("item"),
        F.coalesce(F.col("r.rating"), F.lit(0.0)).alias("rating"),
        F.coalesce(F.col("r.timestamp"), F.lit(0)).alias("timestamp"))
    return materialize(parsed, new_job_dir(spark, "parsed_reviews"))


def reviews_to_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Review JSON lines to (line, user_id, item_id, rating, timestamp) with dense integer ids.

    The item is ``parent_asin``, else ``asin``, else ''. An absent rating
    or timestamp is 0. User and item strings are numbered 1..n in order of
    first appearance in the file. Every line is kept.
    """
    parsed = parsed_reviews(spark, path)
    users = dense_ids(parsed, "user", "line", "user_id")
    items = dense_ids(parsed, "item", "line", "item_id")
    return (parsed.join(users, "user", "left").join(items, "item", "left")
            .select("line", "user_id", "item_id", "rating", "timestamp"))


def write_ratings_csv(df: DataFrame, path: str) -> None:
    """Write interactions as a CSV with header user_id,item_id,rating,timestamp."""
    df.select("user_id", "item_id", "rating", "timestamp").write.option("header", "true").csv(path)


CORPUS_SCHEMA = T.StructType([
    T.StructField("documents", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()), T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType())]))),
    T.StructField("queries", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()), T.StructField("text", T.StringType()),
        T.StructField("relevant", T.MapType(T.StringType(), T.IntegerType())),
        T.StructField("description", T.StringType())]))),
])


def read_corpus(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Documents, queries and graded judgments of a nested JSON corpus; document keys become longs.

    A corpus is one JSON document, which a single task must parse; its
    rows are spread over all cores right after.
    """
    corpus = spark.read.schema(CORPUS_SCHEMA).option("multiLine", "true").json(path)
    cores = spark.sparkContext.defaultParallelism
    docs = (corpus.select(F.explode("documents").alias("d"))
            .select(F.col("d.id").alias("doc_id"), F.col("d.title").alias("title"), F.col("d.text").alias("body"))
            .repartition(cores))
    queries = (corpus.select(F.explode("queries").alias("q"))
               .select(F.col("q.id").alias("query_id"), F.col("q.text").alias("text"),
                       F.col("q.relevant").alias("relevant"), F.col("q.description").alias("description"))
               .repartition(cores))
    judgments = queries.select("query_id", F.explode("relevant").alias("doc_key", "grade")).select(
        "query_id", F.col("doc_key").cast("long").alias("doc_id"), F.col("grade").cast("int").alias("grade"))
    return docs, queries.drop("relevant"), judgments


def normalize_ratings(df: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """Rename and cast a ratings frame to ``user_id long, item_id long, rating double, ts long``.

    ``columns`` maps each target column to its source name when they differ,
    e.g. ``{"item_id": "movie_id", "ts": "timestamp"}``.
    """
    names = {"user_id": "user_id", "item_id": "item_id", "rating": "rating", "ts": "ts", **(columns or {})}
    types = {"user_id": "bigint", "item_id": "bigint", "rating": "double", "ts": "bigint"}
    return df.select(*[F.col(names[c]).cast(t).alias(c) for c, t in types.items()])


def read_ratings_csv(spark: SparkSession, path: str, columns: dict[str, str] | None = None) -> DataFrame:
    """A ratings CSV with a header, read as strings and normalised to the four interaction columns."""
    return normalize_ratings(spark.read.option("header", "true").csv(path), columns)
