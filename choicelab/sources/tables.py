"""Readers for the decision analytics tables, each with an explicit schema.

Every table is read from ``<data_dir>/<name>.parquet`` with the schema
below, so no job depends on schema inference and column pruning and
filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from choicelab.session import ensure_utc

_L, _D, _S, _I = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType()
_TS, _B, _DATE = T.TimestampType(), T.BooleanType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "interactions": _schema(("user_id", _L), ("item_id", _L), ("rating", _D), ("ts", _L)),
    "titles": _schema(("item_id", _L), ("title", _S), ("genres", _S),
                      ("release_year", _I), ("price", _D)),
    "lead_batches": _schema(("batch_id", _L), ("run_id", _S), ("channel", _S),
                            ("sent_at", _TS), ("received_at", _TS), ("body", _S)),
    "lead_uploads": _schema(("upload_id", _L), ("line_no", _I), ("uploaded_at", _TS),
                            ("line", _S)),
    "approval_decisions": _schema(("decision_id", _L), ("entity_id", _S),
                                  ("approval_date", _DATE), ("operator", _S),
                                  ("decision", _S), ("decided_at", _TS)),
    "run_events": _schema(("event_id", _L), ("run_id", _S), ("event_type", _S), ("ts", _TS),
                          ("entity_id", _S), ("action", _S), ("rule", _S),
                          ("permission", _S), ("shadow_action", _S), ("error_type", _S),
                          ("error_message", _S), ("payload", _S), ("expected_count", _I),
                          ("dry_run", _B), ("duration_ms", _D)),
    "decision_log": _schema(("decision_id", _L), ("decided_at", _TS), ("user_id", _L),
                            ("context", T.ArrayType(_D)), ("action", _I), ("reward", _D),
                            ("propensity", _D), ("logging_policy", _S)),
    "arm_catalog": _schema(("arm_id", _I), ("arm_name", _S), ("features", T.ArrayType(_D)),
                           ("price", _D)),
    "experiment_obs": _schema(("obs_id", _L), ("experiment_id", _S), ("unit_id", _L),
                              ("arm", _S), ("segment", _S), ("metric", _S), ("value", _D),
                              ("observed_at", _TS)),
    "outcome_log": _schema(("outcome_id", _L), ("user_id", _L), ("action", _S),
                           ("reward", _D), ("policy_id", _S), ("created_at", _TS)),
    "ranking_log": _schema(("request_id", _L), ("user_id", _L), ("policy_id", _S),
                           ("candidates", T.ArrayType(_schema(("item_id", _L), ("score", _D))))),
    "search_docs": _schema(("doc_id", _L), ("title", _S), ("body", _S), ("published_at", _TS)),
    "search_queries": _schema(
        ("query_id", _S), ("text", _S),
        ("judgments", T.ArrayType(_schema(("doc_id", _L), ("grade", _I)))),
        ("description", _S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it yields fewer splits than cores.

    A small table stored as one row group is read by a single task; a
    round-robin repartition lets the rest of the job use every core. Large
    inputs already have more splits than cores and are left as they are, so
    this never adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str, spread_input: bool = True) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema (in a UTC session)."""
    ensure_utc(spark)
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return spread(df) if spread_input else df
