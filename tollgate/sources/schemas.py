"""Declared schemas of the raw inputs. Jobs read with these, never with an inferred schema."""

from __future__ import annotations

from pyspark.sql.types import StructType

DDL = {
    "log_events": "event_id BIGINT, log_group STRING, log_stream STRING, ts_ms BIGINT, ingestion_ms BIGINT, "
    "message STRING",
    "object_listing": "listing_id BIGINT, listed_at TIMESTAMP, bucket STRING, prefix STRING, key STRING, "
    "size BIGINT, etag STRING, last_modified TIMESTAMP, storage_class STRING",
    "object_events": "event_id BIGINT, event_time TIMESTAMP, received_at TIMESTAMP, bucket STRING, key STRING, "
    "event_name STRING, size BIGINT, etag STRING, sequencer STRING",
    "metastore_partitions": "partition_id BIGINT, db_name STRING, table_name STRING, partition_name STRING, "
    "created_at TIMESTAMP, location STRING, num_rows BIGINT",
    "catalog_columns": "column_id BIGINT, table_catalog STRING, table_schema STRING, table_name STRING, "
    "column_name STRING, ordinal_position INT, data_type STRING, is_nullable STRING, "
    "is_partitioning_column STRING",
    "task_instances": "ti_id BIGINT, dag_id STRING, task_id STRING, run_id STRING, map_index INT, "
    "logical_date TIMESTAMP, state STRING, try_number INT, start_date TIMESTAMP, end_date TIMESTAMP, "
    "duration DOUBLE, operator STRING, pool STRING, updated_at TIMESTAMP",
    "dag_runs": "dag_run_id BIGINT, dag_id STRING, run_id STRING, logical_date TIMESTAMP, state STRING, "
    "run_type STRING, start_date TIMESTAMP, end_date TIMESTAMP, external_trigger BOOLEAN, conf STRING",
    "job_events": "obs_id BIGINT, job_id STRING, service STRING, observed_at TIMESTAMP, poll_seq INT, "
    "state STRING, instance_count INT, started_at TIMESTAMP, ended_at TIMESTAMP, message STRING",
    "statements": "statement_id STRING, batch_id STRING, position INT, database STRING, query_string STRING, "
    "status STRING, error STRING, submitted_at TIMESTAMP, updated_at TIMESTAMP, result_rows BIGINT",
    "xcom_values": "write_id BIGINT, dag_id STRING, task_id STRING, run_id STRING, map_index INT, key STRING, "
    "value STRING, written_at TIMESTAMP",
    "job_records": "job_id STRING, fetched_at TIMESTAMP, record STRING",
    "sensors": "sensor_id BIGINT, dag_id STRING, task_id STRING, kind STRING, logical_date TIMESTAMP, "
    "bucket STRING, targets ARRAY<STRING>, wildcard_match BOOLEAN, recursive BOOLEAN, delimiter STRING, "
    "file_pattern STRING, partition_spec STRING, min_size_bytes BIGINT, size_quantifier STRING, "
    "schedule_interval_s BIGINT, newer_than TIMESTAMP, inactivity_period_s DOUBLE, min_objects INT, "
    "allow_delete BOOLEAN, external_dag_id STRING, external_task_id STRING, execution_delta_s BIGINT, "
    "allowed_states ARRAY<STRING>, failed_states ARRAY<STRING>, poke_interval_s DOUBLE, timeout_s DOUBLE",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
    "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING",
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_quantity DOUBLE, "
    "l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, l_returnflag STRING, l_linestatus STRING, "
    "l_shipdate TIMESTAMP_NTZ",
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def schema(name: str) -> StructType:
    """The declared schema of raw table ``name``."""
    return StructType.fromDDL(DDL[name])
