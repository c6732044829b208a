"""Input table schemas and readers. Each table is a file or folder `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

_DOCUMENT_SCHEMA = "document_name string, document_id string, document_data string"
_METRIC_TYPE = "struct<amount: string, unit: string>"
_TAGS_TYPE = "array<struct<tag_key: string, tag_value: string>>"

SCHEMAS = {
    "adt_messages": """
        object_key string, feed string, landed_at timestamp, patientid string, tenantid string,
        dob string, id string, updatedat string, createdat string, visitnumber string,
        msh string, evn string, pid string, pv1 string, pv2 string, pd1 string, in1 string,
        in2 string, obx string, al1 string, gt1 string, zpv string, dg1 string, nk1 string""",
    "adt_backlog": "doc_key string, feed string, doc_json string",
    "hl7_dictionary": """
        position_code string, field_label string, data_type string, component_label string,
        rename_to string""",
    "cost_responses": f"""
        response_id bigint, account_id string, run_timestamp bigint, page_no int,
        fetched_at timestamp,
        results_by_time array<struct<
            time_period: struct<start_date: string, end_date: string>,
            estimated: boolean,
            cost_groups: array<struct<
                group_keys: array<string>,
                metrics: struct<amortized_cost: {_METRIC_TYPE},
                                blended_cost: {_METRIC_TYPE},
                                unblended_cost: {_METRIC_TYPE}>>>>>""",
    "inventory_responses": f"""
        response_id bigint, profile_name string, account_id string, region_name string,
        fetched_at timestamp,
        reservations array<struct<reservation_id: string, instances: array<struct<
            instance_id: string, instance_type: string, key_name: string, launch_time: timestamp,
            state_name: string, public_ip: string, private_ip: string, tags: {_TAGS_TYPE}>>>>,
        db_instances array<struct<
            db_identifier: string, db_class: string, db_engine: string, db_status: string,
            create_time: timestamp, tags: {_TAGS_TYPE}>>""",
    "store_documents": _DOCUMENT_SCHEMA,
    "course_catalog": _DOCUMENT_SCHEMA,
    "tracker_issues": """
        issue_key string, project_key string, issue_type string, status_name string,
        summary string, parent_key string, due_date string,
        custom_fields array<struct<field_id: string, field_name: string, field_value: string>>,
        percent_done int, owner_name string,
        issue_links array<struct<link_type: string, inward_key: string, outward_key: string>>""",
    "roster_sheets": """
        sheet_id bigint, org_name string, sheet_kind string, file_name string,
        received_at timestamp, workbook binary, grid array<array<string>>""",
    "otp_registry": """
        client_name string, client_id bigint, totp_secret string, created_at timestamp,
        last_used_at timestamp""",
    "otp_requests": """
        request_id bigint, requested_at timestamp, logged_at timestamp, client_ip string,
        endpoint string, client_name string, given_secret string, qr_text string,
        typed_code string""",
    "patient_registrations": """
        registration_id bigint, tenantid string, registered_at timestamp, exchange_id string,
        last_name string, first_name string, dob string, sex string, street string, city string,
        state string, postal_code string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, processing the oldest files first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a folder, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{data_dir}/{name}[.]parquet")
