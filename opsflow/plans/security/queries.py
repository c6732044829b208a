"""Encryption jobs that run on the tables in a data directory.

Keys that are not passed explicitly are read from the session's `spark.opsflow.secret.key` and
`.newKey` settings, which Spark redacts in its logs. There is no default key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from opsflow.plans.security import columns, files, pins
from opsflow.sources.tables import read_table
from opsflow.storage import scratch_folder

KEY_SETTING = "spark.opsflow.secret.key"
NEW_KEY_SETTING = "spark.opsflow.secret.newKey"
IDENTIFYING_COLUMNS = ("pid", "dob")


def encrypt_files(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Encrypt all uploaded workbooks and verify each written file by decrypting it."""
    workbooks_df = read_table(spark, data_dir, "roster_sheets").dropna(
        subset="workbook"
    )
    plaintext_df = workbooks_df.selectExpr(
        "sheet_id", "array(sheet_id || '.xlsx.enc') AS place", "workbook AS content"
    )
    output_path = scratch_folder(spark, "encrypted")
    key = _resolve_key(spark, key)
    return files.verify_files(
        files.encrypt_files(plaintext_df, output_path, key), output_path, key
    ).drop("path")


def encrypt_patient_columns(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Write ADT messages with patient identifiers encrypted, then decrypt the stored values."""
    messages_df = read_table(spark, data_dir, "adt_messages")
    key = _resolve_key(spark, key)
    output_path = scratch_folder(spark, "encrypted")
    encrypted_df = columns.write_encrypted(
        messages_df, IDENTIFYING_COLUMNS, key, output_path
    )
    return columns.with_decrypted(encrypted_df, IDENTIFYING_COLUMNS, key).selectExpr(
        "object_key",
        "pid_sealed",
        "dob_sealed",
        "length(pid_sealed) AS pid_sealed_bytes",
        "pid_restored",
        "dob_restored",
    )


def rotate_pin_key(
    spark: SparkSession,
    data_dir: str,
    key: str | None = None,
    new_key: str | None = None,
) -> DataFrame:
    """Re-encrypt all stored PINs under the new key."""
    documents_df = read_table(spark, data_dir, "store_documents")
    new_key = _resolve_key(spark, new_key, NEW_KEY_SETTING)
    return pins.rotate_key(
        documents_df, scratch_folder(spark, "pins"), _resolve_key(spark, key), new_key
    )


def _resolve_key(
    spark: SparkSession, explicit_key: str | None, setting: str = KEY_SETTING
) -> str:
    if key := explicit_key or spark.conf.get(setting, None):
        return key
    raise ValueError(f"no key was given; pass one or set {setting}")
