"""Encrypt and decrypt files in bulk.

Files are DataFrame rows with a `content` column and a `place` array of path segments. Other columns
are passed through. Each file is written to the same relative path under the output directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    isnull,
    length,
    sha2,
    when,
)

from opsflow.functions import crypto
from opsflow.operators.columns import with_computed_once
from opsflow.sinks.files import write_files
from opsflow.sources.binary_files import read_files

RESTORED, DAMAGED = "restored", "damaged"


def encrypt_files(files_df: DataFrame, output_path: str, hex_key: str) -> DataFrame:
    """Encrypt and write each file with its own random IV, and return the paths and sizes."""
    key = crypto.key_column(files_df.sparkSession, hex_key)
    output_columns = {
        "plain_bytes": length("content").cast("long"),
        "content": crypto.seal(col("content"), key),
    }
    return write_files(files_df.withColumns(output_columns), output_path)


def verify_files(manifest_df: DataFrame, base_path: str, hex_key: str) -> DataFrame:
    """Read encrypted files back and compute the SHA-256 of their decrypted content."""
    plaintext = crypto.unseal(
        col("content"), crypto.key_column(manifest_df.sparkSession, hex_key)
    )
    return read_files(manifest_df, base_path).select(
        *manifest_df.columns,
        length("content").cast("long").alias("sealed_bytes"),
        col("content").alias("sealed"),
        sha2(plaintext, 256).alias("restored_sha256"),
    )


def decrypt_files(files_df: DataFrame, output_path: str, hex_key: str) -> DataFrame:
    """Decrypt files to `<output_path>/restored`, copying failures as is to `<output_path>/damaged`.

    Returns each file's path and `status`, plus the plaintext size and SHA-256 on success.
    """
    key = crypto.key_column(files_df.sparkSession, hex_key)
    decrypted_df = with_computed_once(
        files_df, "plain", crypto.unseal(col("content"), key)
    )
    subdir = when(isnull("plain"), DAMAGED).otherwise(RESTORED)
    output_columns = {
        "status": crypto.unseal_status(col("content"), col("plain")),
        "plain_bytes": length("plain").cast("long"),
        "plain_sha256": sha2("plain", 256),
        "place": array_prepend("place", subdir),
        "content": coalesce("plain", "content"),
    }
    return write_files(
        decrypted_df.withColumns(output_columns).drop("plain"), output_path
    )
