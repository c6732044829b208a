"""Decryption and key rotation for PINs stored as base64-encoded ciphertext in user documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, sha2, substring, unbase64, when

from opsflow.functions import crypto
from opsflow.operators import json_members, json_objects
from opsflow.operators.columns import with_computed_once
from opsflow.plans.documents.state import commit_upsert
from opsflow.sinks.store import Store
from opsflow.sources.documents import DATA, DOCUMENT_COLUMNS, collection

PIN_MEMBER = "employeePin"


def decrypt_pins(documents_df: DataFrame, hex_key: str) -> DataFrame:
    """Return users that have a `stored_pin`, with its decryption `status` and `pin` bytes if 'ok'."""
    key = crypto.key_column(documents_df.sparkSession, hex_key)
    users_df = collection(
        documents_df, "users/{user_id}", stored_pin=json_members.string(PIN_MEMBER)
    )
    users_df = users_df.filter("stored_pin <> ''")
    decoded_df = with_computed_once(
        users_df, "sealed", crypto.from_base64(col("stored_pin"))
    )
    decrypted_df = with_computed_once(
        decoded_df, "pin", crypto.unseal(col("sealed"), key)
    )
    status = when(isnull("sealed"), "bad_encoding").otherwise(
        crypto.unseal_status(col("sealed"), col("pin"))
    )
    return decrypted_df.withColumn("status", status).drop("sealed")


def rotate_key(
    documents_df: DataFrame, output_path: str, old_key: str, new_key: str
) -> DataFrame:
    """Re-encrypt PINs with the new key and commit the updated document state.

    Only `employeePin` and `iv` change, and plaintext PINs exist only within a single expression.
    PINs that cannot be decrypted are left unchanged and listed in the store's `not_rotated` table.
    Returns each user's stored PIN and, if rotated, the SHA-256 of its decrypted value.
    """
    key = crypto.key_column(documents_df.sparkSession, new_key)
    pins_df = decrypt_pins(documents_df, old_key)
    decrypted_df = pins_df.filter("status = 'ok'")
    reencrypted_df = with_computed_once(
        decrypted_df, "new", crypto.seal(col("pin"), key)
    )
    encoded_df = reencrypted_df.withColumns(
        {
            "new_pin": crypto.to_base64(col("new")),
            "iv": crypto.to_hex(substring("new", 1, crypto.BLOCK_BYTES)),
        }
    )
    updated_fields = {
        PIN_MEMBER: json_objects.quote_json_string("new_pin"),
        "iv": json_objects.quote_json_string("iv"),
    }
    updated_json = json_objects.build_json_object(
        json_objects.entries_except("user", list(updated_fields)),
        json_objects.entries(updated_fields),
    )
    updated_df = json_objects.with_parsed_object(encoded_df, DATA, "user").withColumn(
        DATA, updated_json
    )
    with Store(documents_df.sparkSession, output_path).commit() as commit:
        rotated_df = commit.write(
            "rotated", updated_df.select("user_id", "new_pin", *DOCUMENT_COLUMNS)
        )
        failed_df = pins_df.filter("status <> 'ok'").select(
            "user_id", "status", "stored_pin"
        )
        failed_df = commit.write("not_rotated", failed_df)
        commit_upsert(commit, documents_df, rotated_df)
    plaintext_hash = sha2(crypto.unseal(unbase64("new_pin"), key), 256).alias(
        "restored_sha256"
    )
    return rotated_df.select(
        "user_id", lit(True).alias("rotated"), "new_pin", plaintext_hash
    ).union(failed_df.selectExpr("user_id", "false", "stored_pin", "NULL"))
