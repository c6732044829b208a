"""Column-level encryption and decryption for selected string columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from opsflow.functions import crypto
from opsflow.sinks.store import Store


def write_encrypted(
    df: DataFrame,
    columns: Sequence[str],
    hex_key: str,
    output_path: str,
    mode: str = crypto.CBC,
) -> DataFrame:
    """Write and return the table with each of `columns` replaced by encrypted `<column>_sealed`."""
    key = crypto.key_column(df.sparkSession, hex_key)
    for name in columns:
        df = df.withColumn(
            f"{name}_sealed", crypto.seal(col(name).cast("string"), key, mode)
        )
    with Store(df.sparkSession, output_path).commit() as commit:
        return commit.write("encrypted", df.drop(*columns))


def with_decrypted(
    df: DataFrame, columns: Sequence[str], hex_key: str, mode: str = crypto.CBC
) -> DataFrame:
    """Decrypt each `<column>_sealed` into `<column>_restored`, which is null on failure."""
    key = crypto.key_column(df.sparkSession, hex_key)
    for name in columns:
        plaintext = crypto.unseal(col(f"{name}_sealed"), key, mode)
        df = df.withColumn(f"{name}_restored", plaintext.cast("string"))
    return df
