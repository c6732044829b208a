"""Client registry updates. Each job commits a new version of the `registry` table to a store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from opsflow.functions.one_time_codes import fill_missing_secret
from opsflow.functions.text import file_stem, is_non_empty
from opsflow.operators.filters import failed_rules, first_failed_rule
from opsflow.operators.keyed import first_per_key
from opsflow.operators.ordering import with_row_number
from opsflow.plans.registry.requests import (
    REQUEST_ORDER,
    has_bad_secret,
    extract_qr_secret,
    name_violations,
    filter_requests,
)
from opsflow.sinks.store import Store
from opsflow.storage import materialize

REGISTRY_TABLE = "registry"
REGISTRY_COLUMNS = (
    "client_name",
    "client_id",
    "totp_secret",
    "created_at",
    "last_used_at",
)


def enrol(registry: DataFrame, request_log: DataFrame, output_dir: str) -> DataFrame:
    """Add clients from valid 'create' requests whose name is not already registered.

    Requests are deduplicated by name, keeping the earliest. Returns every request's `outcome`:
    'invalid' with its `failed_rules`, 'conflict' or 'created'.
    """
    violations = failed_rules({**name_violations(), "secret": has_bad_secret()})
    requests = (
        filter_requests(request_log, "create")
        .withColumn("failed_rules", violations)
        .selectExpr(
            *REQUEST_ORDER,
            "failed_rules",
            "if(size(failed_rules) = 0, trim(client_name), NULL) AS client_name",
            "given_secret AS totp_secret",
        )
    )
    requests = materialize(requests, "enrolments")
    valid_requests = requests.dropna(subset="client_name").drop("failed_rules")
    first_creates = first_per_key(valid_requests, ["client_name"], REQUEST_ORDER)
    new_clients = _build_client_rows(
        first_creates.join(registry, "client_name", "left_anti"), registry
    )
    _store(registry.unionByName(new_clients, allowMissingColumns=True), output_dir)

    created = new_clients.selectExpr("created_by AS request_id", "'created' AS outcome")
    reject_reason = when(isnull("client_name"), "invalid").otherwise("conflict")
    return requests.join(created, "request_id", "left").select(
        "request_id",
        coalesce("outcome", reject_reason).alias("outcome"),
        "failed_rules",
        col("client_name").alias("stored_name"),
        file_stem(col("client_name")).alias("file_stem"),
        (isnotnull("outcome") & ~is_non_empty(col("totp_secret"))).alias("secret_made"),
    )


def replay_log(
    registry: DataFrame, request_log: DataFrame, output_dir: str
) -> DataFrame:
    """Apply the log's creates, imports, deletes and code requests, and return the updated registry.

    The log is aggregated instead of replayed sequentially: a client name's final state depends
    only on its last delete, the first create after that, and its last code request.
    """
    events = materialize(_extract_registry_events(request_log), "events")
    event_order = struct(*REQUEST_ORDER)
    last_events = events.groupBy("client_name").agg(
        F.max(when(col("endpoint") == "delete", event_order)).alias("deleted"),
        F.max(when(col("endpoint") == "new_code", event_order)).alias("used"),
    )
    last_events = materialize(last_events, "last-events")

    retained_clients = registry.join(last_events, "client_name", "left").filter(
        isnull("deleted")
    )
    creates = events.filter("creates").join(last_events, "client_name")
    effective_creates = creates.filter(
        isnull("deleted") | (event_order > col("deleted"))
    )
    # Without the rebalance hint, Spark leaves skewed join partitions unsplit to avoid this shuffle.
    first_creates = first_per_key(
        effective_creates.hint("rebalance"), ["client_name"], REQUEST_ORDER
    )
    inserts = first_creates.join(
        retained_clients.select("client_name"), "client_name", "left_anti"
    )
    last_use_after_create = when(col("used") > event_order, col("used.requested_at"))
    new_clients = _build_client_rows(
        inserts, registry, last_used_at=last_use_after_create
    )
    updated_clients = retained_clients.withColumn(
        "last_used_at", greatest("last_used_at", "used.requested_at")
    )
    clients = updated_clients.select(*REGISTRY_COLUMNS).unionByName(
        new_clients, allowMissingColumns=True
    )
    return _store(clients, output_dir)


def rank_by_recency(registry: DataFrame) -> DataFrame:
    """Return the clients without their secrets, ranked newest first in `list_position`."""
    sort_keys = [desc_nulls_last("created_at"), "client_name"]
    clients = registry.select("client_name", "created_at", "created_by", "last_used_at")
    return with_row_number(clients, sort_keys, "list_position")


def update_last_used(
    registry: DataFrame, request_log: DataFrame, output_dir: str
) -> DataFrame:
    """Advance each client's `last_used_at` to its latest code request.

    Returns the clients without their secrets, with a `uses` count and a `changed` flag that is
    true if the timestamp was updated.
    """
    usage = (
        filter_requests(request_log, "new_code")
        .groupBy("client_name")
        .agg(count("*").alias("uses"), F.max("requested_at").alias("newest_use"))
    )
    latest_use = greatest("last_used_at", "newest_use")
    updated_clients = registry.join(usage, "client_name", "left").withColumns(
        {
            "last_used_at": latest_use,
            "uses": coalesce("uses", lit(0)),
            "changed": ~latest_use.eqNullSafe(col("last_used_at")),
        }
    )
    updated_clients = materialize(updated_clients, "touched")
    _store(updated_clients.select(*registry.columns), output_dir)
    return updated_clients.drop("totp_secret", "newest_use")


def _extract_registry_events(request_log: DataFrame) -> DataFrame:
    """Return the requests that can modify the registry, keyed by the affected client name."""
    requests = filter_requests(request_log, "create", "import_qr", "delete", "new_code")
    is_create = col("endpoint") == "create"
    is_import = col("endpoint") == "import_qr"
    qr_secret = extract_qr_secret()["totp_secret"]
    secret = when(is_create, col("given_secret")).when(is_import, qr_secret)
    valid_name_requests = requests.filter(
        first_failed_rule(name_violations()).isNull()
    ).withColumns({"creates": is_create | is_import, "totp_secret": secret})
    is_rejected = (is_create & has_bad_secret()) | (is_import & isnull("totp_secret"))
    return valid_name_requests.filter(~is_rejected).selectExpr(
        *REQUEST_ORDER,
        "endpoint",
        "creates",
        "if(creates, trim(client_name), client_name) AS client_name",
        "totp_secret",
    )


def _build_client_rows(
    requests: DataFrame, registry: DataFrame, last_used_at: Column | None = None
) -> DataFrame:
    """Build registry rows for accepted requests, with sequential IDs after the current maximum."""
    max_id = coalesce(registry.agg(F.max("client_id")).scalar(), lit(0))
    return with_row_number(requests, REQUEST_ORDER, "position").select(
        "client_name",
        (max_id + col("position")).alias("client_id"),
        fill_missing_secret(col("totp_secret")).alias("totp_secret"),
        col("requested_at").alias("created_at"),
        col("request_id").alias("created_by"),
        lit(last_used_at).cast("timestamp").alias("last_used_at"),
    )


def _store(registry: DataFrame, output_dir: str) -> DataFrame:
    with Store(registry.sparkSession, output_dir).commit() as commit:
        return commit.write(REGISTRY_TABLE, registry)
