"""CLI commands. Each function runs a job and returns an optional report DataFrame.

Jobs that support a database sink also write to it when `spark.opsflow.database.url` is set.
"""

from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from opsflow.catalog import all_queries
from opsflow.plans.clinical import backlog, feed, growing, nightly, patients, samples
from opsflow.plans.clinical.messages import SERVED_STATES
from opsflow.plans.clinical.naming import read_rules
from opsflow.plans.contacts import export_files, sync
from opsflow.plans.costs import reports
from opsflow.plans.costs.ledger import AMORTIZED, COST_TYPES, Ledger
from opsflow.plans.courses import progress
from opsflow.plans.documents import cloning, exports, removal, retention, state, users
from opsflow.plans.inventory import attributes, instances, listings
from opsflow.plans.projects import timeline
from opsflow.plans.registry import clients
from opsflow.plans.rosters import reconcile
from opsflow.plans.security import columns, files, pins
from opsflow.sinks.database import replace_rows
from opsflow.sinks.exports import write_json_lines
from opsflow.sinks.outbox import Outbox, http_sender
from opsflow.sources.binary_files import read_folder
from opsflow.sources.database import Database
from opsflow.sources.responses import (
    read_cost_responses,
    read_inventory_responses,
    read_issues,
    read_roster_files,
)
from opsflow.sources.tables import stream_table
from opsflow.streaming import clinical as feed_streams
from opsflow.streaming.costs import DailySpend
from opsflow.streaming.rate_limit import RateLimiter

COMMANDS: list[Callable] = []

# Maps each importable input table to the reader for its saved responses or uploads.
FILE_READERS = {
    "cost_responses": read_cost_responses,
    "inventory_responses": read_inventory_responses,
    "tracker_issues": read_issues,
    "roster_sheets": read_roster_files,
}

# Maps each streaming job name to its class and source table.
TABLE_STREAMS = {
    "dead-letters": (feed_streams.DeadLetters, "adt_messages"),
    "patient-upserts": (feed_streams.PatientUpserts, "adt_messages"),
    "feed-volume": (feed_streams.FeedVolume, "adt_messages"),
    "daily-spend": (DailySpend, "cost_responses"),
    "rate-limit": (RateLimiter, "otp_requests"),
}


def _register_command(function: Callable) -> Callable:
    COMMANDS.append(function)
    return function


@_register_command
def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a built-in query on a directory of tables."""
    return _resolve_choice(all_queries(), name)(spark, data)


@_register_command
def import_files(spark: SparkSession, table: str, folder: str, output: str) -> None:
    """Import a directory of saved API responses or uploaded rosters into a new input table."""
    _resolve_choice(FILE_READERS, table)(spark, folder).write.parquet(output)


@_register_command
def load_feeds(
    spark: SparkSession,
    sources: dict[str, str],
    dictionary: DataFrame,
    output: str,
    states: Sequence[str] = SERVED_STATES,
) -> DataFrame:
    """Append the JSON envelopes in each feed's directory to its patient table."""
    database = Database.from_settings(spark)
    return feed.load_feeds(sources, dictionary, output, database, states).rows_stored


@_register_command
def load_all_segments(
    spark: SparkSession,
    sources: dict[str, str],
    dictionary: DataFrame,
    output: str,
    states: Sequence[str] = SERVED_STATES,
    segments_file: str | None = None,
    ignore_file: str | None = None,
    rename_file: str | None = None,
    number_repetitions: bool = False,
) -> DataFrame:
    """Append the JSON envelopes in each feed's directory to a table with schema evolution."""
    rules = read_rules(segments_file, ignore_file, rename_file, number_repetitions)
    database = Database.from_settings(spark)
    tables = growing.load_all_segments(
        sources, dictionary, output, rules, database, states
    )
    return tables.rows_stored()


@_register_command
def load_days(
    spark: SparkSession,
    landing: str,
    feeds: list[str],
    dictionary: DataFrame,
    output: str,
    first_day: str,
    last_day: str | None = None,
    states: Sequence[str] = SERVED_STATES,
) -> DataFrame:
    """Load each feed's unprocessed daily partitions and count late-arriving files."""
    load_args = (output, first_day, last_day)
    database = Database.from_settings(spark)
    runs_df = nightly.load_days(
        landing, feeds, dictionary, *load_args, states=states, database=database
    )
    late_counts_df = (
        nightly.late_files(spark, landing, feeds, *load_args)
        .groupBy("feed", "load_date")
        .count()
    )
    late_counts_df = late_counts_df.withColumnRenamed("count", "late_files")
    return runs_df.join(late_counts_df, ["feed", "load_date"], "left").fillna(
        {"late_files": 0}
    )


@_register_command
def late_files(
    spark: SparkSession,
    landing: str,
    feeds: list[str],
    output: str,
    first_day: str,
    last_day: str | None = None,
) -> DataFrame:
    """List files that arrived after their daily partition was loaded."""
    return nightly.late_files(spark, landing, feeds, output, first_day, last_day)


@_register_command
def load_backlog(
    spark: SparkSession,
    dump: DataFrame,
    dictionary: DataFrame,
    output: str,
    feeds: list[str] | None = None,
    keys: str = backlog.ENVELOPE_KEYS,
    states: Sequence[str] = SERVED_STATES,
    segments_file: str | None = None,
    ignore_file: str | None = None,
    rename_file: str | None = None,
    number_repetitions: bool = False,
) -> DataFrame:
    """Append a key-value dump of envelopes to tables with schema evolution."""
    rules = read_rules(segments_file, ignore_file, rename_file, number_repetitions)
    database = Database.from_settings(spark)
    tables = backlog.catch_up(
        dump, dictionary, output, feeds, keys, rules, database, states
    )
    return tables.rows_stored()


@_register_command
def patient_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Show all columns of a feed table written by load-all-segments or load-backlog."""
    return growing.GrowingTables(spark, store, "patientid string, dob string").table(
        name
    )


@_register_command
def merge_patients(spark: SparkSession, messages: DataFrame, master: str) -> DataFrame:
    """Merge messages into the patient master table."""
    return (
        patients.PatientMaster(spark, master).merge(messages).groupBy("outcome").count()
    )


@_register_command
def write_samples(
    spark: SparkSession, counts: dict[str, str], output: str, seed: int = 0
) -> None:
    """Write the given number of synthetic envelopes for each feed."""
    rows = [(name, int(count)) for name, count in counts.items()]
    samples.write_samples(
        spark.createDataFrame(rows, "feed string, count bigint"), seed, output
    )


@_register_command
def load_costs(
    spark: SparkSession,
    responses: DataFrame,
    ledger: str,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Append billing responses to the cost ledger."""
    cost_ledger = Ledger(spark, ledger)
    cost_ledger.load(responses, start, end)
    return cost_ledger.quarantine().groupBy("reason").count()


@_register_command
def publish_costs(spark: SparkSession, ledger: str, table: str = "costs") -> None:
    """Write the latest ledger run to a database table, replacing existing rows for that run."""
    database = Database.from_settings(spark)
    if database is None:
        raise SystemExit("set spark.opsflow.database.url")
    latest_run_df = reports.newest_run(Ledger(spark, ledger).rows())
    replace_rows(latest_run_df, database, table, scope="run_timestamp", not_null=True)


@_register_command
def daily_spend(
    spark: SparkSession,
    ledger: str,
    start: str,
    end: str | None = None,
    cost_type: str = AMORTIZED,
) -> DataFrame:
    """Show spend by day and service for the latest run."""
    spend_df = reports.daily_service_spend(
        Ledger(spark, ledger).rows(), start, end, cost_type
    )
    return spend_df.orderBy("time_period", "service")


@_register_command
def cost_totals(
    spark: SparkSession,
    ledger: str,
    by: list[str],
    granularity: str = "month",
    cost_types: Sequence[str] = tuple(COST_TYPES),
) -> DataFrame:
    """Show daily or monthly cost totals grouped by the given ledger columns."""
    return reports.totals_by_period(
        Ledger(spark, ledger).rows(), granularity, cost_types, by
    )


@_register_command
def spend_spikes(spark: SparkSession, ledger: str, factor: int = 3) -> DataFrame:
    """Show the days on which spend on a service exceeded a multiple of its recent median."""
    return reports.spend_spikes(Ledger(spark, ledger).rows(), factor)


@_register_command
def course_progress(
    spark: SparkSession,
    documents: DataFrame,
    catalog: DataFrame,
    as_of: str,
    outbox: str,
    webhook: str | None = None,
    environment: str = "Production",
    excluded_schools: Sequence[str] = progress.TEST_SCHOOLS,
    excluded_courses: Sequence[str] = progress.TEST_COURSES,
    blocks_per_message: int | None = None,
) -> DataFrame:
    """Enqueue each school's course progress in an outbox and post it if a webhook is set."""
    report = progress.build_progress_report(
        documents, catalog, as_of, excluded_schools, excluded_courses
    )
    blocks = progress.format_digest_blocks(report, environment)
    sender = http_sender(webhook) if webhook else None
    return progress.post_digest(blocks, outbox, sender, blocks_per_message).status()


@_register_command
def clone_profiles(
    spark: SparkSession,
    documents: DataFrame,
    output: str,
    targets: Sequence[str] = (),
    donors: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Clone a random donor profile to each target. Without targets, apply stored clone requests."""
    if bool(targets) != bool(donors):
        raise SystemExit("give both --targets and --donors, or neither")
    targets_df = spark.createDataFrame(
        [(target,) for target in targets], "target_id string"
    )
    assignments_df = (
        cloning.assign_random_donors(targets_df, donors, seed) if targets else None
    )
    return cloning.clone_profiles(documents, output, assignments_df).skipped


@_register_command
def apply_writes(spark: SparkSession, documents: DataFrame, output: str) -> DataFrame:
    """Apply the pending writes in a document export."""
    return state.apply_pending_writes(documents, output).groupBy("outcome").count()


@_register_command
def purge_tenants(spark: SparkSession, documents: DataFrame, output: str) -> DataFrame:
    """Delete the organisations listed in purge requests, along with all their data."""
    return (
        removal.purge_tenants(documents, output)
        .groupBy("org_id", "collection_name")
        .count()
    )


@_register_command
def delete_users(spark: SparkSession, documents: DataFrame, output: str) -> DataFrame:
    """Delete the users listed in delete requests."""
    return removal.delete_listed_users(documents, output)


@_register_command
def apply_requests(
    spark: SparkSession, documents: DataFrame, output: str, keep: int = 1
) -> DataFrame:
    """Apply all write, purge and delete requests, then expire snapshots as in expire-states."""
    return _remaining_expired_folders(retention.apply_requests(documents, output, keep))


@_register_command
def expire_states(spark: SparkSession, store: str, keep: int = 1) -> DataFrame:
    """Expire old document store snapshots and list directories that need manual deletion."""
    return _remaining_expired_folders(retention.expire_states(spark, store, keep))


@_register_command
def seed_users(
    spark: SparkSession,
    documents: DataFrame,
    output: str,
    orgs: list[str] | None = None,
    employees: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Add a test manager and test employees to the given organisations (default: all)."""
    return users.seed_users(documents, output, orgs, employees, seed)


@_register_command
def export_users(
    spark: SparkSession, documents: DataFrame, output: str, org: str | None = None
) -> DataFrame:
    """Export the users of one or all organisations as TSV files."""
    return exports.export_users(documents, output, org).users_per_org


@_register_command
def export_documents(
    spark: SparkSession,
    documents: DataFrame,
    output: str,
    word: str,
    subcollection: str = "actions",
    user: str | None = None,
) -> DataFrame:
    """Export user documents whose ID contains the given word and report unreadable documents."""
    return exports.export_matching(
        documents, output, subcollection, word, user
    ).unreadable


@_register_command
def list_instances(
    spark: SparkSession,
    responses: DataFrame,
    output: str,
    databases: bool = False,
    profiles: list[str] | None = None,
    regions: list[str] | None = None,
) -> DataFrame:
    """Export the compute or database instance listing and report regions with no instances."""
    listing_type = listings.DATABASE if databases else listings.COMPUTE
    return listings.export_listing(
        responses, listing_type, output, profiles, regions
    ).without_instances


@_register_command
def export_attributes(
    spark: SparkSession,
    folder: str,
    output: str,
    profiles: list[str] | None = None,
    regions: list[str] | None = None,
) -> DataFrame:
    """Export all instance attributes from saved responses and report unreadable responses."""
    responses = attributes.read_saved_responses(spark, folder)
    return attributes.export_attributes(responses, output, profiles, regions).unreadable


@_register_command
def find_instances(
    spark: SparkSession,
    responses: DataFrame,
    tags: dict[str, str],
    output: str | None = None,
) -> DataFrame | None:
    """Summarise compute instances matching all given tags, writing JSON if --output is set."""
    summary_df = instances.summarize(instances.find_by_tags(responses, tags))
    return write_json_lines(summary_df, output) if output else summary_df


@_register_command
def publish_timeline(
    spark: SparkSession, issues: DataFrame, projects: list[str], output: str
) -> DataFrame:
    """Overwrite the Gantt task table and report issues with missing dates."""
    database = Database.from_settings(spark)
    return timeline.publish_timeline(issues, projects, output, database).rejected


@_register_command
def export_gantt_pages(
    spark: SparkSession,
    issues: DataFrame,
    projects: list[str],
    output: str,
    tasks_per_page: int = timeline.TASKS_PER_PAGE,
) -> None:
    """Export each project's Gantt series as paginated JSON documents."""
    write_json_lines(
        timeline.build_gantt_pages(issues, projects, tasks_per_page), output
    )


@_register_command
def diff_rosters(
    spark: SparkSession,
    workbooks: DataFrame,
    masters: DataFrame,
    output: str,
    org_layouts: dict[str, str] | None = None,
) -> DataFrame:
    """Write one workbook of new users per uploaded roster."""
    rosters = reconcile.Rosters.read(workbooks, masters, org_layouts=org_layouts)
    return reconcile.export_differences(rosters, output).counts


@_register_command
def sync_contacts(
    spark: SparkSession,
    paths: list[str],
    outbox: str,
    key: str = sync.EMAIL_COLUMN,
    honor_offset: bool = False,
) -> DataFrame:
    """Batch JSON contact exports into an outbox in file order and count rejected records."""
    contact_arrays = export_files.read_export_files(spark, paths)
    sync_result = export_files.sync_export_files(
        contact_arrays, outbox, key, honor_offset
    )
    return sync_result.rejected.groupBy("reject_reason").count()


@_register_command
def deliver(spark: SparkSession, outbox: str, url: str) -> DataFrame:
    """Post undelivered outbox messages to the given URL."""
    message_outbox = Outbox(spark, outbox)
    message_outbox.deliver(http_sender(url))
    return message_outbox.status().groupBy("delivered", "last_status").count()


@_register_command
def encrypt_files(
    spark: SparkSession, folder: str, output: str, key_file: str
) -> DataFrame:
    """Encrypt every file under a directory."""
    return files.encrypt_files(
        read_folder(spark, folder), output, _read_key_file(key_file)
    )


@_register_command
def decrypt_files(
    spark: SparkSession, folder: str, output: str, key_file: str
) -> DataFrame:
    """Decrypt every file under a directory, quarantining corrupt files."""
    report_df = files.decrypt_files(
        read_folder(spark, folder), output, _read_key_file(key_file)
    )
    return report_df.groupBy("status").count()


@_register_command
def encrypt_columns(
    spark: SparkSession, table: DataFrame, names: list[str], output: str, key_file: str
) -> None:
    """Write a table with the given columns encrypted."""
    columns.write_encrypted(table, names, _read_key_file(key_file), output)


@_register_command
def rotate_pins(
    spark: SparkSession,
    documents: DataFrame,
    output: str,
    key_file: str,
    new_key_file: str,
) -> DataFrame:
    """Re-encrypt all stored PINs with a new key."""
    report_df = pins.rotate_key(
        documents, output, _read_key_file(key_file), _read_key_file(new_key_file)
    )
    return report_df.groupBy("rotated").count()


@_register_command
def enrol_clients(
    spark: SparkSession, registry: DataFrame, log: DataFrame, output: str
) -> DataFrame:
    """Register clients from the create requests in the log."""
    return (
        clients.enrol(registry, log, output).groupBy("outcome", "failed_rules").count()
    )


@_register_command
def replay_registry(
    spark: SparkSession, registry: DataFrame, log: DataFrame, output: str
) -> DataFrame:
    """Replay the full request log against the client registry."""
    return clients.rank_by_recency(clients.replay_log(registry, log, output)).orderBy(
        "list_position"
    )


@_register_command
def touch_clients(
    spark: SparkSession, registry: DataFrame, log: DataFrame, output: str
) -> DataFrame:
    """Update each client's last-used timestamp from a request log."""
    return clients.update_last_used(registry, log, output).groupBy("changed").count()


@_register_command
def stream_feeds(
    spark: SparkSession,
    sources: dict[str, str],
    output: str,
    every: str | None = None,
    states: Sequence[str] = SERVED_STATES,
) -> None:
    """Append newly landed envelopes to the patient table, periodically or until caught up."""
    envelopes_df = feed_streams.stream_envelopes(spark, sources)
    database = Database.from_settings(spark)
    job = feed_streams.PatientFeed(spark, output, states=states, database=database)
    job.start(envelopes_df, every).awaitTermination()


@_register_command
def stream(
    spark: SparkSession,
    job: str,
    data: str,
    output: str,
    every: str | None = None,
    files_per_batch: int = 1000,
) -> None:
    """Run a streaming job on new files in its source table, periodically or until caught up."""
    job_class, table = _resolve_choice(TABLE_STREAMS, job)
    stream_df = stream_table(spark, data, table, files_per_batch)
    job_class(spark, output).start(stream_df, every).awaitTermination()


@_register_command
def finish_rate_limit(spark: SparkSession, output: str) -> DataFrame:
    """Process pending requests from a stopped rate-limit stream and close it permanently."""
    job = RateLimiter(spark, output)
    job.finish()
    return job.decisions().groupBy("decision").count()


def _remaining_expired_folders(result: retention.RetentionResult) -> DataFrame:
    return result.store.spark.createDataFrame(
        zip(result.folders_left), "expired_folder string"
    )


def _resolve_choice(choices: dict, name: str):
    if name not in choices:
        raise SystemExit(f"{name!r} is not one of: {', '.join(sorted(choices))}")
    return choices[name]


def _read_key_file(key_file: str) -> str:
    return Path(key_file).read_text(encoding="ascii").strip()
