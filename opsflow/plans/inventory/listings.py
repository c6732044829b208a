"""Tab-separated listings of instances, newest first within each profile and region."""

import itertools
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from opsflow.operators.filters import keep_values
from opsflow.operators.ordering import with_group_row_number
from opsflow.plans.inventory.instances import (
    LISTING_ORDER,
    compute_instances,
    database_instances,
)
from opsflow.sinks.exports import write_tsv
from opsflow.storage import materialize_with_count

LISTED_STATES = ("running", "stopped")

_SCOPE_KEYS = ["profile_name", "region_name"]


@dataclass(frozen=True)
class ResourceKind:
    """Settings for extracting, sorting and exporting one kind of instance."""

    file_label: str
    find: Callable[[DataFrame], DataFrame]
    id_column: str
    time_column: str


def _live_compute_instances(responses: DataFrame) -> DataFrame:
    return keep_values(compute_instances(responses), col("state_name"), LISTED_STATES)


COMPUTE = ResourceKind("ec2", _live_compute_instances, "instance_id", "launch_time")
DATABASE = ResourceKind("rds", database_instances, "db_identifier", "create_time")


@dataclass(frozen=True)
class Listing:
    """An exported listing. `folder` is None if there was nothing to write."""

    rows: DataFrame
    folder: str | None
    without_instances: DataFrame


def rank_by_recency(responses: DataFrame, kind: ResourceKind) -> DataFrame:
    """Return the instances with a `list_position`, ranked newest first per profile and region."""
    instances = kind.find(responses).drop("account_id")
    sort_keys = [
        desc_nulls_last(kind.time_column),
        asc_nulls_last(kind.id_column),
        *LISTING_ORDER,
    ]
    numbered = with_group_row_number(instances, _SCOPE_KEYS, sort_keys, "list_position")
    detail_columns = instances.drop(*_SCOPE_KEYS, *LISTING_ORDER).columns
    return numbered.select(*_SCOPE_KEYS, "list_position", *detail_columns)


def export_listing(
    responses: DataFrame,
    kind: ResourceKind,
    output_dir: str,
    profiles: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
    epoch: int | None = None,
) -> Listing:
    """Write `<epoch>_<kind>_instances` under `output_dir`, for all or given profiles and regions.

    To export listings with different instance schemas, combine them with `union_by_name` first.
    The header then includes the fields of every schema.
    """
    filtered = keep_values(responses, col("profile_name"), profiles)
    filtered = keep_values(filtered, col("region_name"), regions)
    rows, row_count = materialize_with_count(rank_by_recency(filtered, kind), "listing")
    folder = None
    if row_count:
        folder = f"{output_dir}/{epoch or int(time.time())}_{kind.file_label}_instances"
        write_tsv(rows.orderBy(*_SCOPE_KEYS, "list_position"), folder)
    if profiles and regions:
        requested_scopes = rows.sparkSession.createDataFrame(
            itertools.product(profiles, regions), _SCOPE_KEYS
        )
    else:
        requested_scopes = filtered.select(*_SCOPE_KEYS).distinct()
    return Listing(
        rows,
        folder,
        requested_scopes.join(
            rows.select(*_SCOPE_KEYS).distinct(), _SCOPE_KEYS, "left_anti"
        ),
    )
